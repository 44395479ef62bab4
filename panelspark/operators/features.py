"""Features per location and day for forecasting models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.operators.quality import EPOCH_START
from panelspark.operators.transform import clean_distinct

AVERAGED = (S.NEW_CONFIRMED, S.NEW_DECEASED, S.NEW_TESTED, S.NEW_VACCINATED, *S.MOBILITY_COLUMNS)


def unambiguous_days(reports: DataFrame, as_of: dt.date, first_day: dt.date = EPOCH_START) -> DataFrame:
    """Cleaned rows of known locations from ``first_day`` to ``as_of`` whose location and day no other row shares."""
    valid = (F.col(S.LOCATION) != S.UNKNOWN) & F.col(S.DATE).between(F.lit(first_day), F.lit(as_of))
    rows = clean_distinct(reports).where(valid)
    single = rows.groupBy(S.LOCATION, S.DATE).agg(
        F.count(F.lit(1)).alias("_rows"), *(F.any_value(name).alias(name) for name in AVERAGED))
    return single.where("_rows = 1").drop("_rows")


def forecast_features(reports: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """What was known of each location on each day, and how the following week turned out.

    ``<column>_7d`` are means over the ``days`` calendar days up to the day, ``new_confirmed_prev_7d``
    over those before, and ``target_*`` over those after it.  Means skip missing days and
    are NULL where all are missing.  Rows of later days therefore change target columns only.

    A location has one row a day at most, so its windows are bounded by the calendar.
    """
    location = Window.partitionBy(S.LOCATION).orderBy("_day")
    recent, before, after = (location.rangeBetween(*bounds)
                             for bounds in ((1 - days, 0), (1 - 2 * days, -days), (1, days)))
    suffix = f"_{days}d"
    rows = unambiguous_days(reports, as_of).withColumn("_day", F.unix_date(S.DATE))
    return rows.select(
        S.LOCATION, S.DATE, F.count(F.lit(1)).over(recent).alias(f"days_reported{suffix}"),
        *(F.avg(name).over(recent).alias(name + suffix) for name in AVERAGED),
        F.avg(S.NEW_CONFIRMED).over(before).alias(f"{S.NEW_CONFIRMED}_prev{suffix}"),
        *(F.avg(name).over(after).alias(f"target_{name}{suffix}") for name in (S.NEW_CONFIRMED, S.NEW_DECEASED)),
        F.count(F.lit(1)).over(after).alias("target_days_reported"))
