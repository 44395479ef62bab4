"""Every figure ever reported, with the period in which it was current.

Sources correct their counts by sending a day again.  The history keeps each state of a
location and day with ``valid_from`` and ``valid_to``, so that any analysis can be repeated with
what was known at the time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.operators.clean import clean_rows

FIGURES = (S.COUNTRY, *S.COUNT_COLUMNS, *S.MOBILITY_COLUMNS)
PERIOD_KEYS = (S.LOCATION, S.DATE, "revision")
HISTORY_COLUMNS = (*PERIOD_KEYS, "valid_from", "valid_to", S.FILE_NAME, *FIGURES)
_DAY = (S.LOCATION, S.DATE)


def arrived_figures(drops: DataFrame) -> DataFrame:
    """Cleaned report rows with their arrival columns; rows without a location or a valid day are left out."""
    rows = clean_rows(drops.select(S.FILE_TIME, S.FILE_NAME, S.LINE_NO, *S.REPORT_COLUMNS))
    return rows.where((F.col(S.LOCATION) != S.UNKNOWN) & F.col(S.DATE).isNotNull())


def report_periods(arrived: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The periods that ``arrived`` rows begin, and those of the history ``known`` that they end.

    A location and day has as its current row the last to arrive, by file time, file name and
    line.  A period lasts while that row's figures stay equal, so a row sent again begins none,
    while a return to earlier figures does.  A row replaced at the moment it arrives
    leaves no trace.  ``arrived`` must be later than everything in ``known``.

    All rows of a location and day are sorted in one task, which is as many as it was sent times.
    """
    rows = arrived.withColumns({"revision": F.lit(None).cast("long")})
    if known is not None:
        current = (known.where("valid_to IS NULL").join(arrived.select(*_DAY).distinct(), list(_DAY), "left_semi")
                   .withColumnRenamed("valid_from", S.FILE_TIME).withColumn(S.LINE_NO, F.lit(None).cast("long")))
        rows = rows.unionByName(current.select(*rows.columns))
    day = Window.partitionBy(*_DAY)
    arrival = day.orderBy(S.FILE_TIME, S.FILE_NAME, S.LINE_NO)
    figures = F.struct(*FIGURES)
    lasting = rows.withColumn("_next", F.lead(S.FILE_TIME).over(arrival)).where(
        F.col("_next").isNull() | (F.col("_next") != F.col(S.FILE_TIME)))
    begun = lasting.withColumn("_before", F.lag(figures).over(arrival)).where(
        F.col("_before").isNull() | (F.col("_before") != figures))
    earlier = F.coalesce(F.max("revision").over(day) - 1, F.lit(0))
    periods = begun.withColumns({
        "valid_to": F.lead(S.FILE_TIME).over(arrival), "_known": F.col("revision").isNotNull(),
        "revision": (F.row_number().over(arrival) + earlier).cast("long")})
    return (periods.where(~F.col("_known") | F.col("valid_to").isNotNull())
            .withColumnRenamed(S.FILE_TIME, "valid_from").select(*HISTORY_COLUMNS))


def as_known_at(history: DataFrame, moment: dt.datetime | Column) -> DataFrame:
    """The figures of every location and day as last reported by ``moment``."""
    at = moment if isinstance(moment, Column) else F.lit(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
