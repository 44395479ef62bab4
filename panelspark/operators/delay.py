"""How long after a day its case counts arrive and settle, and how many are still to come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.functions.dates import utc_day
from panelspark.operators.clean import clean_rows
from panelspark.operators.quality import EPOCH_START

ARRIVAL = (S.FILE_TIME, S.FILE_NAME, S.LINE_NO)
#: Days after which a day's reports count as complete.
COMPLETE_AFTER = 60


def arrivals(drops: DataFrame, as_of: dt.date, first_day: dt.date = EPOCH_START) -> DataFrame:
    """Case counts as they arrived: location, day, arrival columns, ``new_confirmed`` and ``delay_days``.

    ``delay_days`` is the UTC day of arrival minus the report day.  Rows without a location, or
    without a day from ``first_day`` to ``as_of``, are left out.
    """
    rows = clean_rows(drops.select(*ARRIVAL, S.LOCATION, S.DATE, S.NEW_CONFIRMED))
    valid = (F.col(S.LOCATION) != S.UNKNOWN) & F.col(S.DATE).between(F.lit(first_day), F.lit(as_of))
    return rows.where(valid).withColumn("delay_days", F.datediff(utc_day(S.FILE_TIME), S.DATE))


def settling(arrived: DataFrame) -> DataFrame:
    """Per location and day: ``first_delay`` of its first row and ``final_delay`` of the row that
    brought its last change; later rows only repeat that count.

    A day's rows are sorted in one task, which is as many as it was sent times.
    """
    day = Window.partitionBy(S.LOCATION, S.DATE).orderBy(*ARRIVAL)
    before = F.lag(S.NEW_CONFIRMED).over(day)
    changes = arrived.withColumn("_before", before).where(
        F.col("_before").isNull() | (F.col("_before") != F.col(S.NEW_CONFIRMED)))
    order = F.struct(*ARRIVAL)
    return changes.groupBy(S.LOCATION, S.DATE).agg(F.min_by("delay_days", order).alias("first_delay"),
                                                   F.max_by("delay_days", order).alias("final_delay"))


def reporting_delay(drops: DataFrame, as_of: dt.date) -> DataFrame:
    """``delay_days`` with the number of location-days first reported (``n_first``) and last
    changed (``n_final``) that many days after the day itself."""
    kinds = F.explode(F.array(F.struct(F.col("first_delay").alias("delay_days"), F.lit(1).alias("first")),
                              F.struct(F.col("final_delay").alias("delay_days"), F.lit(0).alias("first"))))
    return (settling(arrivals(drops, as_of)).select(kinds.alias("_")).groupBy("_.delay_days")
            .agg(F.sum("_.first").alias("n_first"), F.sum(1 - F.col("_.first")).alias("n_final")))


def nowcast_cases(drops: DataFrame, as_of: dt.date, complete_after: int = COMPLETE_AFTER) -> DataFrame:
    """Cases per day so far, and how many are expected once all locations have reported.

    A day's age counts from the day on which the latest file arrived.  ``share_reported`` is the part of
    earlier location-days, now ``complete_after`` days old or older, whose first report had arrived by that
    age; ``expected_cases`` is ``cases_so_far`` divided by it.  First reports that took
    ``complete_after`` days or longer don't count.  Where no earlier day can tell, both are NULL.
    """
    latest = drops.agg(F.max(utc_day(S.FILE_TIME))).first()[0]
    order = F.struct(*ARRIVAL)
    # Few rows from here on: one per day and delay.
    days = (arrivals(drops, as_of).groupBy(S.LOCATION, S.DATE)
            .agg(F.min_by("delay_days", order).alias("first_delay"), F.max_by(S.NEW_CONFIRMED, order).alias("cases"))
            .groupBy(S.DATE, "first_delay").agg(F.count("*").alias("n"), F.sum("cases").alias("cases"))
            .withColumn("age", F.datediff(F.lit(latest), S.DATE)).where("age >= 0"))
    past = days.where((F.col("age") >= complete_after) & (F.col("first_delay") < complete_after))
    shares = (past.groupBy("first_delay").agg(F.sum("n").alias("n"))
              .select("first_delay", "n", F.explode(F.sequence(F.lit(0), F.lit(complete_after - 1))).alias("age"))
              .groupBy("age").agg((F.sum(F.when(F.col("first_delay") <= F.col("age"), F.col("n")).otherwise(0))
                                   / F.sum("n")).alias("share")))
    so_far = days.groupBy(S.DATE, "age").agg(F.sum("n").alias("n_locations"), F.sum("cases").alias("cases_so_far"))
    share = F.when(F.col("age") >= complete_after, F.lit(1.0)).otherwise(F.col("share"))
    return (so_far.join(shares, "age", "left").withColumn("share_reported", share)
            .select(S.DATE, "n_locations", "cases_so_far", "share_reported",
                    F.try_divide("cases_so_far", "share_reported").alias("expected_cases")))
