"""Audits of stored and incoming reports.

* ``stored_metric_audit`` – per location, how many stored rows carry derived
  metrics that no longer agree with the stored counts: running totals that
  differ from a running total over the stored table, mortality rates that
  differ from the stored deaths over the stored total, and rows missing them.
* ``location_coverage`` – per location, the reported span inside the valid
  window, the days reported and the days missing inside that span.
* ``reconcile_keys`` – keys (location, day) whose counts differ between the
  stored table and a cleaned incoming file, i.e. figures the source restated.
* ``vaccination_drops`` – days on which a location's cumulative vaccination
  count falls below its previous report.

All are aggregations with map-side partial results plus, for the first, the
skew-safe running total.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.functions.rates import guarded_rate
from panelspark.operators.quality import EPOCH_START
from panelspark.operators.totals import running_total_by_day

RATE_TOLERANCE = 1e-9


def stored_metric_audit(stored_days: DataFrame) -> DataFrame:
    """``(location_key, n_rows, n_total_stale, n_rate_stale, n_missing)`` per location.

    ``stored_days`` is the stored table with its day as ``DATE``.
    """
    recomputed = running_total_by_day(
        stored_days.select(S.LOCATION, S.DATE, S.NEW_CONFIRMED, S.NEW_DECEASED,
                           F.col(S.TOTAL_CASES).alias("_stored_total"), S.MORTALITY_RATE),
        keys=[S.LOCATION], day=S.DATE, value=S.NEW_CONFIRMED, out="_recomputed")
    expected_rate = guarded_rate(S.NEW_DECEASED, "_stored_total")
    stored_rate = F.col(S.MORTALITY_RATE)
    return recomputed.groupBy(S.LOCATION).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_stored_total").isNotNull()
                   & (F.col("_stored_total") != F.col("_recomputed"))).alias("n_total_stale"),
        F.count_if(stored_rate.isNotNull() & F.col("_stored_total").isNotNull()
                   & (F.abs(stored_rate - expected_rate)
                      > F.lit(RATE_TOLERANCE) * F.greatest(F.lit(1.0), F.abs(expected_rate)))
                   ).alias("n_rate_stale"),
        F.count_if(F.col("_stored_total").isNull() | stored_rate.isNull()).alias("n_missing"))


def location_coverage(cleaned: DataFrame, start: dt.date = EPOCH_START,
                      as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Per location: rows, first and last day within ``[start, as_of]``, days
    reported and days missing in between, rows with a day outside the window,
    and rows without a valid day."""
    day = F.col(S.DATE)
    inside = day.between(F.lit(start), F.lit(as_of))
    in_day = F.when(inside, day)
    return (cleaned.groupBy(S.LOCATION)
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.min(in_day).alias("first_date"), F.max(in_day).alias("last_date"),
                 F.count_distinct(in_day).alias("n_days"),
                 F.count_if(day.isNotNull() & ~inside).alias("n_out_of_range"),
                 F.count_if(day.isNull()).alias("n_undated"))
            .withColumn("n_missing_days",
                        F.coalesce(F.datediff("last_date", "first_date") + 1 - F.col("n_days"),
                                   F.lit(0)).cast("long"))
            .select(S.LOCATION, "n_rows", "first_date", "last_date", "n_days",
                    "n_missing_days", "n_out_of_range", "n_undated"))


def _key_summary(df: DataFrame, side: str) -> DataFrame:
    return (df.where(F.col(S.DATE).isNotNull())
            .groupBy(S.LOCATION, S.DATE)
            .agg(F.count(F.lit(1)).alias(f"n_{side}_rows"),
                 F.min(S.NEW_CONFIRMED).alias(f"_{side}_min_c"),
                 F.max(S.NEW_CONFIRMED).alias(f"{side}_new_confirmed"),
                 F.min(S.NEW_DECEASED).alias(f"_{side}_min_d"),
                 F.max(S.NEW_DECEASED).alias(f"{side}_new_deceased")))


def reconcile_keys(stored_days: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Keys present on both sides whose cases or deaths differ (compared as the
    lowest and highest value among each side's rows for the key).

    Columns: ``location_key, date, n_stored_rows, n_raw_rows, stored_new_confirmed,
    raw_new_confirmed, stored_new_deceased, raw_new_deceased`` (highest values).
    """
    both = _key_summary(stored_days, "stored").join(_key_summary(cleaned, "raw"),
                                                     [S.LOCATION, S.DATE])
    differs = ((F.col("_stored_min_c") != F.col("_raw_min_c"))
               | (F.col("stored_new_confirmed") != F.col("raw_new_confirmed"))
               | (F.col("_stored_min_d") != F.col("_raw_min_d"))
               | (F.col("stored_new_deceased") != F.col("raw_new_deceased")))
    return both.where(differs).select(
        S.LOCATION, S.DATE, "n_stored_rows", "n_raw_rows", "stored_new_confirmed",
        "raw_new_confirmed", "stored_new_deceased", "raw_new_deceased")


def vaccination_drops(parsed: DataFrame) -> DataFrame:
    """Days on which a location's reported cumulative vaccinations fall.

    ``parsed`` holds report rows with the day as ``DATE``.  Rows without a day
    or without a cumulative count are ignored (a missing report is not a
    fall); several values for one day count as their highest.  Each remaining
    day is compared with the location's previous reported day.  Columns:
    ``location_key, date, previous_date, previous_cumulative, cumulative, fall``.
    """
    per_day = (parsed.where(F.col(S.DATE).isNotNull() & F.col(S.CUMULATIVE_VACCINATED).isNotNull())
               .groupBy(S.LOCATION, S.DATE)
               .agg(F.max(S.CUMULATIVE_VACCINATED).alias("cumulative")))
    # One row per location and day: the window is bounded by the calendar.
    earlier = Window.partitionBy(S.LOCATION).orderBy(S.DATE)
    compared = per_day.select(
        S.LOCATION, S.DATE,
        F.lag(S.DATE).over(earlier).alias("previous_date"),
        F.lag("cumulative").over(earlier).alias("previous_cumulative"),
        "cumulative")
    return (compared.where(F.col("cumulative") < F.col("previous_cumulative"))
            .withColumn("fall", F.col("previous_cumulative") - F.col("cumulative")))
