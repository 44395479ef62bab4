"""Flags for report rows whose counts look anomalous.

Two kinds of signal:

* ``spike`` – new cases far above the location's recent baseline (the mean
  and standard deviation of its previous ``baseline_days`` days): at least
  ``min_baseline_days`` days of baseline, a z-score of ``z_threshold`` or
  more and at least ``min_excess`` cases above the mean.  A possible
  outbreak, or a batch of backlogged reports.
* ``negative`` – a negative new case, death or test count: a correction or a
  reporting error.

The baseline window runs over one row per location and day (partial sums
first), so a location's share of the data never decides a task's size; the
baseline is joined back to the rows by (location, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark import schema as S

COUNTS_CHECKED = (S.NEW_CONFIRMED, S.NEW_DECEASED, S.NEW_TESTED)


def flag_anomalies(cleaned: DataFrame, baseline_days: int = 28, min_baseline_days: int = 7,
                   z_threshold: float = 4.0, min_excess: float = 10.0) -> DataFrame:
    """Flagged rows of a cleaned report table, one row per row and reason.

    Columns: ``location_key, date, country_name, new_confirmed, baseline_mean,
    baseline_std, z_score, reason``.
    """
    daily = (cleaned.where(F.col(S.DATE).isNotNull())
             .groupBy(S.LOCATION, S.DATE).agg(F.sum(S.NEW_CONFIRMED).alias("_day_cases"))
             .withColumn("_day_no", F.unix_date(S.DATE)))
    before = (Window.partitionBy(S.LOCATION).orderBy("_day_no")
              .rangeBetween(-baseline_days, -1))
    baseline = daily.select(
        S.LOCATION, S.DATE,
        F.avg("_day_cases").over(before).alias("baseline_mean"),
        F.stddev_pop("_day_cases").over(before).alias("baseline_std"),
        F.count("_day_cases").over(before).alias("_baseline_n"))
    rows = cleaned.join(baseline, [S.LOCATION, S.DATE], "left")
    excess = F.col(S.NEW_CONFIRMED) - F.col("baseline_mean")
    z = F.try_divide(excess, F.col("baseline_std"))
    spike = ((F.col("_baseline_n") >= min_baseline_days) & (excess >= min_excess)
             & (F.coalesce(z, F.lit(float("inf"))) >= z_threshold)
             & (F.col("baseline_std").isNotNull()))
    negative = F.lit(False)
    for c in COUNTS_CHECKED:
        negative = negative | (F.col(c) < 0)
    scored = rows.select(S.LOCATION, S.DATE, S.COUNTRY, S.NEW_CONFIRMED, "baseline_mean",
                         "baseline_std", z.alias("z_score"),
                         F.array_compact(F.array(
                             F.when(spike, F.lit("spike")),
                             F.when(negative, F.lit("negative")))).alias("_reasons"))
    return (scored.where(F.size("_reasons") > 0)
            .withColumn("reason", F.explode("_reasons")).drop("_reasons"))
