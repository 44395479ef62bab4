"""Running totals per entity, built to survive skewed entities.

A plain ``sum().over(Window.partitionBy(entity))`` sends all rows of one
entity to one task.  When one entity holds a large share of the data (for
example all rows whose location was missing and became ``'Unknown'``) that task
becomes the whole job.  Both operators here bound the rows any single window
task sees:

* by day: rows are first summed per (entity, day) with a map-side partial
  aggregate; the window then runs over at most one row per entity and day;
  the totals are joined back on (entity, day), a join that adaptive query
  execution can broadcast (small side measured at run time) or split (skew).
* by line order: lines are cut into fixed ranges of the order column; the
  window runs per (entity, range) and each range adds the total of the
  entity's earlier ranges, which come from a small per-range aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.functions.rates import guarded_rate

LINE_RANGE = 1 << 20


def _join_back(rows: DataFrame, totals: DataFrame, keys: Sequence[str],
               added: Sequence[str]) -> DataFrame:
    """Attach ``added`` columns of ``totals`` to ``rows`` by NULL-safe equality on ``keys``."""
    left, right = rows.alias("_rows"), totals.alias("_totals")
    cond = [F.col(f"_rows.`{k}`").eqNullSafe(F.col(f"_totals.`{k}`")) for k in keys]
    return left.join(right, cond, "inner").select(
        "_rows.*", *[F.col(f"_totals.`{c}`") for c in added])


def running_total_by_day(df: DataFrame, keys: Sequence[str] = (S.LOCATION,),
                         day: str = S.DATE, value: str = S.NEW_CONFIRMED,
                         out: str = S.TOTAL_CASES, day_rows: str | None = None) -> DataFrame:
    """Add ``out`` = Σ ``value`` over rows of the same ``keys`` dated NULL or up to this day.

    Rows with equal days share one total; rows with a NULL day sum only the
    group's NULL-day rows.  NULL keys form their own group.  NULL values add
    nothing, and a total over only NULL values is NULL.  Row order does not
    matter.  ``day_rows`` names one more column, for how many rows share the keys and the day.
    """
    keys = list(keys)
    counted = [] if day_rows is None else [day_rows]
    daily = df.groupBy(*keys, day).agg(F.sum(value).alias("_day_sum"), *(F.count(F.lit(1)).alias(c) for c in counted))
    window = (Window.partitionBy(*keys).orderBy(F.col(day).asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = daily.select(*keys, day, F.sum("_day_sum").over(window).alias(out), *counted)
    return _join_back(df, totals, [*keys, day], [out, *counted])


def running_total_by_line(df: DataFrame, keys: Sequence[str] = (S.LOCATION,),
                          order: str = S.LINE_NO, value: str = S.NEW_CONFIRMED,
                          out: str = "total_cases_rows",
                          line_range: int = LINE_RANGE) -> DataFrame:
    """Add ``out`` = Σ ``value`` (NULL read as 0) over rows of the same ``keys``
    whose ``order`` is not greater than this row's.

    ``order`` must be unique within a key (a file line number, for example);
    the day plays no part.  NULL keys form their own group.
    """
    keys = list(keys)
    amount = F.coalesce(F.col(value), F.lit(0)).cast("long")
    # Keys free of NULL, so that the window and the join share one shuffle of the rows.
    groups = {}
    for n, k in enumerate(keys):
        groups |= {f"_null{n}": F.col(k).isNull(), f"_key{n}": F.coalesce(F.col(k).cast("string"), F.lit(""))}
    ranged = df.withColumns(groups | {"_range": F.coalesce(F.floor(F.col(order) / F.lit(line_range)),
                                                           F.lit(-(1 << 62)))})
    per_range = ranged.groupBy(*groups, "_range").agg(F.sum(amount).alias("_range_sum"))
    earlier = (Window.partitionBy(*groups).orderBy("_range")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_range.select(
        *groups, "_range",
        F.coalesce(F.sum("_range_sum").over(earlier), F.lit(0)).alias("_offset"))
    within = (Window.partitionBy(*groups, "_range").orderBy(order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    partial = ranged.withColumn("_within", F.sum(amount).over(within))
    joined = partial.join(offsets, [*groups, "_range"])
    return joined.withColumn(out, F.col("_within") + F.col("_offset")).drop(
        *groups, "_range", "_within", "_offset")


def add_rates(df: DataFrame) -> DataFrame:
    """Add ``mortality_rate`` (daily deaths over running total) and ``test_positivity_rate``.

    Each is a percentage when its denominator is positive and 0.0 otherwise.
    Mortality here is daily deaths over cumulative cases, not a case-fatality
    ratio.
    """
    return df.withColumns({
        S.MORTALITY_RATE: guarded_rate(S.NEW_DECEASED, S.TOTAL_CASES),
        S.POSITIVITY_RATE: guarded_rate(S.NEW_CONFIRMED, S.NEW_TESTED),
    })
