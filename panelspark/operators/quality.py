"""Data-quality reports.

Each report is one aggregation pass (``count_if`` per column) followed by an
unpivot of its single result row, so a report costs one scan however many
columns it checks.  Reports never drop rows or stop a load: they return
DataFrames for the caller to log, store or act on.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark import schema as S

EPOCH_START = dt.date(2020, 1, 1)


def _is_missing(df: DataFrame, name: str) -> Column:
    col = F.col(name)
    if isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _stack(wide: DataFrame, names: Sequence[str], value: str, extra: Sequence[str] = ()
           ) -> DataFrame:
    pairs = ", ".join(f"'{n}', CAST(`_v{i}` AS BIGINT)" for i, n in enumerate(names))
    return wide.selectExpr(*[f"`{c}`" for c in extra],
                           f"stack({len(names)}, {pairs}) AS (column_name, {value})")


def null_counts(df: DataFrame) -> DataFrame:
    """``(column_name, n_nulls)`` for every column in table order; NaN counts for floats."""
    wide = df.agg(*[F.count_if(_is_missing(df, c)).alias(f"_v{i}")
                    for i, c in enumerate(df.columns)])
    return _stack(wide, df.columns, "n_nulls")


def validate_non_negative(df: DataFrame, columns: Sequence[str] = S.NON_NEGATIVE_MEASURES
                          ) -> DataFrame:
    """``(column_name, n_violations, passed)``: rows below zero per measure."""
    wide = df.agg(*[F.count_if(F.col(c) < 0).alias(f"_v{i}") for i, c in enumerate(columns)])
    return _stack(wide, columns, "n_violations").withColumn(
        "passed", F.col("n_violations") == 0)


def validate_date_range(df: DataFrame, as_of: dt.date, start: dt.date = EPOCH_START,
                        column: str = S.DATE) -> DataFrame:
    """``(min_date, max_date, n_violations, passed)`` over the non-NULL days.

    A violation is a day before ``start`` or after ``as_of``; both bounds pass
    and NULL days are not violations.  ``as_of`` is a parameter so that a
    report does not depend on the clock.
    """
    day = F.col(column)
    outside = day.isNotNull() & ((day < F.lit(start)) | (day > F.lit(as_of)))
    return df.agg(F.min(day).alias("min_date"), F.max(day).alias("max_date"),
                  F.count_if(outside).cast("long").alias("n_violations")
                  ).withColumn("passed", F.col("n_violations") == 0)


def date_bounds(df: DataFrame, column: str = S.DATE) -> DataFrame:
    """``(min_date, max_date)`` over the non-NULL days."""
    return df.agg(F.min(column).alias("min_date"), F.max(column).alias("max_date"))


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, n_rows)`` per named DataFrame, repeats and NULLs counted."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "n_rows")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def quality_report(raw: DataFrame, cleaned: DataFrame, as_of: dt.date,
                   start: dt.date = EPOCH_START) -> DataFrame:
    """One report ``(check, column_name, n_violations, passed)``.

    ``negative``: measures of the cleaned rows below zero.  ``date_range``:
    cleaned days outside ``[start, as_of]``.  ``null``: NULLs per column of the
    raw rows.  An empty input passes every check.
    """
    day = F.col(S.DATE)
    outside = day.isNotNull() & ((day < F.lit(start)) | (day > F.lit(as_of)))
    measures = list(S.NON_NEGATIVE_MEASURES)
    clean_wide = cleaned.agg(
        *[F.count_if(F.col(c) < 0).alias(f"_v{i}") for i, c in enumerate(measures)],
        F.count_if(outside).alias(f"_v{len(measures)}"))
    clean_long = _stack(clean_wide, [*measures, S.DATE], "n_violations").select(
        F.when(F.col("column_name") == S.DATE, F.lit("date_range"))
        .otherwise(F.lit("negative")).alias("check"), "column_name", "n_violations")
    nulls = null_counts(raw).select(F.lit("null").alias("check"), "column_name",
                                    F.col("n_nulls").alias("n_violations"))
    return clean_long.unionByName(nulls).withColumn("passed", F.col("n_violations") == 0)


def negative_value_rows(cleaned: DataFrame,
                        columns: Sequence[str] = S.NON_NEGATIVE_MEASURES) -> DataFrame:
    """``(location_key, date, column_name, value)`` per row and measure below zero."""
    any_negative = F.lit(False)
    for c in columns:
        any_negative = any_negative | (F.col(c) < 0)
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in columns)
    return (cleaned.where(any_negative)
            .selectExpr(S.LOCATION, S.DATE, f"stack({len(columns)}, {pairs}) AS (column_name, value)")
            .where(F.col("value") < 0))


def merge_key_check(cleaned: DataFrame, keys: Sequence[str] = (S.LOCATION, S.DATE)
                    ) -> DataFrame:
    """Keys with a non-NULL day occurring in more than one row, with ``n_rows``.

    Zero rows means the rows form a valid merge source.
    """
    return (cleaned.where(F.col(S.DATE).isNotNull())
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))
