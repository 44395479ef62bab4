"""Data-quality jobs over the report tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from panelspark import schema as S
from panelspark.functions.dates import parse_day
from panelspark.operators import quality as Q
from panelspark.operators.clean import PARSE_DAY_SQL_TEMPLATE
from panelspark.operators.transform import clean_distinct, CLEAN_TRANSFORM_SQL, clean_transform
from panelspark.sources.files import read_table

# Latest acceptable report day for the date-range check.
AS_OF = dt.date(2025, 1, 1)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_reports")


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_transform(_raw(spark, tables_dir))


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each report table."""
    return Q.row_counts({name: read_table(spark, tables_dir, name) for name in
                         ("daily_reports", "stored_reports", "report_drops")})


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest valid report day of the raw reports."""
    return Q.date_bounds(_raw(spark, tables_dir).select(parse_day(S.DATE).alias(S.DATE)))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per column of the raw reports."""
    return Q.null_counts(_raw(spark, tables_dir))


def validate_non_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative measures in the cleaned reports."""
    return Q.validate_non_negative(_cleaned(spark, tables_dir))


def validate_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned report days outside 2020-01-01 .. 2025-01-01."""
    return Q.validate_date_range(clean_distinct(_raw(spark, tables_dir)), as_of=AS_OF)


def clean_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs per column after cleaning: only unparseable days should remain."""
    return Q.null_counts(_cleaned(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negative measures, out-of-range days and raw NULLs in one report."""
    raw = _raw(spark, tables_dir)
    return Q.quality_report(raw, clean_transform(raw), as_of=AS_OF)


def negative_value_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned row and measure with a negative value."""
    return Q.negative_value_rows(_cleaned(spark, tables_dir))


def merge_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location-day keys repeated among the cleaned rows."""
    return Q.merge_key_check(clean_distinct(_raw(spark, tables_dir)))


_CLEAN = f"(WITH c AS ({CLEAN_TRANSFORM_SQL}) SELECT * FROM c) AS t"
_DAY = PARSE_DAY_SQL_TEMPLATE.format(c="date")
_MEASURES = S.NON_NEGATIVE_MEASURES
_RAW_COLUMNS = S.RAW_REPORT_SCHEMA.fieldNames()


def _null_sql(columns, source):
    def missing(c):
        if c in S.MOBILITY_COLUMNS or c in (S.MORTALITY_RATE, S.POSITIVITY_RATE):
            return f"({c} IS NULL OR isnan({c}))"
        return f"{c} IS NULL"
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, CAST(count_if({missing(c)}) AS BIGINT) AS n_nulls "
        f"FROM {source}" for c in columns)


ROW_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS n_rows FROM {t}"
    for t in ("daily_reports", "stored_reports", "report_drops"))
DATE_BOUNDS_SQL = f"SELECT MIN({_DAY}) AS min_date, MAX({_DAY}) AS max_date FROM daily_reports"
NULL_COUNTS_SQL = _null_sql(_RAW_COLUMNS, "daily_reports")
CLEAN_NULL_COUNTS_SQL = _null_sql(S.CLEAN_COLUMNS, _CLEAN)
VALIDATE_NON_NEGATIVE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count_if({c} < 0) AS BIGINT) AS n_violations, "
    f"count_if({c} < 0) = 0 AS passed FROM {_CLEAN}" for c in _MEASURES)
VALIDATE_DATE_RANGE_SQL = f"""
SELECT MIN(date) AS min_date, MAX(date) AS max_date,
  CAST(count_if(date < DATE '2020-01-01' OR date > DATE '2025-01-01') AS BIGINT) AS n_violations,
  count_if(date < DATE '2020-01-01' OR date > DATE '2025-01-01') = 0 AS passed
FROM {_CLEAN}
"""
QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'negative' AS \"check\", '{c}' AS column_name, "
     f"CAST(count_if({c} < 0) AS BIGINT) AS n_violations, count_if({c} < 0) = 0 AS passed "
     f"FROM {_CLEAN}" for c in _MEASURES]
    + ["SELECT 'date_range', 'date', CAST(count_if(date < DATE '2020-01-01' OR "
       "date > DATE '2025-01-01') AS BIGINT), count_if(date < DATE '2020-01-01' OR "
       f"date > DATE '2025-01-01') = 0 FROM {_CLEAN}"]
    + [f"SELECT 'null', column_name, n_nulls, n_nulls = 0 FROM ({_null_sql(_RAW_COLUMNS, 'daily_reports')})"])
NEGATIVE_VALUE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT location_key, date, '{c}' AS column_name, CAST({c} AS BIGINT) AS value "
    f"FROM {_CLEAN} WHERE {c} < 0" for c in _MEASURES)
MERGE_KEY_CHECK_SQL = f"""
SELECT location_key, date, CAST(COUNT(*) AS BIGINT) AS n_rows FROM {_CLEAN}
WHERE date IS NOT NULL GROUP BY location_key, date HAVING COUNT(*) > 1
"""
