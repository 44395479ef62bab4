"""Row-level jobs over the raw daily report file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.functions.dates import parse_day, utc_day
from panelspark.functions.rates import guarded_rate, unguarded_rate
from panelspark.operators import clean as C
from panelspark.operators.totals import running_total_by_day, running_total_by_line
from panelspark.sources.files import read_table

RAW = "daily_reports"
STORED = "stored_reports"


def raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw daily report table of ``tables_dir``."""
    return read_table(spark, tables_dir, RAW)


def select_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numeric columns of the raw reports."""
    return C.select_by_type(raw(spark, tables_dir), "numeric")


def select_by_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``new_confirmed`` and every ``mobility_`` column of the raw reports."""
    return C.select_by_prefix(raw(spark, tables_dir), S.NEW_CONFIRMED, S.MOBILITY_PREFIX)


def fill_numeric_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reports with NULL numbers replaced by zero."""
    return C.fill_numeric_nulls(raw(spark, tables_dir))


def fill_text_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reports with NULL text replaced by ``'Unknown'``."""
    return C.fill_text_nulls(raw(spark, tables_dir))


def filter_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw report rows with negative ``new_confirmed``."""
    return C.filter_negative(raw(spark, tables_dir), S.NEW_CONFIRMED)


def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw report rows, ``line_no`` ignored."""
    return C.dedup_rows(raw(spark, tables_dir), ignore=(S.LINE_NO,))


def parse_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw line's day text and its parsed ``DATE``."""
    return C.parse_dates(raw(spark, tables_dir))


def running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw line: running Σ new cases of its location up to its day."""
    lines = raw(spark, tables_dir).select(
        S.LINE_NO, S.LOCATION, parse_day(S.DATE).alias(S.DATE), S.NEW_CONFIRMED)
    return running_total_by_day(lines).select(S.LINE_NO, S.LOCATION, S.DATE, S.TOTAL_CASES)


def running_total_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw line: running Σ new cases of its location in file line order."""
    lines = raw(spark, tables_dir).select(S.LINE_NO, S.LOCATION, S.NEW_CONFIRMED)
    return running_total_by_line(lines, out="total_cases_rows").select(
        S.LINE_NO, S.LOCATION, "total_cases_rows")


def mortality_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored row: daily deaths as a percentage of the running case total."""
    stored = read_table(spark, tables_dir, STORED)
    return stored.select(S.LOCATION, utc_day(S.DATE).alias(S.DATE), S.NEW_DECEASED,
                         S.TOTAL_CASES,
                         guarded_rate(S.NEW_DECEASED, S.TOTAL_CASES).alias(S.MORTALITY_RATE))


def test_positivity_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw line: new cases as a percentage of new tests, NULL counts read as 0."""
    zero = F.lit(0)
    return raw(spark, tables_dir).select(
        S.LINE_NO,
        guarded_rate(F.coalesce(S.NEW_CONFIRMED, zero), F.coalesce(S.NEW_TESTED, zero)
                     ).alias(S.POSITIVITY_RATE))


def rates_unguarded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw line: both rates by plain division over the line-order running total."""
    zero = F.lit(0)
    lines = raw(spark, tables_dir).select(
        S.LINE_NO, S.LOCATION, *[F.coalesce(c, zero).alias(c) for c in
                                 (S.NEW_CONFIRMED, S.NEW_DECEASED, S.NEW_TESTED)])
    totalled = running_total_by_line(lines, out="total_cases_rows")
    return totalled.select(
        S.LINE_NO, "total_cases_rows",
        unguarded_rate(S.NEW_DECEASED, "total_cases_rows").alias(S.MORTALITY_RATE),
        unguarded_rate(S.NEW_CONFIRMED, S.NEW_TESTED).alias(S.POSITIVITY_RATE))


_DAY = C.PARSE_DAY_SQL_TEMPLATE.format(c="date")
_NUMERIC = ", ".join([S.LINE_NO, *S.COUNT_COLUMNS, *S.MOBILITY_COLUMNS])
_ALL = ", ".join(S.RAW_REPORT_SCHEMA.fieldNames())

SELECT_BY_TYPE_SQL = f"SELECT {_NUMERIC} FROM daily_reports"
SELECT_BY_PREFIX_SQL = f"SELECT new_confirmed, {', '.join(S.MOBILITY_COLUMNS)} FROM daily_reports"
FILL_NUMERIC_NULLS_SQL = "SELECT line_no, date, location_key, country_name, " + ", ".join(
    [f"COALESCE({c}, 0) AS {c}" for c in S.COUNT_COLUMNS]
    + [f"COALESCE(CASE WHEN isnan({c}) THEN 0 ELSE {c} END, 0) AS {c}"
       for c in S.MOBILITY_COLUMNS]) + " FROM daily_reports"
FILL_TEXT_NULLS_SQL = ("SELECT line_no, COALESCE(date, 'Unknown') AS date, "
                       "COALESCE(location_key, 'Unknown') AS location_key, "
                       "COALESCE(country_name, 'Unknown') AS country_name, "
                       + ", ".join([*S.COUNT_COLUMNS, *S.MOBILITY_COLUMNS]) + " FROM daily_reports")
FILTER_NEGATIVE_SQL = f"SELECT {_ALL} FROM daily_reports WHERE new_confirmed < 0"
DEDUP_ROWS_SQL = f"SELECT DISTINCT {', '.join(S.REPORT_COLUMNS)} FROM daily_reports"
PARSE_DATE_SQL = f"SELECT line_no, date AS date_text, {_DAY} AS date FROM daily_reports"
RUNNING_TOTAL_SQL = f"""
WITH r AS (SELECT line_no, location_key, {_DAY} AS date, new_confirmed FROM daily_reports)
SELECT line_no, location_key, date, CAST(SUM(new_confirmed) OVER (
  PARTITION BY location_key ORDER BY date ASC NULLS FIRST
  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_cases
FROM r
"""
RUNNING_TOTAL_ROWS_SQL = """
SELECT line_no, location_key, CAST(SUM(COALESCE(new_confirmed, 0)) OVER (
  PARTITION BY location_key ORDER BY line_no
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_cases_rows
FROM daily_reports
"""
MORTALITY_RATE_SQL = """
SELECT location_key, CAST(timezone('UTC', date) AS DATE) AS date, new_deceased, total_cases,
  CASE WHEN total_cases > 0 THEN CAST(new_deceased AS DOUBLE) / total_cases * 100 ELSE 0.0 END
    AS mortality_rate
FROM stored_reports
"""
TEST_POSITIVITY_RATE_SQL = """
SELECT line_no, CASE WHEN COALESCE(new_tested, 0) > 0
  THEN CAST(COALESCE(new_confirmed, 0) AS DOUBLE) / new_tested * 100 ELSE 0.0 END
  AS test_positivity_rate
FROM daily_reports
"""
_UNGUARDED = ("CASE WHEN {d} <> 0 THEN CAST({n} AS DOUBLE) / {d} * 100 "
              "WHEN {n} > 0 THEN 'Infinity'::DOUBLE WHEN {n} < 0 THEN '-Infinity'::DOUBLE "
              "ELSE 0.0 END")
RATES_UNGUARDED_SQL = f"""
WITH r AS (
  SELECT line_no, COALESCE(new_confirmed, 0) AS c, COALESCE(new_deceased, 0) AS d,
         COALESCE(new_tested, 0) AS t,
         CAST(SUM(COALESCE(new_confirmed, 0)) OVER (PARTITION BY location_key ORDER BY line_no
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total_cases_rows
  FROM daily_reports)
SELECT line_no, total_cases_rows, {_UNGUARDED.format(n='d', d='total_cases_rows')} AS mortality_rate,
  {_UNGUARDED.format(n='c', d='t')} AS test_positivity_rate
FROM r
"""
