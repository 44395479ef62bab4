"""Analyses of the stored report table and of freshly cleaned raw reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.operators import analysis as A
from panelspark.operators.transform import clean_distinct, CLEAN_TRANSFORM_SQL, clean_transform
from panelspark.sources.files import read_table
from panelspark.sources.tables import sql_over_view as run_sql

STORED = "stored_reports"
RAW = "daily_reports"


def stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored report table of ``tables_dir``."""
    return read_table(spark, tables_dir, STORED)


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw daily reports and derive running totals and both rates per row."""
    return clean_transform(read_table(spark, tables_dir, RAW))


def top_countries_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten countries with the most new cases in the stored table."""
    return A.top_countries_cases(stored(spark, tables_dir))


def top_countries_mortality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten countries with the highest mean daily mortality rate in the stored table."""
    return A.top_countries_mortality(stored(spark, tables_dir))


def top_countries_positivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten countries with the highest mean test positivity rate in the stored table."""
    return A.top_countries_positivity(stored(spark, tables_dir))


def daily_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worldwide new cases and deaths per day in the stored table."""
    return A.daily_global(stored(spark, tables_dir))


def vaccination_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worldwide daily and cumulative vaccinations per day in the stored table."""
    return A.vaccination_trend(stored(spark, tables_dir))


def mobility_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of new cases with each mobility indicator over the stored table."""
    return A.mobility_correlation(stored(spark, tables_dir))


def mobility_correlation_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation of new cases with each mobility indicator within each country."""
    return A.mobility_correlation_by_country(stored(spark, tables_dir))


def country_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-country totals and mean rates of the stored table."""
    return A.country_summary(stored(spark, tables_dir))


def weekly_country_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country and week of the stored table: cases, deaths and the change in cases."""
    return A.weekly_country_trend(stored(spark, tables_dir))


def top_mortality_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw reports, derive rates, rank the ten highest mean mortality rates."""
    return A.top_countries_mortality(cleaned(spark, tables_dir))


def daily_global_from_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw reports, then worldwide new cases and deaths per day."""
    return A.daily_global(clean_distinct(read_table(spark, tables_dir, RAW)))


def sql_over_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the stored table as the view ``report_data`` and query it with SQL."""
    return run_sql(spark, stored(spark, tables_dir), "report_data", REPORT_DATA_DAILY_SQL)


# Spark SQL run over the ``report_data`` view by ``sql_over_view``.
REPORT_DATA_DAILY_SQL = """
SELECT date_from_unix_date(CAST(floor(unix_seconds(date) / 86400) AS INT)) AS date,
       SUM(new_confirmed) AS global_new_cases,
       SUM(new_deceased) AS global_new_deaths
FROM report_data
GROUP BY 1
ORDER BY 1 ASC NULLS FIRST
"""

_DAY = A.STORED_DAY_SQL
_CLEAN = f"(WITH c AS ({CLEAN_TRANSFORM_SQL}) SELECT * FROM c)"

TOP_COUNTRIES_CASES_SQL = A.TOP_COUNTRIES_CASES_TEMPLATE.format(source=STORED)
TOP_COUNTRIES_MORTALITY_SQL = A.TOP_COUNTRIES_MORTALITY_TEMPLATE.format(source=STORED)
TOP_COUNTRIES_POSITIVITY_SQL = A.TOP_COUNTRIES_POSITIVITY_TEMPLATE.format(source=STORED)
DAILY_GLOBAL_SQL = A.DAILY_GLOBAL_TEMPLATE.format(source=STORED, day=_DAY)
VACCINATION_TREND_SQL = A.VACCINATION_TREND_TEMPLATE.format(source=STORED, day=_DAY)
MOBILITY_CORRELATION_SQL = A.MOBILITY_CORRELATION_TEMPLATE.format(source=STORED)
MOBILITY_CORRELATION_BY_COUNTRY_SQL = A.MOBILITY_CORRELATION_BY_COUNTRY_TEMPLATE.format(
    source=STORED)
COUNTRY_SUMMARY_SQL = A.COUNTRY_SUMMARY_TEMPLATE.format(source=STORED)
TOP_MORTALITY_FROM_RAW_SQL = A.TOP_COUNTRIES_MORTALITY_TEMPLATE.format(source=_CLEAN + " AS t")
DAILY_GLOBAL_FROM_RAW_SQL = A.DAILY_GLOBAL_TEMPLATE.format(source=_CLEAN + " AS t", day="date")
SQL_OVER_VIEW_SQL = DAILY_GLOBAL_SQL
CLEAN_TRANSFORM_ORACLE_SQL = CLEAN_TRANSFORM_SQL
WEEKLY_COUNTRY_TREND_SQL = A.WEEKLY_COUNTRY_TREND_TEMPLATE.format(source=STORED, day=_DAY)
