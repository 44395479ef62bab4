"""Audit jobs over the report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelspark.functions.dates import parse_day
from panelspark.operators import audit
from panelspark.operators.clean import PARSE_DAY_SQL_TEMPLATE
from panelspark.operators.transform import clean_distinct, clean_transform_sql
from panelspark.plans.etl import stored_as_days
from panelspark.sources.files import read_table


def _stored_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_as_days(read_table(spark, tables_dir, "stored_reports"))


def stored_metric_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location: stored rows whose running total or mortality rate is stale or missing."""
    return audit.stored_metric_audit(_stored_days(spark, tables_dir))


def location_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location of the cleaned daily reports: span, days reported and days missing."""
    return audit.location_coverage(clean_distinct(read_table(spark, tables_dir,
                                                              "daily_reports")))


def reconcile_stored_with_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location-days whose stored counts differ from the cleaned daily reports."""
    cleaned = clean_distinct(read_table(spark, tables_dir, "daily_reports"))
    return audit.reconcile_keys(_stored_days(spark, tables_dir), cleaned)


def vaccination_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location-days of the raw daily reports whose cumulative vaccinations fall."""
    raw = read_table(spark, tables_dir, "daily_reports")
    return audit.vaccination_drops(raw.select("location_key", parse_day("date").alias("date"),
                                              "cumulative_persons_vaccinated"))


_STORED_DAYS = ("(SELECT * REPLACE (CAST(timezone('UTC', date) AS DATE) AS date) "
                "FROM stored_reports)")

STORED_METRIC_AUDIT_SQL = f"""
WITH s AS (SELECT *, SUM(new_confirmed) OVER (PARTITION BY location_key ORDER BY date ASC NULLS FIRST
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS recomputed
           FROM {_STORED_DAYS}),
r AS (SELECT *, CASE WHEN total_cases > 0 THEN CAST(new_deceased AS DOUBLE) / total_cases * 100
                     ELSE 0.0 END AS expected FROM s)
SELECT location_key, COUNT(*)::BIGINT AS n_rows,
  count_if(total_cases IS NOT NULL AND total_cases <> recomputed)::BIGINT AS n_total_stale,
  count_if(mortality_rate IS NOT NULL AND total_cases IS NOT NULL
           AND abs(mortality_rate - expected) > 1e-9 * greatest(1.0, abs(expected)))::BIGINT
    AS n_rate_stale,
  count_if(total_cases IS NULL OR mortality_rate IS NULL)::BIGINT AS n_missing
FROM r GROUP BY location_key
"""

LOCATION_COVERAGE_SQL = f"""
WITH c AS (SELECT *, CASE WHEN date BETWEEN DATE '2020-01-01' AND DATE '2025-01-01' THEN date END
             AS in_day FROM ({clean_transform_sql()}))
SELECT location_key, COUNT(*)::BIGINT AS n_rows, MIN(in_day) AS first_date,
  MAX(in_day) AS last_date, COUNT(DISTINCT in_day)::BIGINT AS n_days,
  COALESCE(datediff('day', MIN(in_day), MAX(in_day)) + 1 - COUNT(DISTINCT in_day), 0)::BIGINT
    AS n_missing_days,
  count_if(date IS NOT NULL AND in_day IS NULL)::BIGINT AS n_out_of_range,
  count_if(date IS NULL)::BIGINT AS n_undated
FROM c GROUP BY location_key
"""

RECONCILE_STORED_WITH_RAW_SQL = f"""
WITH s AS (SELECT location_key, date, COUNT(*)::BIGINT AS n_stored_rows,
             MIN(new_confirmed) AS min_c, MAX(new_confirmed) AS stored_new_confirmed,
             MIN(new_deceased) AS min_d, MAX(new_deceased) AS stored_new_deceased
           FROM {_STORED_DAYS} WHERE date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT location_key, date, COUNT(*)::BIGINT AS n_raw_rows,
             MIN(new_confirmed) AS min_c, MAX(new_confirmed) AS raw_new_confirmed,
             MIN(new_deceased) AS min_d, MAX(new_deceased) AS raw_new_deceased
      FROM ({clean_transform_sql()}) WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT s.location_key, s.date, n_stored_rows, n_raw_rows, stored_new_confirmed,
       raw_new_confirmed, stored_new_deceased, raw_new_deceased
FROM s JOIN r USING (location_key, date)
WHERE s.min_c <> r.min_c OR stored_new_confirmed <> raw_new_confirmed
   OR s.min_d <> r.min_d OR stored_new_deceased <> raw_new_deceased
"""

VACCINATION_DROPS_SQL = f"""
WITH d AS (
  SELECT location_key, {PARSE_DAY_SQL_TEMPLATE.format(c="date")} AS date,
         cumulative_persons_vaccinated AS c FROM daily_reports),
per_day AS (
  SELECT location_key, date, MAX(c) AS cumulative FROM d
  WHERE date IS NOT NULL AND c IS NOT NULL GROUP BY 1, 2),
cmp AS (
  SELECT location_key, date,
         LAG(date) OVER (PARTITION BY location_key ORDER BY date) AS previous_date,
         LAG(cumulative) OVER (PARTITION BY location_key ORDER BY date) AS previous_cumulative,
         cumulative FROM per_day)
SELECT *, previous_cumulative - cumulative AS fall FROM cmp WHERE cumulative < previous_cumulative
"""
