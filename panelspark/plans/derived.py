"""Tables derived from the reports: location directory, repaired series, waves, features, report history, delays.

Each job takes a folder of report tables.  Jobs that store a table write it into a fresh
database under the session's shared checkpoint folder and return it read back;
:func:`store` writes it wherever the caller wants.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.operators import analysis, delay, directory, features, series
from panelspark.operators.history import PERIOD_KEYS
from panelspark.operators.merge import MERGE_KEYS
from panelspark.operators.transform import clean_distinct, clean_transform_sql
from panelspark.plans import etl, loads
from panelspark.session import fresh_database
from panelspark.sources.files import read_table
from panelspark.sources.tables import overwrite_table
from panelspark.sources.versioned import VersionedTable

AS_OF = dt.date(2025, 1, 1)


def store(derived: DataFrame, table: str) -> DataFrame:
    """Write ``derived`` as the named table, replacing an earlier one, and read it back."""
    overwrite_table(derived, table)
    return derived.sparkSession.table(table)


def location_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored directory of locations with one standard country name each."""
    built = directory.location_directory(read_table(spark, tables_dir, "daily_reports"))
    return store(built, f"`{fresh_database(spark, 'directory')}`.`location_directory`")


def country_totals_standardised(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases and deaths per country of the cleaned daily reports, each location counted
    under its standard country name."""
    reports = read_table(spark, tables_dir, "daily_reports")
    named = directory.with_standard_country(reports, directory.location_directory(reports))
    return analysis.country_totals(clean_distinct(named))


def forecast_features(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The stored feature table for forecasting models, per location and day."""
    built = features.forecast_features(read_table(spark, tables_dir, "daily_reports"), as_of)
    return store(built, f"`{fresh_database(spark, 'gold')}`.`forecast_features`")


def reporting_delay(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """How many days after the report day counts first arrive and last change."""
    return delay.reporting_delay(read_table(spark, tables_dir, "report_drops"), as_of)


def rebuild_stored_metrics(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The stored reports with running totals and rates derived over the whole table, as a new version."""
    table = VersionedTable(spark, "reports", MERGE_KEYS, database=fresh_database(spark, "rebuild"))
    table.create_if_absent(S.CLEAN_REPORT_SCHEMA)
    table.commit(etl.stored_as_days(read_table(spark, tables_dir, "stored_reports")), "append", "stored_reports")
    return table.read(etl.rebuild_metrics(spark, table, as_of).details["version"])


def repaired_daily_series(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The stored gap-free daily series per location, corrections taken off earlier days."""
    built = series.repaired_series(read_table(spark, tables_dir, "daily_reports"), as_of)
    return store(built, f"`{fresh_database(spark, 'series')}`.`daily_series`")


def epidemic_waves(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Each country's waves of infection: start, peak, end, cases and deaths, from the repaired series."""
    reports = read_table(spark, tables_dir, "daily_reports")
    countries = directory.location_directory(reports).select(S.LOCATION, S.COUNTRY)
    daily = (series.repaired_series(reports, as_of).join(countries, S.LOCATION).groupBy(S.COUNTRY, S.DATE)
             .agg(F.sum(S.NEW_CONFIRMED).alias(S.NEW_CONFIRMED), F.sum(S.NEW_DECEASED).alias(S.NEW_DECEASED)))
    return series.epidemic_waves(daily)


def nowcast_cases(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Cases per day so far and as expected once late reports are in."""
    return delay.nowcast_cases(read_table(spark, tables_dir, "report_drops"), as_of)


def report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reported figure with the period in which it was current."""
    table = VersionedTable(spark, "history", PERIOD_KEYS, database=fresh_database(spark, "history"))
    etl.add_to_history(read_table(spark, tables_dir, "report_drops"), table)
    return table.read()


def withdraw_drop_file(spark: SparkSession, tables_dir: str, file_name: str | None = None,
                       as_of: dt.date = AS_OF) -> DataFrame:
    """The table of all drop files after ``file_name`` (default: the largest) was taken back out."""
    drops = read_table(spark, tables_dir, "report_drops")
    table = VersionedTable(spark, "reports", MERGE_KEYS, database=fresh_database(spark, "withdraw"))
    etl.upsert_drop_files(spark, drops, table, as_of)
    if file_name is None:
        file_name = drops.groupBy(S.FILE_NAME).count().orderBy(F.desc("count"), S.FILE_NAME).first()[0]
    return table.read(etl.withdraw_drop_file(table, file_name, as_of).details["version"])


_DIRECTORY = """
counts AS (SELECT location_key, NULLIF(regexp_replace(country_name, '^\\s+|\\s+$', '', 'g'), '') AS name, COUNT(*) AS n
           FROM daily_reports GROUP BY 1, 2),
spellings AS (SELECT name, lower(nfc_normalize(name)) AS country, SUM(n) AS n FROM counts WHERE name IS NOT NULL GROUP BY 1, 2),
standard AS (SELECT country, name AS standard FROM spellings
             QUALIFY row_number() OVER (PARTITION BY country ORDER BY n DESC, name) = 1),
per_country AS (SELECT location_key, standard, SUM(n) AS n
                FROM counts LEFT JOIN standard ON country = lower(nfc_normalize(name))
                WHERE location_key IS NOT NULL GROUP BY 1, 2),
most AS (SELECT location_key, standard AS country_name, n FROM per_country WHERE standard IS NOT NULL
         QUALIFY row_number() OVER (PARTITION BY location_key ORDER BY n DESC, standard) = 1),
directory AS (
  SELECT location_key, COALESCE(any_value(m.country_name), 'Unknown') AS country_name, SUM(p.n)::BIGINT AS n_lines,
    COALESCE(SUM(p.n) FILTER (standard IS NULL), 0)::BIGINT AS n_unnamed,
    COALESCE(SUM(p.n) FILTER (standard <> m.country_name), 0)::BIGINT AS n_other
  FROM per_country p LEFT JOIN most m USING (location_key) GROUP BY location_key)
"""
LOCATION_DIRECTORY_SQL = f"WITH {_DIRECTORY} SELECT * FROM directory"
_OWN_NAME = "NULLIF(regexp_replace(r.country_name, '^\\s+|\\s+$', '', 'g'), '')"
_STANDARDISED = f"""(SELECT r.* REPLACE (COALESCE(d.country_name, c.country_name, {_OWN_NAME}, 'Unknown') AS country_name)
  FROM daily_reports r LEFT JOIN (SELECT * FROM directory WHERE country_name <> 'Unknown') d USING (location_key)
  LEFT JOIN (SELECT DISTINCT country_name FROM directory WHERE country_name <> 'Unknown') c
    ON lower(nfc_normalize(c.country_name)) = lower(nfc_normalize({_OWN_NAME})))"""
COUNTRY_TOTALS_STANDARDISED_SQL = f"""
WITH {_DIRECTORY}, cleaned AS ({clean_transform_sql(_STANDARDISED)})
SELECT country_name, SUM(new_confirmed)::BIGINT AS total_cases, SUM(new_deceased)::BIGINT AS total_deaths
FROM cleaned GROUP BY 1 ORDER BY total_cases DESC, country_name
"""
_WEEK = "PARTITION BY location_key ORDER BY date RANGE BETWEEN"
FORECAST_FEATURES_SQL = f"""
WITH cleaned AS ({clean_transform_sql()}),
single AS (SELECT * FROM cleaned
           WHERE location_key <> 'Unknown' AND date BETWEEN DATE '2020-01-01' AND DATE '2025-01-01'
           QUALIFY COUNT(*) OVER (PARTITION BY location_key, date) = 1)
SELECT location_key, date, COUNT(*) OVER recent AS days_reported_7d,
  {', '.join(f'AVG({name}) OVER recent AS {name}_7d' for name in features.AVERAGED)},
  AVG(new_confirmed) OVER ({_WEEK} INTERVAL 13 DAYS PRECEDING AND INTERVAL 7 DAYS PRECEDING) AS new_confirmed_prev_7d,
  AVG(new_confirmed) OVER after AS target_new_confirmed_7d, AVG(new_deceased) OVER after AS target_new_deceased_7d,
  COUNT(*) OVER after AS target_days_reported
FROM single WINDOW recent AS ({_WEEK} INTERVAL 6 DAYS PRECEDING AND CURRENT ROW),
  after AS ({_WEEK} INTERVAL 1 DAYS FOLLOWING AND INTERVAL 7 DAYS FOLLOWING)
"""
REPORTING_DELAY_SQL = """
WITH cleaned AS (
  SELECT COALESCE(location_key, 'Unknown') AS location_key, COALESCE(new_confirmed, 0) AS cases, file_time, file_name, line_no,
    CASE WHEN regexp_matches(date, '^\\s*[0-9]{4}-[0-9]{2}-[0-9]{2}\\s*$')
         THEN TRY_CAST(regexp_extract(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) END AS date FROM report_drops),
valid AS (SELECT *, CAST(timezone('UTC', CAST(file_time AS TIMESTAMPTZ)) AS DATE) - date AS delay,
            row_number() OVER arrival AS nth, LAG(cases) OVER arrival AS before
          FROM cleaned WHERE location_key <> 'Unknown' AND date BETWEEN DATE '2020-01-01' AND DATE '2025-01-01'
          WINDOW arrival AS (PARTITION BY location_key, date ORDER BY file_time, file_name, line_no)),
settled AS (SELECT arg_min(delay, nth) AS first_delay, arg_max(delay, nth) AS final_delay FROM valid
            WHERE before IS NULL OR before <> cases GROUP BY location_key, date)
SELECT delay_days::INT AS delay_days, SUM(is_first)::BIGINT AS n_first, SUM(1 - is_first)::BIGINT AS n_final FROM (
  SELECT first_delay AS delay_days, 1 AS is_first FROM settled UNION ALL SELECT final_delay, 0 FROM settled)
GROUP BY 1
"""
REBUILD_STORED_METRICS_SQL = clean_transform_sql(
    "(SELECT * REPLACE (CAST(CAST(timezone('UTC', date) AS DATE) AS VARCHAR) AS date) FROM stored_reports)")

_DAY = """CASE WHEN regexp_matches(date, '^\\s*[0-9]{4}-[0-9]{2}-[0-9]{2}\\s*$')
  THEN TRY_CAST(regexp_extract(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) END"""
_REPAIR = "PARTITION BY location_key ORDER BY date ROWS BETWEEN"
REPAIRED_DAILY_SERIES_SQL = f"""
WITH lines AS (SELECT * REPLACE ({_DAY} AS date) FROM daily_reports WHERE location_key IS NOT NULL),
latest AS (SELECT * FROM lines WHERE date BETWEEN DATE '2020-01-01' AND DATE '2025-01-01'
           QUALIFY row_number() OVER (PARTITION BY location_key, date ORDER BY line_no DESC) = 1),
calendar AS (SELECT location_key, CAST(unnest(generate_series(MIN(date), MAX(date), INTERVAL 1 DAY)) AS DATE) AS date
             FROM latest GROUP BY 1),
filled AS (SELECT c.location_key, c.date, l.line_no IS NOT NULL AS reported,
             SUM(COALESCE(new_confirmed, 0)) OVER sofar AS cases, SUM(COALESCE(new_deceased, 0)) OVER sofar AS deaths,
             SUM(COALESCE(new_tested, 0)) OVER sofar AS tests,
             GREATEST(MAX(COALESCE(cumulative_persons_vaccinated, 0)) OVER sofar, 0) AS vaccinated
           FROM calendar c LEFT JOIN latest l ON c.location_key = l.location_key AND c.date = l.date
           WINDOW sofar AS (PARTITION BY c.location_key ORDER BY c.date)),
totals AS (SELECT *, GREATEST(MIN(cases) OVER later, 0) AS total, GREATEST(MIN(deaths) OVER later, 0) AS dead,
             GREATEST(MIN(tests) OVER later, 0) AS tested
           FROM filled WINDOW later AS ({_REPAIR} CURRENT ROW AND UNBOUNDED FOLLOWING))
SELECT location_key, date, reported, (total - LAG(total, 1, 0) OVER days)::BIGINT AS new_confirmed,
  (dead - LAG(dead, 1, 0) OVER days)::BIGINT AS new_deceased, (tested - LAG(tested, 1, 0) OVER days)::BIGINT AS new_tested,
  total::BIGINT AS total_cases, vaccinated::BIGINT AS cumulative_persons_vaccinated
FROM totals WINDOW days AS (PARTITION BY location_key ORDER BY date)
"""
NOWCAST_CASES_SQL = f"""
WITH cleaned AS (SELECT * REPLACE ({_DAY} AS date), CAST(timezone('UTC', CAST(file_time AS TIMESTAMPTZ)) AS DATE) AS arrived
                 FROM report_drops),
now AS (SELECT MAX(arrived) AS today FROM cleaned),
pairs AS (SELECT date, today - date AS age, arg_min(arrived - date, (file_time, file_name, line_no)) AS first_delay,
            arg_max(COALESCE(new_confirmed, 0), (file_time, file_name, line_no)) AS cases
          FROM cleaned, now WHERE COALESCE(location_key, 'Unknown') <> 'Unknown'
            AND date BETWEEN DATE '2020-01-01' AND LEAST(today, DATE '2025-01-01') GROUP BY location_key, date, today),
days AS (SELECT date, age, COUNT(*) AS n_locations, SUM(cases)::BIGINT AS cases_so_far FROM pairs GROUP BY 1, 2),
shares AS (SELECT d.*, CASE WHEN age >= 60 THEN 1.0::DOUBLE ELSE
             (SELECT AVG(CASE WHEN p.first_delay <= d.age THEN 1.0 ELSE 0.0 END) FROM pairs p
              WHERE p.age >= 60 AND p.first_delay < 60) END AS share_reported FROM days d)
SELECT date, n_locations, cases_so_far, share_reported, cases_so_far / NULLIF(share_reported, 0) AS expected_cases FROM shares
"""
_FIGURES = ", ".join((S.COUNTRY, *S.COUNT_COLUMNS, *S.MOBILITY_COLUMNS))
_FILLED = ", ".join([f"COALESCE({name}, 0) AS {name}" for name in S.COUNT_COLUMNS]
                    + [f"CASE WHEN {name} IS NULL OR isnan({name}) THEN 0 ELSE {name} END AS {name}" for name in S.MOBILITY_COLUMNS])
REPORT_HISTORY_SQL = f"""
WITH cleaned AS (SELECT file_time, file_name, line_no, location_key, {_DAY} AS date,
                   COALESCE(country_name, 'Unknown') AS country_name, {_FILLED}
                 FROM report_drops WHERE COALESCE(location_key, 'Unknown') <> 'Unknown'),
moments AS (SELECT *, ({_FIGURES})::VARCHAR AS state FROM cleaned WHERE date IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY location_key, date, file_time ORDER BY file_name DESC, line_no DESC) = 1),
begun AS (SELECT * FROM moments
          QUALIFY state IS DISTINCT FROM LAG(state) OVER (PARTITION BY location_key, date ORDER BY file_time))
SELECT location_key, date, row_number() OVER periods AS revision, file_time AS valid_from,
  LEAD(file_time) OVER periods AS valid_to, file_name, {_FIGURES}
FROM begun WINDOW periods AS (PARTITION BY location_key, date ORDER BY file_time)
"""
WITHDRAW_DROP_FILE_SQL = loads.UPSERT_DROP_FILES_SQL.replace("report_drops", """(SELECT * FROM report_drops WHERE file_name <> (
  SELECT file_name FROM report_drops GROUP BY 1 ORDER BY COUNT(*) DESC, file_name LIMIT 1))""")
