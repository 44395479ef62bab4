"""Loads into files and tables, bound to a folder of report tables.

Every binding writes into fresh folders or a fresh database under the
session's shared checkpoint folder, so runs never collide, and returns what
was stored, read back.
"""

from __future__ import annotations

import datetime as dt
import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from panelspark.operators.merge import merge_upsert as merge_rows
from panelspark.operators.protect import decrypt_columns, encrypt_columns
from panelspark.operators.transform import clean_transform, clean_transform_sql
from panelspark.plans import etl
from panelspark.session import fresh_database, materialize, scratch_dir
from panelspark.sources.files import read_parquet, read_table, write_parquet_dated
from panelspark.sources.tables import (append_table, create_table_if_absent,
                                       overwrite_table)
from panelspark.sources.versioned import VersionedTable

# Run date that names the dated output folders of these bindings.
RUN_DATE = dt.date(2024, 8, 13)
AS_OF = dt.date(2025, 1, 1)


def _raw(spark, tables_dir):
    return read_table(spark, tables_dir, "daily_reports")


def _stored(spark, tables_dir):
    return read_table(spark, tables_dir, "stored_reports")


def parquet_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored report table exactly as stored."""
    return _stored(spark, tables_dir)


def parquet_sink_dated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned reports written to ``reports_<yyyyMMdd>``, read back."""
    base = scratch_dir(spark, "dated-sink")
    path = write_parquet_dated(clean_transform(_raw(spark, tables_dir)), base, "reports",
                               RUN_DATE)
    return read_parquet(spark, path)


def table_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored reports written twice to one named table, read back (rows once)."""
    db = fresh_database(spark, "overwrite")
    name = f"`{db}`.`reports`"
    overwrite_table(_stored(spark, tables_dir), name)
    overwrite_table(_stored(spark, tables_dir), name)
    return spark.table(name)


def table_create_if_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create, fill with the stored reports, create again: the second create changes nothing."""
    db = fresh_database(spark, "create")
    name = f"`{db}`.`reports`"
    stored = _stored(spark, tables_dir)
    create_table_if_absent(spark, name, stored.schema)
    append_table(stored, name)
    create_table_if_absent(spark, name, stored.schema)
    return spark.table(name)


def merge_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned daily reports merged into the stored table by location and day.

    The cleaned source is materialised once in the shared checkpoint folder,
    since the merge reads it twice.
    """
    target = etl.stored_as_days(_stored(spark, tables_dir))
    source = materialize(clean_transform(_raw(spark, tables_dir)), "merge-source")
    return merge_rows(target, source)


def upserted_table(spark: SparkSession, tables_dir: str) -> VersionedTable:
    """A versioned table: 0 empty, 1 the stored reports, 2 the daily reports merged in."""
    db = fresh_database(spark, "upsert")
    table = VersionedTable(spark, "reports", keys=["location_key", "date"], database=db)
    table.create_if_absent(etl.S.CLEAN_REPORT_SCHEMA)
    table.commit(etl.stored_as_days(_stored(spark, tables_dir)), "append", "stored_reports")
    etl.etl_upsert(spark, _raw(spark, tables_dir), table, AS_OF, label="daily_reports")
    return table


def etl_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The upserted table after the merge (version 2)."""
    return upserted_table(spark, tables_dir).read(2)


def table_read_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version 1 of the upserted table: the stored reports, unchanged by the later merge."""
    return upserted_table(spark, tables_dir).read(1)


def table_version_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in every version of the upserted table."""
    return upserted_table(spark, tables_dir).version_counts()


def upsert_drop_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every drop file merged in arrival order, one version each; the final table."""
    db = fresh_database(spark, "drops")
    table = VersionedTable(spark, "reports", keys=["location_key", "date"], database=db)
    etl.upsert_drop_files(spark, read_table(spark, tables_dir, "report_drops"), table, AS_OF)
    return table.read()


def etl_layered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze, silver and gold tables of the daily reports, with their row counts."""
    return etl.etl_layered(spark, _raw(spark, tables_dir), fresh_database(spark, "layers"))


def etl_encrypted_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned reports written encrypted to a dated folder, read back with the key."""
    key = secrets.token_bytes(32)
    result = etl.etl_encrypted_parquet(spark, _raw(spark, tables_dir),
                                       scratch_dir(spark, "encrypted"), "reports",
                                       RUN_DATE, key, AS_OF)
    return decrypt_columns(read_parquet(spark, result.details["path"]), key)


def _encrypted_stored(spark: SparkSession, tables_dir: str) -> tuple[str, bytes]:
    key = secrets.token_bytes(32)
    path = os.path.join(scratch_dir(spark, "encrypted-table"), "stored_reports")
    encrypt_columns(_stored(spark, tables_dir), key).write.parquet(path)
    return path, key


def encrypt_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored reports encrypted column by column, then decrypted with the same key."""
    path, key = _encrypted_stored(spark, tables_dir)
    return decrypt_columns(read_parquet(spark, path), key)


def decrypt_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An encrypted copy of the stored reports read back with the caller's key."""
    path, key = _encrypted_stored(spark, tables_dir)
    return decrypt_columns(read_parquet(spark, path), key)


_STORED_DAYS = ("(SELECT * REPLACE (CAST(timezone('UTC', date) AS DATE) AS date) "
                "FROM stored_reports)")
_COLUMNS = ", ".join(etl.S.CLEAN_COLUMNS)
_MERGE = f"""
WITH source AS ({clean_transform_sql()}),
repeats AS (SELECT location_key, date FROM source WHERE date IS NOT NULL
            GROUP BY location_key, date HAVING COUNT(*) > 1),
good AS (SELECT s.* FROM source s ANTI JOIN repeats r
         ON s.location_key = r.location_key AND s.date = r.date),
target AS {_STORED_DAYS}
SELECT {_COLUMNS} FROM target t ANTI JOIN good g
  ON t.location_key = g.location_key AND t.date = g.date
UNION ALL
SELECT {_COLUMNS} FROM good
"""

PARQUET_SCAN_SQL = "SELECT * FROM stored_reports"
PARQUET_SINK_DATED_SQL = clean_transform_sql()
TABLE_OVERWRITE_SQL = PARQUET_SCAN_SQL
TABLE_CREATE_IF_ABSENT_SQL = PARQUET_SCAN_SQL
MERGE_UPSERT_SQL = _MERGE
ETL_UPSERT_SQL = _MERGE
TABLE_READ_VERSION_SQL = f"SELECT {_COLUMNS} FROM {_STORED_DAYS}"
TABLE_VERSION_COUNTS_SQL = f"""
SELECT 0::BIGINT AS version, 0::BIGINT AS n_rows
UNION ALL SELECT 1, COUNT(*) FROM stored_reports
UNION ALL SELECT 2, COUNT(*) FROM ({_MERGE})
"""
ETL_ENCRYPTED_PARQUET_SQL = clean_transform_sql()
ENCRYPT_COLUMNS_JOB_SQL = PARQUET_SCAN_SQL
DECRYPT_COLUMNS_JOB_SQL = PARQUET_SCAN_SQL
UPSERT_DROP_FILES_SQL = f"""
WITH files AS (
  SELECT file_name, row_number() OVER (ORDER BY file_time, file_name) AS load_no
  FROM (SELECT DISTINCT file_name, file_time FROM report_drops)),
cleaned AS ({clean_transform_sql("report_drops", ["file_name"])}),
counted AS (SELECT *, COUNT(*) OVER (PARTITION BY file_name, location_key, date) AS n_key
            FROM cleaned),
good AS (SELECT c.*, f.load_no FROM counted c JOIN files f USING (file_name)
         WHERE date IS NULL OR n_key = 1),
latest AS (SELECT *, MAX(CASE WHEN date IS NOT NULL THEN load_no END)
             OVER (PARTITION BY location_key, date) AS last_load FROM good)
SELECT file_name, {_COLUMNS} FROM latest WHERE date IS NULL OR load_no = last_load
"""
ETL_LAYERED_SQL = f"""
WITH silver AS ({clean_transform_sql()})
SELECT 'bronze' AS layer, 'bronze_reports' AS table_name, COUNT(*)::BIGINT AS n_rows
  FROM daily_reports
UNION ALL SELECT 'silver', 'silver_reports', COUNT(*) FROM silver
UNION ALL SELECT 'gold', 'top_countries_cases', LEAST(10, COUNT(DISTINCT country_name)) FROM silver
UNION ALL SELECT 'gold', 'top_countries_mortality', LEAST(10, COUNT(DISTINCT country_name)) FROM silver
UNION ALL SELECT 'gold', 'top_countries_positivity', LEAST(10, COUNT(DISTINCT country_name)) FROM silver
UNION ALL SELECT 'gold', 'daily_global', COUNT(DISTINCT COALESCE(CAST(date AS VARCHAR), 'null')) FROM silver
UNION ALL SELECT 'gold', 'vaccination_trend', COUNT(DISTINCT COALESCE(CAST(date AS VARCHAR), 'null')) FROM silver
UNION ALL SELECT 'gold', 'mobility_correlation', 6
"""
