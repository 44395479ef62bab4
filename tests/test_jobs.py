import datetime as dt
import os

import pytest

from panelspark import schema as S
from panelspark.operators.transform import clean_transform
from panelspark.plans import etl, loads
from panelspark.session import fresh_database
from panelspark.sources.files import read_table

AS_OF = dt.date(2025, 1, 1)


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_full_refresh_replaces_rows_and_counts_stages(spark, tables_dir):
    raw = read_table(spark, tables_dir, "daily_reports")
    name = f"`{fresh_database(spark, 'refresh_test')}`.`reports`"
    first = etl.etl_full_refresh(spark, raw, name, AS_OF)
    second = etl.etl_full_refresh(spark, raw, name, AS_OF)
    assert first.stages == second.stages
    assert first.stages["ingested"] == raw.count()
    assert first.stages["loaded"] == first.stages["transformed"] == spark.table(name).count()
    assert _rows(spark.table(name)) == _rows(clean_transform(raw))
    reports = {r.column_name: r.n_violations for r in first.non_negative.collect()}
    assert reports["new_confirmed"] > 0
    assert first.date_range.first().n_violations > 0


def _staged_sources(spark):
    import os
    from panelspark.session import checkpoint_root
    root = checkpoint_root(spark).removeprefix("file:")
    return {d for d in os.listdir(root) if d.startswith("upsert-source-")}


def test_upsert_versions_and_rerun(spark, tables_dir):
    before = _staged_sources(spark)
    table = loads.upserted_table(spark, tables_dir)
    assert _staged_sources(spark) == before
    counts = {r.version: r.n_rows for r in table.version_counts().collect()}
    assert counts[0] == 0
    assert counts[1] == read_table(spark, tables_dir, "stored_reports").count()
    merged = _rows(table.read(2))
    assert merged == _rows(loads.merge_upsert(spark, tables_dir))
    quarantine = spark.table(table.quarantine_name)
    assert quarantine.count() > 0
    again = etl.etl_upsert(spark, read_table(spark, tables_dir, "daily_reports"), table, AS_OF)
    assert again.details["version_0_rows"] == 0 and again.details["version"] == 3


def test_layered_laws(spark, tables_dir):
    out = {r.table_name: (r.layer, r.n_rows) for r in loads.etl_layered(spark, tables_dir).collect()}
    silver = clean_transform(read_table(spark, tables_dir, "daily_reports"))
    countries = silver.select("country_name").distinct().count()
    days = silver.select("date").distinct().count()
    assert out["top_countries_cases"] == ("gold", min(10, countries))
    assert out["mobility_correlation"] == ("gold", 6)
    assert out["daily_global"] == ("gold", days)
    assert out["silver_reports"] == ("silver", silver.count())


def test_layered_rerun_replaces_every_layer(spark, tables_dir):
    raw = read_table(spark, tables_dir, "daily_reports")
    db = fresh_database(spark, "layers_rerun")
    first = sorted(map(tuple, etl.etl_layered(spark, raw, db).collect()))
    second = sorted(map(tuple, etl.etl_layered(spark, raw, db).collect()))
    assert first == second
    assert spark.table(f"`{db}`.`bronze_reports`").count() == raw.count()
