"""Physical-plan properties of the batch jobs."""

import datetime as dt

import pytest

from panelspark.operators import analysis as A
from panelspark.operators import series
from panelspark.operators.transform import clean_transform
from panelspark.plans import analyses, rows
from panelspark.sources.files import read_table

FORBIDDEN = ("EvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_rankings_use_per_task_top_k(spark, tables_dir):
    plan = _plan(analyses.top_countries_cases(spark, tables_dir))
    assert "TakeOrderedAndProject" in plan
    assert "Sort [" not in plan.split("TakeOrderedAndProject")[1].split("Exchange")[0]


def test_transform_reads_raw_once_per_side_and_windows_only_day_sums(spark, tables_dir):
    df = clean_transform(read_table(spark, tables_dir, "daily_reports"))
    df.collect()
    plan = _plan(df)
    assert "ReusedExchange" in plan or plan.count("FileScan parquet") == 1
    window_part = plan.split("Window [")[1]
    assert "_day_sum" in window_part.split("\n")[0]


def test_correlations_take_one_pruned_pass(spark, tables_dir):
    raw = read_table(spark, tables_dir, "daily_reports")
    plan = _plan(A.mobility_correlation(raw))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("HashAggregate") == 2
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "country_name" not in read_schema and "new_confirmed" in read_schema


def test_merge_reads_its_inputs_a_bounded_number_of_times(spark, tables_dir):
    from panelspark.plans import loads
    df = loads.merge_upsert(spark, tables_dir)
    df.collect()
    final = _plan(df).split("Initial Plan")[0]
    # target: complete-key and NULL-key rows; source: key counts and rows.
    assert final.count("FileScan parquet") <= 4


def test_repaired_series_sums_every_day_once(spark, tables_dir):
    # A window frame that runs to the end is summed up anew for each row, which grows with the square of the days.
    daily = series.repaired_series(read_table(spark, tables_dir, "daily_reports"), dt.date(2025, 1, 1))
    assert "unboundedfollowing" not in _plan(daily).lower()
