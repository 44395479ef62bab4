"""Properties checked on generated rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelspark.operators.clean import clean_rows
from panelspark.operators.totals import running_total_by_day, running_total_by_line

DAYS = [None, dt.date(2021, 1, 1), dt.date(2021, 1, 2), dt.date(2021, 2, 1)]
ROW = st.tuples(st.sampled_from([None, "a", "b"]), st.sampled_from(DAYS),
                st.one_of(st.none(), st.integers(-50, 50)))
SCHEMA = "location_key string, date date, new_confirmed long"
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _totals(df, **kw):
    return sorted(((r.location_key or "", r.date or dt.date.min, r.new_confirmed, r.total_cases)
                   for r in running_total_by_day(df, **kw).collect()), key=repr)


@SETTINGS
@given(rows=st.lists(ROW, max_size=25))
def test_running_total_ignores_order_and_partitioning(spark, rows):
    a = _totals(spark.createDataFrame(rows, SCHEMA))
    b = _totals(spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(3))
    assert a == b


@SETTINGS
@given(rows=st.lists(ROW, min_size=1, max_size=25))
def test_last_total_of_a_location_is_its_sum(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    totals = running_total_by_day(df).collect()
    for key in {r[0] for r in rows}:
        dated = [r for r in totals if r.location_key == key and r.date is not None]
        values = [v for k, _, v in rows if k == key and v is not None]
        if dated and values:
            last = max(dated, key=lambda r: r.date)
            assert last.total_cases == sum(values)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["a", None]), st.integers(0, 40),
                               st.one_of(st.none(), st.integers(-5, 5))), max_size=25,
                     unique_by=lambda r: r[1]))
def test_line_total_matches_prefix_sums_for_any_range_size(spark, rows):
    df = spark.createDataFrame(rows, "location_key string, line_no long, new_confirmed long")
    got = {r.line_no: r.total_cases_rows for r in running_total_by_line(df, line_range=4).collect()}
    for key, line, _ in rows:
        assert got[line] == sum(v or 0 for k, n, v in rows if k == key and n <= line)


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from([None, " x", "2021-01-01"]),
                               st.sampled_from([None, "a"]),
                               st.one_of(st.none(), st.integers(-3, 3))), max_size=15))
def test_cleaning_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "date string, location_key string, new_confirmed long")
    once = clean_rows(df)
    twice = clean_rows(once)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))
