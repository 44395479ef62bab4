import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.operators import clean as C
from panelspark.operators.transform import clean_transform

RAW = ("date string, location_key string, new_confirmed bigint, new_deceased bigint, "
       "new_tested bigint")


def _raw_frame(spark, rows):
    df = spark.createDataFrame(rows, RAW)
    extra = {c: F.lit(None).cast("long") for c in S.COUNT_COLUMNS if c not in df.columns}
    extra.update({c: F.lit(None).cast("double") for c in S.MOBILITY_COLUMNS})
    extra[S.COUNTRY] = F.lit("X")
    extra[S.LINE_NO] = F.monotonically_increasing_id()
    return df.withColumns(extra)


def test_transform_two_days(spark):
    # Made-up counts for the test; not real figures.
    rows = [("2021-01-01", "US", 1000, 10, 5000), ("2021-01-02", "US", 1500, 15, 6000)]
    out = clean_transform(_raw_frame(spark, rows)).orderBy("date").collect()
    assert [r.total_cases for r in out] == [1000, 2500]
    assert [r.mortality_rate for r in out] == pytest.approx([1.0, 0.6])
    assert [r.test_positivity_rate for r in out] == pytest.approx([20.0, 25.0])
    assert out[0].date == dt.date(2021, 1, 1)


def test_transform_edge_cases(spark):
    rows = [
        ("2021-03-02", "A", 30, 5, 0),          # out of order; zero denominator
        ("2021-03-01", "A", 10, None, 100),     # filled
        ("2021-03-01", "A", 10, 0, 100),        # equal to the row above once filled
        ("2021-03-02", "A", 10, 1, 5),          # tied day; rate above 100
        ("2021-03-03", "A", -60, 2, 120),       # negative total
        ("2019-12-31", None, 4, 1, None),       # key becomes Unknown
        ("junk", "B", 5, 0, 10),                # NULL day sorts first
        ("2021-03-01", "B", 3000000000, 0, -1),  # beyond 32 bits; negative denominator
    ]
    out = clean_transform(_raw_frame(spark, rows))
    got = {(r.location_key, r.date, r.new_confirmed):
           (r.total_cases, r.mortality_rate, r.test_positivity_rate) for r in out.collect()}
    assert out.count() == 7
    d = dt.date
    assert got[("A", d(2021, 3, 2), 30)] == (50, 10.0, 0.0)
    assert got[("A", d(2021, 3, 1), 10)] == (10, 0.0, 10.0)
    assert got[("A", d(2021, 3, 2), 10)] == (50, 2.0, 200.0)
    assert got[("A", d(2021, 3, 3), -60)] == (-10, 0.0, -50.0)
    assert got[("Unknown", d(2019, 12, 31), 4)] == (4, 25.0, 0.0)
    assert got[("B", None, 5)] == (5, 0.0, 50.0)
    assert got[("B", d(2021, 3, 1), 3000000000)] == (3000000005, 0.0, 0.0)


def test_transform_ignores_row_order_and_repeats(spark):
    rows = [("2021-03-0%d" % (i % 5 + 1), "L%d" % (i % 3), i * 7 - 20, i % 4, i * 3)
            for i in range(40)]
    a = clean_transform(_raw_frame(spark, rows)).collect()
    b = clean_transform(_raw_frame(spark, list(reversed(rows)) + rows[:10]).repartition(5)
                        ).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_empty_input(spark):
    out = clean_transform(_raw_frame(spark, []))
    assert out.count() == 0
    assert out.columns == list(S.CLEAN_COLUMNS)


def test_select_fill_filter_dedup(spark):
    df = spark.createDataFrame(
        [(1, None, "x", None, float("nan")), (2, "", None, -3, 1.5), (3, "", None, -3, 1.5)],
        "line_no bigint, date string, location_key string, new_confirmed bigint, "
        "mobility_parks double")
    assert C.select_by_type(df, "numeric").columns == ["line_no", "new_confirmed", "mobility_parks"]
    assert C.select_by_type(df, "text").columns == ["date", "location_key"]
    with pytest.raises(ValueError):
        C.select_by_type(df, "other")
    assert C.select_by_prefix(df, "new_confirmed", "mobility_").columns == [
        "new_confirmed", "mobility_parks"]
    assert C.select_by_prefix(df, "new_confirmed", "Mobility_").columns == ["new_confirmed"]
    filled = C.fill_numeric_nulls(df).orderBy("line_no").collect()
    assert [(r.new_confirmed, r.mobility_parks) for r in filled] == [(0, 0.0), (-3, 1.5), (-3, 1.5)]
    texts = C.fill_text_nulls(df).orderBy("line_no").collect()
    assert [(r.date, r.location_key) for r in texts] == [
        ("Unknown", "x"), ("", "Unknown"), ("", "Unknown")]
    assert [r.line_no for r in C.filter_negative(df, "new_confirmed").collect()] == [2, 3]
    assert C.dedup_rows(df).count() == 2
