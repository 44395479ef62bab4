import datetime as dt

from panelspark.operators import quality as Q


def _validation_frame(spark, first_confirmed):
    return spark.createDataFrame(
        [(dt.datetime(2021, 1, 1), first_confirmed, 5, 1000, 100),
         (dt.datetime(2021, 1, 2), 200, 10, 2000, 300)],
        "date timestamp, new_confirmed long, new_deceased long, new_tested long, "
        "total_cases long")


def test_validate_non_negative_reports_and_never_drops(spark):
    ok = {r.column_name: (r.n_violations, r.passed)
          for r in Q.validate_non_negative(_validation_frame(spark, 100)).collect()}
    assert all(v == (0, True) for v in ok.values()) and len(ok) == 4
    bad = {r.column_name: (r.n_violations, r.passed)
           for r in Q.validate_non_negative(_validation_frame(spark, -1)).collect()}
    assert bad["new_confirmed"] == (1, False) and bad["new_tested"] == (0, True)


def test_validate_date_range_bounds_pass(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 1),), (dt.date(2025, 1, 1),), (None,)], "date date")
    r = Q.validate_date_range(df, as_of=dt.date(2025, 1, 1)).first()
    assert (r.min_date, r.max_date, r.n_violations, r.passed) == (
        dt.date(2020, 1, 1), dt.date(2025, 1, 1), 0, True)
    df2 = spark.createDataFrame([(dt.date(2019, 12, 31),), (dt.date(2099, 1, 1),)], "date date")
    assert Q.validate_date_range(df2, as_of=dt.date(2025, 1, 1)).first().n_violations == 2
    empty = spark.createDataFrame([], "date date")
    r = Q.validate_date_range(empty, as_of=dt.date(2025, 1, 1)).first()
    assert (r.min_date, r.n_violations, r.passed) == (None, 0, True)


def test_null_counts_count_nan_not_empty_strings(spark):
    df = spark.createDataFrame([("", float("nan"), None), (None, 1.0, 2)],
                               "a string, b double, c long")
    got = [tuple(r) for r in Q.null_counts(df).collect()]
    assert got == [("a", 1), ("b", 1), ("c", 1)]


def test_quality_report_empty_input_passes(spark):
    raw = spark.createDataFrame([], "line_no long, date string")
    cleaned = spark.createDataFrame([], "date date, new_confirmed long, new_deceased long, "
                                        "new_tested long, total_cases long")
    rows = Q.quality_report(raw, cleaned, as_of=dt.date(2025, 1, 1)).collect()
    assert len(rows) == 7 and all(r.passed for r in rows)


def test_negative_rows_and_merge_keys(spark):
    df = spark.createDataFrame(
        [("A", dt.date(2021, 1, 1), -1, -2, 0, 5), ("A", dt.date(2021, 1, 1), 1, 0, 0, 5),
         ("B", None, 1, 0, 0, 1), ("B", None, 2, 0, 0, 1)],
        "location_key string, date date, new_confirmed long, new_deceased long, "
        "new_tested long, total_cases long")
    neg = sorted(tuple(r) for r in Q.negative_value_rows(df).collect())
    assert neg == [("A", dt.date(2021, 1, 1), "new_confirmed", -1),
                   ("A", dt.date(2021, 1, 1), "new_deceased", -2)]
    assert [tuple(r) for r in Q.merge_key_check(df).collect()] == [("A", dt.date(2021, 1, 1), 2)]
