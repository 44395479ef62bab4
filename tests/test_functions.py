import datetime as dt
import math

from pyspark.sql import functions as F

from panelspark.functions import guarded_rate, parse_day, unguarded_rate, utc_day


def test_parse_day_accepts_only_trimmed_real_iso_days(spark):
    cases = [
        (" 2021-02-28 ", dt.date(2021, 2, 28)),
        ("2021-03-04", dt.date(2021, 3, 4)),
        ("2099-01-01", dt.date(2099, 1, 1)),
        ("2015-06-30", dt.date(2015, 6, 30)),
        ("2021-02-30", None),
        ("2020-13-01", None),
        ("2021/03/04", None),
        ("03-04-2021", None),
        ("2021-3-4", None),
        ("", None),
        ("n/a", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_day("t")).collect()]
    assert got == [d for _, d in cases]


def test_utc_day_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2021, 3, 4, 23, 30),), (None,)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        raw = spark.createDataFrame([(1614900600,)], "s long").select(
            F.timestamp_seconds("s").alias("ts"))
        assert raw.select(utc_day("ts")).first()[0] == dt.date(2021, 3, 4)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [r[0] for r in df.select(utc_day("ts")).collect()] == [dt.date(2021, 3, 4), None]


def test_guarded_rate(spark):
    df = spark.createDataFrame([(10, 100), (5, 0), (3, -1), (-60, 120), (None, 10), (1, None),
                                (150, 100)], "n long, d long")
    got = [r[0] for r in df.select(guarded_rate("n", "d")).collect()]
    assert got == [10.0, 0.0, 0.0, -50.0, None, 0.0, 150.0]


def test_unguarded_rate(spark):
    df = spark.createDataFrame([(10, 100), (5, 0), (-5, 0), (0, 0), (3, -1)], "n long, d long")
    got = [r[0] for r in df.select(unguarded_rate("n", "d")).collect()]
    assert got[0] == 10.0 and got[1] == math.inf and got[2] == -math.inf
    assert got[3] == 0.0 and got[4] == -300.0
