import datetime as dt
import random

from panelspark.operators.totals import running_total_by_day, running_total_by_line
from panelspark.session import session_setting


def _rows(n, seed=3):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = rnd.choice(["a", "b", "hot", "hot", "hot", None])
        day = rnd.choice([None, dt.date(2021, 1, 1), dt.date(2021, 1, 2), dt.date(2021, 1, 5)])
        value = rnd.choice([None, -3, 0, 1, 7, 2 ** 33])
        out.append((i, key, day, value))
    return out


def test_running_total_by_day_matches_brute_force(spark):
    rows = _rows(300)
    df = spark.createDataFrame(rows, "line_no long, location_key string, date date, "
                                     "new_confirmed long")
    got = {r.line_no: r.total_cases for r in running_total_by_day(df).collect()}
    for line, key, day, _ in rows:
        same = [v for _, k, d, v in rows if k == key and (
            d is None if day is None else (d is None or d <= day))]
        values = [v for v in same if v is not None]
        assert got[line] == (sum(values) if values else None), line


def test_running_total_by_line_matches_brute_force_across_ranges(spark):
    rows = _rows(300, seed=5)
    df = spark.createDataFrame(rows, "line_no long, location_key string, date date, "
                                     "new_confirmed long")
    for line_range in (7, 64, 1 << 20):
        out = running_total_by_line(df, line_range=line_range)
        got = {r.line_no: r.total_cases_rows for r in out.collect()}
        for line, key, _, _ in rows:
            expected = sum(v or 0 for n, k, _, v in rows if k == key and n <= line)
            assert got[line] == expected, (line_range, line)


def test_line_totals_shuffle_the_rows_once(spark):
    rows = spark.createDataFrame([("A", 1, 5)], "location_key string, line_no long, new_confirmed long")
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = running_total_by_line(rows)._jdf.queryExecution().executedPlan().toString()
    # The rows once; the sums per range when they are added up, ordered and joined.
    assert plan.count("Exchange hashpartitioning") == 4
