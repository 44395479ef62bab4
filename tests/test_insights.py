"""Forecasts, anomaly flags and clusters against brute-force statements on
series the test builds."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.operators.anomaly import flag_anomalies
from panelspark.operators.forecast import daily_series, forecast_cases

START = dt.date(2021, 1, 1)


def _series_rows(seed=1):
    # Synthetic series made up for the test.
    rnd = random.Random(seed)
    rows = []
    for loc, slope, level in (("up", 3.0, 50), ("down", -2.0, 200), ("flat", 0.0, 40)):
        for i in range(60):
            if rnd.random() < 0.1:
                continue
            cases = max(0, round(level + slope * i + rnd.gauss(0, 4)))
            rows.append((loc, START + dt.timedelta(days=i), cases, cases // 20))
    rows.append(("single", START, 5, 1))
    return rows


def test_forecast_matches_least_squares_and_holds_out(spark):
    rows = _series_rows()
    df = spark.createDataFrame(rows, "location_key string, day date, new_confirmed long, "
                                     "new_deceased long")
    history = [r for r in rows if r[1] < START + dt.timedelta(days=53)]
    hist_df = spark.createDataFrame(history, df.schema)
    out = forecast_cases(daily_series(hist_df, F.col("day")), horizon_days=7, history_days=28)
    got = {(r.location_key, r.horizon_day): r.predicted_new_cases for r in out.collect()}
    for loc in ("up", "down", "flat"):
        points = [(r[1], r[2]) for r in history if r[0] == loc]
        last = max(d for d, _ in points)
        recent = [((d - last).days, c) for d, c in points if (d - last).days > -28]
        slope, intercept = np.polyfit([t for t, _ in recent], [c for _, c in recent], 1)
        for h in range(1, 8):
            assert got[(loc, h)] == pytest.approx(max(0.0, intercept + slope * h), rel=1e-6)
        actual = {d: c for d, c in ((r[1], r[2]) for r in rows if r[0] == loc)}
        errors = [abs(got[(loc, (d - last).days)] - c) for d, c in actual.items()
                  if 1 <= (d - last).days <= 7]
        naive = [abs(recent[-1][1] - c) for d, c in actual.items() if 1 <= (d - last).days <= 7]
        assert np.mean(errors) <= max(np.mean(naive), 10.0)
    assert got[("single", 1)] == 5.0


def test_anomaly_flags_match_brute_force(spark):
    rnd = random.Random(4)
    rows = []
    for loc in ("a", "b"):
        for i in range(50):
            cases = rnd.randint(20, 30)
            if i in (30, 41):
                cases = 400
            if i == 20:
                cases = -5
            rows.append((START + dt.timedelta(days=i), loc, "X", cases, 0, 10, 0))
    rows.append((None, "a", "X", 999, 0, 10, 0))
    df = spark.createDataFrame(rows, "date date, location_key string, country_name string, "
                                     "new_confirmed long, new_deceased long, new_tested long, "
                                     "total_cases long")
    got = sorted((r.location_key, r.date, r.reason) for r in flag_anomalies(df).collect()
                 if r.date is not None)
    expected = []
    for loc in ("a", "b"):
        series = {r[0]: r[3] for r in rows if r[1] == loc and r[0] is not None}
        for day, cases in series.items():
            window = [v for d, v in series.items() if 1 <= (day - d).days <= 28]
            if cases < 0:
                expected.append((loc, day, "negative"))
            if len(window) >= 7:
                mean = sum(window) / len(window)
                std = math.sqrt(sum((v - mean) ** 2 for v in window) / len(window))
                if cases - mean >= 10 and (std == 0 or (cases - mean) / std >= 4):
                    expected.append((loc, day, "spike"))
    assert got == sorted(expected)
    assert ("a", START + dt.timedelta(days=30), "spike") in got


def test_backtest_matches_brute_force(spark):
    from panelspark.operators.forecast import backtest
    rows = _series_rows(seed=2)
    df = spark.createDataFrame(rows, "location_key string, day date, new_confirmed long, "
                                     "new_deceased long")
    locations = spark.createDataFrame([("up", "U"), ("down", "D"), ("flat", "U"),
                                       ("single", "S")], "location_key string, country_name string")
    got = {r.country_name: r for r in backtest(daily_series(df, F.col("day")), locations,
                                                holdout_days=7).collect()}
    errors = {"U": [], "D": []}
    naive_errors = {"U": [], "D": []}
    for loc, country in (("up", "U"), ("down", "D"), ("flat", "U")):
        points = sorted((r[1], r[2]) for r in rows if r[0] == loc)
        last = points[-1][0]
        cutoff = last - dt.timedelta(days=7)
        hist = [(d, c) for d, c in points if d <= cutoff]
        hist_last = hist[-1][0]
        recent = [((d - hist_last).days, c) for d, c in hist if (d - hist_last).days > -28]
        slope, intercept = np.polyfit([t for t, _ in recent], [c for _, c in recent], 1)
        for d, c in points:
            h = (d - hist_last).days
            if d > cutoff and 1 <= h <= 7:
                errors[country].append(abs(max(0.0, intercept + slope * h) - c))
                naive_errors[country].append(abs(hist[-1][1] - c))
    for country in ("U", "D"):
        assert got[country].n_points == len(errors[country])
        assert got[country].mae_forecast == pytest.approx(np.mean(errors[country]), rel=1e-6)
        assert got[country].mae_naive == pytest.approx(np.mean(naive_errors[country]), rel=1e-6)
    assert "S" not in got


def test_a_mistyped_day_is_not_the_last_report(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from panelspark.operators.forecast import daily_series, forecast_cases
    days = [dt.date(2022, 1, d) for d in range(1, 11)] + [dt.date(2099, 1, 1)]  # the last one is made up
    rows = spark.createDataFrame([("L", d, 5, 0) for d in days],
                                 "location_key string, day date, new_confirmed bigint, new_deceased bigint")
    found = forecast_cases(daily_series(rows, F.col("day"))).agg(F.max("last_report_date")).first()[0]
    assert found == dt.date(2022, 1, 10)
