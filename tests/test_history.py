"""Report history, withdrawn files, nowcasts and repaired series on small reports made up for the test."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.operators import delay, series

AS_OF = dt.date(2024, 1, 1)
START = dt.datetime(2021, 5, 1, 12)


def drops(spark, rows):
    """Rows of file, days until it arrives, line, day, location and cases."""
    rows = [(file, START + dt.timedelta(after), line, day, place, cases) for file, after, line, day, place, cases in rows]
    frame = spark.createDataFrame(rows, "file_name string, file_time timestamp, line_no long, date string, "
                                        "location_key string, new_confirmed long")
    fields = [f for f in S.RAW_REPORT_SCHEMA if f.name not in frame.columns]
    return frame.select("*", *(F.lit(None).cast(f.dataType).alias(f.name) for f in fields))


ARRIVALS = [
    ("a", 0, 1, "2021-05-01", "A", 5), ("a", 0, 2, "2021-05-01", "B", 1), ("a", 0, 3, "bad", "A", 9),
    ("b", 1, 1, "2021-05-01", "A", 5), ("b", 1, 2, "2021-05-01", None, 7),
    ("c", 2, 1, "2021-05-01", "A", 6), ("c2", 2, 1, "2021-05-01", "A", 8),  # 6 is replaced as it arrives
    ("d", 3, 1, "2021-05-01", "A", 5), ("d", 3, 2, "2021-05-02", "A", None), ("e", 4, 1, "2021-05-02", "A", 0)]


def periods(table):
    return sorted((r.location_key, r.date.day, r.revision, (r.valid_from - START).days,
                   r.valid_to and (r.valid_to - START).days, r.file_name, r.new_confirmed) for r in table.collect())


def test_nowcast_scales_young_days_by_the_share_reported(spark):
    rows = [("a", 1, line, "2021-05-01", f"L{line}", 10) for line in range(3)]
    rows += [("b", 5, 1, "2021-05-01", "L9", 10), ("c", 70, 1, "2021-07-09", "L1", 6), ("c", 70, 2, "2021-07-10", "L1", 8),
             ("c", 70, 3, "2021-07-11", "L1", 8), ("c", 70, 4, "2021-05-01", "late", 1)]
    got = {r.date: tuple(r)[1:] for r in delay.nowcast_cases(drops(spark, rows), AS_OF).collect()}
    assert got == {dt.date(2021, 5, 1): (5, 41, 1.0, 41.0), dt.date(2021, 7, 9): (1, 6, 0.75, 8.0),
                   dt.date(2021, 7, 10): (1, 8, 0.0, None)}
    alone = delay.nowcast_cases(drops(spark, rows[:3]), AS_OF).first()
    assert (alone.cases_so_far, alone.share_reported, alone.expected_cases) == (30, None, None)
    assert delay.nowcast_cases(drops(spark, []), AS_OF).count() == 0


def test_corrections_come_off_earlier_days(spark):
    rows = [("f", 0, 1, "2021-05-01", "A", 4), ("f", 0, 2, "2021-05-02", "A", 3), ("f", 0, 3, "2021-05-05", "A", -5),
            ("f", 0, 4, "2021-05-06", "A", 1), ("f", 0, 6, "2021-05-06", "A", 2), ("f", 0, 5, "2021-05-06", "A", 9),
            ("f", 0, 7, "2021-05-01", "B", -3), ("f", 0, 8, None, "B", 3), ("f", 0, 9, "2021-05-01", None, 3)]
    got = series.repaired_series(drops(spark, rows), AS_OF).orderBy(S.LOCATION, S.DATE).collect()
    assert [(r.location_key, r.date.day, r.reported, r.new_confirmed, r.total_cases) for r in got] == [
        ("A", 1, True, 2, 2), ("A", 2, True, 0, 2), ("A", 3, False, 0, 2), ("A", 4, False, 0, 2), ("A", 5, True, 0, 2),
        ("A", 6, True, 2, 4), ("B", 1, True, 0, 0)]


def test_waves_part_at_the_lowest_day_between_peaks():
    cases = np.array([1, 5, 20, 12, 8, 3, 4, 9, 30, 25, 20, 26, 2, 1, 1], float)
    assert series.wave_bounds(cases) == [(0, 2, 4), (5, 8, 14)]  # the dip to 20 is no end
    assert series.wave_bounds(np.array([1.0, 2.0])) == []


def test_waves_of_two_countries(spark):
    days = [(name, dt.date(2021, 1, 1) + dt.timedelta(n), cases, 1) for name, peaks in (("X", (30, 80)), ("Y", (60,)))
            for n in range(120) for cases in [int(sum(100 * np.exp(-((n - peak) / 8) ** 2) for peak in peaks))]]
    daily = spark.createDataFrame(days, "country_name string, date date, new_confirmed long, new_deceased long")
    waves = series.epidemic_waves(daily).orderBy("country_name", "wave").collect()
    assert [(r.country_name, r.wave, (r.peak_date - dt.date(2021, 1, 1)).days) for r in waves] == [("X", 1, 30), ("X", 2, 80), ("Y", 1, 60)]
    assert sum(r.deaths for r in waves) == 240 and not any(r.open for r in waves)
