"""Directory, features, delays and rebuilt metrics on small reports made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.operators import delay, directory, features
from panelspark.session import session_setting

AS_OF = dt.date(2024, 1, 1)


def reports(spark, rows, names):
    frame = spark.createDataFrame(rows, ", ".join(
        f"{n} {'string' if n in (S.DATE, *S.TEXT_KEYS) else 'long'}" for n in names))
    return frame.select(*(F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in S.RAW_REPORT_SCHEMA))


def test_directory_names_each_country_once(spark):
    rows = [("A", " Bérénie"), ("A", "BÉRÉNIE"), ("A", None), ("A", "Berenie"),
            ("B", "Bérénie"), ("B", "Bérénie"), ("B", "Corixec"), ("B", "Corixec"),
            ("C", " "), ("C", None), (None, "Corixec\t"), (None, "corixec"), (None, "corixec")]
    frame = spark.createDataFrame(rows, "location_key string, country_name string")
    got = {row.location_key: tuple(row)[1:] for row in directory.location_directory(frame).collect()}
    # Two countries have two lines at B each; the name first in code point order wins.
    assert got == {"A": ("Bérénie", 4, 1, 1), "B": ("Bérénie", 4, 0, 2), "C": ("Unknown", 2, 2, 0)}
    named = directory.with_standard_country(frame, directory.location_directory(frame))
    assert named.count() == len(rows)
    assert {r.country_name for r in named.where("location_key = 'A'").collect()} == {"Bérénie"}
    assert {r.country_name for r in named.where("location_key = 'C'").collect()} == {"Unknown"}
    assert directory.location_directory(frame.where("false")).count() == 0


def test_rows_of_one_country_are_spread_over_tasks(spark):
    frame = spark.createDataFrame([(f"L{n}", "Corixec") for n in range(400)], "location_key string, country_name string")
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"), \
            session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        named = directory.with_standard_country(frame, directory.location_directory(frame))
        rows = named.groupBy(F.spark_partition_id()).count().collect()
    assert sum(row["count"] for row in rows) == 400 and max(row["count"] for row in rows) < 200


def test_later_reports_change_only_targets(spark):
    rows = [(f"2021-01-{day:02}", "A", day * 10, day) for day in range(1, 25) if day not in (5, 6, 13)]
    rows += [("2021-01-10", "A", 1, 1), ("bad", "A", 9, 9), ("2021-01-02", None, 9, 9)]  # a repeated day counts as missing
    names = [S.DATE, S.LOCATION, S.NEW_CONFIRMED, S.NEW_DECEASED]
    table = {row.date.day: row for row in features.forecast_features(reports(spark, rows, names), AS_OF).collect()}
    assert set(table) == {day for day in range(1, 25) if day not in (5, 6, 10, 13)}
    assert table[12].days_reported_7d == 5 and table[12].new_confirmed_7d == (7 + 8 + 9 + 11 + 12) * 2
    assert table[12].new_confirmed_prev_7d == (1 + 2 + 3 + 4) * 10 / 4
    assert table[1].new_confirmed_prev_7d is None and table[24].target_new_confirmed_7d is None
    assert (table[12].target_days_reported, table[12].target_new_deceased_7d) == (6, (14 + 15 + 16 + 17 + 18 + 19) / 6)
    until = [row for row in rows if row[0] <= "2021-01-12"]
    for row in features.forecast_features(reports(spark, until, names), AS_OF).collect():
        known = [name for name in row.asDict() if not name.startswith("target")]
        assert [row[name] for name in known] == [table[row.date.day][name] for name in known]


def test_resent_counts_do_not_prolong_the_delay(spark):
    day = dt.datetime(2021, 5, 1, 23, 30)
    rows = [(day + dt.timedelta(after), file, 1, "2021-05-01", "A", cases) for after, file, cases in (
        (1, "b", 5), (1, "c", 7), (3, "a", 5), (6, "a", 5), (9, "a", 5))]
    rows += [(day, "a", 2, "2021-05-03", "A", None), (day, "a", 3, "2021-05-03", "A", 0), (day, "a", 4, None, "A", 1)]
    drops = spark.createDataFrame(rows, "file_time timestamp, file_name string, line_no long, date string, "
                                        "location_key string, new_confirmed long")
    got = {tuple(row) for row in delay.reporting_delay(drops, AS_OF).collect()}
    assert got == {(1, 1, 0), (3, 0, 1), (-2, 1, 1)}
