"""Streams over a few small drop files written by the test, compared with a
plain Python statement of the same rules."""

import datetime as dt
import os

from pyspark.sql import functions as F

from panelspark import schema as S
from panelspark.session import fresh_database, scratch_dir
from panelspark.streaming import reports as R

HEADER = ",".join(S.RAW_REPORT_SCHEMA.fieldNames())
BLANK = "," * (len(S.RAW_REPORT_SCHEMA.fieldNames()) - 8)

# Drop files made up for the test.
# (file, arrival second, lines as (line_no, date, location, cases, deaths, tested))
FILES = [
    ("feed00/reports_1.csv", 10, [(1, "2021-01-02", "A", 5, 1, 10), (2, "2021-01-01", "A", 3, 0, 0),
                                  (3, "2021-01-01", "B", 7, 0, 7), (4, "bad", "B", 2, 0, 1)]),
    ("feed01/reports_1.csv", 20, [(1, "2021-01-02", "A", 5, 1, 10),   # repeat of an earlier row
                                  (2, "2021-01-01", "A", 4, 0, 0),    # late correction
                                  (3, "2021-01-03", "A", 6, 2, 12)]),
    ("feed00/reports_2.csv", 30, [(1, "2021-01-03", "B", 1, 1, 0), (2, "2021-01-03", "B", 1, 1, 0),
                                  (3, "2021-01-04", "A", -2, 0, 4), (4, "", None, 9, 0, 3)]),
]


def _stage(folder, files):
    for name, second, lines in files:
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write(HEADER + "\n")
            for line_no, day, loc, cases, deaths, tested in lines:
                f.write(f"{line_no},{day},{loc or ''},X,{cases},{deaths},,{tested}{BLANK}\n")
        when = second if isinstance(second, dt.datetime) else dt.datetime(
            2022, 3, 1, 0, 0, second, tzinfo=dt.timezone.utc)
        stamp = when.timestamp()
        os.utime(path, (stamp, stamp))


def _expected():
    seen, state, out = set(), {}, []
    for name, _, lines in FILES:
        kept = []
        for line_no, day, loc, cases, deaths, tested in lines:
            parsed = dt.date.fromisoformat(day) if day and day[0].isdigit() else None
            row = (parsed, loc or "Unknown", cases, deaths, tested)
            if row not in seen:
                seen.add(row)
                kept.append(row)
        snapshot = {k: v for k, v in state.items()}
        for row in kept:
            parsed, loc, cases, deaths, _ = row
            last, carried = snapshot.get(loc, (None, 0))
            late = parsed is None or (last is not None and parsed <= last)
            if late:
                total = None
            else:
                total = carried + sum(r[2] for r in kept if r[1] == loc and (
                    r[0] is None or r[0] <= parsed))
            rate = None if total is None else (deaths / total * 100 if total > 0 else 0.0)
            out.append((name, parsed, loc, cases, total, rate, late))
        for row in kept:
            last, carried = state.get(row[1], (None, 0))
            newest = max([d for d in [last, row[0]] if d is not None], default=None)
            state[row[1]] = (newest, carried + row[2])
        for loc in {r[1] for r in kept}:
            dates = [r[0] for r in kept if r[1] == loc and r[0] is not None]
            last, carried = snapshot.get(loc, (None, 0))
            newest = max([d for d in [last, *dates] if d is not None], default=None)
            state[loc] = (newest, carried + sum(r[2] for r in kept if r[1] == loc))
    return sorted(out, key=repr)


def _run(spark, restart):
    base = scratch_dir(spark, "stream-test")
    folder, checkpoint = os.path.join(base, "drops"), os.path.join(base, "ckpt")
    table = f"`{fresh_database(spark, 'stream_test')}`.`reports`"
    parts = [FILES[:1], FILES[1:]] if restart else [FILES]
    for part in parts:
        _stage(folder, part)
        R.ingest_to_table(spark, folder, table, checkpoint)
    rows = R.ingested(spark, table).collect()
    return sorted(((r.file_name, r.date, r.location_key, r.new_confirmed, r.total_cases,
                    r.mortality_rate, r.is_late) for r in rows), key=repr)


def test_running_totals_follow_file_order(spark):
    assert _run(spark, restart=False) == _expected()


def test_restart_between_files_changes_nothing(spark):
    assert _run(spark, restart=True) == _expected()


def test_ingest_keeps_running_and_follows_new_files(spark):
    base = scratch_dir(spark, "stream-test")
    folder, table = os.path.join(base, "drops"), f"`{fresh_database(spark, 'stream_follow')}`.`reports`"
    _stage(folder, FILES[:1])
    rows, totals = R.ingest_to_table(spark, folder, table, os.path.join(base, "ckpt"), state_partitions=2,
                                     trigger={"processingTime": "1 second"})
    try:
        for known in (1, 2, 3):
            _stage(folder, FILES[known - 1:known])
            rows.processAllAvailable()
            totals.processAllAvailable()
            names = {name for name, _, _ in FILES[:known]}
            got = [(r.file_name, r.date, r.location_key, r.new_confirmed, r.total_cases, r.mortality_rate, r.is_late)
                   for r in R.ingested(spark, table).collect()]
            assert sorted(got, key=repr) == [row for row in _expected() if row[0] in names]
    finally:
        rows.stop()
        totals.stop()


def test_clean_and_daily_global_streams(spark):
    base = scratch_dir(spark, "stream-test")
    folder = os.path.join(base, "drops")
    _stage(folder, FILES)
    cleaned = R.clean_stream(R.read_drops(spark, folder, files_per_batch=None))
    table = f"`{fresh_database(spark, 'stream_clean_test')}`.`rows`"
    R.to_table(cleaned, table, os.path.join(base, "ckpt-clean")).awaitTermination()
    rows = spark.table(table)
    assert rows.count() == sum(len(lines) for _, _, lines in FILES)
    assert rows.where("location_key = 'Unknown' AND date IS NULL").count() == 1
    current = os.path.join(base, "daily")
    updates = R.daily_global_updates(spark, folder, files_per_batch=1)
    R.to_batches(updates, R.replace_path(current), os.path.join(base, "ckpt-daily"),
                 output_mode="complete").awaitTermination()
    got = {r.date: (r.global_new_cases, r.global_new_deaths)
           for r in spark.read.parquet(current).collect()}
    assert got[dt.date(2021, 1, 1)] == (3 + 7 + 4, 0)
    assert got[dt.date(2021, 1, 3)] == (6 + 1, 3)
    assert got[None] == (2 + 9, 0)


def _arrival(day):
    return dt.datetime(2021, 5, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day)


WATERMARK_FILES = [
    ("feed00/reports_1.csv", _arrival(-60), [(1, "2021-03-01", "A", 5, 0, 10),
                                             (2, "junk", "A", 1, 0, 1)]),
    ("feed00/reports_2.csv", _arrival(1), [(1, "2021-05-01", "A", 6, 0, 10)]),
    ("feed00/reports_3.csv", _arrival(2), [(1, "2021-03-01", "A", 5, 0, 10),  # repeat
                                           (2, "2021-02-20", "B", 9, 0, 10),  # new, kept
                                           (3, "2021-04-20", "A", 7, 0, 10),  # new
                                           (4, "2021-05-01", "A", 6, 0, 10),  # repeat
                                           (5, "junk", "A", 1, 0, 1)]),       # undated repeat
    ("feed00/reports_4.csv", _arrival(3), [(1, "2021-03-15", "C", 3, 0, 10),  # very late
                                           (2, "2021-04-10", "C", 4, 0, 10),  # inside the delay
                                           (3, "2021-04-20", "A", 7, 0, 10),  # repeat
                                           (4, "2021-03-01", "A", 5, 0, 10)]),  # very late repeat
]


def test_watermark_dedup_bounds_state_and_discards_very_late_rows(spark):
    base = scratch_dir(spark, "stream-test")
    folder = os.path.join(base, "drops")
    _stage(folder, WATERMARK_FILES)
    kept = R.dedup_stream(R.clean_stream(R.read_drops(spark, folder)),
                          watermark_delay="30 days")
    table = f"`{fresh_database(spark, 'stream_wm_test')}`.`rows`"
    R.to_table(kept, table, os.path.join(base, "ckpt")).awaitTermination()
    got = sorted(((r.file_name[-5], r.date, r.location_key, r.new_confirmed)
                  for r in spark.table(table).collect()), key=repr)
    d = dt.date
    assert got == sorted([("1", d(2021, 3, 1), "A", 5), ("1", None, "A", 1),
                          ("2", d(2021, 5, 1), "A", 6), ("3", d(2021, 2, 20), "B", 9),
                          ("3", d(2021, 4, 20), "A", 7), ("4", d(2021, 4, 10), "C", 4)],
                         key=repr)


def test_mistyped_future_day_does_not_discard_later_rows(spark):
    # Drop files made up for the test: the first holds a day that has not come yet.
    files = [("feed00/reports_1.csv", 10, [(1, "2099-01-01", "A", 1, 0, 10)]),
             ("feed00/reports_2.csv", 20, [(1, "2022-02-28", "A", 2, 0, 10)]),
             ("feed00/reports_3.csv", 30, [(1, "2022-03-01", "A", 3, 0, 10), (2, "2022-02-28", "A", 2, 0, 10)])]
    base = scratch_dir(spark, "stream-test")
    folder, table = os.path.join(base, "drops"), f"`{fresh_database(spark, 'stream_future')}`.`rows`"
    _stage(folder, files)
    kept = R.dedup_stream(R.clean_stream(R.read_drops(spark, folder)), watermark_delay="30 days")
    R.to_table(kept, table, os.path.join(base, "ckpt")).awaitTermination()
    assert sorted(r.new_confirmed for r in spark.table(table).collect()) == [1, 2, 3]


def test_stream_totals_equal_batch_totals_for_date_ordered_files(spark):
    from panelspark.operators.transform import clean_transform
    # Report rows made up for the test: two locations over six days, with a repeat.
    days = [f"2021-01-0{d}" for d in range(1, 7)]
    lines = [(i + 1, day, loc, (i * 7) % 13 - 2, i % 3, 10)
             for i, (day, loc) in enumerate((d, l) for d in days for l in ("A", "B"))]
    lines.append((99, "2021-01-02", "A", lines[2][3], lines[2][4], 10))
    files = [(f"feed00/reports_{k}.csv", 10 * (k + 1),
              [ln for ln in lines if ln[1] in days[2 * k:2 * k + 2]]) for k in range(3)]
    base = scratch_dir(spark, "stream-test")
    folder = os.path.join(base, "drops")
    _stage(folder, files)
    table = f"`{fresh_database(spark, 'stream_vs_batch')}`.`reports`"
    R.ingest_to_table(spark, folder, table, os.path.join(base, "ckpt"))
    streamed = R.ingested(spark, table)
    assert streamed.where("is_late").count() == 0
    batch = clean_transform(R.clean_stream(spark.read.schema(S.RAW_REPORT_SCHEMA)
                                           .option("header", True).option("recursiveFileLookup", True)
                                           .csv(folder).withColumn("file_time", F.current_timestamp())
                                           .withColumn("file_name", F.lit("x"))))
    key = ["location_key", "date", "new_confirmed", "total_cases", "mortality_rate"]
    assert sorted(map(tuple, streamed.select(*key).collect())) == \
        sorted(map(tuple, batch.select(*key).collect()))


def test_long_running_trigger_processes_new_files(spark):
    base = scratch_dir(spark, "stream-test")
    folder = os.path.join(base, "drops")
    _stage(folder, FILES[:1])
    table = f"`{fresh_database(spark, 'stream_every')}`.`rows`"
    cleaned = R.clean_stream(R.read_drops(spark, folder, files_per_batch=None))
    query = R.to_table(cleaned, table, os.path.join(base, "ckpt"),
                       trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        _stage(folder, FILES[1:])
        query.processAllAvailable()
    finally:
        query.stop()
    assert spark.table(table).count() == sum(len(lines) for _, _, lines in FILES)


def test_drop_file_with_wrong_header_fails_the_stream(spark):
    import pytest
    base = scratch_dir(spark, "stream-test")
    folder = os.path.join(base, "drops")
    os.makedirs(os.path.join(folder, "feed00"))
    with open(os.path.join(folder, "feed00", "reports_1.csv"), "w", encoding="utf-8") as f:
        f.write(HEADER.replace("new_confirmed", "new_cases") + "\n")
        f.write("1,2021-01-01,A,X,5,0,,10" + BLANK + "\n")
    table = f"`{fresh_database(spark, 'stream_bad_header')}`.`rows`"
    query = R.to_table(R.read_drops(spark, folder), table, os.path.join(base, "ckpt"))
    with pytest.raises(Exception):
        query.awaitTermination()


def test_file_counts_follow_the_running_rows(spark):
    base = scratch_dir(spark, "stream-test")
    folder = os.path.join(base, "drops")
    _stage(folder, FILES)
    audit = os.path.join(base, "audit")
    R.to_batches(R.read_drops(spark, folder, files_per_batch=None), R.file_audit_handler(audit),
                 os.path.join(base, "ckpt-audit")).awaitTermination()
    table = f"`{fresh_database(spark, 'stream_counts')}`.`rows`"
    R.ingest_to_table(spark, folder, table, os.path.join(base, "ckpt"))
    got = {r.file_name: (r.n_rows, r.n_kept, r.n_late)
           for r in R.file_counts(spark, audit, R.ingested(spark, table)).collect()}
    expected = {}
    for name, _, lines in FILES:
        kept = [row for row in _expected() if row[0] == name]
        expected[name] = (len(lines), len(kept), sum(1 for row in kept if row[6]))
    assert got == expected


def test_checkpoints_in_local_folders_start_no_process_per_file(spark):
    name = "spark.sql.streaming.checkpointFileManagerClass"
    base = scratch_dir(spark, "stream-test")
    seen = []
    _stage(os.path.join(base, "drops"), FILES[:1])
    stream = R.read_drops(spark, os.path.join(base, "drops"))
    R.to_batches(stream, lambda batch, _: seen.append(batch.sparkSession.conf.get(name, None)),
                 os.path.join(base, "ckpt")).awaitTermination()
    assert [value.rsplit(".", 1)[-1] for value in seen] == ["FileSystemBasedCheckpointFileManager"]
    assert spark.conf.get(name, None) is None


def test_stream_settings_hold_until_its_sources_are_set_up(spark):
    base = scratch_dir(spark, "stream-test")
    _stage(os.path.join(base, "drops"), FILES[:1])
    query = R.to_batches(R.read_drops(spark, os.path.join(base, "drops")), lambda batch, _: None, os.path.join(base, "ckpt"))
    assert not query.status["message"].startswith("Initializing")
    query.awaitTermination()
