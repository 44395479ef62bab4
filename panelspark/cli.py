"""Run a job from the command line.

    spark-submit panelspark/cli.py list
    spark-submit panelspark/cli.py run top_countries_cases /data/reports --output /out/top
    spark-submit panelspark/cli.py load /data/incoming reports_db.reports
    spark-submit panelspark/cli.py load /data/drops reports_db.history --each-file
    spark-submit panelspark/cli.py ingest /data/drops reports_db.reports /shared/ckpt/reports

``run`` executes a table-folder job (a folder holding ``<table>.parquet``) and
writes its result as Parquet (or shows it); ``load`` cleans a folder of CSV reports into
a named table, shows the validation checks and keeps them in ``<table>__checks``;
``ingest`` drains the drop-file
folder into a table with the streaming ingest job.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import os
import sys

if __package__ in (None, ""):
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import SparkSession

from panelspark import schema as S
from panelspark.operators.merge import MERGE_KEYS
from panelspark.plans import analyses, audits, derived, etl, insights, loads, quality, rows
from panelspark.sources.files import read_csv
from panelspark.sources.versioned import VersionedTable
from panelspark.streaming.reports import ingest_to_table

_HELPERS = {"stored", "cleaned", "raw", "upserted_table"}


def _is_job(func) -> bool:
    """Whether ``func`` can be called as ``func(spark, tables_dir)``."""
    if not inspect.isfunction(func):
        return False
    needed = [p.name for p in inspect.signature(func).parameters.values() if p.default is p.empty]
    return needed == ["spark", "tables_dir"]


def jobs() -> dict:
    """Every public job over ``(spark, tables_dir)`` of the plan modules, by name."""
    found = {}
    for module in (analyses, rows, quality, loads, insights, audits, derived):
        for name, func in vars(module).items():
            if (_is_job(func) and func.__module__ == module.__name__
                    and not name.startswith("_") and name not in _HELPERS):
                found[name.removesuffix("_job")] = func
    found["clean_transform"] = analyses.cleaned
    return found


def load(spark: SparkSession, folder: str, table: str, merge: bool = False,
         as_of: dt.date | None = None, each_file: bool = False) -> None:
    """Clean the CSV reports in ``folder`` and replace ``table`` with them, or merge them
    into it as a new version; line numbers may be missing from the files.  With ``each_file``,
    every file not loaded yet becomes a version of its own, with its own checks."""
    as_of = as_of or dt.date.today()
    database, _, name = table.rpartition(".")
    target = VersionedTable(spark, name, MERGE_KEYS, database=database or None)
    if each_file:
        etl.load_csv_folder(spark, folder, target, as_of)
        target.checks().orderBy(S.FILE_NAME, "check", "column_name").show(truncate=False)
        return
    raw = read_csv(spark, folder, optional=[S.LINE_NO])
    if merge:
        result = etl.etl_upsert(spark, raw, target, as_of, label=folder)
    else:
        result = etl.etl_full_refresh(spark, raw, table, as_of)
    result.stage_counts(spark).show()
    etl.store_checks(result, f"{table}__checks").show(truncate=False)


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run it; returns the exit status."""
    parser = argparse.ArgumentParser(prog="panelspark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job over a folder of report tables")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--output", help="write the result here as Parquet (must not exist)")
    run.add_argument("--show", type=int, default=20, help="rows to show without --output")
    run.add_argument("--as-of", type=dt.date.fromisoformat,
                     help="last report day that counts, for jobs that look at recent days")
    csv = sub.add_parser("load", help="load a folder of CSV reports into a table")
    csv.add_argument("folder")
    csv.add_argument("table")
    csv.add_argument("--merge", action="store_true",
                     help="merge by location and day as a new version instead of replacing the table")
    csv.add_argument("--each-file", action="store_true",
                     help="merge each new file as a version of its own, in order of arrival")
    csv.add_argument("--as-of", type=dt.date.fromisoformat,
                     help="last valid report day (default: today)")
    ingest = sub.add_parser("ingest", help="stream drop files into a table")
    ingest.add_argument("folder")
    ingest.add_argument("table")
    ingest.add_argument("checkpoint")
    ingest.add_argument("--state-partitions", type=int)
    ingest.add_argument("--files-per-batch", type=int, default=1,
                        help="drop files per micro-batch (1 keeps first-file attribution)")
    ingest.add_argument("--watermark", help="event-time delay bounding repeat state, e.g. '30 days'")
    ingest.add_argument("--every", help="keep running, starting a micro-batch this often, "
                                        "e.g. '1 minute' (default: drain the folder and stop)")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return 0
    spark = SparkSession.builder.appName(f"panelspark-{args.command}").getOrCreate()
    if args.command == "run":
        job, options = jobs()[args.job], {}
        if args.as_of:
            if "as_of" not in inspect.signature(job).parameters:
                parser.error(f"{args.job} has no --as-of")
            options["as_of"] = args.as_of
        result = job(spark, args.tables_dir, **options)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
    elif args.command == "load":
        load(spark, args.folder, args.table, args.merge, args.as_of, args.each_file)
    else:
        queries = ingest_to_table(spark, args.folder, args.table, args.checkpoint,
                                  state_partitions=args.state_partitions,
                                  files_per_batch=args.files_per_batch,
                                  watermark_delay=args.watermark,
                                  trigger={"processingTime": args.every} if args.every else None)
        if args.every:
            spark.streams.awaitAnyTermination()
            for query in queries:  # one alone would leave the tables apart
                query.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
