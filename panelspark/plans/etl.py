"""Batch load jobs: full refresh, keyed upsert with versions, encrypted dated
Parquet, and raw/cleaned/aggregate layers.

Each job is one Spark plan from source to sink.  Row counts and validation
figures are gathered *during the write* with ``DataFrame.observe``, so
validating a load costs no extra pass over the data.  Validation reports the
problems it finds; it never drops rows or stops a load.  Read and write
errors propagate.
"""

from __future__ import annotations

import datetime as dt
import warnings
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark import schema as S
from panelspark.operators import analysis as A
from panelspark.operators import history
from panelspark.operators.merge import MERGE_KEYS, split_repeated
from panelspark.operators.protect import encrypt_columns
from panelspark.operators.quality import EPOCH_START
from panelspark.operators.transform import clean_transform
from panelspark.session import materialized
from panelspark.sources.files import list_csv, read_csv, write_parquet_dated
from panelspark.sources.tables import append_table, overwrite_table, table_exists
from panelspark.sources.versioned import VersionedTable, new_batch

#: Rows of a load that share location and day.
_DAY_ROWS = "_day_rows"


@dataclass
class LoadResult:
    """What a load job reports: stage row counts and validation reports."""

    stages: dict[str, int] = field(default_factory=dict)
    non_negative: DataFrame | None = None
    date_range: DataFrame | None = None
    details: dict = field(default_factory=dict)

    def stage_counts(self, spark: SparkSession) -> DataFrame:
        """``(stage, n_rows)`` per stage, in job order."""
        return spark.createDataFrame(list(self.stages.items()), "stage string, n_rows bigint")


def _validation_metrics(as_of: dt.date, start: dt.date = EPOCH_START):
    day = F.col(S.DATE)
    outside = day.isNotNull() & ((day < F.lit(start)) | (day > F.lit(as_of)))
    return [F.count(F.lit(1)).alias("n_rows"),
            *[F.count_if(F.col(c) < 0).alias(f"neg_{c}") for c in S.NON_NEGATIVE_MEASURES],
            F.min(day).alias("min_date"), F.max(day).alias("max_date"),
            F.count_if(outside).alias("out_of_range")]


def observe_validation(cleaned: DataFrame, as_of: dt.date, name: str = "transformed"
                       ) -> tuple[DataFrame, Observation]:
    """Attach row-count and validation metrics, filled when ``cleaned`` is written."""
    observation = Observation(name)
    return cleaned.observe(observation, *_validation_metrics(as_of)), observation


def validation_reports(spark: SparkSession, metrics: dict) -> tuple[DataFrame, DataFrame]:
    """Non-negative and date-range reports from observed metrics."""
    negatives = [(c, int(metrics.get(f"neg_{c}") or 0)) for c in S.NON_NEGATIVE_MEASURES]
    non_negative = spark.createDataFrame(
        [(c, n, n == 0) for c, n in negatives],
        "column_name string, n_violations bigint, passed boolean")
    outside = int(metrics.get("out_of_range") or 0)
    date_range = spark.createDataFrame(
        [(metrics.get("min_date"), metrics.get("max_date"), outside, outside == 0)],
        "min_date date, max_date date, n_violations bigint, passed boolean")
    return non_negative, date_range


def store_checks(result: LoadResult, table: str) -> DataFrame:
    """Append the validation figures of a load to ``table``, one row per check, and return them.

    ``n_violations`` counts negative values of ``column_name``, or its days outside the
    valid range.
    """
    columns = ["check_name", "column_name", "n_violations", "passed"]
    checks = (result.non_negative.withColumn("check_name", F.lit("non_negative")).select(columns)
              .union(result.date_range.withColumns({"check_name": F.lit("date_range"),
                                                    "column_name": F.lit(S.DATE)}).select(columns)))
    append_table(checks.withColumn("checked_at", F.current_timestamp()), table)
    return checks


def etl_full_refresh(spark: SparkSession, raw: DataFrame, table: str, as_of: dt.date,
                     location: str | None = None) -> LoadResult:
    """Clean and derive metrics from ``raw``, validate, and replace ``table`` with the result.

    A rerun replaces the table's rows, never adds to them.
    """
    ingested = Observation("ingested")
    counted = raw.observe(ingested, F.count(F.lit(1)).alias("n_rows"))
    cleaned, transformed = observe_validation(clean_transform(counted), as_of)
    overwrite_table(cleaned, table, location)
    metrics = transformed.get
    loaded = spark.table(table).count()
    result = LoadResult(stages={"ingested": int(ingested.get["n_rows"]),
                                "transformed": int(metrics["n_rows"]),
                                "loaded": int(loaded)})
    result.non_negative, result.date_range = validation_reports(spark, metrics)
    return result


def stored_as_days(stored: DataFrame) -> DataFrame:
    """A stored report table with its timestamps turned into UTC calendar days."""
    return stored.withColumn(S.DATE, A.report_day(stored))


def etl_upsert(spark: SparkSession, raw: DataFrame, table: VersionedTable, as_of: dt.date,
               label: str = "upsert") -> LoadResult:
    """Create ``table`` if absent (version 0), clean ``raw``, validate, and merge it
    by (location_key, date) as a new version.

    Totals and rates come from ``raw`` alone, so ``raw`` must hold the full
    history of the locations it mentions.  Source rows whose non-NULL key
    repeats are quarantined into ``<table>__quarantine`` instead of merged.
    Earlier versions stay readable; the row count of version 0 is read back
    and reported in ``details['version_0_rows']``.
    """
    table.create_if_absent(S.CLEAN_REPORT_SCHEMA)
    cleaned, transformed = observe_validation(clean_transform(raw, day_rows=_DAY_ROWS), as_of)
    # Materialised once in the shared checkpoint folder: both the merge and the
    # quarantine read it, instead of each recomputing the transform.
    with materialized(cleaned, "upsert-source") as source:
        mergeable, quarantined = split_repeated(source, MERGE_KEYS, _DAY_ROWS)
        batch = new_batch()
        upcoming = F.lit(table.latest_version() + 1).cast("long")
        table.set_aside(quarantined.withColumn("_version", upcoming), batch)
        version = table.commit(mergeable, "merge", label, batch)
    metrics = transformed.get
    # Read the created version back: it must still be the empty table.
    first_version_rows = table.read(0).count()
    result = LoadResult(stages={"transformed": int(metrics["n_rows"])},
                        details={"version": version, "quarantine_table": table.quarantine_name,
                                 "version_0_rows": first_version_rows})
    result.non_negative, result.date_range = validation_reports(spark, metrics)
    return result


def upsert_drop_files(spark: SparkSession, drops: DataFrame, table: VersionedTable,
                      as_of: dt.date, files_per_job: int | None = None) -> LoadResult:
    """Load each drop file, in arrival order, as its own version of ``table``.

    For every file: ``clean_transform`` over that file's rows alone (so totals
    and rates use only that file), quarantine of keys repeated within the
    file, then a merge by (location_key, date).  Files already in the table's
    log are skipped, so a rerun resumes at the first file not loaded.  Pending
    files are prepared and written ``files_per_job`` at a time (default: all
    in one Spark job), each under its own version, which equals loading them
    one after another; every chunk is logged before the next starts, so a
    long backfill keeps its progress.  Rows of repeated keys go to
    ``<table>__quarantine`` with the version of their file, and six validation
    results per file to ``<table>__checks`` (see :func:`file_checks`); those of this
    run also come back in ``details['validation']``.
    """
    table.create_if_absent(T.StructType([T.StructField(S.FILE_NAME, T.StringType())]
                                        + list(S.CLEAN_REPORT_SCHEMA.fields)))
    loaded = table.history().select(F.col("label").alias(S.FILE_NAME))
    pending = (drops.select(S.FILE_NAME, S.FILE_TIME).distinct()
               .join(loaded, S.FILE_NAME, "left_anti"))
    # One short row per pending file: file metadata, not report rows.
    files = [name for _, name in sorted((r[S.FILE_TIME], r[S.FILE_NAME])
                                        for r in pending.collect())]
    step = files_per_job or max(len(files), 1)
    versions, validations = [], []
    for first in range(0, len(files), step):
        chunk_versions, validation = _load_drop_chunk(spark, drops, table, as_of,
                                                      files[first:first + step])
        versions += chunk_versions
        validations.append(validation)
    validation = validations[0] if validations else None
    for more in validations[1:]:
        validation = validation.unionByName(more)
    return LoadResult(details={"versions": versions, "validation": validation,
                               "quarantine_table": table.quarantine_name})


def _load_drop_chunk(spark: SparkSession, drops: DataFrame, table: VersionedTable,
                     as_of: dt.date, files: list[str]) -> tuple[list[int], DataFrame]:
    schema_fields = [S.FILE_NAME, *S.CLEAN_COLUMNS]
    labels = {i + 1: name for i, name in enumerate(files)}
    ranked = spark.createDataFrame([(name, rel) for rel, name in labels.items()],
                                   f"{S.FILE_NAME} string, _load long")
    rows = drops.join(ranked, S.FILE_NAME)
    cleaned = clean_transform(rows, batch_columns=[S.FILE_NAME, "_load"], day_rows=_DAY_ROWS)
    with materialized(cleaned, "drop-files-source") as source:
        mergeable, quarantined = split_repeated(source, ["_load", *MERGE_KEYS], _DAY_ROWS)
        base, batch = table.latest_version(), new_batch()
        table.set_aside(quarantined.withColumn("_version", (F.col("_load") + F.lit(base)).cast("long"))
                        .select(*schema_fields, "_version"), batch)
        # Six short rows per file of the chunk: kept as a small local result, since the
        # materialised source goes away with this block.
        checks = file_checks(source, quarantined, as_of)
        validation = spark.createDataFrame(checks.collect(), checks.schema)
        table.keep_checks(validation, batch)
        # Logged last: a file counts as loaded only once everything about it is stored.
        versions = table.commit_many(mergeable.select(*schema_fields, "_load"), "_load",
                                     "merge", labels, batch)
    return versions, validation


def file_checks(cleaned: DataFrame, quarantined: DataFrame, as_of: dt.date) -> DataFrame:
    """Validation results per ``file_name``: ``check``, ``column_name``, ``n_violations``, ``passed``.

    ``negative``: rows below zero per measure.  ``date_range``: days before 2020 or after
    ``as_of``.  ``repeated_key``: rows quarantined for a location and day that the file repeats.
    """
    day = F.col(S.DATE)
    outside = day.isNotNull() & ~day.between(F.lit(EPOCH_START), F.lit(as_of))
    found = cleaned.select(S.FILE_NAME, F.lit(0).alias("repeated"), outside.cast("int").alias("outside"),
                           *((F.col(c) < 0).cast("int").alias(c) for c in S.NON_NEGATIVE_MEASURES))
    again = quarantined.select(S.FILE_NAME, F.lit(1).alias("repeated"),
                               *(F.lit(0).alias(c) for c in ("outside", *S.NON_NEGATIVE_MEASURES)))
    kinds = [("negative", c, c) for c in S.NON_NEGATIVE_MEASURES]
    kinds += [("date_range", S.DATE, "outside"), ("repeated_key", S.LOCATION, "repeated")]
    results = F.explode(F.array(*(F.struct(F.lit(check).alias("check"), F.lit(column).alias("column_name"),
                                           F.col(value).alias("n_violations")) for check, column, value in kinds)))
    return (found.union(again).groupBy(S.FILE_NAME).agg(*(F.sum(value).alias(value) for _, _, value in kinds))
            .select(S.FILE_NAME, results.alias("_")).select(S.FILE_NAME, "_.*")
            .withColumn("passed", F.col("n_violations") == 0))


def load_csv_folder(spark: SparkSession, folder: str, table: VersionedTable, as_of: dt.date,
                    files_per_job: int | None = None) -> LoadResult:
    """Load every CSV file under ``folder`` into ``table`` as :func:`upsert_drop_files` does.

    Files count by their name below ``folder`` and arrive in order of modification time.  Each
    failed check of a newly loaded file is shown as a warning; none stops the load.
    ``table.checks()`` returns the results of all files loaded so far.
    """
    files = list_csv(spark, folder)
    if table_exists(spark, table.name):  # a rerun reads new files only
        files = files.join(table.history().select(F.col("label").alias(S.FILE_NAME)), S.FILE_NAME, "left_anti")
    paths = [row.path for row in files.select("path").collect()]
    result = upsert_drop_files(spark, read_csv(spark, folder, per_file=True, files=paths), table, as_of, files_per_job)
    validation = result.details["validation"]
    if validation is not None:
        for row in validation.where("not passed").orderBy(S.FILE_NAME, "check", "column_name").collect():
            warnings.warn(f"{row.file_name}: {row.n_violations} rows fail the check {row.check} of {row.column_name}",
                          stacklevel=2)
    return result


def withdraw_drop_file(table: VersionedTable, file_name: str, as_of: dt.date) -> LoadResult:
    """Take a faulty drop file back out of the ``table`` that :func:`upsert_drop_files` loaded it into.

    The new version equals what the other files alone would have left, and is validated.  Later
    loads don't bring the file back.  A name that was never loaded raises ``ValueError``.
    """
    version = table.withdraw(file_name)
    metrics = table.read(version).agg(*_validation_metrics(as_of)).first().asDict()
    result = LoadResult(stages={"left": int(metrics["n_rows"])}, details={"version": version})
    result.non_negative, result.date_range = validation_reports(table.spark, metrics)
    return result


def add_to_history(drops: DataFrame, table: VersionedTable) -> int:
    """Add the files that arrived since the last run to the stored report history; returns its version.

    ``table`` is keyed by :data:`~panelspark.operators.history.PERIOD_KEYS`.  A run adds the periods that new files begin
    and ends those they replace; ended periods never change.  Files count as new if their time is later
    than that of every file seen before.  A run without new files changes nothing.
    """
    schema = history.report_periods(history.arrived_figures(drops)).schema
    table.create_if_absent(schema)
    seen = table.history().where("mode = 'merge'").agg(F.max("label")).first()[0]
    if seen is not None:
        drops = drops.where(F.unix_micros(S.FILE_TIME) > int(seen))
    latest = drops.agg(F.max(F.unix_micros(S.FILE_TIME))).first()[0]
    if latest is None:
        return table.latest_version()
    periods = history.report_periods(history.arrived_figures(drops), None if seen is None else table.read())
    # A table cannot be written from a plan that reads it.
    with materialized(periods, "report-history") as rows:
        return table.commit(rows, "merge", f"{latest:020d}")


def rebuild_metrics(spark: SparkSession, table: VersionedTable, as_of: dt.date) -> LoadResult:
    """Derive totals and rates anew over all rows of ``table`` and store the result as a new version.

    Loads derive them from their own rows alone, so they go stale as the table grows.
    Rows equal in everything else collapse; rows that only share location and day all stay and
    count.  A second run changes nothing, and earlier versions stay readable.
    """
    rebuilt, transformed = observe_validation(clean_transform(table.read()), as_of)
    # A table cannot be written from a plan that reads it.
    with materialized(rebuilt, "rebuilt-metrics") as rows:
        version = table.commit(rows, "overwrite", "rebuilt metrics")
    metrics = transformed.get
    result = LoadResult(stages={"transformed": int(metrics["n_rows"])}, details={"version": version})
    result.non_negative, result.date_range = validation_reports(spark, metrics)
    return result


def etl_encrypted_parquet(spark: SparkSession, raw: DataFrame, base: str, name: str,
                          run_date: dt.date, key: bytes, as_of: dt.date,
                          columns: Sequence[str] | None = None) -> LoadResult:
    """Clean ``raw``, validate, and write it encrypted to ``<base>/<name>_<yyyyMMdd>``.

    Values are encrypted inside the same plan that writes them, one ciphertext per
    row, so no plaintext copy is ever stored; ``decrypt_columns`` restores the columns.  A rerun on the same run date replaces that
    folder only.
    """
    cleaned, transformed = observe_validation(clean_transform(raw), as_of)
    path = write_parquet_dated(encrypt_columns(cleaned, key, columns, together=True), base, name, run_date)
    metrics = transformed.get
    result = LoadResult(stages={"transformed": int(metrics["n_rows"])},
                        details={"path": path})
    result.non_negative, result.date_range = validation_reports(spark, metrics)
    return result


GOLD_TABLES = {
    "top_countries_cases": A.top_countries_cases,
    "top_countries_mortality": A.top_countries_mortality,
    "top_countries_positivity": A.top_countries_positivity,
    "daily_global": A.daily_global,
    "vaccination_trend": A.vaccination_trend,
    "mobility_correlation": A.mobility_correlation,
}


def etl_layered(spark: SparkSession, raw: DataFrame, database: str | None = None
                ) -> DataFrame:
    """Write bronze (raw lines), silver (cleaned) and gold (six analyses) tables.

    Silver is computed from the stored bronze table and gold from the stored
    silver table, so each layer can be rebuilt from the one below.  A rerun
    replaces every layer.  Returns ``(layer, table_name, n_rows)`` per table.
    """
    def qualified(t: str) -> str:
        return t if database is None else f"`{database}`.`{t}`"

    counts = []

    def write(layer: str, name: str, df: DataFrame) -> None:
        observed = Observation(f"{layer}_{name}")
        overwrite_table(df.observe(observed, F.count(F.lit(1)).alias("n_rows")), qualified(name))
        counts.append((layer, name, int(observed.get["n_rows"])))

    write("bronze", "bronze_reports", raw)
    write("silver", "silver_reports", clean_transform(spark.table(qualified("bronze_reports"))))
    silver = spark.table(qualified("silver_reports"))
    for name, analysis in GOLD_TABLES.items():
        write("gold", name, analysis(silver))
    return spark.createDataFrame(counts, "layer string, table_name string, n_rows bigint")
