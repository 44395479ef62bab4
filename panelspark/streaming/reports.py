"""Streaming jobs over a folder of report drop files.

Drop files sit under one folder (``feedNN/reports_yyyyMMdd.csv``), each a CSV
file with a header.  The stream picks them up in order of modification time,
``files_per_batch`` per micro-batch (default one, so each micro-batch is one
file and "earlier file" is well defined).  Every row carries the file's name
relative to the folder and its modification time, from the file source's
metadata column, so no per-row Python is involved in reading.

State lives in Spark's state store under the query's checkpoint, one
checkpoint per target table: a restart resumes after the last committed
micro-batch, and the file source never reads a committed file twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from panelspark import schema as S
from panelspark.functions.rates import guarded_rate
from panelspark.operators.clean import clean_rows
from panelspark.session import session_setting
from panelspark.sources.files import relative_name
from panelspark.sources.tables import table_exists
from panelspark.streaming import state as running_state

cloudpickle.register_pickle_by_value(running_state)

KEPT_COLUMNS = (S.FILE_NAME, S.FILE_TIME, *S.REPORT_COLUMNS, S.POSITIVITY_RATE)
_DAILY_SUMS = f"{S.LOCATION} string, {S.FILE_TIME} timestamp, {S.FILE_NAME} string, {S.DATE} date, {S.NEW_CONFIRMED} long"
_DAILY_TOTALS = f"{S.LOCATION} string, {S.FILE_NAME} string, {S.DATE} date, {S.TOTAL_CASES} long, {S.IS_LATE} boolean"


def read_drops(spark: SparkSession, folder: str, schema: T.StructType = S.RAW_REPORT_SCHEMA,
               files_per_batch: int | None = 1, max_file_age: str = "365000d") -> DataFrame:
    """Stream the CSV drop files under ``folder`` with a fixed schema.

    Adds ``file_name`` (path relative to ``folder``) and ``file_time`` (the
    file's modification time).  A header that does not match the schema's
    names fails the stream instead of mislabelling values.  Empty text reads
    as NULL.  Files older than ``max_file_age`` relative to the newest file
    seen are ignored by Spark's file source; the default, a thousand years, keeps
    every file whatever modification time it was copied or restored with.
    """
    reader = (spark.readStream.schema(schema)
              .option("header", True)
              .option("enforceSchema", False)
              .option("mode", "FAILFAST")
              .option("recursiveFileLookup", True)
              .option("pathGlobFilter", "*.csv")
              .option("maxFileAge", max_file_age))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.csv(folder)
    return stream.select(relative_name(folder).alias(S.FILE_NAME),
                         F.col("_metadata.file_modification_time").alias(S.FILE_TIME),
                         *schema.fieldNames())


def clean_stream(stream: DataFrame) -> DataFrame:
    """Stateless per-row cleaning of streamed reports plus ``test_positivity_rate``.

    The same expressions as the batch cleaning: day parsed (NULL when
    invalid), NULL counts and mobility values 0, NULL location or country
    ``'Unknown'``.
    """
    cleaned = clean_rows(stream)
    return cleaned.withColumn(S.POSITIVITY_RATE,
                              guarded_rate(S.NEW_CONFIRMED, S.NEW_TESTED))


def dedup_stream(cleaned: DataFrame, watermark_delay: str | None = None) -> DataFrame:
    """Drop rows equal in every report column to a row already kept.

    Without a watermark every distinct row stays in the state store, so
    repeats are caught however late they come.  With ``watermark_delay`` (for
    example ``"30 days"``) the report day (for undated rows and days after the
    file's arrival, its arrival time) drives an event-time watermark: a row's state is kept until the
    watermark passes its day plus the delay, and rows dated before the
    previous micro-batch's watermark are discarded, repeats and corrections
    alike.  ``cleaned`` must carry ``file_time``.
    """
    keys = list(S.REPORT_COLUMNS)
    if watermark_delay is None:
        return cleaned.dropDuplicates(keys)
    # No report is later than its file: a mistyped future day would push the watermark past all rows to come.
    event_time = F.least(F.col(S.DATE).cast("timestamp"), F.col(S.FILE_TIME))
    timed = cleaned.withColumn("_event_time", event_time)
    return (timed.withWatermark("_event_time", watermark_delay)
            .dropDuplicatesWithinWatermark(keys).drop("_event_time"))


def daily_totals(kept: DataFrame) -> DataFrame:
    """Per location, file and day of the streamed rows: running ``total_cases`` and ``is_late``.

    Spark has no analytic windows on streams, so the running sum is kept in
    per-location state (see :mod:`panelspark.streaming.state`), two numbers each.  Every task
    first sums its rows by location, file and day, so a busy location costs the state
    step a row per day, however many rows it has.

    The state function walks the files of a micro-batch in arrival order, so any
    number of whole files may share one.
    """
    sums = kept.select(S.LOCATION, S.FILE_TIME, S.FILE_NAME, S.DATE, S.NEW_CONFIRMED).mapInPandas(
        running_state.daily_sums, _DAILY_SUMS)
    return sums.groupBy(S.LOCATION).applyInPandasWithState(
        running_state.running_totals, _DAILY_TOTALS, running_state.STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def with_daily_totals(kept: DataFrame, totals: DataFrame) -> DataFrame:
    """Kept rows with the total of their location, file and day, ``mortality_rate`` and ``is_late``.

    Rows whose file has no totals yet are left out until it has.
    """
    ours = totals.toDF(*(f"_{name}" for name in totals.columns))
    same = ((F.col(S.LOCATION) == F.col(f"_{S.LOCATION}")) & (F.col(S.FILE_NAME) == F.col(f"_{S.FILE_NAME}"))
            & F.col(S.DATE).eqNullSafe(F.col(f"_{S.DATE}")))
    total, late = F.col(f"_{S.TOTAL_CASES}"), F.col(f"_{S.IS_LATE}")
    return kept.join(ours, same).select(
        S.FILE_NAME, *S.REPORT_COLUMNS, total.alias(S.TOTAL_CASES),
        F.when(~late, guarded_rate(S.NEW_DECEASED, f"_{S.TOTAL_CASES}")).alias(S.MORTALITY_RATE), S.POSITIVITY_RATE,
        late.alias(S.IS_LATE))


_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_CHECKPOINT_FILES = "spark.sql.streaming.checkpointFileManagerClass"
_BY_FILE_SYSTEM = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def _checkpoint_files(spark: SparkSession, checkpoint: str) -> str | None:
    """How to write the checkpoint's files; None leaves it to the session.

    On local and mounted folders Spark's default starts several processes for each of the many
    small files that a micro-batch writes, which takes longer than the work on a small drop file.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(checkpoint)
    scheme = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme()
    return _BY_FILE_SYSTEM if scheme == "file" and spark.conf.get(_CHECKPOINT_FILES, None) is None else None


def _start(writer, spark: SparkSession, checkpoint: str, state_partitions: int | None, start):
    # A stream fixes its number of state partitions when it first starts (the
    # session's shuffle partitions, kept in the checkpoint); set it for the
    # start only, so batch jobs keep the session's own setting.
    value = None if state_partitions is None else str(state_partitions)
    with (session_setting(spark, "spark.sql.shuffle.partitions", value),
          session_setting(spark, _CHECKPOINT_FILES, _checkpoint_files(spark, checkpoint))):
        query = start(writer)
        # The stream sets up its sources, and the log of files they have read, after it has started.
        while query.isActive and query.status["message"].startswith("Initializing"):
            time.sleep(0.01)
        return query


DRAIN = {"availableNow": True}


def to_table(stream: DataFrame, table: str, checkpoint: str, output_mode: str = "append",
             state_partitions: int | None = None, trigger: dict | None = None
             ) -> StreamingQuery:
    """Append a stream to the named table, with its own checkpoint.

    By default (``trigger`` None) every file present when the query starts is
    processed and the query stops; run it again later to pick up new files.
    Pass e.g. ``{"processingTime": "1 minute"}`` to keep it running.
    ``state_partitions`` sizes the state of stateful steps on first start
    (default: the session's shuffle partitions); a restart keeps the
    checkpoint's number.
    """
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or DRAIN)))
    return _start(writer, stream.sparkSession, checkpoint, state_partitions, lambda w: w.toTable(table))


def to_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append", state_partitions: int | None = None,
               trigger: dict | None = None) -> StreamingQuery:
    """Hand each micro-batch to ``handler(batch_df, batch_id)``; triggers as :func:`to_table`."""
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(handler)
              .trigger(**(trigger or DRAIN)))
    return _start(writer, stream.sparkSession, checkpoint, state_partitions, lambda w: w.start())


def beside(table: str, suffix: str) -> str:
    """The name of a table kept beside ``table``."""
    return f"{table[:-1]}{suffix}`" if table.endswith("`") else table + suffix


def ingest_to_table(spark: SparkSession, folder: str, table: str, checkpoint: str,
                    state_partitions: int | None = None, files_per_batch: int | None = 1,
                    watermark_delay: str | None = None, trigger: dict | None = None
                    ) -> list[StreamingQuery]:
    """Drop files → clean → drop repeats → append, with running totals per location.

    Two streams, each with its own checkpoint: one appends every kept row to
    ``<table>__rows``, the other follows that table and appends the totals of each
    location, file and day to ``<table>__totals``.  Written rows are never revised.
    Read both together with :func:`ingested`.

    Without a ``trigger`` this returns once all files present are in both tables; with
    one, both streams keep running.
    """
    rows, totals = beside(table, "__rows"), beside(table, "__totals")
    kept = dedup_stream(clean_stream(read_drops(spark, folder, files_per_batch=files_per_batch)), watermark_delay)
    # The second stream needs a table to follow before the first has written any row.  It must hold
    # no file by then, or the stream would list files instead of reading the first one's commits.
    if not table_exists(spark, rows):
        spark.catalog.createTable(rows, source="parquet", schema=kept.select(*KEPT_COLUMNS).schema)
    queries = []
    # The first stream leaves many small files. Looking each up in a task of its own takes longer than reading them.
    with session_setting(spark, _LISTING_TASKS, str(spark.sparkContext.defaultParallelism)):
        for name, start in ((rows, lambda: kept.select(*KEPT_COLUMNS)),
                            (totals, lambda: daily_totals(spark.readStream.table(rows)))):
            queries.append(to_table(start(), name, f"{checkpoint}/{'rows' if name == rows else 'totals'}",
                                    state_partitions=state_partitions, trigger=trigger))
            if trigger is None:
                queries[-1].awaitTermination()
    return queries


def ingested(spark: SparkSession, table: str) -> DataFrame:
    """What :func:`ingest_to_table` has loaded so far, one row per kept report row."""
    return with_daily_totals(spark.table(beside(table, "__rows")), spark.table(beside(table, "__totals")))


def replace_path(path: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler that replaces ``path`` with each batch.

    Meant for complete-mode aggregates, whose every batch is the whole
    current result: a replayed batch simply writes the same result again.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return handle


def daily_global_updates(spark: SparkSession, folder: str, files_per_batch: int | None = None
                         ) -> DataFrame:
    """Streaming worldwide Σ new cases and Σ new deaths per day over distinct rows.

    The sums do not depend on which copy of a repeated row is kept, so any
    number of files may share a micro-batch.  The state holds one row per
    day; run it in complete mode with :func:`replace_path` to keep the
    current result in one folder.
    """
    kept = dedup_stream(clean_stream(read_drops(spark, folder, files_per_batch=files_per_batch)))
    return kept.groupBy(S.DATE).agg(
        F.sum(S.NEW_CONFIRMED).cast("long").alias("global_new_cases"),
        F.sum(S.NEW_DECEASED).cast("long").alias("global_new_deaths"))


def file_audit_handler(path: str) -> Callable[[DataFrame, int], None]:
    """A micro-batch handler recording rows read per file under ``path/batch_id=<id>``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy(S.FILE_NAME, S.FILE_TIME).agg(F.count(F.lit(1)).alias("n_rows"))
         .write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}"))
    return handle


def file_counts(spark: SparkSession, audit_path: str, kept_rows: DataFrame) -> DataFrame:
    """Per file: rows read, rows kept after repeat removal, kept rows flagged late."""
    read = (spark.read.parquet(audit_path).groupBy(S.FILE_NAME, S.FILE_TIME)
            .agg(F.sum("n_rows").cast("long").alias("n_rows")))
    kept = kept_rows.groupBy(S.FILE_NAME).agg(
        F.count(F.lit(1)).alias("n_kept"),
        F.count_if(F.col(S.IS_LATE)).cast("long").alias("n_late"))
    return (read.join(kept, S.FILE_NAME, "left")
            .select(S.FILE_NAME, S.FILE_TIME, "n_rows",
                    F.coalesce("n_kept", F.lit(0)).cast("long").alias("n_kept"),
                    F.coalesce("n_late", F.lit(0)).cast("long").alias("n_late")))
