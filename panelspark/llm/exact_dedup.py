"""Find documents with equal texts by merging runs of digests in rounds.

Documents are dealt to ``RUNS`` runs by a hash of their id.  A run holds each digest
once, with its smallest document and the number of copies.  In every round ``FAN``
neighbouring runs are merged into one, until one remains.  All runs are spread over
the cluster by digest, so no task ever holds a whole run, and a text copied
any number of times is at most one row in each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.selection import text_key
from panelspark.session import checkpoint_root

RUNS, FAN = 64, 8


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def merge_runs(runs: DataFrame, by: list) -> DataFrame:
    """One row for each text of the merged runs: its first document and all its copies."""
    return runs.groupBy(*by).agg(F.min("_least").alias("_least"), F.sum("_copies").alias("_copies"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: the document of its text that stays, and the group's size.

    Texts are equal when they are identical after white space is normalised.  The
    smallest ``doc_id`` of a group stays (documents without an id only if the
    group has no other; of repeated rows one).  ``docs`` needs ``doc_id`` and ``text``;
    other columns are ignored.  NULL and empty texts are one group.
    """
    checkpoint_root(docs.sparkSession)
    text = normalised(F.col("text"))
    # Row numbers tell repeated rows apart; the checkpoint fixes them and keeps
    # texts from being read twice.
    digests = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("_digest"),
        F.octet_length(text).alias("_bytes"),  # equal texts agree in length as well
        text_key().alias("text_key"),
        F.monotonically_increasing_id().alias("_row")).checkpoint()
    runs, key = RUNS, ["_digest", "_bytes"]
    merged = merge_runs(
        digests.withColumn("_run", F.pmod(F.xxhash64("doc_id", "_row"), F.lit(runs)))
        .withColumn("_least", F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row"))
        .withColumn("_copies", F.lit(1)), [*key, "_run"])
    while runs > 1:
        runs //= FAN
        merged = merge_runs(merged, [*key, F.pmod("_run", F.lit(runs)).alias("_run")])
    copied = merged.where("_copies > 1").select(*key, "_least", "_copies")
    return digests.join(copied, key, "left").select(
        "doc_id", F.when(F.col("_copies") > 1, F.col("_least.doc_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("_copies", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("_least._row") == F.col("_row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("_digest")).alias("text_sha256"), "text_key")
