"""The operators bound to a folder of ``<table>.parquet`` files, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm import (centroids, exact_dedup, licences, mixing, near_dedup, packing, passages, token_counts, top_k,
                            toxicity, url_filter)

#: Parts of host names that mark sites as unwanted in the labelled URLs.
BLOCKED_NAMES = ["adult", "ads-", "bets", "casino", "pills", "spam"]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels, phrase places and covered notices of every document."""
    found = licences.scan_licences(_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"),
        "score", "spans")


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document tokenized and placed in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"))


def source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents repeated so that small sources weigh more, in random order."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by the rules, else by trees that learn from known unwanted sites."""
    pages = _table(spark, tables_dir, "pages")
    host, _ = url_filter.host_and_path(F.col("url"))
    named = F.greatest(*(F.contains(host, F.lit(name)) for name in BLOCKED_NAMES))
    return url_filter.filter_urls(pages, pages.select("url", named.alias("blocked")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = top_k.quantised(_table(spark, tables_dir, "embeddings"))
    return top_k.top_k(vectors, F.col("vec_id") % 50 == 0)


def toxicity_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document, from a model fitted on the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    model = toxicity.train_severity(docs, _table(spark, tables_dir, "labels"))
    return toxicity.grade_toxicity(docs.select("doc_id", "text"), model).drop("text")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which one of its equal copies stays."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its class of near duplicates and whether it stays."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's cluster among eight, with a digest of the cluster's centroid."""
    clustered = centroids.cluster_vectors(_table(spark, tables_dir, "embeddings"))
    return clustered.withColumn(
        "centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size, what repeated passages took of it, and a digest of what remains."""
    cleaned = passages.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return cleaned.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
