"""Turn raw documents into packed training sequences.

Each stage works on all documents that the one before it kept.  ``run`` writes a
stage's result as Parquet under the session's shared checkpoint folder and
reads it again for the next, so a lost executor never sets the pipeline back by more
than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from panelspark.llm import exact_dedup, mixing, near_dedup, packing, toxicity
from panelspark.llm.selection import keep_decided, with_own_columns
from panelspark.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a model fitted on the labelled ones doesn't grade as toxic.

    NULL and empty texts stay, repeated rows are judged alike.
    """
    model = toxicity.train_severity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return with_own_columns(docs, ["severity", "toxic"],
                            lambda own: toxicity.grade_toxicity(own, model).where("not toxic"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text; NULL and empty texts are one."""
    return keep_decided(docs, exact_dedup.exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates; repeated rows are one document."""
    return keep_decided(docs, near_dedup.near_duplicates(docs))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, in random order; NULL is a source of its own."""
    return with_own_columns(docs, ["copy", "repetition", "shuffle_key"], mixing.mix_sources)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 2048 tokens.

    One row per piece of a document, with its token ids; every repetition is placed.
    """
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), with_ids=True)


STAGES = [("toxicity", drop_toxic), ("exact dedup", drop_exact_copies), ("near dedup", drop_near_copies),
          ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces with their token ids.

    An empty table gives no pieces.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
