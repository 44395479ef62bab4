"""The corpus pipeline on small documents made up for the test."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelspark.llm import mixing, selection, toxicity
from panelspark.session import scratch_dir
from tests.llm.test_llm import text_of, tokenizer

# Columns named like those that stages add or need for themselves.
SCHEMA = ("doc_id long, text string, source string, copy string, toxic string, severity int, cdf int, _source int, _id int, "
          "_key int, kept int, `draws` int, place int, ids int")


def frame(spark, rows):
    return spark.createDataFrame([(*row, "mine", "also mine", *range(9)) for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark):
    rng = random.Random(12)
    rows = [(key, text_of(rng, 40), rng.choice(["a", "b", None])) for key in range(60)]
    rows += [(key + 100, text, source) for key, text, source in rows[:10]]
    rows += [(200, None, "a"), (200, "", "a"), (201, "", None), (202, text_of(rng, 3000), "a")]
    rows += [(key, text_of(rng, 30) + " vile" * 20, "b") for key in range(300, 330)]
    base = scratch_dir(spark, "pipeline-test")
    frame(spark, rows).write.parquet(f"{base}/documents.parquet")
    labels = [(key, int(key >= 300)) for key, _, _ in rows if key != 200]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{base}/labels.parquet")
    return base


def test_stages_keep_columns_and_deliver_every_token(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns
        own = docs.select("copy", "toxic", "severity", "ids").distinct().collect()
        assert [tuple(row) for row in own] == [("mine", "also mine", 0, 8)]
    kept = docs.collect()
    assert {row.doc_id for row in kept} <= {*range(60), *range(100, 110), 200, 201, 202}
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    _, library = tokenizer("word_bpe_49k.json")
    expected = sorted([*library.encode(row.text or "", add_special_tokens=False).ids, 0] for row in kept)
    long, short = [p for p in pieces if p.doc_id == 202], [p for p in pieces if p.doc_id != 202]
    got = [list(p.ids) for p in short]
    firsts = [p for p in long if p.piece == 0]
    for _ in firsts:  # all repetitions of a document are alike
        got.append([token for number in sorted({p.piece for p in long})
                    for token in next(p.ids for p in long if p.piece == number)])
    assert sorted(got) == expected
    for piece in pieces:
        assert piece.length == len(piece.ids) and piece.ids_crc32 == zlib.crc32(np.array(piece.ids, "<u4").tobytes())


def test_the_whole_pipeline_runs_also_without_documents(spark, folder):
    assert corpus_pipeline.run(spark, folder).count() > 0
    nothing = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, nothing, folder).count() == 0


def test_null_and_empty_texts_of_one_document_are_repeats(spark):
    docs = frame(spark, [(1, None, "a"), (1, "", "b"), (2, "x", "a"), (2, "x", "a"), (3, "y", "a")])
    decided = docs.select("doc_id", selection.text_key().alias("text_key"), (F.col("doc_id") != 3).alias("kept"))
    got = selection.keep_decided(docs, decided)
    assert sorted(row.doc_id for row in got.collect()) == [1, 2] and got.columns == docs.columns


def test_large_repetitions_need_no_large_tables(spark):
    docs = frame(spark, [(key, f"text {key}", "rare") for key in range(40)] + [(99, "much " * 400_00, "common")])
    rates = {row.source: row for row in mixing.source_rates(docs, {"rare": 1.0, "common": 1.0}).collect()}
    assert rates["rare"].repetition > 200 and len(rates["rare"].cdf) < 400
    copies = mixing.mix_sources(docs, {"rare": 1.0, "common": 1.0}).where("source = 'rare'").groupBy("doc_id").count()
    mean, spread = copies.agg(F.avg("count"), F.var_samp("count")).first()
    wanted = rates["rare"].repetition  # a Poisson distribution's mean and variance
    assert abs(mean - wanted) < 4 * (wanted / 40) ** 0.5 and 0.4 < spread / wanted < 2


def test_samples_are_the_lowest_hashes_of_any_number_of_rows(spark):
    rows = spark.range(50_000).withColumnRenamed("id", "key")
    for size in (500, 2000, 60_000):
        lowest = rows.orderBy(F.xxhash64("key")).limit(size)
        assert set(selection.hashed_sample(rows, "key", size, 50_000).collect()) == set(lowest.collect())


@pytest.mark.parametrize("rare", [2, 6])
def test_a_rare_class_is_learned(spark, rare):
    """A few toxic documents among thousands, all labelled, far fewer sampled."""
    rng = random.Random(13)
    rows = [(key, text_of(rng, 8), "a") for key in range(4000)]
    rows += [(key, text_of(rng, 8) + " vile spite" * 4, "a") for key in range(5000, 5000 + rare)]
    labels = spark.createDataFrame([(key, int(key >= 5000)) for key, _, _ in rows], "doc_id long, toxic int")
    docs = frame(spark, [*rows, (9000, "vile spite and vile spite again, vile", "a")]).select("doc_id", "text")
    model = toxicity.train_severity(docs, labels, sample_rows=400)
    flagged = {row.doc_id for row in toxicity.grade_toxicity(docs, model).where("toxic").collect()}
    assert len(model.features) > 0 and len(flagged & set(range(4000))) == 0
    if rare > 2:
        assert flagged >= set(range(5000, 5000 + rare))
