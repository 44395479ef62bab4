"""Grade how toxic texts are with cumulative-link ordinal regression.

A text is the words and word beginnings it holds.  Each has one weight, shared by all
grades; a threshold per grade turns the weighted sum into the chance of reaching that
grade, and the chances add up to the expected severity.  Word beginnings let the
model know inflected forms it has never seen.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelspark.llm.selection import hashed_sample
from panelspark.llm.text import Words, blocks, mixed, word_keys
from panelspark.session import checkpoint_root

#: Labelled documents that the model is fitted on, at most.
SAMPLE_ROWS = 20_000
#: Features kept: those that tell toxic from other documents best.
FEATURES = 4096
#: Fewest sample documents that hold a feature.
LEAST_DOCS = 5
PREFIX_BYTES = (4, 5, 6)
#: Expected severity from which a document counts as toxic.
TOXIC_FROM = 0.3


def feature_keys(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Word numbers and keys: of whole words, and of the first bytes of longer ones."""
    size = words.last - words.first
    found = [(np.arange(len(size)), words.keys)]
    for length in PREFIX_BYTES:
        longer = np.flatnonzero(size > length)
        keys = word_keys(words.low, words.first[longer], np.full(len(longer), length))
        found.append((longer, mixed(keys ^ np.uint64(length))))
    return found


def text_of_word(words: Words) -> np.ndarray:
    return np.repeat(np.arange(len(words.begin) - 1), np.diff(words.begin))


def feature_documents(sample: DataFrame) -> DataFrame:
    """Per feature: how many toxic and how many other documents of the sample hold it."""

    def count(batches):
        for block in blocks(batches, "text"):
            words = Words(block.column("text"))
            text, toxic = text_of_word(words), block.column("toxic").to_numpy(zero_copy_only=False)
            for word, keys in feature_keys(words):
                held = pd.DataFrame({"feature": keys.view(np.int64), "text": text[word]}).drop_duplicates()
                held["toxic_docs"] = toxic[held["text"]].astype(np.int64)
                held["other_docs"] = 1 - held["toxic_docs"]
                yield pa.RecordBatch.from_pandas(
                    held.groupby("feature")[["toxic_docs", "other_docs"]].sum().reset_index(), preserve_index=False)

    return (sample.mapInArrow(count, "feature long, toxic_docs long, other_docs long")
            .groupBy("feature").agg(F.sum("toxic_docs").alias("toxic_docs"), F.sum("other_docs").alias("other_docs")))


def feature_counts(words: Words, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, feature number and places of each feature that a text holds."""
    if not len(features):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    text, cells = text_of_word(words), []
    for word, keys in feature_keys(words):
        at = np.minimum(np.searchsorted(features, keys), len(features) - 1)
        hit = np.flatnonzero(features[at] == keys)
        cells.append(text[word[hit]] * len(features) + at[hit])
    cell, places = np.unique(np.concatenate(cells), return_counts=True)
    return cell // len(features), cell % len(features), places


class SeverityModel:
    """P(grade >= k) = logistic(features . weights - thresholds[k])."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, thresholds: np.ndarray):
        self.features, self.weights, self.thresholds = features, weights, thresholds

    def severity(self, words: Words) -> np.ndarray:
        """Expected grade of each text of a block."""
        text, feature, places = feature_counts(words, self.features)
        total = np.bincount(text, np.log1p(places) * self.weights[feature], len(words.begin) - 1)
        return logistic(total[:, None] - self.thresholds).sum(axis=1)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_grades(text: np.ndarray, feature: np.ndarray, value: np.ndarray, grade: np.ndarray, features: int,
               steps: int = 1000, penalty: float = 1e-5) -> tuple[np.ndarray, np.ndarray]:
    """Weights and rising thresholds of the most likely cumulative-link model, by Adam.

    ``text``, ``feature`` and ``value`` are the non-zero cells of the feature matrix.
    """
    grades = int(grade.max(initial=0))
    # thresholds are a first one and the logarithms of the gaps above it
    point = np.concatenate([np.zeros(features), [2.0], np.zeros(grades - 1)])
    mean, square = np.zeros_like(point), np.zeros_like(point)
    for step in range(1, steps + 1):
        weights, gaps = point[:features], np.exp(point[features + 1:])
        thresholds = point[features] + np.concatenate([[0], np.cumsum(gaps)])
        total = np.bincount(text, value * weights[feature], len(grade))
        reach = logistic(total[:, None] - thresholds)
        edges = np.column_stack([np.ones(len(grade)), reach, np.zeros(len(grade))])
        row = np.arange(len(grade))
        chance = np.maximum(edges[row, grade] - edges[row, grade + 1], 1e-12)
        slope = edges * (1 - edges)
        # derivative of -log(chance) by each P(grade >= k)'s argument
        pull = np.zeros_like(edges)
        pull[row, grade] -= slope[row, grade] / chance
        pull[row, grade + 1] += slope[row, grade + 1] / chance
        pull = pull[:, 1:-1]
        per_threshold = -pull.sum(axis=0)
        above = per_threshold[::-1].cumsum()[::-1]
        slope = np.concatenate([
            np.bincount(feature, value * pull.sum(axis=1)[text], features), above[:1], above[1:] * gaps]) / len(grade)
        slope[:features] += penalty * weights
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        point = point - 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return point[:features], point[features] + np.concatenate([[0], np.cumsum(np.exp(point[features + 1:]))])


def train_severity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, grades: int = 3) -> SeverityModel:
    """Fit on labelled documents (``labels``: ``doc_id``, ``toxic`` 0 or 1).

    Labels say only whether a text is toxic, so toxic texts are graded 1 to ``grades`` by
    how often they use words typical of toxic texts.  Labels that are NULL or
    contradict each other are left out.  Without toxic labels nothing is toxic.

    Of more than ``sample_rows`` labels, toxic and other ones are sampled apart, up to half of the
    rows each, so that a rare class is never missed; thresholds are then moved to the true shares.
    """
    checkpoint_root(docs.sparkSession)
    clear = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
             .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("_most")).where("toxic = _most"))
    clear = clear.select("doc_id", (F.col("toxic") > 0).alias("toxic"))
    labelled = {row.toxic: row["count"] for row in clear.groupBy("toxic").count().collect()}
    few = min(labelled.get(True, 0), labelled.get(False, 0), sample_rows // 2)
    rows_of = {kind: min(number, sample_rows - few) for kind, number in labelled.items()}
    parts = [hashed_sample(clear.where(F.col("toxic") == kind), "doc_id", number, labelled[kind])
             for kind, number in rows_of.items()] or [clear]
    chosen = parts[0].union(parts[-1]) if len(parts) == 2 else parts[0]
    sample = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .join(F.broadcast(chosen), "doc_id")  # bounded by sample_rows
              .groupBy("text").agg(F.max("toxic").alias("toxic")).withColumn("key", F.xxhash64("text")).checkpoint())
    toxic, other = sample.agg(F.coalesce(F.sum(F.col("toxic").cast("long")), F.lit(0)),
                              F.coalesce(F.sum((~F.col("toxic")).cast("long")), F.lit(0))).first()
    nothing = SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.array([40.0]))
    if not toxic or not other:
        return nothing
    share_toxic, share_other = F.col("toxic_docs") / toxic, F.col("other_docs") / other
    share = (F.col("toxic_docs") + F.col("other_docs")) / (toxic + other)
    contrast = F.abs(share_toxic - share_other) / F.sqrt(share * (1 - share) + 1e-6)
    table = (feature_documents(sample).where(F.col("toxic_docs") + F.col("other_docs") >= LEAST_DOCS)
             .withColumn("contrast", contrast).orderBy(F.desc("contrast"), "feature").limit(FEATURES).toPandas())
    if table.empty:
        return nothing
    keys = table["feature"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    features = keys[order]
    typical = (table["toxic_docs"] / toxic > 10 * table["other_docs"] / other).to_numpy()[order]

    def cells(batches):
        for block in blocks(batches, "text"):
            text, feature, places = feature_counts(Words(block.column("text")), features)
            cut = np.searchsorted(text, np.arange(block.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [block.column("key"), block.column("toxic"), pa.ListArray.from_arrays(cut, pa.array(feature.astype(np.int32))),
                 pa.ListArray.from_arrays(cut, pa.array(places.astype(np.int32)))], ["key", "toxic", "feature", "places"])

    rows = sample.mapInArrow(cells, "key long, toxic boolean, feature array<int>, places array<int>").toPandas()
    rows = rows.sort_values("key", ignore_index=True)  # the same order, and so the same model, in every run
    text = np.repeat(np.arange(len(rows)), rows["feature"].map(len))
    feature, places = (np.concatenate(rows[name].to_list()).astype(np.int64) for name in ("feature", "places"))
    uses = np.bincount(text, places * typical[feature], len(rows))
    is_toxic = rows["toxic"].to_numpy(bool)
    cuts = np.unique(np.quantile(uses[is_toxic], np.arange(1, grades) / grades))
    grade = np.where(is_toxic, 1 + np.searchsorted(cuts, uses), 0)
    grade = np.unique(grade, return_inverse=True)[1]  # without gaps
    weights, thresholds = fit_grades(text, feature, np.log1p(places), grade, len(features))
    kept_share = {kind: rows_of[kind] / labelled[kind] for kind in labelled}
    return SeverityModel(features, weights, thresholds + np.log(kept_share[True] / kept_share[False]))


def grade_toxicity(docs: DataFrame, model: SeverityModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """``docs`` with ``severity`` (expected grade, from 0) and ``toxic``.

    Reads whole texts.  A NULL or empty text has no features and is not toxic; columns of
    ``docs`` with these two names are replaced, all others stay, and so do repeated rows.
    """
    docs = docs.drop("severity", "toxic")

    def grade(batches):
        for block in blocks(batches, "text"):
            severity = model.severity(Words(block.column("text")))
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(severity), pa.array(severity >= toxic_from)],
                                             [*block.schema.names, "severity", "toxic"])

    schema = StructType(list(docs.schema)).add("severity", "double").add("toxic", "boolean")
    return docs.mapInArrow(grade, schema)
