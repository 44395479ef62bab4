"""Mix sources to target weights by drawing how often each document repeats.

A source that should make up share *w* of the output but has share *s* of the
input is to be repeated *w / s* times on average.  Each document's number of copies
is drawn from a Poisson distribution with that mean, by inverting the
distribution at a number hashed from the document and a seed: no state, no
second pass, and the same draw when a task runs again.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.selection import free_names
from panelspark.session import checkpoint_root

#: Sources up to this number are sent to every executor; more are joined by shuffling.
FEW_SOURCES = 10_000


#: Larger means are drawn as sums of draws with equal means up to this one, which keeps each table short.
LARGEST_MEAN = 64.0


def poisson_cdf(mean: float) -> list[float]:
    """P(copies <= k) for k = 0, 1, ... up to where the rest is below 1e-15."""
    if mean <= 0:
        return [1.0]
    k = np.arange(int(mean + 12 * math.sqrt(mean) + 25))
    log_factorial = np.array([math.lgamma(n + 1) for n in k])
    return np.cumsum(np.exp(k * math.log(mean) - mean - log_factorial)).tolist()


def source_rates(docs: DataFrame, weights: Mapping[str | None, float] | None = None,
                 flatten: float = 0.5, epochs: float = 1.0) -> DataFrame:
    """Per source: its characters, target share, mean repetition, and the distribution of each
    of the ``draws`` that add up to a document's copies.

    ``weights`` maps sources to relative weights; sources it leaves out get 0.
    Without it a source weighs its characters to the power ``flatten``.  The
    output has ``epochs`` times the characters of the input, in the mean.
    """
    sizes = docs.groupBy("source").agg(
        F.sum(F.greatest(F.length(F.coalesce("text", F.lit(""))), F.lit(1))).alias("chars"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("chars", F.lit(float(flatten))))
    else:
        given = docs.sparkSession.createDataFrame(
            [(source, float(weight)) for source, weight in weights.items()], "name string, weight double")
        weighed = (sizes.join(given, F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
                   .fillna(0.0, ["weight"]))
    weighed = weighed.checkpoint()
    chars, weight = weighed.agg(F.sum("chars"), F.sum("weight")).first()

    def rates(batches):
        for batch in batches:
            batch["share"] = batch["weight"] / weight if weight else 0.0
            batch["repetition"] = epochs * chars * batch["share"] / batch["chars"]
            batch["draws"] = np.maximum(np.ceil(batch["repetition"] / LARGEST_MEAN), 1).astype(np.int32)
            batch["cdf"] = (batch["repetition"] / batch["draws"]).map(poisson_cdf)
            yield batch[["source", "chars", "share", "repetition", "draws", "cdf"]]

    return weighed.mapInPandas(
        rates, "source string, chars long, share double, repetition double, draws int, cdf array<double>")


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None,
                flatten: float = 0.5, epochs: float = 1.0, seed: int = 0) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights, in random order.

    Returns the columns of ``docs`` plus ``copy`` (from 0), ``repetition`` (the mean of the
    document's source) and ``shuffle_key``, by which the output is dealt and
    sorted; columns of ``docs`` with these names are replaced.  ``docs`` needs
    ``doc_id``, ``text`` and ``source``.  NULL is a source of its own; empty texts
    count as one character.  Equal rows draw the same number of copies.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("copy", "repetition", "shuffle_key")
    source, own, draws, cdf, place = free_names(docs, "rate_source", "own_hash", "draws", "cdf", "place")
    rates = source_rates(docs, weights, flatten, epochs).select(
        F.col("source").alias(source), "repetition", F.col("draws").alias(draws), F.col("cdf").alias(cdf)).checkpoint()
    if rates.count() <= FEW_SOURCES:
        rates = F.broadcast(rates)  # short rows, whatever the repetition

    def drawn(number):
        """Copies by one draw: how much of the distribution lies below a number hashed from the document."""
        hashed = F.when(number == 0, F.col(own)).otherwise(F.xxhash64(own, number))
        chance = F.shiftrightunsigned(hashed, 11) * F.lit(2.0 ** -53)
        return F.size(F.filter(cdf, lambda below: below <= chance))

    copies = F.when(F.col(draws) == 1, drawn(F.lit(0))).otherwise(F.aggregate(
        F.sequence(F.lit(0), F.col(draws) - 1), F.lit(0), lambda total, number: total + drawn(number)))
    key = F.xxhash64(F.lit(~seed), "doc_id", "text", "copy")
    return (docs.withColumn(own, F.xxhash64(F.lit(seed), "doc_id", "text"))
            .join(rates, F.col("source").eqNullSafe(F.col(source)))
            .select(*docs.columns, "repetition",
                    F.posexplode(F.array_repeat(F.lit(0), copies)).alias("copy", place))
            .drop(place).withColumn("shuffle_key", key)
            .repartition("shuffle_key").sortWithinPartitions("shuffle_key"))
