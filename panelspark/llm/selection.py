"""Keep the documents that an operator decided to keep, with all their columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_key() -> Column:
    """Tells rows apart that share a ``doc_id``; NULL and empty texts are the same."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def hashed_sample(rows: DataFrame, key: str, size: int, total: int) -> DataFrame:
    """About ``size`` of ``total`` rows, never more, whose ``key`` hashes lowest; the same in every run.

    Rows that hash too high to be among them are left out first, so that few more than
    ``size`` rows meet in one task.  Where a few keys hold most rows, there may be fewer.
    """
    hashed = F.xxhash64(key)
    share = 1.5 * size / max(total, 1) + 1e-12
    if size >= 1000 and share < 1:  # fewer might fall short by chance
        rows = rows.where(hashed < int(-2 ** 63 + share * 2 ** 64))
    return rows.orderBy(hashed, key).limit(size)


def free_names(docs: DataFrame, *wanted: str) -> list[str]:
    """Names like ``wanted`` that no column of ``docs`` has, in any case."""
    taken = {name.lower() for name in docs.columns}
    found = []
    for name in wanted:
        while name.lower() in taken:
            name = f"_{name}"
        taken.add(name.lower())
        found.append(name)
    return found


def keep_decided(docs: DataFrame, decided: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose row in ``decided`` (``doc_id``, ``text_key``, ``kept``) was kept.

    Rows equal in id and text, NULL counting as empty, are interchangeable: if one of them was
    kept, one stays.  All columns of ``docs`` stay as they are, whatever their names.
    """
    id_name, key_name, rows_name = free_names(docs, "id", "key", "rows")
    verdicts = (decided.groupBy(F.col("doc_id").alias(id_name), F.col("text_key").alias(key_name))
                .agg(F.max("kept").alias("kept"), F.count("*").alias(rows_name))
                .where(~F.col("kept") | (F.col(rows_name) > 1)).checkpoint())
    same = F.col("doc_id").cast("long").eqNullSafe(F.col(id_name)) & (text_key() == F.col(key_name))
    unique = docs.join(verdicts.drop("kept"), same, "left_anti")
    repeated = verdicts.where("kept").drop("kept")
    if repeated.isEmpty():
        return unique
    again = docs.join(repeated, same, "left_semi").withColumn(key_name, text_key())
    return unique.union(again.dropDuplicates(["doc_id", key_name]).drop(key_name))


def with_own_columns(docs: DataFrame, added: list[str], step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step(docs)`` with the columns of ``docs`` alone, where ``step`` adds columns named ``added``.

    Columns of ``docs`` with such names are kept out of its way and come back unchanged.
    """
    clashing = [name for name in docs.columns if name in added]
    others = dict(zip(clashing, free_names(docs, *clashing)))
    done = step(docs.withColumnsRenamed(others))
    return done.select(*(F.col(others.get(name, name)).alias(name) for name in docs.columns))
