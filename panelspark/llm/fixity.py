"""Compare replicas of web archives by hash trees and locate damaged records.

Each archive file has one tree.  Its leaves are record digests; a node covers a
range of byte offsets and hashes what lies below it in order.  Roots are compared
first, and only ranges whose hashes differ are followed down, so sound files
cost one comparison each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.session import checkpoint_root

#: Bytes that the lowest nodes cover, and how many nodes the next one up covers.
RANGE_BYTES, FAN = 1 << 16, 16


def warc_record(uri: Column, body: Column) -> Column:
    """A WARC/1.0 resource record as text; NULL is empty."""
    body = F.coalesce(body, F.lit(""))
    return F.concat(F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: "), F.coalesce(uri, F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
                    F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))


def lay_out(records: DataFrame, order: list[str]) -> DataFrame:
    """Give records of each ``file`` their byte ``offset``, one behind the other in this order.
    Files are of bounded size, as archives are."""
    before = Window.partitionBy("file").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("offset", F.coalesce(F.sum(F.octet_length("record")).over(before), F.lit(0)))


def leaves(records: DataFrame) -> DataFrame:
    """One digest for each place in a file; records at the same place are joined into one."""
    digests = records.select(F.coalesce("file", F.lit("")).alias("file"),
                             F.coalesce("offset", F.lit(-1)).cast("long").alias("node"),
                             F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256).alias("digest"))
    part = lambda at: F.sum(F.conv(F.substring("digest", at, 14), 16, 10).cast("decimal(38,0)"))
    return digests.groupBy("file", "node").agg(
        F.min("digest").alias("digest"), F.count("*").alias("_n"), part(1).alias("_a"), part(15).alias("_b")).select(
        "file", "node", F.when(F.col("_n") == 1, F.col("digest")).otherwise(
            F.sha2(F.concat_ws(":", "_n", "_a", "_b"), 256)).alias("digest"))


def level_above(nodes: DataFrame, width: int) -> DataFrame:
    """Nodes that each cover ``width`` numbers of the level below."""
    children = F.array_sort(F.collect_list(F.struct("node", "digest")))
    return nodes.groupBy("file", F.floor(F.col("node") / width).alias("above")).agg(
        F.sha2(F.to_json(children), 256).alias("digest")).withColumnRenamed("above", "node")


def differing(one: DataFrame, other: DataFrame) -> DataFrame:
    """Nodes that only one side has or whose hashes differ."""
    return (one.withColumnRenamed("digest", "expected")
            .join(other.withColumnRenamed("digest", "found"), ["file", "node"], "full")
            .where(~F.col("expected").eqNullSafe(F.col("found"))))


def audit_replicas(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which two replicas differ: ``file``, ``offset``, ``damage``, both digests.

    Both need ``file``, ``offset`` and ``record`` (text or binary); other columns are ignored.
    ``damage`` is ``changed``, ``missing`` (not in the replica) or ``added``.  A NULL
    file is the file named '', a NULL offset is -1.  Repeated rows count: a record
    held twice at one place differs from the same record held once.
    """
    checkpoint_root(original.sparkSession)
    trees = [[leaves(records).checkpoint()] for records in (original, replica)]
    end = max(tree[0].agg(F.coalesce(F.max("node"), F.lit(0))).first()[0] for tree in trees)
    widths, span = [RANGE_BYTES], RANGE_BYTES
    while span <= end:
        widths.append(FAN)
        span *= FAN
    for tree in trees:
        for width in widths:
            tree.append(level_above(tree[-1], width))
        tree[1:] = [level.checkpoint() if at == 0 else level for at, level in enumerate(tree[1:])]
    found = differing(trees[0][-1], trees[1][-1])
    for depth in range(len(widths) - 1, -1, -1):
        parents = found.select("file", F.col("node").alias("_parent"))
        below = [tree[depth].withColumn("_parent", F.floor(F.col("node") / widths[depth]))
                 .join(parents, ["file", "_parent"], "left_semi").drop("_parent") for tree in trees]
        found = differing(*below)
    damage = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "added").otherwise("changed")
    return found.select("file", F.col("node").alias("offset"), damage.alias("damage"), "expected", "found")
