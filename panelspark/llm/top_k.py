"""Exact top-k inner-product search over vectors bucketed by length.

Vectors of similar length share a bucket, cut into blocks of bounded size.  A first
look at the longest vectors gives every query a score that its k-th result must
reach.  Against a block this becomes a local cosine threshold: above 1 the
block is skipped and the query is not even sent there; when high, only vectors whose
value in the query's strongest coordinate can reach it are looked at; otherwise
only those long enough.  What remains is multiplied out exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelspark.session import checkpoint_root

BLOCK_ROWS = 4096
SEED_ROWS = 1024
#: Vectors whose lengths differ by less than this factor share a bucket.
STEP = 1.05
#: From this local cosine on, coordinates prune better than lengths.
COORDINATE_COSINE = 0.7


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``floor(scale * x)`` of every component; vectors that are NULL or
    have NULL or non-finite components are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("vector"))


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products; floating point is used only where it is exact."""
    if not queries.size or not vectors.size:
        return np.zeros((len(queries), len(vectors)), np.int64)
    bound = float(np.abs(queries).max()) * float(np.abs(vectors).max()) * queries.shape[1]
    if bound < 2.0 ** 53:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return queries @ vectors.T


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), np.int64).reshape(len(column), -1)


def _best(scores: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int):
    """Per row of scores the k highest, ties to smaller ids; ``own`` entries don't count.
    Returns row and column numbers.  Columns must be in order of ids."""
    worst = np.iinfo(np.int64).min
    scores = np.where(own, worst, scores)
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k]
        row, column = np.nonzero((scores >= least[:, None]) & (scores > worst))
    else:
        row, column = np.nonzero(scores > worst)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def search_block(queries: pd.DataFrame, block: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best of one block for each query, leaving out what cannot reach ``least``."""
    block = block.sort_values(["vec_id", "row"])
    vectors, ids, rows = _matrix(block["vector"]), block["vec_id"].to_numpy(), block["row"].to_numpy()
    norms, wanted = block["norm"].to_numpy(), _matrix(queries["vector"])
    own, length = queries["row"].to_numpy(), np.maximum(queries["norm"].to_numpy(), 1e-9)
    least = queries["least"].to_numpy()
    cosine = least / (length * max(norms.max(), 1e-9)) - 1e-9
    found = []

    def look(some: np.ndarray, among: np.ndarray) -> None:
        scores = products(wanted[some], vectors[among])
        row, column = _best(scores, own[some][:, None] == rows[among], ids[among], k)
        found.append(pd.DataFrame({"query_row": own[some][row], "vec_id": ids[among][column],
                                   "row": rows[among][column], "score": scores[row, column]}))

    by_coordinate = (cosine >= COORDINATE_COSINE) & (cosine <= 1)
    unit = vectors / np.maximum(norms, 1e-9)[:, None]
    for query in np.flatnonzero(by_coordinate):
        # Both unit vectors lie within the angle of the threshold, which bounds how far
        # they differ in any one coordinate.
        direction = wanted[query] / length[query]
        focus = np.abs(direction).argmax()
        angle, at = np.arccos(cosine[query]), np.arccos(np.clip(direction[focus], -1, 1))
        low, high = np.cos(min(np.pi, at + angle)) - 1e-9, np.cos(max(0.0, at - angle)) + 1e-9
        look(np.array([query]), np.flatnonzero((unit[:, focus] >= low) & (unit[:, focus] <= high)))
    rest = np.flatnonzero(cosine < COORDINATE_COSINE)
    for some in np.array_split(rest, -(-len(rest) // 256) or 1):
        if len(some):
            look(some, np.flatnonzero(norms * length[some].max() >= least[some].min() - 1e-6))
    return pd.concat(found) if found else pd.DataFrame(columns=["query_row", "vec_id", "row", "score"])


def top_k(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """For every vector where ``is_query`` holds, its ``k`` highest inner products with all
    other vectors: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``vectors`` needs ``vec_id`` and ``vector`` (array of longs); ties go to the
    smaller ``vec_id``.  Only vectors of as many components are compared.  Rows stand
    for themselves: a repeated row is a candidate for its twin, and repeated query
    rows are each answered.  A query with fewer than ``k`` others gets all of them.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    base = (vectors.select("vec_id", "vector", F.sqrt(square).alias("norm"), F.size("vector").alias("parts"),
                           is_query.alias("is_query"), F.monotonically_increasing_id().alias("row"))
            .withColumn("bucket", F.floor(F.log(F.greatest("norm", F.lit(1.0))) / F.lit(np.log(STEP))))
            .checkpoint())
    # A row for each number of components and length bucket: log-scaled, so few at any size.
    buckets = base.groupBy("parts", "bucket").agg(
        F.count("*").alias("rows"), F.sum(F.col("is_query").cast("long")).alias("queries"),
        F.max("norm").alias("longest")).collect()
    if not buckets:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    blocks = spark.createDataFrame(
        [(b.parts, b.bucket, 1 + b.rows // BLOCK_ROWS, b.longest) for b in buckets],
        "parts int, bucket long, blocks long, longest double")
    queries_of: dict[int, int] = {}
    for b in buckets:
        queries_of[b.parts] = queries_of.get(b.parts, 0) + (b.queries or 0)
    groups = spark.createDataFrame([(parts, 1 + n // BLOCK_ROWS) for parts, n in queries_of.items()],
                                   "parts int, groups long")
    common = max(buckets, key=lambda b: b.rows).parts
    seeds = base.where(F.col("parts") == common).orderBy(F.desc("norm"), "row").limit(SEED_ROWS).toPandas()
    seed_vectors, seed_rows = _matrix(seeds["vector"]), seeds["row"].to_numpy()

    def reach(batches):
        for batch in batches:
            batch["least"] = -np.inf
            same = (batch["parts"] == common).to_numpy()
            if same.any() and len(seed_rows) > k:
                scores = products(_matrix(batch["vector"][same]), seed_vectors).astype(np.float64)
                scores[batch["row"].to_numpy()[same][:, None] == seed_rows] = -np.inf
                batch.loc[same, "least"] = np.partition(scores, -k, axis=1)[:, -k]
            yield batch

    kept = ["vec_id", "vector", "norm", "parts", "row"]
    queries = (base.where("is_query").select(*kept)
               .mapInPandas(reach, "vec_id long, vector array<long>, norm double, parts int, row long, least double")
               .join(groups, "parts").withColumn("group", F.pmod(F.xxhash64("row"), "groups")).drop("groups"))
    queries = queries.checkpoint()
    sent = (queries.join(blocks, "parts")
            .where(F.col("norm") * F.col("longest") * (1 + 1e-9) >= F.col("least"))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    key = ["parts", "bucket", "block", "group"]
    # A block goes only to groups that still have queries for it.
    dealt = (base.select(*kept, "bucket").join(blocks, ["parts", "bucket"])
             .withColumn("block", F.pmod(F.xxhash64("row"), "blocks")).join(sent.select(*key).distinct().toDF(*key), key[:3]))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame(columns=["query_row", "vec_id", "row", "score"])
        return search_block(left, right, k)

    best = (sent.select(*key, "row", "vector", "norm", "least").groupBy(*key)
            .cogroup(dealt.select(*key, "row", "vec_id", "vector", "norm").groupBy(*key))
            .applyInPandas(search, "query_row long, vec_id long, row long, score long"))
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .join(queries.select(F.col("row").alias("query_row"), F.col("vec_id").alias("query_id")), "query_row")
            .select("query_id", "rank", "vec_id", "score"))
