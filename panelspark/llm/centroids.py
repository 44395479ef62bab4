"""k-means over integer vectors, with exact results.

The starting centroids serve as pivots.  A vector's distances to them, measured once and
kept, place it as the apex of a simplex over the pivots: coordinates in the space that the
pivots span, and its height above it.  Two apexes with both heights on the same side are
no farther apart than the vectors themselves, and with the heights on opposite sides no
nearer.  These bounds rule out most centroids; the distances to the others are then compared
exactly, in integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelspark.llm.top_k import products, quantised
from panelspark.session import checkpoint_root

#: A pivot must stand this far above the others, relative to its distance, to be of use.
LEAST_HEIGHT = 0.02
MOST_PIVOTS = 16
#: Rounding errors of the bounds stay far below this share of the squared distances.
SLACK = 1e-6
#: Beyond this a squared distance might not fit a 64-bit integer.
LARGEST = 1 << 27
VECTOR_ROWS = 4096


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer vectors, one row for each of ``left``."""
    return (left * left).sum(1)[:, None] + (right * right).sum(1) - 2 * products(left, right)


class Simplex:
    """Pivots, and the apex of any vector above them."""

    def __init__(self, points: np.ndarray):
        self.pivots, self.corners = points[:1], np.zeros((1, 0))
        for point in points[1:]:
            if len(self.pivots) == MOST_PIVOTS:
                break
            apex = self.apexes(point[None])[0]
            if apex[-1] > LEAST_HEIGHT * np.sqrt((apex ** 2).sum()):
                self.corners = np.vstack([np.pad(self.corners, ((0, 0), (0, 1))), apex])
                self.pivots = np.vstack([self.pivots, point])

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of each vector from its distances to the pivots; the last is its height."""
        squares = squared_distances(vectors, self.pivots).astype(np.float64)
        base = self.corners[1:]
        if not len(base):
            return np.sqrt(squares)
        known = (squares[:, :1] - squares[:, 1:] + (base ** 2).sum(1)) / 2
        within = np.linalg.solve(base, known.T).T
        height = np.sqrt(np.maximum(squares[:, 0] - (within ** 2).sum(1), 0))
        return np.hstack([within, height[:, None]])


def bounds(apexes: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bound of the squared distance of each vector to each centroid."""
    within = ((apexes[:, None, :-1] - centres[:, :-1]) ** 2).sum(2)
    slack = SLACK * (1 + (apexes ** 2).sum(1)[:, None] + (centres ** 2).sum(1))
    heights, others = apexes[:, -1:], centres[:, -1]
    return within + (heights - others) ** 2 - slack, within + (heights + others) ** 2 + slack


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, simplex: Simplex
            ) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to the nearest centroid; ties go to the smaller number."""
    low, high = bounds(apexes, simplex.apexes(centroids))
    possible = low <= high.min(1)[:, None]
    cluster = np.zeros(len(vectors), np.int64)
    distance = np.full(len(vectors), np.iinfo(np.int64).max)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, number])
        found = squared_distances(vectors[rows], centroid[None])[:, 0]
        nearer = found < distance[rows]
        cluster[rows[nearer]], distance[rows[nearer]] = number, found[nearer]
    return cluster, distance


def _matrix(column: pa.Array, kind) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _pieces(batches):
    for batch in batches:
        for at in range(0, batch.num_rows, VECTOR_ROWS):
            yield batch.slice(at, VECTOR_ROWS)


def _list(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel(), kind))


def _start(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors first in order of the hash of seed and id."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(order, "vector").limit(k).select("vector").collect()
    return np.array([row.vector for row in rows], np.int64)


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, scale: int = 1024,
                    dimensions: int = 64) -> DataFrame:
    """Cluster ``vectors`` (``vec_id``, ``embedding``) by ``rounds`` of k-means.

    Components become ``floor(scale * x)``.  Centroids are componentwise floors of exact means;
    empty clusters keep theirs.  One row per vector: ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over its cluster and over all; NULL if
    beyond 64 bits) and ``centroid``, the final centroid's components.

    Left out are vectors that are NULL, have another number of components or a NULL or non-finite
    one, and those with components too large for distances in 64 bits (beyond 2**27 after
    scaling).  Repeated rows stand for themselves.  With fewer than ``k`` vectors there are as many
    clusters as vectors; with none, no rows.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    small = F.forall("vector", lambda x: x.between(-LARGEST, LARGEST))
    whole = quantised(vectors, scale).where((F.size("vector") == dimensions) & small)
    centroids = _start(whole, k, seed)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
                                         "centroid array<long>")
    simplex = Simplex(centroids)

    def place(batches):
        for batch in _pieces(batches):
            apexes = simplex.apexes(_matrix(batch.column("vector"), np.int64))
            yield pa.RecordBatch.from_arrays([*batch.columns, _list(apexes, pa.float64())], ["vec_id", "vector", "apex"])

    # Distances to the pivots are measured once; every round reads what they gave.
    placed = whole.select("vec_id", F.col("vector").cast("array<int>").alias("vector")).mapInArrow(
        place, "vec_id long, vector array<int>, apex array<double>").checkpoint()

    def assigned(batches, centroids):
        for batch in _pieces(batches):
            rows = _matrix(batch.column("vector"), np.int64)
            yield batch, rows, *nearest(rows, _matrix(batch.column("apex"), np.float64), centroids, simplex)

    for _ in range(rounds):
        def sums(batches, centroids=centroids):
            total = np.zeros((len(centroids), dimensions + 1), np.int64)
            for _, rows, cluster, _ in assigned(batches, centroids):
                for number in np.unique(cluster):
                    members = rows[cluster == number]
                    total[number] += np.append(members.sum(0), len(members))
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), _list(total, pa.int64())],
                                             ["cluster", "total"])

        parts = placed.mapInArrow(sums, "cluster int, total array<long>").select("cluster", F.posexplode("total"))
        total = np.zeros((len(centroids), dimensions + 1), np.int64)
        # As many numbers as the centroids have, whatever the number of vectors.
        for cluster, at, value in parts.groupBy("cluster", "pos").agg(F.sum("col")).collect():
            total[cluster, at] = value
        count = total[:, -1:]
        moved = np.where(count > 0, total[:, :-1] // np.maximum(count, 1), centroids)
        if (moved == centroids).all():
            break  # further rounds would repeat this one
        centroids = moved

    def final(batches, centroids=centroids):
        for batch, _, cluster, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    result = placed.mapInArrow(final, "vec_id long, cluster int, distance long")
    inertia = {row.cluster: row.inertia for row in
               result.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")).collect()}
    every = None if None in inertia.values() or sum(inertia.values()) >= 1 << 63 else sum(inertia.values())
    clusters = spark.createDataFrame(
        [(number, inertia[number], every, centroids[number].tolist()) for number in inertia],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return result.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
