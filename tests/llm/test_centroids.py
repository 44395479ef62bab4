"""Clusters against k-means in plain Python integers."""

import hashlib
import math
import random

import numpy as np
import pytest

from panelspark.llm import centroids as C

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, k, rounds, seed=3):
    vectors = [(key, [math.floor(1024 * x) for x in vector]) for key, vector in rows]
    vectors.sort(key=lambda v: (hashlib.sha256(f"{seed}:{v[0]}".encode()).hexdigest(), v[1]))
    centres = [v for _, v in vectors[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, centre)), number) for number, centre in enumerate(centres))
                for _, v in vectors]

    for _ in range(rounds):
        found = assign()
        for number in range(len(centres)):
            members = [v for (_, v), (_, own) in zip(vectors, found) if own == number]
            if members:
                centres[number] = [sum(x) // len(members) for x in zip(*members)]
    found = assign()
    inertia = [sum(d for d, own in found if own == number) for number in range(len(centres))]
    return sorted((key, number, d, inertia[number], sum(inertia), centres[number])
                  for (key, _), (d, number) in zip(vectors, found))


@pytest.mark.parametrize("dimensions, k", [(2, 3), (5, 8), (1, 4)])
def test_clusters_match_plain_k_means(spark, dimensions, k):
    pick = random.Random(dimensions)
    rows = [(key, [pick.randrange(-40, 40) / 16 for _ in range(dimensions)]) for key in range(150)]
    rows += [(key + 1000, vector) for key, vector in rows[:20]]
    frame = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    got = C.cluster_vectors(frame, k=k, rounds=4, dimensions=dimensions)
    assert sorted(tuple(row) for row in got.collect()) == plain_clusters(rows, k, 4)


def test_bounds_enclose_every_distance():
    some = np.random.default_rng(1)
    for spread in (3, 1000, 1 << 20):
        vectors = some.integers(-spread, spread, (60, 6))
        simplex = C.Simplex(vectors[:9])
        low, high = C.bounds(simplex.apexes(vectors), simplex.apexes(vectors[20:40]))
        exact = C.squared_distances(vectors, vectors[20:40])
        assert (low <= exact).all() and (exact <= high).all()


def test_odd_vectors(spark):
    rows = [(1, [0.0, 0.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [1.0]), (6, [float("inf"), 1.0]),
            (7, [3e30, 1.0]), (8, [0.5, 0.5]), (8, [0.5, 0.5])]
    frame = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    got = C.cluster_vectors(frame, dimensions=2).collect()
    assert sorted(row.vec_id for row in got) == [1, 8, 8]
    assert {row.inertia for row in got} == {0}
    assert C.cluster_vectors(frame.where("false")).count() == 0
