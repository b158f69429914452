"""Clusters of vectors stored as codes, against plain rounds over all vectors."""

import hashlib
import math
import random

from railcast.llm import clusters

SCHEMA = "vec_id bigint, embedding array<float>, distance string"


def plain_rounds(rows, dimensions, k, rounds, seed=3):
    """Assignments as {(vec_id, vector): (cluster, distance)} and the centroids."""
    whole = [(i, tuple(math.floor(1024 * x) for x in v)) for i, v, *_ in rows]
    centroids = [v for _, v in sorted(whole, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in whole:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [tuple(sum(x) // len(groups[n]) for x in zip(*groups[n])) if n in groups else c for n, c in enumerate(centroids)]
    return sorted((i, *nearest(v)[::-1]) for i, v in whole), centroids


def test_clusters_equal_plain_rounds(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice((-0.5, 0.25, rng.random())) for _ in range(6)], "x") for i in range(300)]
    rows += [rows[7]] * 40 + [(900 + i, rows[3][1], "x") for i in range(40)]  # repeated rows and equal vectors
    odd = [(1001, None, "x"), (1002, [], "x"), (1003, [1.0] * 5, "x"), (1004, [None] + [1.0] * 5, "x"), (1005, [float("nan")] * 6, "x"), (1006, [float("inf")] * 6, "x")]
    found = clusters.cluster_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), clusters=8, rounds=10, dimensions=6).collect()
    expected, centroids = plain_rounds(rows, 6, 8, 10)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == expected
    for r in found:
        assert tuple(r.centroid) == centroids[r.cluster]
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, r.centroid)).encode()).hexdigest()
        assert r.cluster_inertia == sum(d for _, c, d in expected if c == r.cluster) and r.inertia == sum(d for *_, d in expected)


def test_few_and_no_vectors(spark):
    some = spark.createDataFrame([(1, [0.5, 0.5], "x"), (2, [0.5, 0.5], "x")], SCHEMA)
    assert [(r.cluster, r.distance) for r in clusters.cluster_vectors(some, dimensions=2).collect()] == [(0, 0)] * 2
    assert clusters.cluster_vectors(some.limit(0), dimensions=2).count() == 0
