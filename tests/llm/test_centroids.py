"""Clusters are compared with a plain loop over small vectors, made up for the tests."""

import hashlib
import math
import random

from courtline.llm.centroids import cluster_vectors

SCHEMA = "vec_id bigint, embedding array<float>, v string, cluster string"


def plain_clusters(rows, clusters, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, *_ in rows if v is not None and len(v) == 3 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        groups = [[v for _, v in kept if near(v)[1] == k] for k in range(len(centroids))]
        centroids = [[sum(x) // len(g) for x in zip(*g)] if g else c for g, c in zip(groups, centroids)]
    return sorted(((i, near(v)[1], near(v)[0], tuple(centroids[near(v)[1]])) for i, v in kept), key=str)


def check(spark, rows, clusters=4, rounds=3):
    found = cluster_vectors(spark.createDataFrame(rows, SCHEMA), components=3, clusters=clusters, rounds=rounds).collect()
    assert sorted(((r.vec_id, r.cluster, r.distance, tuple(r.centroid)) for r in found), key=str) == plain_clusters(rows, clusters, rounds)
    for r in found:
        assert r.cluster_inertia == sum(x.distance for x in found if x.cluster == r.cluster)
        assert r.inertia == sum(x.distance for x in found)


def test_same_clusters_as_a_plain_loop(spark):
    pick = random.Random(3)
    rows = [(i, [pick.gauss(i % 5, 0.4) for _ in range(3)], "a", "b") for i in range(300)]
    nan, inf = float("nan"), float("inf")
    odd = [(900, None), (901, []), (902, [1.0, 2.0]), (903, [1.0, None, 2.0]), (904, [nan, 0.0, 0.0]), (905, [0.0, -inf, 0.0]), (None, [9.0, 9.0, 9.0])]
    check(spark, rows + [(*r, "a", None) for r in odd] + rows[:40])


def test_ties_and_fewer_vectors_than_clusters(spark):
    check(spark, [(i, [1.0, 1.0, -1.0], None, None) for i in range(6)])
    check(spark, [(1, [0.5, 0.0, 0.0], None, None), (2, [-0.5, 0.0, 0.0], None, None)])


def test_no_vectors(spark):
    found = cluster_vectors(spark.createDataFrame([(1, None, None, None)], SCHEMA))
    assert found.count() == 0
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]
