"""Clustering against a search of all centroids, and odd vectors."""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import functions as F

from stovetop.llm import centroids
from stovetop.llm.queries import embedding_clusters
from tests.conftest import tables_dir

SCHEMA = "vec_id long, embedding array<double>, cluster string"


def brute_force(vectors, count, rounds):
    """Cluster and squared distance by id, and the final centroids."""
    ids = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    x = np.array([np.floor(np.array(vectors[i]) * 64) for i in ids], np.int64)
    middle = x[:count].copy()
    for step in range(rounds + 1):
        apart = ((x[:, None] - middle[None]) ** 2).sum(-1)
        own = apart.argmin(1)
        if step < rounds:
            for c in set(own.tolist()):
                middle[c] = x[own == c].sum(0) // (own == c).sum()
    return {i: (int(own[k]), int(apart[k, own[k]])) for k, i in enumerate(ids)}, middle


def check(found, vectors, count=16, rounds=3):
    want, middle = brute_force(vectors, count, rounds)
    got = [r for r in found.collect() if r.vec_id is not None]
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == want
    for r in got:
        assert r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster)
        assert r.inertia == sum(d for _, d in want.values())
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, middle[r.cluster].tolist())).encode()).hexdigest()


def test_equals_brute_force(spark):
    rows = spark.read.parquet(f"{tables_dir('sf0.1')}/embeddings.parquet").collect()
    vectors = {r.vec_id: r.embedding for r in rows if r.embedding is not None and len(r.embedding) == 64}
    check(embedding_clusters(spark, tables_dir("sf0.1")), vectors)


def test_ties_and_odd_vectors(spark):
    """Made-up small whole vectors, many of them equal or equally far from two centroids."""
    rng = np.random.default_rng(1)
    vectors = {i: (rng.integers(-2, 3, 3) / 64).tolist() for i in range(300)}
    odd = [None, [], [1.0], [0.1, None, 0.2], [float("nan"), 0.0, 0.0], [float("inf"), 0.0, 0.0], [1e300, 0.0, 0.0]]
    rows = [*((i, v, "x") for i, v in vectors.items()), *((1000 + i, v, "x") for i, v in enumerate(odd))]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for count in (1, 2, 7):
        check(centroids.clustered(table, count, rounds=4, size=3), vectors, count, 4)


def test_few_vectors(spark):
    rows = [(1, [0.5, -0.01], ""), (None, [0.5, -0.01], ""), (2, [-1.0, 1e6], "")]
    table = spark.createDataFrame(rows, SCHEMA)
    check(centroids.clustered(table.where("vec_id IS NOT NULL"), size=2), {i: v for i, v, _ in rows if i})
    assert centroids.clustered(table, size=2).count() == 3
    assert centroids.clustered(table.limit(0), size=2).count() == 0


def test_search_looks_at_few_centroids(monkeypatch):
    """With well-placed hints, far centroids are not compared at all."""
    middle = np.arange(64)[:, None] * np.array([[100, 0]])
    x = middle[np.arange(640) % 64] + np.random.default_rng(2).integers(-20, 21, (640, 2))
    first = np.arange(640) % 64
    seen, squared = [], centroids.squared
    monkeypatch.setattr(centroids, "squared", lambda a, b: seen.append(len(a)) or squared(a, b))
    best, *_ = centroids.nearest_two(x, middle, first, np.where(first > 0, first - 1, 1))
    assert (best == ((x[:, None] - middle[None]) ** 2).sum(-1).argmin(1)).all()
    assert sum(seen) < 10 * 640


def test_whole_steps(spark):
    row = spark.createDataFrame([(1, [0.5, -0.01], "")], SCHEMA)
    assert centroids.whole_vectors(row, 2).select(F.col("v")).first().v == [32, -1]
