"""Recall against brute force; exact distances, repeated and invalid vectors."""

import math

import numpy as np
from pyspark.sql import functions as F

from tablelearn.llm.nn_descent import nearest_neighbours


def test_recall_and_exact_distances(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16)) * 3
    x = centres[rng.integers(30, size=2500)] + rng.normal(size=(2500, 16))
    x[500:620] = x[500]
    rows = [(at, v.tolist(), "x") for at, v in enumerate(x)]
    bad = [None, [0.0] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [None] + [1.0] * 15, []]
    rows += [(3000 + at, v, "x") for at, v in enumerate(bad)] + [(None, [1.0] * 16, "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string").repartition(6)
    got = nearest_neighbours(vectors, F.col("vec_id") % 50 == 0, k=10).collect()
    found, hits = {}, 0
    for r in got:
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert sorted(found) == list(range(0, 2500, 50))
    for query, near in found.items():
        dist = np.sqrt(((x - x[query]) ** 2).sum(axis=1))
        dist[query] = np.inf
        expected = np.lexsort((np.arange(len(x)), dist))[:10]
        near.sort()
        assert [rank for rank, *_ in near] == list(range(1, 11))
        assert all(math.isclose(score, dist[v], rel_tol=1e-12, abs_tol=1e-12) for _, v, score in near)
        assert [(s, v) for _, v, s in near] == sorted((s, v) for _, v, s in near)
        hits += len({v for _, v, _ in near} & set(expected.tolist()))
    assert hits >= 0.9 * 10 * len(found)


def test_recall_holds_on_more_vectors_without_clusters(spark):
    x = np.random.default_rng(4).normal(size=(12_000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    vectors = spark.createDataFrame([(at, v.tolist()) for at, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, k=10).collect()
    true = {q: set(np.argsort(((x - x[q]) ** 2).sum(axis=1))[1:11].tolist()) for q in range(0, len(x), 100)}
    assert sum(r.vec_id in true[r.query_id] for r in found) >= 0.95 * 10 * len(true)


def test_recall_holds_on_separate_clusters(spark):
    rng = np.random.default_rng(6)
    x = np.repeat(rng.normal(size=(300, 16)) * 1000, 36, axis=0) + rng.normal(size=(10_800, 16))
    vectors = spark.createDataFrame([(at, v.tolist()) for at, v in enumerate(x)], "vec_id long, embedding array<double>").repartition(8)
    found = nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, k=10).collect()
    true = {q: set(np.argsort(((x - x[q]) ** 2).sum(axis=1))[1:11].tolist()) for q in range(0, len(x), 100)}
    assert sum(r.vec_id in true[r.query_id] for r in found) >= 0.95 * 10 * len(true)


def test_few_or_no_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 3.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    got = nearest_neighbours(vectors, F.lit(True), k=10).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == [
        (0, 1, 2, 0.0), (0, 2, 1, 1.0), (1, 1, 0, 1.0), (1, 2, 2, 1.0), (2, 1, 0, 0.0), (2, 2, 1, 1.0),
    ]
    assert nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0
