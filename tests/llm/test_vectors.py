"""Clustering and whitening of embeddings against plain numpy on made-up vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from starcast.llm import column_blocks, whitening

SCHEMA = "vec_id long, embedding array<float>, v string, id long"


def table(spark, vectors):
    """Rows with extra columns whose names the operators use themselves, and rows that they drop."""
    nan, infinite = [math.nan] + [0.0] * 63, [math.inf] + [0.0] * 63
    odd = [(None, None), (900, nan), (901, infinite), (902, [None] + [0.0] * 63), (903, [0.5] * 63), (904, [])]
    return spark.createDataFrame([(key, None if v is None else list(v), "x", 1) for key, v in [*enumerate(vectors), *odd]], SCHEMA)


def made_up_vectors(n=300):
    draw = np.random.default_rng(1)
    vectors = draw.normal(0, 0.1, (n, 64)) + draw.normal(0, 0.3, (5, 64))[draw.integers(0, 5, n)]
    vectors[10:60] = vectors[10]
    return vectors.astype(np.float32).astype(float).tolist()


def lloyd(vectors, clusters, rounds):
    x = np.floor(64 * np.array(vectors)).astype(int)
    order = sorted(range(len(x)), key=lambda i: (hashlib.sha256(f"1:{i}".encode()).hexdigest(), x[i].tolist()))
    centroids = x[order[:clusters]].copy()
    for step in range(rounds + 1):
        distances = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if step < rounds:
            for k in set(nearest):
                members = x[nearest == k]
                centroids[k] = members.sum(axis=0) // len(members)
    return nearest, distances.min(axis=1), centroids


@pytest.mark.parametrize("block", [16, 24])
def test_clusters_equal_plain_lloyd(spark, block):
    vectors = made_up_vectors()
    rows = table(spark, vectors)
    found = column_blocks.cluster_vectors(rows, block=block)
    assert found.columns == ["vec_id", "embedding", "v", "id", "clustering"]
    got = {r.vec_id: r.clustering for r in found.collect()}
    nearest, distances, centroids = lloyd(vectors, 16, 3)
    assert sorted(got) == list(range(len(vectors)))
    for i, row in got.items():
        assert (row.cluster, row.distance, row.centroid) == (nearest[i], distances[i], centroids[nearest[i]].tolist())
        assert row.inertia == distances.sum() and row.cluster_inertia == distances[nearest == nearest[i]].sum()


def test_distances_of_large_components_are_exact():
    x, centroids = np.array([[column_blocks.LARGEST] * 16, [3] * 16]), np.array([[-column_blocks.LARGEST] * 16, [5] * 16])
    expected = [[sum((int(a) - int(b)) ** 2 for a, b in zip(row, c)) for c in centroids] for row in x]
    assert column_blocks.squared_distances(x, centroids).tolist() == expected


def test_few_or_no_vectors_make_few_or_no_clusters(spark):
    few = column_blocks.cluster_vectors(table(spark, made_up_vectors()[:3])).select("clustering.cluster", "clustering.distance")
    assert sorted(map(tuple, few.collect())) == [(0, 0), (1, 0), (2, 0)]
    none = column_blocks.cluster_vectors(table(spark, []))
    assert none.count() == 0 and none.columns[-1] == "clustering"


@pytest.mark.parametrize("matrix", [
    np.diag([5.0, 5, 5, 1, 0, 0]), np.ones((7, 7)), np.array([[3.0]]), np.array([[2.0, 1], [1, 2]]),
    np.cov(np.random.default_rng(2).normal(size=(64, 400)))])
def test_leading_components(matrix):
    values, vectors = whitening.leading_components(matrix, 5)
    expected = np.linalg.eigvalsh(matrix)[::-1][:5]
    assert np.allclose(values, expected, atol=1e-12 * expected[0])
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-11 * expected[0])


def test_whitened_values(spark):
    vectors = made_up_vectors()
    found = whitening.whiten_vectors(table(spark, vectors))
    assert found.columns == ["vec_id", "embedding", "v", "id", "whitening"]
    got = {r.vec_id: r.whitening for r in found.collect()}
    assert sorted(got) == list(range(len(vectors)))
    x = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    expected = (x - sums / n) @ axes / np.sqrt(values)
    whitened = np.array([got[i].whitened for i in range(len(x))])
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-7)
    assert [got[i].deviation for i in range(len(x))] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert got[0].n == n and 0 < got[0].identity_error < 1e-9
    assert np.allclose(got[0].explained, values / np.trace(np.cov(fit.T, bias=True)))


def test_vectors_without_variance_have_no_components(spark):
    same = whitening.whiten_vectors(table(spark, [[0.25] * 64] * 3)).select("whitening.*").collect()
    assert [(r.n, r.deviation, r.whitened) for r in same] == [(1, 0, [])] * 3
    assert whitening.whiten_vectors(table(spark, []).where("size(embedding) = 0")).count() == 0
