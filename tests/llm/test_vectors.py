"""Clustering and whitening of vectors against plain numpy.

All vectors here are made up for the tests.
"""

import hashlib

import numpy as np
import pytest

from rigwatch.llm import centroids, whitening

SCHEMA = "vec_id long, embedding array<double>, x string, cluster string, row string"


@pytest.fixture(scope="module")
def data():
    draw = np.random.default_rng(5)
    x = np.round(draw.normal(size=(400, 8)) * [8, 6, 5, 4, 3, 2, 1, 0.5], 2)
    x[100:250] = x[0]  # a third of the rows are copies
    x[250:300] = x[1] + draw.integers(0, 2, size=(50, 8)) / 256
    return x


@pytest.fixture(scope="module")
def vectors(spark, data):
    """The vectors among unusable rows, with columns named like results."""
    odd = [None, [], [1.0] * 7, [None] * 8, [float("nan")] + [0.0] * 7, [float("inf")] * 8, [1e30] + [0.0] * 7]
    rows = [(i, v.tolist(), "a", "b", "c") for i, v in enumerate(data)] + [(900 + i, v, "a", "b", "c") for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def brute_force(x, ids, clusters, rounds):
    first = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())[:clusters]
    c = x[first].copy()
    for _ in range(rounds):
        near = ((x[:, None] - c[None]) ** 2).sum(2).argmin(1)
        for i in set(near):
            c[i] = x[near == i].sum(0) // (near == i).sum()
    gaps = ((x[:, None] - c[None]) ** 2).sum(2)
    return gaps.argmin(1), gaps.min(1), c


def test_clusters_equal_brute_force(vectors, data):
    found, final = centroids.cluster_vectors(vectors, clusters=12, rounds=4, dimensions=8)
    x = np.floor(data * 256).astype(np.int64)
    near, gap, c = brute_force(x, range(len(x)), 12, 4)
    got = sorted(tuple(r) for r in found.collect())
    assert got == list(zip(range(len(x)), near.tolist(), gap.tolist())) and (final == c).all()


def test_search_settles_ties_and_equal_centroids():
    draw = np.random.default_rng(6)
    points, c = draw.integers(-2, 3, size=(3000, 3)), draw.integers(-2, 3, size=(30, 3))
    gaps = ((points[:, None] - c[None]) ** 2).sum(2)
    best, distance = centroids.Orchard(c).nearest(points)
    assert (best == gaps.argmin(1)).all() and (distance == gaps.min(1)).all()


def test_fewer_vectors_than_clusters_and_none(spark, vectors):
    found, final = centroids.cluster_vectors(vectors.where("vec_id < 3"), dimensions=8)
    assert len(final) == 3 and sorted(r.distance for r in found.collect()) == [0, 0, 0]
    assert centroids.cluster_vectors(vectors.limit(0), dimensions=8)[0].count() == 0


def test_whitened_vectors_equal_numpy(vectors, data):
    white = whitening.whiten(vectors, components=5)
    x = np.floor(data * 64).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    variance, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - sums / n) @ directions[:, ::-1][:, :5] / np.sqrt(variance[::-1][:5])
    rows = {r.vec_id: r for r in white.rows.collect()}
    got = np.array([rows[i].whitened for i in range(len(x))])
    assert white.n == n and len(rows) == len(x) and white.identity_error < 1e-9
    assert np.allclose(got * np.sign(got[3] * want[3]), want, atol=1e-8)
    assert [rows[i].deviation for i in range(len(x))] == ((n * x - sums) ** 2).sum(1).tolist()
    assert np.allclose(white.explained, variance[::-1][:5] / variance.sum())


def test_whitening_without_variance(vectors):
    assert whitening.whiten(vectors.limit(0)).rows.count() == 0
    copies = whitening.whiten(vectors.where("vec_id between 100 and 200"))
    assert (copies.n, copies.rows.count()) == (1, 0)
    assert len(whitening.whiten(vectors.where("vec_id in (0, 1, 2)")).explained) == 2
