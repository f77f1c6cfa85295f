"""Clustering against distances to all centroids.  All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillgate.llm import centroids


@settings(max_examples=200, deadline=None)
@given(st.integers(1, 12), st.integers(1, 9), st.integers(0, 3), st.integers(0, 10**6))
def test_nearest_centroid_equals_brute_force(count, dims, spread, seed):
    rng = np.random.default_rng(seed)
    high = [2, 5, 1000, centroids.LIMIT][spread]  # Few values give ties in lists and in distances.
    vectors, middles = rng.integers(-high, high + 1, (40, dims)), rng.integers(-high, high + 1, (count, dims))
    every = ((vectors[:, None] - middles) ** 2).sum(axis=2)
    number, distance = centroids.nearest_centroids(vectors, middles)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_far_centroids_are_never_measured(monkeypatch):
    measured = []
    spread = np.arange(100)[:, None] * np.full(8, 1000)
    square = np.ndarray.__pow__

    class Counting(np.ndarray):
        def __pow__(self, other):
            measured.append(len(self))
            return square(np.asarray(self), other)

    centroids.nearest_centroids(np.full((1, 8), 3).view(Counting), spread.view(Counting))
    assert sum(measured) < 20


def test_clusters_equal_repeated_means(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(i % 5, 0.4, 6).tolist()) for i in range(300)]
    odd = [(900, None), (901, [1.0]), (902, [1.0] * 5 + [None]), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (None, [0.5] * 6), rows[7]]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>").repartition(3)
    vectors = centroids.whole_vectors(table, size=6)
    got = centroids.cluster_vectors(vectors, centroids.chosen_starts(vectors, 5), rounds=4).collect()

    kept = [*rows, odd[-2], odd[-1]]
    whole = np.floor(np.array([v for _, v in kept]) * 1024).astype(np.int64)
    means = np.array([r["vector"] for r in centroids.chosen_starts(vectors, 5).collect()])
    nearest = lambda: ((whole[:, None] - means) ** 2).sum(axis=2)
    for _ in range(4):
        own = nearest().argmin(axis=1)
        means = np.array([whole[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else m for c, m in enumerate(means)])
    own, distance = nearest().argmin(axis=1), nearest().min(axis=1)
    want = [(i, c, d, distance[own == c].sum(), distance.sum(), means[c].tolist()) for (i, _), c, d in zip(kept, own, distance)]
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((i, int(c), int(d), int(s), int(t), m)) for i, c, d, s, t, m in want)


def test_no_vectors_give_no_clusters(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    vectors = centroids.whole_vectors(none)
    assert centroids.cluster_vectors(vectors, centroids.chosen_starts(vectors)).collect() == []
