"""Clusters around centroids against a plain loop over all distances."""

import hashlib

import numpy as np
import pytest

from pagetally.llm.clustering import clustered_vectors, nearest_centroids, spread_pivots, squared_distances

SCHEMA = "vec_id long, embedding array<double>, cluster int, distance string, parts string"

# Made-up rows that take no part.
ODD = [(9001, None), (9002, [None] + [1.0] * 5), (9003, [float("nan")] * 6), (9004, [float("inf")] * 6),
       (9005, []), (9006, [1.0, 2.0]), (9007, [1e300] * 6)]


def table(spark, rows):
    return spark.createDataFrame([(*x, 7, "a", "b") for x in rows], SCHEMA).repartition(4)


def plain(rows, clusters, rounds):
    order = sorted(rows, key=lambda x: hashlib.sha256(f"1:{x[0]}".encode()).hexdigest())
    whole = {i: [int(np.floor(64 * y)) for y in x] for i, x in rows}
    centroids = [whole[i] for i, _ in order[:clusters]]

    def assigned():
        found = {}
        for i, x in whole.items():
            gaps = [sum((a - b) ** 2 for a, b in zip(x, c, strict=True)) for c in centroids]
            found[i] = (gaps.index(min(gaps)), min(gaps))
        return found

    for _ in range(rounds):
        groups = {}
        for i, (k, _) in assigned().items():
            groups.setdefault(k, []).append(whole[i])
        for k, own in groups.items():
            centroids[k] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    found = assigned()
    inertia = [sum(d for k, d in found.values() if k == c) for c in range(len(centroids))]
    names = [hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for x in centroids]
    return sorted((i, k, d, inertia[k], sum(inertia), names[k]) for i, (k, d) in found.items())


@pytest.mark.parametrize("grid", [64, 2])
def test_clusters_match_a_plain_loop(spark, grid):
    """On the coarse grid many vectors are equal or equally far from several centroids."""
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(size=(300, 6)) * grid) / grid
    vectors[200:] = vectors[0]
    rows = [(i, x.tolist()) for i, x in enumerate(vectors)]
    found = clustered_vectors(table(spark, rows + ODD), clusters=5, width=6, pivots=3)
    assert sorted(map(tuple, found.collect())) == plain(rows, 5, 3)


def test_few_or_no_vectors(spark):
    rows = [(1, [0.5] * 6), (2, [0.25] * 6)]
    found = clustered_vectors(table(spark, rows), width=6).collect()
    assert sorted(map(tuple, found)) == plain(rows, 16, 3)
    assert clustered_vectors(table(spark, ODD), width=6).collect() == []


def test_repeated_and_missing_ids_each_count(spark):
    rows = [(1, [0.5] * 6), (1, [0.5] * 6), (None, [4.0] * 6), (2, [0.25] * 6)]
    found = clustered_vectors(table(spark, rows), clusters=2, width=6, rounds=1).collect()
    assert len(found) == 4 and {x.inertia for x in found} == {sum(x.distance for x in found)}


def test_bounds_spare_distances_without_changing_the_nearest():
    rng = np.random.default_rng(6)
    centres = rng.integers(-500, 500, (20, 8))
    rows = centres[rng.integers(0, 20, 3000)] + rng.integers(-20, 20, (3000, 8))
    pivots = spread_pivots(rows[:100], 6)
    nearest, squared, computed = nearest_centroids(rows, np.sqrt(squared_distances(rows, pivots)), centres, pivots)
    every = squared_distances(rows, centres)
    assert (nearest == every.argmin(axis=1)).all() and (squared == every.min(axis=1)).all()
    assert computed < every.size / 4
