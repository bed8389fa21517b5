"""Whitened vectors against a plain computation with whole numbers."""

import numpy as np
import pytest

from pagetally.llm import whitening
from pagetally.llm.whitening import whitened_vectors

SCHEMA = "vec_id long, embedding array<double>, n int, index string, part string"

# Made-up rows that take no part, or that repeat a row.
ODD = [(9001, None), (9002, [None] + [1.0] * 11), (9003, [float("nan")] * 12), (9004, [float("-inf")] * 12),
       (9005, []), (9006, [1.0, 2.0]), (9007, [1e300] * 12)]


def table(spark, vectors, extra=()):
    rows = [(i, [float(y) for y in x]) for i, x in enumerate(vectors)] + list(extra)
    return spark.createDataFrame([(*x, 1, "a", "b") for x in rows], SCHEMA).repartition(5)


def plain(vectors, components=8):
    """Exact deviations, whitened values up to their signs, and explained shares."""
    whole = np.floor(1024 * np.array(vectors)).astype(int) + 100_000
    n, sums = len(whole), whole.sum(axis=0)
    deviation = [sum((n * int(x) - int(s)) ** 2 for x, s in zip(row, sums, strict=True)) for row in whole]
    centred = (n * whole - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    return deviation, np.abs(centred @ axes[:, :components] / np.sqrt(values[:components])), values / values.sum()


@pytest.mark.parametrize("rows_in_block", [1024, 7])
def test_whitened_vectors_match_a_plain_computation(spark, monkeypatch, rows_in_block):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", rows_in_block)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(400, 12)) @ np.diag(np.arange(1, 13))
    vectors[300:] = vectors[0]  # copies count as often as they occur
    deviation, whitened, shares = plain(vectors)
    found = {(x.vec_id, x.component): x for x in whitened_vectors(table(spark, vectors, ODD)).collect()}
    assert set(found) == {(i, k) for i in range(400) for k in range(1, 9)}
    for (i, k), row in found.items():
        assert row.n == 400 and row.deviation == deviation[i]
        assert abs(row.whitened) == pytest.approx(whitened[i, k - 1], abs=1e-9)
        assert row.explained == pytest.approx(shares[k - 1], rel=1e-9)
        assert row.identity_error < 1e-9
    signs = [sum(found[i, k].whitened * found[0, k].whitened > 0 for i in range(300, 400)) for k in range(1, 9)]
    assert signs == [100] * 8


def test_vectors_without_variance(spark):
    same = whitened_vectors(table(spark, [[0.5, 1.0]] * 3)).collect()
    assert {tuple(x)[1:] for x in same} == {(k, 3, 0, None, 0.0, None) for k in (1, 2)} and len(same) == 6
    flat = whitened_vectors(table(spark, [[1.0, 1.0], [3.0, 1.0]])).collect()
    assert sorted(abs(x.whitened) for x in flat if x.component == 1) == pytest.approx([1, 1])
    assert {(x.whitened, x.explained) for x in flat if x.component == 2} == {(None, 0.0)}


def test_large_components_stay_exact(spark):
    rows = whitened_vectors(table(spark, [[2.0**31, 1.0], [-(2.0**30), 2.0], [2.0**40, 1.0]])).collect()
    deviation = plain([[2.0**31, 1.0], [-(2.0**30), 2.0], [2.0**40, 1.0]], 2)[0]
    assert {(x.vec_id, x.deviation) for x in rows} == {
        (i, x if x < 2**63 else None) for i, x in enumerate(deviation)
    }


def test_no_usable_vectors(spark):
    assert whitened_vectors(table(spark, [])).collect() == []
    assert whitened_vectors(table(spark, [], ODD[:5])).collect() == []
