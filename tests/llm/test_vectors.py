"""Vector search, near-duplicate vectors and connected components against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagetally.llm import components
from pagetally.llm.components import connected_components
from pagetally.llm.storage import stored
from pagetally.llm.topk import reaching_scores, top_k
from pagetally.llm.vectordup import similar_vectors

ODD = [
    (9001, None),
    (9002, [0.0] * 8),
    (9003, [None] + [1.0] * 7),
    (9004, [float("nan")] + [1.0] * 7),
    (9005, [float("inf")] + [1.0] * 7),
    (9006, []),
    (9007, [1.0, 2.0]),
    (None, [1.0] * 8),
]


def table(spark, vectors, extra=ODD):
    rows = [(i, [float(y) for y in x]) for i, x in enumerate(vectors)] + extra
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumns(
        {x: F.lit(1) for x in ("label", "unit", "key", "score", "component_id")}
    )


def clustered(seed, sizes, noise, width=8):
    """Groups of vectors around random centres."""
    rng = np.random.default_rng(seed)
    return np.concatenate(
        [rng.normal(size=(1, width)) + noise * rng.normal(size=(n, width)) for n in sizes]
    )


@pytest.mark.parametrize("noise", [0.02, 0.25, 0.6])
def test_similar_vectors_match_brute_force(spark, noise):
    vectors = clustered(7, [150, 60, 9, *[1] * 100], noise)
    found = {x["vec_id"]: x for x in similar_vectors(table(spark, vectors)).collect()}
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    label = np.arange(len(vectors))
    for _ in range(len(vectors)):
        label = np.minimum(label, np.where(linked, label, len(label)).min(axis=1))
    own = [found[i] for i in range(len(vectors))]
    assert [x["n_links"] for x in own] == linked.sum(axis=1).tolist()
    assert [x["component_id"] for x in own] == label.tolist()
    assert [x["kept"] for x in own] == (label == np.arange(len(label))).tolist()
    assert all(tuple(found[i])[1:] == (0, i, True) for i, _ in ODD if i)
    assert tuple(found[None])[1:] == (0, None, True)


def test_narrow_windows_find_close_pairs(spark):
    """Many passes with windows far smaller than the table still unite close copies."""
    vectors = clustered(3, [2] * 400, 0.02, width=32)
    rows = similar_vectors(table(spark, vectors, []), window=16).collect()
    assert np.mean([x["component_id"] == x["vec_id"] // 2 * 2 for x in rows]) >= 0.99


@pytest.mark.parametrize("closeness", [0.3, 0.8])
def test_pairs_are_found_in_a_topic_far_larger_than_the_window(spark, closeness):
    """Three quarters of all vectors share a topic, at this cosine with each other."""
    rng = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    own = unit(rng.normal(size=(3000, 64)))
    own[:2250] = unit(closeness**0.5 * unit(rng.normal(size=64)) + (1 - closeness) ** 0.5 * own[:2250])
    vectors = np.concatenate([own, unit(own + 0.45 * unit(rng.normal(size=own.shape)))])
    assert ((vectors[:3000] * vectors[3000:]).sum(axis=1) >= 0.9).mean() > 0.9
    linked = vectors @ vectors.T >= 0.9
    np.fill_diagonal(linked, False)
    rows = similar_vectors(table(spark, vectors, []), window=32).collect()
    links = dict((x["vec_id"], x["n_links"]) for x in rows)
    assert sum(links.values()) >= 0.995 * linked.sum()


def test_similar_vectors_without_rows(spark):
    assert similar_vectors(table(spark, [], [])).collect() == []
    assert similar_vectors(table(spark, [], ODD)).count() == len(ODD)


@pytest.mark.parametrize("blocks", [(1024, 4096), (3, 17)])
def test_top_k_matches_brute_force(spark, blocks):
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(300, 8)), 1)
    vectors[100:140] = vectors[0]  # ties
    found = top_k(
        table(spark, vectors), F.col("vec_id") % 10 == 0, query_block=blocks[0], vector_block=blocks[1]
    ).collect()
    whole = np.floor(1024 * vectors).astype(int)
    wanted = []
    for query in range(0, 300, 10):
        scores = whole @ whole[query]
        order = [x for x in np.lexsort((np.arange(300), -scores)) if x != query][:10]
        wanted += [(query, rank, x, scores[x]) for rank, x in enumerate(order, 1)]
    assert sorted(map(tuple, found)) == wanted


def test_top_k_with_few_or_no_rows(spark):
    few = top_k(table(spark, [[1.0] * 8, [2.0] * 8, [-1.0] * 8], []), F.col("vec_id") == 0).collect()
    assert [tuple(x)[1:3] for x in sorted(few)] == [(1, 1), (2, 2)]
    assert top_k(table(spark, [], []), F.col("vec_id") == 0).collect() == []


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 700)]
    links = [*chain, *star, (3, 3), (9, 8), (8, 9), (8, 7), (None, 1), (2, None)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    wanted = {i: 100 for i in range(100, 161)} | {i: 500 for i in range(500, 700)} | {7: 7, 8: 7, 9: 7}
    assert found == wanted


@pytest.mark.parametrize("lists", [1, 2, 3])
def test_scores_short_of_the_cutoff_are_left_out(lists):
    rng = np.random.default_rng(5)
    queries, vectors = (rng.integers(-900, 900, (n, 7)).astype(float) for n in (20, 300))
    queries[0], vectors[:3] = 0, 0
    full = queries @ vectors.T
    cutoffs = np.sort(full, axis=1)[:, -10]  # reached exactly by one vector at least
    cutoffs[1] = -np.inf
    expected = np.where(full >= cutoffs[:, None], full, -np.inf)
    assert np.array_equal(reaching_scores(queries, vectors, cutoffs, lists), expected)


def test_links_that_form_stars_are_stored_once(spark, monkeypatch):
    tables = []
    monkeypatch.setattr(components, "stored", lambda df, label: tables.append(label) or stored(df, label))
    links = spark.createDataFrame([(1, 2), (3, 1), (5, 4), (4, 5), (9, 9)], "a long, b long")
    assert dict(map(tuple, connected_components(links).collect())) == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4}
    assert len(tables) == 1
