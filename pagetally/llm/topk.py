"""Exact top-k search by inner product, in three phases with a uniform threshold.

A score is the sum of partial scores over a few lists, each of which covers some of the
components.  First, every list gives its best entries, and the k-th best full score among
them is a safe cutoff.  The second phase reads the first list again and collects only the
entries that can still reach the cutoff, whatever the other lists hold.  The third resolves
their remaining partial scores exactly and keeps the k best.

Queries and vectors are dealt into blocks of bounded size.  Every task compares one block
of queries with one of vectors, and passes on at most k entries for each query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ENTRIES = "query_id long, vec_id long, score long"


def integer_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, parts): every component x as floor(scale * x).

    Rows without an id or vector take no part, nor do those holding a null or non-finite
    component.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.where("vec_id is not null and embedding is not null").select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding")
    ).where(F.forall("embedding", number)).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x * scale).cast("double")).alias("parts")
    )


def _matrix(rows: pd.DataFrame) -> np.ndarray:
    return np.stack(rows["parts"].to_list()) if len(rows) else np.zeros((0, 0))


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Columns of each row's k best scores, ties to the smaller id, which must ascend."""
    if scores.shape[1] <= k:
        return np.tile(np.arange(scores.shape[1]), (len(scores), 1))
    least = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
    sure = scores > least
    room = k - sure.sum(axis=1, keepdims=True)
    tied = scores == least
    chosen = sure | (tied & (np.cumsum(tied, axis=1) <= room))
    return np.nonzero(chosen)[1].reshape(len(scores), k)


def reaching_scores(queries: np.ndarray, vectors: np.ndarray, cutoffs: np.ndarray, lists: int) -> np.ndarray:
    """The full scores that reach their query's cutoff; all others are -inf.

    Every vector's first partial score is taken.  The other lists can add no more than the
    product of both vectors' lengths there, so they are only read where that could be enough.
    """
    width = -(-queries.shape[1] // lists)
    scores = queries[:, :width] @ vectors[:, :width].T
    asked, stored = queries[:, width:], vectors[:, width:]
    most = np.outer(np.linalg.norm(asked, axis=1), np.linalg.norm(stored, axis=1))
    # The margin covers the rounding of the lengths; the scores themselves are whole numbers.
    sufficient = scores + most * (1 + 1e-9) >= cutoffs[:, None]
    for row, enough in enumerate(sufficient):
        places = np.flatnonzero(enough)
        scores[row, places] += stored[places] @ asked[row]
    scores[~sufficient | (scores < cutoffs[:, None])] = -np.inf
    return scores


def block_entries(rows: pd.DataFrame, k: int, lists: int, cutoffs_known: bool) -> pd.DataFrame:
    """One block of queries against one of vectors.

    Without cutoffs: each list's k best entries, with their full scores.  With them: the k
    best vectors among those that reach the cutoff.
    """
    asked = rows[rows["is_query"]]
    stored = rows[~rows["is_query"]].sort_values("vec_id")
    if asked.empty or stored.empty:
        return pd.DataFrame(columns=["query_id", "vec_id", "score"]).astype("int64")
    queries, vectors, ids = _matrix(asked), _matrix(stored), stored["vec_id"].to_numpy()
    own = asked["vec_id"].to_numpy()[:, None] == ids[None, :]
    if cutoffs_known:
        total = reaching_scores(queries, vectors, asked["cutoff"].to_numpy(dtype=float, na_value=-np.inf), lists)
        local = [total]
    else:
        cuts = np.linspace(0, queries.shape[1], lists + 1).astype(int)
        local = [queries[:, a:b] @ vectors[:, a:b].T for a, b in zip(cuts, cuts[1:])]
        total = sum(local)
    found = np.zeros(total.shape, bool)
    line = np.arange(len(asked))[:, None]
    for entries in local:
        entries[own] = -np.inf
        found[line, best_of(entries, ids, k)] = True
    query, vector = np.nonzero(found & np.isfinite(total) & ~own)
    return pd.DataFrame(
        {
            "query_id": asked["vec_id"].to_numpy()[query],
            "vec_id": ids[vector],
            "score": total[query, vector].astype("int64"),
        }
    )


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 10, lists: int = 2, query_block: int = 1024, vector_block: int = 4096
) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best other vectors, ties to smaller ids.

    is_query selects the rows that are queries; they are candidates of the others too.
    Only vectors of equal length are compared.  Rows that repeat an id and vector count once.
    """
    known = integer_vectors(vectors).distinct().withColumn("length", F.size("parts"))
    queries = known.where(is_query)
    n_vectors, n_queries = known.count(), queries.count()
    columns, lines = -(-n_vectors // vector_block) or 1, -(-n_queries // query_block) or 1
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    null = F.lit(None).cast("double")
    candidates = known.select("*", F.lit(False).alias("is_query"), null.alias("cutoff"), dealt(columns).alias("column"), every(lines).alias("line"))

    def phase(asked: DataFrame, cutoffs_known: bool) -> DataFrame:
        spread = asked.withColumn("line", dealt(lines)).withColumn("column", every(columns))
        return (
            spread.select("*", F.lit(True).alias("is_query")).unionByName(candidates)
            .groupBy("length", "line", "column")
            .applyInPandas(lambda rows: block_entries(rows, k, lists, cutoffs_known), ENTRIES)
        )

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda entries: entries.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    cutoffs = (
        ranked(phase(queries.withColumn("cutoff", null), False))
        .where(F.col("rank") == k)
        .select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("cutoff"))
    )
    return ranked(phase(queries.join(cutoffs, "vec_id", "left"), True)).select(
        "query_id", "rank", "vec_id", "score"
    )
