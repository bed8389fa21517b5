"""Cheap estimates over accepted page views, and a reproducible sample.

* distinct pages per language: HyperLogLog++ sketches merged map-side;
* heavy-hitter pages (at least a share of all requests): each task keeps a bounded
  number of weighted counters, which name the candidates; only these are then summed;
* request-count quantiles per project: Greenwald-Khanna sketches
  (``percentile_approx``) merged map-side;
* a sample where each line is kept with a fixed probability, decided by a hash
  of its file position and a seed, so the same seed picks the same lines
  however the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.functions.sums import checked_sum
from pagetally.operators.pages import PAGE
from pagetally.operators.parse import PARSED_FOLDER_LINES_SQL
from pagetally.plans.workspace import materialize_small

# Relative standard deviation of the distinct-page estimate (10% is 5 of them).
DISTINCT_RSD = 0.02

# Rank accuracy of the quantile sketches: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)

# Pages carrying at least this share of all requests are heavy hitters.
HEAVY_HITTER_SHARE = 0.001

_UNIT = float(1 << 53)

# So many lines are added to a task's page counters at once.
_SETTLED_TOGETHER = 1_000_000


def approx_distinct_pages_by_language(views: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """language, estimated_pages: estimated distinct (project, page_title) pairs."""
    return views.groupBy("language").agg(
        F.approx_count_distinct(F.struct("project", "page_title"), rsd)
        .cast("double")
        .alias("estimated_pages")
    )


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys with the sums of their counts."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place, weights=counts, minlength=len(distinct))


def page_counters(views: DataFrame, capacity: int) -> DataFrame:
    """At most ``capacity`` page hashes of each task with a lower bound of their positive requests.

    When a task holds more, the largest count that has no room is taken off all others (a
    weighted Misra-Gries summary), so a page is undercounted by at most the sum of what was
    taken off.  That ``error`` and the exact ``total`` of all requests come in a row without a
    page.  Pages whose hashes coincide share a count, which can only raise it.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, waiting, size, total, error = (np.empty(0, np.int64), np.empty(0)), [], 0, 0, 0.0

        def settle() -> None:
            nonlocal held, waiting, size, error
            keys, counts = _summed(*(np.concatenate(x) for x in zip(held, *waiting)))
            if len(keys) > capacity:
                cut = np.partition(counts, -capacity - 1)[-capacity - 1]
                keys, counts, error = keys[counts > cut], counts[counts > cut] - cut, error + float(cut)
            held, waiting, size = (keys, counts), [], 0

        for batch in batches:
            requests = batch["request_count"].to_numpy()
            # Halves of 32 bits each, whose sums cannot overflow.
            total += (int((requests >> 32).sum()) << 32) + int((requests & 0xFFFFFFFF).sum())
            rising = requests > 0
            waiting.append((batch["page"].to_numpy()[rising], requests[rising].astype(float)))
            size += len(requests)
            if size >= _SETTLED_TOGETHER:
                settle()
        settle()
        yield pd.DataFrame({"page": held[0], "at_least": held[1], "total": None, "error": None})
        yield pd.DataFrame({"page": [None], "at_least": [None], "total": [str(total)], "error": [error]})

    schema = "page bigint, at_least double, total string, error double"
    return views.select(F.xxhash64(*PAGE).alias("page"), "request_count").mapInPandas(summarize, schema)


def approx_top_pages(views: DataFrame, share: float = HEAVY_HITTER_SHARE, capacity: int = 10_000) -> DataFrame:
    """Pages whose requests reach ``share`` of all requests, with their exact totals.

    One pass with bounded memory finds the candidates, a second one sums only these.  Negative
    counts lower the total of all requests but not the counters' error.  If they lower it so far
    that the error could hide a page, every page is summed instead.
    """
    counters = materialize_small(page_counters(views, capacity))
    wide = F.sum(F.col("total").cast("decimal(38,0)"))
    total, error = counters.where("total is not null").agg(wide, F.sum("error")).first()
    least = share * float(total or 0)
    if least > 2 * (error or 0):
        candidates = counters.where("total is null").groupBy("page").agg(F.sum("at_least").alias("at_least"))
        candidates = candidates.where(F.col("at_least") >= (least - error) * (1 - 1e-9)).select("page")
        views = views.withColumn("page", F.xxhash64(*PAGE)).join(candidates, "page", "left_semi")
    totals = views.groupBy(*PAGE).agg(checked_sum("request_count").alias("estimated_requests"))
    return totals.where(F.col("estimated_requests").cast("double") >= least)


def approx_request_quantiles_by_project(
    views: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """project, lines (exact), p50, p90, p99 of the per-line request counts."""
    q = F.percentile_approx("request_count", list(QUANTILES), accuracy)
    per_project = views.groupBy("project").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
    return per_project.select(
        "project",
        "lines",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def sample_lines(views: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw is a 53-bit uniform from a hash of (seed, file_path, byte_offset):
    reproducible for the same seed and input, independent of partitioning.
    """
    draw = F.xxhash64(F.lit(seed), F.col("file_path"), F.col("byte_offset")).bitwiseAND(
        F.lit((1 << 53) - 1)
    ) / F.lit(_UNIT)
    return views.filter(draw < F.lit(fraction))


# Reference SQL (DuckDB dialect) for the heavy hitters, whose totals are exact.
APPROX_TOP_PAGES_SQL = PARSED_FOLDER_LINES_SQL + """
, totals AS (
  SELECT language, project, page_title, CAST(SUM(request_count) AS BIGINT) AS estimated_requests
  FROM pageviews GROUP BY ALL
)
SELECT * FROM totals
WHERE estimated_requests >= 0.001 * (SELECT SUM(estimated_requests) FROM totals)
"""
