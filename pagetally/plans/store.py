"""A stored table of cumulative language totals, updated by batches.

Each applied batch writes a new version of the table (a full copy: the table
holds one row per language, so it stays small), then a marker naming the
version and the batch id.  The current table is the version of the latest
marker.  A batch whose id is already recorded is skipped, so re-running a
batch changes nothing, and a stop before the marker leaves the previous
version current.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions.sums import checked_sum
from pagetally.operators.history import HISTORY_CTES
from pagetally.operators.parse import PARSED_FOLDER_LINES_SQL
from pagetally.plans.files import FileOps

_VERSIONS = "versions"
_MARKERS = "_applied"


def _markers(spark: SparkSession, store: str) -> list[dict]:
    ops = FileOps(spark, store)
    names = [n for n in ops.list_names(f"{store}/{_MARKERS}") if n.endswith(".json")]
    return [json.loads(ops.read_text(f"{store}/{_MARKERS}/{n}")) for n in sorted(names)]


def applied_batches(spark: SparkSession, store: str) -> set[str]:
    return {m["batch"] for m in _markers(spark, store)}


def current_totals(spark: SparkSession, store: str) -> DataFrame:
    """language, total_requests, source of the latest committed version."""
    markers = _markers(spark, store)
    if not markers:
        return spark.createDataFrame([], "language string, total_requests bigint, source string")
    return spark.read.parquet(f"{store}/{_VERSIONS}/{markers[-1]['folder']}")


def _commit(spark: SparkSession, store: str, totals: DataFrame, batch: str) -> None:
    ops = FileOps(spark, store)
    version = len(_markers(spark, store)) + 1
    # Each attempt writes a folder of its own, so what a stopped one left is never in the way.
    folder = f"v={version:08d}-{uuid.uuid4().hex[:12]}"
    totals.write.parquet(f"{store}/{_VERSIONS}/{folder}")
    marker = {"version": version, "folder": folder, "batch": batch}
    ops.write_marker(f"{store}/{_MARKERS}/{version:08d}.json", json.dumps(marker))


def initialize(spark: SparkSession, store: str, totals: DataFrame, batch: str = "initial") -> None:
    """Start the store from ``totals`` (language, total_requests), marked as stored."""
    if batch in applied_batches(spark, store):
        return
    start = totals.groupBy("language").agg(checked_sum("total_requests").alias("total_requests"))
    _commit(spark, store, start.withColumn("source", F.lit("stored")), batch)


def upsert_batch(spark: SparkSession, store: str, batch_totals: DataFrame, batch: str) -> bool:
    """Add a batch's language totals to the store: new languages are inserted,
    existing ones summed.  Returns False when ``batch`` was already applied.

    source is ``stored`` (language only in the store), ``batch`` (only in the
    batch) or ``both``.
    """
    if batch in applied_batches(spark, store):
        return False
    old = current_totals(spark, store).select(
        "language", F.col("total_requests").alias("_old"), F.col("source").alias("_old_source")
    )
    new = batch_totals.groupBy("language").agg(checked_sum("total_requests").alias("_new"))
    both = old.join(new, "language", "full_outer")
    merged = both.select(
        "language",
        (F.coalesce(F.col("_old"), F.lit(0)) + F.coalesce(F.col("_new"), F.lit(0)))
        .cast("bigint")
        .alias("total_requests"),
        F.when(F.col("_new").isNull(), F.col("_old_source"))
        .when(F.col("_old").isNull(), F.lit("batch"))
        .otherwise(F.lit("both"))
        .alias("source"),
    )
    _commit(spark, store, merged, batch)
    return True


# Reference SQL (DuckDB dialect) for the store after one batch of all folder
# lines is applied to the current published language report (any number of
# times); tests compare it with the stored table.
CUMULATIVE_TOTALS_UPSERT_SQL = PARSED_FOLDER_LINES_SQL + ", " + HISTORY_CTES + """
, stored AS (
  SELECT language, CAST(SUM(total_requests) AS BIGINT) AS total FROM parsed
  WHERE run_dir = 'lang_page_count' AND total_requests IS NOT NULL GROUP BY language
), batch AS (
  SELECT language, CAST(SUM(request_count) AS BIGINT) AS total FROM pageviews GROUP BY language
)
SELECT COALESCE(s.language, b.language) AS language,
       CAST(COALESCE(s.total, 0) + COALESCE(b.total, 0) AS BIGINT) AS total_requests,
       CASE WHEN b.language IS NULL THEN 'stored' WHEN s.language IS NULL THEN 'batch'
            ELSE 'both' END AS source
FROM stored s FULL OUTER JOIN batch b ON b.language = s.language
"""
