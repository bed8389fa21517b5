"""Every version of the hourly language totals, kept as lines land.

Each run adds the lines that landed since the last one.  A stored list of counted lines, in a
part for each day, tells repeated lines apart and explains every number.  Closed versions are
only ever added to; of the latest ones, only those of days with new lines are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetally.functions.dumpnames import hour_of_path
from pagetally.functions.sums import checked_sum
from pagetally.operators.folder import POSITION
from pagetally.operators.parse import PARSED_FOLDER_LINES_SQL, parsed_folder_lines, with_hour
from pagetally.plans.versions import Parts, Version, commit, current_version, day_of, read_version, write_parts
from pagetally.plans.workspace import materialize_small

# Refused lines have no request_count; they stand for their place in the file, so that no later copy counts.
LINES = (
    "file_path string, byte_offset bigint, hour timestamp, language string, request_count bigint, "
    "received_at timestamp"
)
HISTORY = "hour timestamp, language string, valid_from timestamp, valid_to timestamp, total_requests bigint"


def _new_lines(spark: SparkSession, landed: DataFrame, store: str, before: Version) -> DataFrame:
    """The landed lines, one for each place in a file, that the store doesn't hold yet."""
    days = landed.select(day_of(hour_of_path(F.col("file_path"))).alias("day")).distinct().collect()
    counted = read_version(spark, store, before, "lines", LINES, [x.day for x in days])
    lines = with_hour(parsed_folder_lines(landed, ["language", "request_count", "reason", "received_at"]))
    requests = F.when(F.col("reason").isNull(), F.col("request_count")).alias("request_count")
    return (
        lines.where("hour is not null")
        .join(counted.select(*POSITION), list(POSITION), "left_anti")
        .select(*POSITION, "hour", "language", requests, "received_at")
    )


def add_landed(spark: SparkSession, landed: DataFrame, store: str) -> Version:
    """Add what landed since the last run; lines that the store holds already change nothing.

    Runs follow each other in the order of received_at, and rows that landed at one moment
    belong to one run.  A run that stops before its end leaves the store as it was.
    """
    before = current_version(spark, store)
    lines = write_parts(_new_lines(spark, landed, store, before), day_of("hour"), store, "lines")
    if not lines:
        return before
    changes = (
        read_version(spark, store, Version(0, {"lines": lines}), "lines", LINES)
        .where("request_count is not null")
        .groupBy("hour", "language", F.col("received_at").alias("valid_from"))
        .agg(checked_sum("request_count").alias("change"))
    )
    latest = read_version(spark, store, before, "latest", HISTORY, lines).select(
        "hour", "language", "valid_from", F.col("total_requests").alias("change")
    )
    in_time = Window.partitionBy("hour", "language").orderBy("valid_from")
    total = F.sum(F.col("change").cast("decimal(38,0)")).over(in_time).cast("bigint")
    versions = materialize_small(
        latest.unionByName(changes)
        .select("*", total.alias("total_requests"), F.row_number().over(in_time).alias("number"))
        .where("number = 1 or change <> 0")
        .select("hour", "language", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "total_requests")
    )
    closed = write_parts(versions.where("valid_to is not null"), day_of("hour"), store, "closed")

    def added(table: str, parts: Parts) -> Parts:
        return {day: before.parts(table).get(day, []) + folders for day, folders in parts.items()}

    return commit(
        spark, store, before,
        {
            "lines": added("lines", lines),
            "closed": added("closed", closed),
            "latest": write_parts(versions.where("valid_to is null"), day_of("hour"), store, "latest"),
        },
    )


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """All versions of all totals; valid_to is NULL for the latest ones."""
    version = current_version(spark, store)
    closed, latest = (read_version(spark, store, version, x, HISTORY) for x in ("closed", "latest"))
    return closed.unionByName(latest)


# Reference SQL (DuckDB dialect) for the history; tests compare it with the stored versions.
HOURLY_TOTALS_HISTORY_SQL = PARSED_FOLDER_LINES_SQL + """
, moments AS (
  SELECT hour, language, received_at AS moment, SUM(request_count) AS change
  FROM pageviews WHERE hour IS NOT NULL GROUP BY ALL
), running AS (
  SELECT *, SUM(change) OVER in_time AS total, row_number() OVER in_time AS number
  FROM moments WINDOW in_time AS (PARTITION BY hour, language ORDER BY moment)
)
SELECT hour, language, moment AS valid_from,
       lead(moment) OVER (PARTITION BY hour, language ORDER BY moment) AS valid_to,
       CAST(total AS BIGINT) AS total_requests
FROM running WHERE number = 1 OR change <> 0
"""
