"""A compact archive of page views: a row for each page and day, with its 24 hourly counts.

Every day is a part of its own, which can be read or replaced alone.  Written days are
checked against the hourly lines before they take the place of earlier ones.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions.dumpnames import utc_date
from pagetally.functions.sums import checked_sum
from pagetally.operators.pages import PAGE
from pagetally.operators.parse import PARSED_FOLDER_LINES_SQL
from pagetally.plans.versions import Version, commit, current_version, read_version, write_parts

DAILY = (
    "day date, language string, project string, page_title string, total_requests bigint, total_bytes bigint, "
    "hourly_requests array<bigint>"
)


class ArchiveMismatch(RuntimeError):
    pass


def daily_pages(hourly_views: DataFrame) -> DataFrame:
    """Requests and bytes of every page and day, and its requests in hours 0 to 23 (NULL without lines)."""
    hourly = hourly_views.groupBy(*PAGE, "hour").agg(
        checked_sum("request_count").alias("requests"), checked_sum("content_size").alias("bytes")
    )
    slot = (F.floor(F.unix_seconds("hour") / 3600) % 24).cast("int")
    # A page has at most 24 such rows a day.
    counts = F.map_from_entries(F.collect_list(F.struct(slot, "requests")))
    days = hourly.groupBy(utc_date(F.col("hour")).alias("day"), *PAGE).agg(
        checked_sum("requests").alias("total_requests"),
        checked_sum("bytes").alias("total_bytes"),
        counts.alias("counts"),
    )
    every_hour = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.try_element_at("counts", h))
    return days.withColumn("hourly_requests", every_hour).drop("counts")


def _sums(rows: DataFrame, *values) -> dict:
    """{day: sums of the values}; they may exceed 64 bits."""
    wide = [F.sum(x.cast("decimal(38,0)")) for x in values]
    return {day: tuple(sums) for day, *sums in rows.groupBy("day").agg(*wide).collect()}


def archive_days(spark: SparkSession, hourly_views: DataFrame, store: str) -> Version:
    """Archive the days of ``hourly_views`` (page, hour, request_count, content_size).

    They take the place of the same days in the store only if their totals, and the sums of
    their hourly counts, equal those of the lines; otherwise ArchiveMismatch is raised.
    """
    before = current_version(spark, store)
    # Kept on the executors' disks for the check, so that lines are parsed once.
    hourly_views = hourly_views.select(*PAGE, "hour", "request_count", "content_size").persist(StorageLevel.DISK_ONLY)
    try:
        parts = write_parts(daily_pages(hourly_views), F.col("day").cast("string"), store, "daily")
        lines = hourly_views.withColumn("day", utc_date(F.col("hour")))
        requests = F.col("request_count")
        expected = _sums(lines, requests, F.col("content_size"), requests)
    finally:
        hourly_views.unpersist()
    written = read_version(spark, store, Version(0, {"daily": parts}), "daily", DAILY)
    # Most pages are requested in few hours of a day, so the others are left out before the sum.
    spread = F.aggregate(
        F.array_compact("hourly_requests"), F.lit(0).cast("decimal(38,0)"),
        lambda total, x: (total + x).cast("decimal(38,0)"),
    )
    found = _sums(written, F.col("total_requests"), F.col("total_bytes"), spread)
    if found != expected:
        days = sorted(str(x) for x in {*found, *expected} if found.get(x) != expected.get(x))
        raise ArchiveMismatch(f"the archive differs from its lines on {', '.join(days)}")
    return commit(spark, store, before, {"daily": parts})


def read_days(spark: SparkSession, store: str, days: list[str] | None = None) -> DataFrame:
    """The archived rows of the given days (such as "2030-03-01"), or of all."""
    return read_version(spark, store, current_version(spark, store), "daily", DAILY, days)


def hourly_series(daily: DataFrame) -> DataFrame:
    """The archive spread out again: page, hour, requests."""
    slots = daily.select("day", *PAGE, F.posexplode("hourly_requests").alias("slot", "requests"))
    seconds = F.unix_date("day").cast("bigint") * 86400 + F.col("slot") * 3600
    return slots.where("requests is not null").select(*PAGE, F.timestamp_seconds(seconds).alias("hour"), "requests")


# Reference SQL (DuckDB dialect) for the daily archive; tests compare it with the stored days.
_SLOTS = ", ".join(
    f"CAST(SUM(request_count) FILTER (WHERE slot = {h}) AS BIGINT)" for h in range(24)
)
DAILY_PAGE_ARCHIVE_SQL = PARSED_FOLDER_LINES_SQL + f"""
, slots AS (
  SELECT *, CAST(floor(epoch(hour) / 3600) AS BIGINT) % 24 AS slot,
         DATE '1970-01-01' + CAST(floor(epoch(hour) / 86400) AS INT) AS day
  FROM pageviews WHERE hour IS NOT NULL
)
SELECT day, language, project, page_title, CAST(SUM(request_count) AS BIGINT) AS total_requests,
       CAST(SUM(content_size) AS BIGINT) AS total_bytes, [{_SLOTS}] AS hourly_requests
FROM slots GROUP BY day, language, project, page_title
"""
