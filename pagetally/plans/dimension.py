"""Pages with lasting numeric ids, and their hourly traffic stored by id.

A load brings the traffic of some hours.  Pages that the stored table lacks get new ids: each
task counts on from a start of its own, so no single task numbers them all.  Loading hours
again replaces their traffic and changes no id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions.sums import checked_sum
from pagetally.operators.pages import PAGE
from pagetally.operators.parse import PARSED_FOLDER_LINES_SQL
from pagetally.plans.versions import Version, commit, current_version, day_of, read_version, write_parts, write_whole

PAGES = "page_id bigint, language string, project string, page_title string, first_load int"
TRAFFIC = "page_id bigint, hour timestamp, requests bigint"
_SERIES = "language string, project string, page_title string, hour timestamp, requests bigint"


def load_hours(spark: SparkSession, series: DataFrame, store: str, load: int) -> Version:
    """Store the traffic in ``series`` (page, hour, requests), and its new pages as first seen
    in this load; both tables change together."""
    before = current_version(spark, store)
    # Stored once, so that the parse behind it runs once and all steps see the same rows.
    columns = [x.split()[0] for x in _SERIES.split(", ")]
    loaded = Version(0, {"loaded": write_parts(series.select(columns), day_of("hour"), store, "loaded")})
    rows = read_version(spark, store, loaded, "loaded", _SERIES)
    pages = read_version(spark, store, before, "pages", PAGES)
    last = pages.agg(F.max("page_id")).first()[0]
    new = (
        rows.select(*PAGE).distinct()
        .join(pages, list(PAGE), "left_anti")
        .select(
            (F.monotonically_increasing_id() + (0 if last is None else last + 1)).alias("page_id"),
            *PAGE,
            F.lit(load).alias("first_load"),
        )
    )
    # Written as numbered, without another shuffle: a task that runs twice numbers its rows anew.
    added = write_whole(new, store, "pages")
    known = {"all": [*before.parts("pages").get("all", []), *added["all"]]}
    pages = read_version(spark, store, Version(0, {"pages": known}), "pages", PAGES)

    days = list(loaded.parts("loaded"))
    other_hours = read_version(spark, store, before, "traffic", TRAFFIC, days).join(
        rows.select("hour").distinct(), "hour", "left_anti"
    )
    traffic = rows.join(pages, list(PAGE)).select("page_id", "hour", "requests").unionByName(other_hours)
    parts = write_parts(traffic, day_of("hour"), store, "traffic")
    return commit(spark, store, before, {"pages": known, "traffic": parts})


def stored_series(spark: SparkSession, store: str, version: Version) -> DataFrame:
    """The traffic with its pages: language, project, page_title, hour, requests."""
    traffic = read_version(spark, store, version, "traffic", TRAFFIC)
    return traffic.join(read_version(spark, store, version, "pages", PAGES), "page_id").select(*PAGE, "hour", "requests")


def page_totals(spark: SparkSession, store: str, version: Version) -> DataFrame:
    """Every page with its number of stored hours and its total requests."""
    traffic = read_version(spark, store, version, "traffic", TRAFFIC)
    totals = traffic.groupBy("page_id").agg(
        F.count("*").alias("hours"), checked_sum("requests").alias("total_requests")
    )
    return (
        read_version(spark, store, version, "pages", PAGES)
        .join(totals, "page_id", "left")
        .select(
            "page_id", *PAGE, "first_load", F.coalesce("hours", F.lit(0)).alias("hours"),
            F.coalesce("total_requests", F.lit(0)).alias("total_requests"),
        )
    )


# Reference SQL (DuckDB dialect) for the pages after two loads, split at 2030-03-08; ids are left
# out, as any unique ones will do.  Tests compare it with the stored pages.
PAGE_DIMENSION_SQL = PARSED_FOLDER_LINES_SQL + """
SELECT language, project, page_title,
       CAST(CASE WHEN MIN(hour) < TIMESTAMPTZ '2030-03-08 00:00:00+00' THEN 1 ELSE 2 END AS INT) AS first_load,
       COUNT(DISTINCT hour) AS hours, CAST(SUM(request_count) AS BIGINT) AS total_requests
FROM pageviews WHERE hour IS NOT NULL GROUP BY language, project, page_title
"""
