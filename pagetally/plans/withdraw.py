"""Taking deliveries back out of the stored page views and hourly totals.

The store keeps every landed copy of a line, with the delivery that brought it.  So when a
delivery is withdrawn, the next copy of each of its lines takes over, and lines that nobody
else brought are gone.  Only the days that the delivery touched are written anew, and within
them only the totals of the touched hours are computed anew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.operators.folder import earliest_copies, visible_landed
from pagetally.operators.parse import PAGEVIEW_COLUMNS, accepted, classify, parsed_folder_lines_sql, with_hour
from pagetally.operators.timeseries import hourly_requests_by_language
from pagetally.plans.versions import Version, commit, current_version, day_of, read_version, write_parts

COPIES = (
    "delivery_id bigint, received_at timestamp, file_path string, byte_offset bigint, hour timestamp, "
    "language string, project string, page_title string, request_count bigint, content_size bigint, reason string"
)
HOURLY = "hour timestamp, language string, total_requests bigint"
WITHDRAWN = "delivery_id bigint"


def stored_pageviews(copies: DataFrame, columns: Sequence[str] = PAGEVIEW_COLUMNS) -> DataFrame:
    """The page views that the stored copies amount to, with the hour of their file and ``columns``."""
    return accepted(earliest_copies(copies, ["hour", *columns, "reason"])).drop("reason")


def _hourly(copies: DataFrame) -> DataFrame:
    views = stored_pageviews(copies.where("hour is not null"), ["language", "request_count"])
    return hourly_requests_by_language(views)


def store_copies(spark: SparkSession, landed: DataFrame, store: str) -> Version:
    """Start a store from landed lines: all their copies, parsed, and the hourly totals."""
    rows = with_hour(classify(visible_landed(landed)))
    columns = [x.split()[0] for x in COPIES.split(", ")]
    # Lines land file by file, so those of a day already lie together.
    copies = write_parts(rows.select(columns), day_of("hour"), store, "copies", gathered=False)
    written = read_version(spark, store, Version(0, {"copies": copies}), "copies", COPIES)
    hourly = write_parts(_hourly(written), day_of("hour"), store, "hourly")
    return commit(spark, store, current_version(spark, store), {"copies": copies, "hourly": hourly})


def withdraw(spark: SparkSession, deliveries: DataFrame, store: str) -> tuple[Version, Version]:
    """Take deliveries (delivery_id) out of the store; returns the versions before and after.

    Page views, hourly totals and the list of withdrawn deliveries change together.
    Deliveries withdrawn before change nothing, nor do missing ids.
    """
    before = current_version(spark, store)
    known = read_version(spark, store, before, "withdrawn", WITHDRAWN)
    new = (
        deliveries.where("delivery_id is not null").select("delivery_id").distinct()
        .join(known, "delivery_id", "left_anti")
    )
    # The choice is stored first, so that all steps below see the same one.
    listed = write_parts(new, F.lit("all"), store, "withdrawn")
    if not listed:
        return before, before
    new = read_version(spark, store, Version(0, {"withdrawn": listed}), "withdrawn", WITHDRAWN)
    gone = read_version(spark, store, before, "copies", COPIES).join(new, "delivery_id", "left_semi")
    hours = [x["hour"] for x in gone.select("hour").distinct().collect()]  # bounded by the span of the dumps
    hours = spark.createDataFrame([(x,) for x in hours], "hour timestamp").withColumn("day", day_of("hour"))
    days = [x["day"] for x in hours.select("day").distinct().collect()]

    kept = read_version(spark, store, before, "copies", COPIES, days).join(new, "delivery_id", "left_anti")
    copies = {x: [] for x in days} | write_parts(kept, day_of("hour"), store, "copies", gathered=False)
    left = read_version(spark, store, Version(0, {"copies": copies}), "copies", COPIES)
    untouched = read_version(spark, store, before, "hourly", HOURLY, days).join(hours, "hour", "left_anti")
    totals = untouched.unionByName(_hourly(left.join(hours.select("hour"), "hour", "left_semi")))
    hourly = {x: [] for x in days} | write_parts(totals, day_of("hour"), store, "hourly")
    withdrawn = {"all": [*before.parts("withdrawn").get("all", []), *listed["all"]]}
    return before, commit(spark, store, before, {"copies": copies, "hourly": hourly, "withdrawn": withdrawn})


def changed_hours(spark: SparkSession, store: str, before: Version, after: Version) -> DataFrame:
    """(hour, language, total_before, total_after) of hourly totals that two versions differ in.

    A total that one side lacks is 0 there.  Only the days written in between are read.
    """
    old, new = before.parts("hourly"), after.parts("hourly")
    days = [x for x in {**old, **new} if old.get(x) != new.get(x)]
    was, now = (
        read_version(spark, store, x, "hourly", HOURLY, days).withColumnRenamed("total_requests", name)
        for x, name in ((before, "total_before"), (after, "total_after"))
    )
    return (
        was.join(now, ["hour", "language"], "full_outer")
        .na.fill(0, ["total_before", "total_after"])
        .where("total_before != total_after")
    )


def _hourly_sql(source: str) -> str:
    return f"""({parsed_folder_lines_sql(source)}
  SELECT hour, language, CAST(SUM(request_count) AS BIGINT) AS total
  FROM pageviews WHERE hour IS NOT NULL GROUP BY hour, language)"""


# Reference SQL (DuckDB dialect) for the hourly totals that change when deliveries whose
# declared line count is wrong are withdrawn; tests compare it with the stored totals.
WITHDRAW_BAD_DELIVERIES_SQL = f"""
WITH bad AS (
  SELECT d.delivery_id
  FROM deliveries d LEFT JOIN (
    SELECT delivery_id, COUNT(DISTINCT byte_offset) AS landed FROM pagecount_lines GROUP BY delivery_id
  ) l ON l.delivery_id = d.delivery_id
  WHERE d.line_count <> COALESCE(l.landed, 0)
), was AS {_hourly_sql("pagecount_lines")}
, now AS {_hourly_sql("(SELECT * FROM pagecount_lines WHERE delivery_id NOT IN (SELECT delivery_id FROM bad))")}
SELECT COALESCE(was.hour, now.hour) AS hour, COALESCE(was.language, now.language) AS language,
       COALESCE(was.total, 0) AS total_before, COALESCE(now.total, 0) AS total_after
FROM was FULL OUTER JOIN now ON was.hour = now.hour AND was.language = now.language
WHERE COALESCE(was.total, 0) <> COALESCE(now.total, 0)
"""
