"""Backfilling the language report hour by hour.

For every hour named by the input files, in ascending order, the language
report is republished over all lines up to and including that hour, each
publish archiving the one before.  All as-of reports are computed in one Spark
job (running totals per language over the hourly totals) and staged as one
folder per hour; publishing is then a sequence of two renames per hour.  Each
report carries a hidden file that names its hour and moves along with it, so a
backfill stopped at any point finds what it has published, and resumes at the
first hour still staged without recomputing anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetally.operators.parse import PARSED_FOLDER_LINES_SQL
from pagetally.plans.files import FileOps
from pagetally.plans.publish import promote
from pagetally.plans.workspace import materialize_small
from pagetally.plans.reports import LANGUAGE_REPORT, report_line, split_report_line


def as_of_totals(hourly: DataFrame, hours: DataFrame | None = None) -> DataFrame:
    """as_of_hour, language, total_requests: each language's requests up to every
    hour, from its first hour on.

    The hours are those of ``hourly`` plus any in ``hours`` (column hour), such
    as hours whose lines were all rejected, which still get a run carrying the
    totals forward.  The grid is every language against the sorted list of
    hours, which is bounded by the span's length.
    """
    every = hourly.select("hour")
    if hours is not None:
        every = every.unionByName(hours.select("hour"))
    hours = every.agg(F.array_sort(F.collect_set("hour")).alias("hours")).select("hours").scalar()
    grid = hourly.select("language").distinct().select(
        "language", F.explode(hours).alias("as_of_hour")
    )
    filled = grid.join(
        hourly.select("language", F.col("hour").alias("as_of_hour"), "total_requests"),
        ["language", "as_of_hour"],
        "left",
    )
    window = (
        Window.partitionBy("language")
        .orderBy("as_of_hour")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = filled.select(
        "as_of_hour",
        "language",
        F.sum("total_requests").over(window).cast("bigint").alias("total_requests"),
        F.count("total_requests").over(window).alias("_hours_with_lines"),
    )
    return running.filter(F.col("_hours_with_lines") > 0).drop("_hours_with_lines")


def stage_reports(totals: DataFrame, stage: str) -> None:
    """Write every as-of report under ``<stage>/as_of=<epoch seconds>``.

    An as-of report holds one line per language, so each is written whole by
    one task as a single sorted file (within the report format's four files,
    each language in one); hours are spread over tasks by hash.
    """
    keyed = totals.withColumn("as_of", F.unix_seconds("as_of_hour"))
    ordered = keyed.repartition("as_of").sortWithinPartitions("as_of", "language")
    ordered.select(
        "as_of", report_line(F.col("language"), F.col("total_requests")).alias("value")
    ).write.partitionBy("as_of").text(stage)


def _published(ops: FileOps, base: str, label: str) -> dict[int, str]:
    """{as-of epoch seconds: folder} of the reports under ``base`` that carry the label."""
    found = {}
    for folder in ops.list_names(base):
        if folder.startswith(LANGUAGE_REPORT):
            for name in ops.list_names(f"{base}/{folder}"):
                if name.startswith(label):
                    found[int(name.removeprefix(label))] = f"{base}/{folder}"
    return dict(sorted(found.items()))


def backfill_language_reports(
    spark: SparkSession,
    hourly: DataFrame,
    base: str,
    stage: str,
    hours: DataFrame | None = None,
) -> dict[int, str]:
    """Publish the language report once per hour in ascending order under
    ``base``; returns {as-of epoch seconds: folder holding that run now}.

    ``hours`` adds hours without accepted lines; ``stage`` must be the same
    folder when resuming a stopped backfill.  Reports are staged in a folder of
    their own for each attempt, and those of an attempt stopped while writing
    are never read.
    """
    ops, base = FileOps(spark, base), base.rstrip("/")
    attempt = next((n for n in ops.list_names(stage) if ops.exists(f"{stage}/{n}/_SUCCESS")), None)
    if attempt is None:
        attempt = uuid.uuid4().hex[:12]
        hours = None if hours is None else materialize_small(hours)
        stage_reports(as_of_totals(materialize_small(hourly), hours), f"{stage}/{attempt}")
    label = f"_as_of-{attempt}-"
    names = [n for n in ops.list_names(f"{stage}/{attempt}") if n.startswith("as_of=")]
    for as_of in sorted(int(n.removeprefix("as_of=")) for n in names):
        staged = f"{stage}/{attempt}/as_of={as_of}"
        if not ops.exists(f"{staged}/{label}{as_of}"):
            ops.write_text(f"{staged}/{label}{as_of}", "")
        promote(spark, staged, base, LANGUAGE_REPORT)
    return _published(ops, base, label)


def read_backfill(spark: SparkSession, folders: dict[int, str]) -> DataFrame:
    """as_of_hour, language, total_requests read back from the published runs."""
    runs = spark.createDataFrame(
        [(folder.rstrip("/").rsplit("/", 1)[-1], as_of) for as_of, folder in folders.items()],
        "folder string, as_of bigint",
    )
    parent = F.substring_index(F.col("_metadata.file_path"), "/", -2)
    lines = spark.read.option("lineSep", "\n").text(list(folders.values())).select(
        F.substring_index(parent, "/", 1).alias("folder"), "value"
    )
    # One row per published hour: bounded by the span, safe to broadcast.
    joined = lines.join(F.broadcast(runs), "folder")
    key, total = split_report_line(F.col("value"))
    return joined.select(
        F.timestamp_seconds("as_of").alias("as_of_hour"),
        key.alias("language"),
        total.alias("total_requests"),
    )


# Reference SQL (DuckDB dialect) for every backfilled run; tests compare it
# with the published runs read back.
BACKFILL_HOURLY_REPORTS_SQL = PARSED_FOLDER_LINES_SQL + """
, hourly AS (
  SELECT hour, language, SUM(request_count) AS total FROM pageviews
  WHERE hour IS NOT NULL GROUP BY hour, language
), hours AS (
  SELECT DISTINCT make_timestamptz(
           CAST(substr(regexp_extract(file_path, '[^/]*$'), 12, 4) AS INT),
           CAST(substr(regexp_extract(file_path, '[^/]*$'), 16, 2) AS INT),
           CAST(substr(regexp_extract(file_path, '[^/]*$'), 18, 2) AS INT),
           CAST(substr(regexp_extract(file_path, '[^/]*$'), 21, 2) AS INT), 0, 0.0, 'UTC') AS as_of_hour
  FROM folder_lines
  WHERE regexp_matches(regexp_extract(file_path, '[^/]*$'), '^pagecounts-[0-9]{8}-[0-9]{6}')
)
SELECT h.as_of_hour, t.language, CAST(SUM(t.total) AS BIGINT) AS total_requests
FROM hours h JOIN hourly t ON t.hour <= h.as_of_hour
GROUP BY h.as_of_hour, t.language
"""
