"""The language report with every hour counted once, although its dump file lies there in copies.

Of several files that name one hour, the one with most lines counts, as a whole.  The others
are left out and listed beside the published run, so that their lines can be looked into.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetally.functions.sums import checked_sum
from pagetally.operators.parse import PARSED_FOLDER_LINES_SQL, with_hour
from pagetally.plans.files import FileOps
from pagetally.plans.jobs import SNAPSHOT_LINK, SNAPSHOTS, ReportRun, publish_reports, read_snapshot, write_snapshot
from pagetally.plans.reports import LANGUAGE_REPORT
from pagetally.plans.workspace import materialize_small

_LEFT_OUT = "-left-out"


def chosen_files(per_file: DataFrame) -> DataFrame:
    """file_path, hour, lines and whether the file counts, from the number of lines per file.

    Of files naming one hour, the one with most lines counts, then the smallest path.  Files
    that name no hour always count.
    """
    best = Window.partitionBy("hour").orderBy(F.desc("lines"), "file_path")
    counts = F.col("hour").isNull() | (F.row_number().over(best) == 1)
    return with_hour(per_file).select("file_path", "hour", "lines", counts.alias("counts"))


def publish_once(spark: SparkSession, classified: DataFrame, output_base: str) -> tuple[ReportRun, DataFrame]:
    """Publish the language report over the files that count.

    ``classified`` holds the parsed folder lines.  Returns the run, and the requests left out
    by language.
    """
    per_file = classified.groupBy("file_path", F.when(F.col("reason").isNull(), F.col("language")).alias("language")).agg(
        F.count("*").alias("lines"), checked_sum(F.when(F.col("reason").isNull(), F.col("request_count"))).alias("requests")
    )
    # A row for each file and language: read for the choice and for what it leaves out.
    per_file = materialize_small(per_file)
    files = materialize_small(chosen_files(per_file.groupBy("file_path").agg(F.sum("lines").alias("lines"))))
    left_out = files.where("not counts").drop("counts")
    path = f"{output_base.rstrip('/')}/{SNAPSHOTS}/{uuid.uuid4().hex[:12]}"
    left_out.write.parquet(f"{path}{_LEFT_OUT}")
    write_snapshot(classified.join(files.where("counts").select("file_path"), "file_path", "left_semi"), path)
    run = publish_reports(spark, read_snapshot(spark, path), output_base, [LANGUAGE_REPORT])[0]
    requests = (
        per_file.where("language is not null")
        .join(left_out.select("file_path"), "file_path", "left_semi")
        .groupBy("language")
        .agg(checked_sum("requests").alias("left_out_requests"))
    )
    return run, requests


def left_out_files(spark: SparkSession, folder: str) -> DataFrame:
    """file_path, hour and lines of the files left out by the run published in ``folder``."""
    name = FileOps(spark, folder).read_text(f"{folder}/{SNAPSHOT_LINK}")
    return spark.read.parquet(f"{posixpath.dirname(folder.rstrip('/'))}/{SNAPSHOTS}/{name}{_LEFT_OUT}")


# Reference SQL (DuckDB dialect) for the report with every hour counted once and the requests left
# out; tests compare it with the published report.
PUBLISH_EACH_HOUR_ONCE_SQL = PARSED_FOLDER_LINES_SQL + """
, files AS (
  SELECT file_path, COUNT(*) AS lines,
         CASE WHEN regexp_matches(regexp_extract(file_path, '[^/]*$'), '^pagecounts-[0-9]{8}-[0-9]{6}')
              THEN substr(regexp_extract(file_path, '[^/]*$'), 12, 11) END AS hour_name
  FROM folder_lines GROUP BY file_path
), counted AS (
  SELECT file_path FROM files
  QUALIFY hour_name IS NULL OR row_number() OVER (PARTITION BY hour_name ORDER BY lines DESC, file_path) = 1
)
SELECT language,
       CAST(COALESCE(SUM(request_count) FILTER (WHERE file_path IN (SELECT file_path FROM counted)), 0) AS BIGINT)
         AS total_requests,
       CAST(COALESCE(SUM(request_count) FILTER (WHERE file_path NOT IN (SELECT file_path FROM counted)), 0) AS BIGINT)
         AS left_out_requests
FROM pageviews GROUP BY language
"""
