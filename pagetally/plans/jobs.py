"""The report jobs: input lines to published, archived text reports.

Both reports come from the language-and-project totals, so one pass over the
input serves both: the pass writes a small snapshot holding those totals and
the rejected lines (with reason and message), and each report is then
rendered from the snapshot.  The language report is the language-and-project
totals rolled up, which equals summing the lines directly.

Input is either the landed-lines table (one row per landed copy; copies of a
file position are removed, earliest first) or dump files read from a glob.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetally.functions.lines import parse_error_message
from pagetally.operators.folder import earliest_copies, visible_landed
from pagetally.operators.parse import PARSED_FOLDER_LINES_SQL as _PARSED
from pagetally.operators.parse import classify
from pagetally.operators.totals import merge_totals, totals_by
from pagetally.plans.files import FileOps
from pagetally.plans.publish import DEFAULT_OUTPUT_BASE, publish
from pagetally.plans.reports import (
    LANGUAGE_PROJECT_REPORT,
    LANGUAGE_REPORT,
    REPORTS,
    split_report_line,
    write_report_files,
)
from pagetally.sources.dumpfiles import DEFAULT_INPUT_GLOB, read_dump_lines

CLASSIFIED_COLUMNS = ("language", "project", "request_count", "reason", "rejected_value")

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("language", T.StringType()),
        T.StructField("project", T.StringType()),
        T.StructField("total_requests", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("byte_offset", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("part", T.StringType()),
    ]
)


def _with_rejected_value(classified: DataFrame) -> DataFrame:
    # Only refused lines keep their text, so accepted lines move as a few short fields.
    return classified.withColumn(
        "rejected_value", F.when(F.col("reason").isNotNull(), F.col("value"))
    )


def classified_landed(landed: DataFrame) -> DataFrame:
    """Folder lines of the landed table, parsed: file_path, byte_offset, CLASSIFIED_COLUMNS and line.

    The position tells lines apart, so ``line`` is NULL.
    """
    rows = _with_rejected_value(classify(visible_landed(landed)))
    kept = earliest_copies(rows, list(CLASSIFIED_COLUMNS))
    return kept.withColumn("line", F.lit(None).cast("bigint"))


def classified_files(spark: SparkSession, input_glob: str = DEFAULT_INPUT_GLOB) -> DataFrame:
    """Lines of the dump files under ``input_glob``, parsed (byte_offset is NULL).

    ``line`` numbers them as they are read, so that a task that runs again gives the same numbers.
    """
    lines = read_dump_lines(spark, input_glob).withColumn("line", F.monotonically_increasing_id())
    return _with_rejected_value(classify(lines)).select(
        "file_path", F.lit(None).cast("bigint").alias("byte_offset"), *CLASSIFIED_COLUMNS, "line"
    )


def snapshot_rows(classified: DataFrame) -> DataFrame:
    """Pair totals and rejected lines of one pass over the input, told apart by ``part``.

    One aggregate makes both: accepted lines are summed by language and project, and each
    rejected line is a group of its own, told apart by its position or number.
    """
    accepted = F.col("reason").isNull()
    totals = [F.when(accepted, F.col(c)).alias(c) for c in ("language", "project", "request_count")]
    rejects = [F.when(~accepted, F.col(c)).alias(c) for c in ("file_path", "byte_offset")]
    lines = classified.select(
        *totals,
        *rejects,
        F.col("rejected_value").alias("value"),
        "reason",
        F.when(~accepted, F.col("line")).alias("line"),
    )
    keys = ["language", "project", "file_path", "byte_offset", "value", "reason", "line"]
    return totals_by(lines, keys).select(
        "language",
        "project",
        "total_requests",
        "file_path",
        "byte_offset",
        "value",
        "reason",
        F.when(accepted, "totals").otherwise("rejects").alias("part"),
    )


def write_snapshot(classified: DataFrame, path: str) -> None:
    """Store ``snapshot_rows``, partitioned by ``part``."""
    snapshot_rows(classified).write.partitionBy("part").parquet(path)


# Where runs keep their snapshots under the output base, and the file that names a report's own.
SNAPSHOTS = "_snapshots"
SNAPSHOT_LINK = "_snapshot"


@dataclass
class Snapshot:
    path: str
    pair_totals: DataFrame
    rejects: DataFrame

    @property
    def language_totals(self) -> DataFrame:
        return merge_totals([self.pair_totals], ["language"])

    def totals(self, report: str) -> DataFrame:
        return self.language_totals if report == LANGUAGE_REPORT else self.pair_totals


def read_snapshot(spark: SparkSession, path: str) -> Snapshot:
    data = spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)
    pairs = data.filter(F.col("part") == "totals").select("language", "project", "total_requests")
    rejects = data.filter(F.col("part") == "rejects").select(
        "file_path", "byte_offset", "value", "reason", parse_error_message(F.col("value")).alias("message")
    )
    return Snapshot(path, pairs, rejects)


@dataclass
class ReportRun:
    report: str
    path: str
    archive: str | None
    snapshot: str


def publish_reports(
    spark: SparkSession,
    snapshot: Snapshot,
    output_base: str = DEFAULT_OUTPUT_BASE,
    reports: Sequence[str] = REPORTS,
) -> list[ReportRun]:
    """Publish ``reports`` in order from one snapshot; the first failure raises.

    Each report folder names its snapshot's folder in a hidden file, which moves along when
    the report is archived.
    """
    runs = []
    for report in reports:

        def write(staged: str, report: str = report) -> None:
            write_report_files(snapshot.totals(report), report, staged)
            FileOps(spark, staged).write_text(f"{staged}/{SNAPSHOT_LINK}", posixpath.basename(snapshot.path))

        archive = publish(spark, output_base, report, write)
        runs.append(ReportRun(report, f"{output_base.rstrip('/')}/{report}", archive, snapshot.path))
    return runs


def report_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The lines refused by the run that published ``folder``, a current or archived report."""
    name = FileOps(spark, folder).read_text(f"{folder}/{SNAPSHOT_LINK}")
    return read_snapshot(spark, f"{posixpath.dirname(folder.rstrip('/'))}/{SNAPSHOTS}/{name}").rejects


def run_reports(
    spark: SparkSession,
    classified: DataFrame,
    output_base: str = DEFAULT_OUTPUT_BASE,
    reports: Sequence[str] = REPORTS,
) -> tuple[Snapshot, list[ReportRun]]:
    """Read the input once, set rejects aside, then publish ``reports`` in order.

    The snapshot lives in a hidden folder under ``output_base`` so that it
    survives the run for inspection of the rejects.
    """
    path = f"{output_base.rstrip('/')}/{SNAPSHOTS}/{uuid.uuid4().hex[:12]}"
    write_snapshot(classified, path)
    snapshot = read_snapshot(spark, path)
    return snapshot, publish_reports(spark, snapshot, output_base, reports)


def run_report(
    spark: SparkSession,
    report: str,
    input_glob: str = DEFAULT_INPUT_GLOB,
    output_base: str = DEFAULT_OUTPUT_BASE,
) -> ReportRun:
    """One report job by name (``lang_page_count`` or ``lang_project_page_count``)
    over the dump files under ``input_glob``, published under ``output_base``."""
    if report not in REPORTS:
        raise ValueError(f"unknown report {report!r}; expected one of {REPORTS}")
    return run_reports(spark, classified_files(spark, input_glob), output_base, [report])[1][0]


def run_all_reports(
    spark: SparkSession,
    input_glob: str = DEFAULT_INPUT_GLOB,
    output_base: str = DEFAULT_OUTPUT_BASE,
) -> list[ReportRun]:
    """Both reports from one read of the input, language report first."""
    return run_reports(spark, classified_files(spark, input_glob), output_base, REPORTS)[1]


def read_published(spark: SparkSession, folder: str, report: str) -> DataFrame:
    """Lines of one published report folder: report, report_key, total_requests.

    Report files end each line with LF only, so only LF splits lines here (a key
    may hold a carriage return).
    """
    lines = spark.read.option("lineSep", "\n").text(folder)
    key, total = split_report_line(F.col("value"))
    return lines.select(
        F.lit(report).alias("report"), key.alias("report_key"), total.alias("total_requests")
    )


# Reference SQL (DuckDB dialect) for what the report jobs publish, on top of the
# parse's common table expressions; tests compare it with the files read back.
_FILE_HOUR_SQL = """CASE WHEN regexp_matches(regexp_extract(file_path, '[^/]*$'),
                                '^pagecounts-[0-9]{8}-[0-9]{6}')
  THEN make_timestamptz(CAST(substr(regexp_extract(file_path, '[^/]*$'), 12, 4) AS INT),
                        CAST(substr(regexp_extract(file_path, '[^/]*$'), 16, 2) AS INT),
                        CAST(substr(regexp_extract(file_path, '[^/]*$'), 18, 2) AS INT),
                        CAST(substr(regexp_extract(file_path, '[^/]*$'), 21, 2) AS INT),
                        0, 0.0, 'UTC') END"""

TWO_REPORT_WORKFLOW_SQL = _PARSED + """
SELECT 'lang_page_count' AS report, language AS report_key,
       CAST(SUM(request_count) AS BIGINT) AS total_requests
FROM pageviews GROUP BY language
UNION ALL
SELECT 'lang_project_page_count',
       'LangProjectKey [language=' || language || ', project=' || project || ']',
       CAST(SUM(request_count) AS BIGINT)
FROM pageviews GROUP BY language, project
"""

REPORT_REJECTS_BY_RUN_SQL = _PARSED + """
SELECT report, run, file_path, byte_offset, value, reason, 'Can''t parse data: ' || value AS message
FROM classified, (VALUES ('lang_page_count'), ('lang_project_page_count')) reports(report),
     (VALUES ('current'), ('archived')) runs(run)
WHERE reason IS NOT NULL
  AND (run = 'current' OR """ + _FILE_HOUR_SQL + """ < TIMESTAMPTZ '2030-03-08 00:00:00+00')
"""

PUBLISH_WITH_ARCHIVE_SQL = _PARSED + """
SELECT 'current' AS run, language, CAST(SUM(request_count) AS BIGINT) AS total_requests
FROM pageviews GROUP BY language
UNION ALL
SELECT 'archived', language, CAST(SUM(request_count) AS BIGINT)
FROM pageviews WHERE """ + _FILE_HOUR_SQL + """ < TIMESTAMPTZ '2030-03-08 00:00:00+00'
GROUP BY language
"""
