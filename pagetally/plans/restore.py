"""Going back to an earlier run of a report after a bad publication.

The latest archived run that passes all checks becomes current again, and the run that was
current is archived.  Folders are only renamed, so no run is lost, and a step that fails
leaves the current report in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.operators.history import (
    ARCHIVE_RUN_LISTING_SQL,
    HISTORY_REPORT_CHECKS_SQL,
    archive_run_listing,
    history_report_checks,
    report_history_parse,
)
from pagetally.plans.files import FileOps
from pagetally.plans.publish import promote
from pagetally.plans.reports import REPORTS

LINES = "path string, file_name string, line_no bigint, value string"


def read_runs(spark: SparkSession, base: str, runs: list[str]) -> DataFrame:
    """path, file_name, line_no and value of every line of the given run folders under base.

    The path names part files as part-r-N, whatever wrote them.  Each file is read whole: a
    report has a line per key, so its files stay small.
    """
    if not runs:
        return spark.createDataFrame([], LINES)
    files = spark.read.text([f"{base}/{x}" for x in runs], wholetext=True)
    places = F.split(F.col("_metadata.file_path"), "/")
    name = F.element_at(places, -1)
    number = F.regexp_replace(name, r"^part-(?:r-)?([0-9]+).*$", "part-r-$1")
    return (
        files.where("value != ''")
        .select(
            F.concat_ws("/", F.element_at(places, -2), number).alias("path"),
            name.alias("file_name"),
            F.posexplode(F.split(F.regexp_replace("value", r"\n\z", ""), "\n")).alias("at", "value"),
        )
        .select("path", "file_name", (F.col("at") + 1).cast("bigint").alias("line_no"), "value")
    )


def sound_runs(parsed: DataFrame, complete: list[str]) -> DataFrame:
    """report, run_dir and run_order of the archived runs that history_report_checks finds no fault in.

    Runs named in ``complete`` are known to have all their files, however many.
    """
    checks = history_report_checks(parsed).where(
        (F.col("unparsable") == 0)
        & (F.col("negative_totals") == 0)
        & (F.col("out_of_order") == 0)
        & ((F.size("missing_files") == 0) | F.col("run_dir").isin(complete))
    )
    runs = archive_run_listing(parsed).where(~F.col("is_current"))
    return runs.join(checks.select("run_dir"), "run_dir", "left_semi").select("report", "run_dir", "run_order")


def restore_previous(spark: SparkSession, base: str) -> dict[str, str | None]:
    """Make the latest sound archived run of each report current again.

    Returns the earlier folder name of each report's restored run, None where no archived run
    is sound; such a report keeps its current run.
    """
    ops, base = FileOps(spark, base), base.rstrip("/")
    runs = [x for x in ops.list_names(base) if x.startswith(REPORTS) and x not in REPORTS]
    # Runs written by Spark leave out empty files, but end with a marker.
    complete = [x for x in runs if ops.exists(f"{base}/{x}/_SUCCESS")]
    parsed = report_history_parse(read_runs(spark, base, runs))
    latest = sound_runs(parsed, complete).groupBy("report").agg(F.max_by("run_dir", "run_order").alias("run_dir"))
    found = {x["report"]: x["run_dir"] for x in latest.collect()}
    for report, run in sorted(found.items()):
        promote(spark, f"{base}/{run}", base, report)
    return {report: found.get(report) for report in REPORTS}


def current_lines(spark: SparkSession, base: str, restored: dict[str, str | None]) -> DataFrame:
    """report, restored_from, file_name and value of every line of the current reports."""
    base = base.rstrip("/")
    reports = [x for x in REPORTS if FileOps(spark, base).exists(f"{base}/{x}")]
    report = F.substring_index("path", "/", 1)
    origin = F.coalesce(*[F.when(report == k, F.lit(v)) for k, v in restored.items()])
    return read_runs(spark, base, reports).select(
        report.alias("report"), origin.alias("restored_from"), "file_name", "value"
    )


# Reference SQL (DuckDB dialect) for the current reports once the latest sound archived run of each
# is restored; tests compare it with the report folders.
RESTORE_PREVIOUS_REPORT_SQL = f"""
WITH runs AS (SELECT * FROM ({ARCHIVE_RUN_LISTING_SQL})),
checks AS (SELECT * FROM ({HISTORY_REPORT_CHECKS_SQL})),
restored AS (
  SELECT r.report, arg_max(r.run_dir, r.run_order) AS run_dir
  FROM runs r JOIN checks c ON c.run_dir = r.run_dir
  WHERE NOT r.is_current AND len(c.missing_files) = 0 AND c.unparsable = 0
    AND c.negative_totals = 0 AND c.out_of_order = 0
  GROUP BY r.report
), now AS (
  SELECT r.report, s.run_dir AS restored_from, r.run_dir
  FROM runs r LEFT JOIN restored s ON s.report = r.report
  WHERE r.run_dir = COALESCE(s.run_dir, r.report)
)
SELECT n.report, n.restored_from, regexp_extract(h.path, '[^/]*$') AS file_name, h.value
FROM report_history h JOIN now n ON regexp_extract(h.path, '([^/]*)/[^/]*$', 1) = n.run_dir
"""
