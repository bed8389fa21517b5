"""The two published reports: their order, their text lines and their files.

``lang_page_count`` lists ``<language>\\t<total>``; ``lang_project_page_count``
lists ``LangProjectKey [language=<l>, project=<PROJECT>]\\t<total>``.  Reports
are written as at most four text files with each key in exactly one file
(hash partitioning on the key) and lines sorted within each file: by the UTF-8
bytes of the language (Spark's string order), then by project ordinal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.functions.projects import project_ordinal
from pagetally.operators.ordering import with_global_position
from pagetally.operators.parse import PARSED_FOLDER_LINES_SQL as _PARSED

LANGUAGE_REPORT = "lang_page_count"
LANGUAGE_PROJECT_REPORT = "lang_project_page_count"
REPORTS = (LANGUAGE_REPORT, LANGUAGE_PROJECT_REPORT)
REPORT_SHARDS = 4


def key_label(language: Column, project: Column) -> Column:
    """The composite key as the language-and-project report prints it."""
    return F.concat(
        F.lit("LangProjectKey [language="), language, F.lit(", project="), project, F.lit("]")
    )


def report_line(key: Column, total: Column) -> Column:
    """``key``, one tab, the total in plain decimal; no header, quoting or escaping."""
    return F.concat(key, F.lit("\t"), total.cast("string"))


def report_order(report: str) -> list[Column]:
    if report == LANGUAGE_REPORT:
        return [F.col("language")]
    return [F.col("language"), project_ordinal(F.col("project"))]


def report_keys(report: str) -> list[str]:
    return ["language"] if report == LANGUAGE_REPORT else ["language", "project"]


def report_key(report: str) -> Column:
    if report == LANGUAGE_REPORT:
        return F.col("language")
    return key_label(F.col("language"), F.col("project"))


def with_position(totals: DataFrame, report: str) -> DataFrame:
    """Add ``position`` (1-based) in report order, numbered across tasks."""
    return with_global_position(totals, report_order(report))


def sorted_languages(language_totals: DataFrame) -> DataFrame:
    return with_position(language_totals, LANGUAGE_REPORT).select(
        "position", "language", "total_requests"
    )


def sorted_language_projects(pair_totals: DataFrame) -> DataFrame:
    return with_position(pair_totals, LANGUAGE_PROJECT_REPORT).select(
        "position", "language", "project", "total_requests"
    )


def key_labels(pair_totals: DataFrame) -> DataFrame:
    return pair_totals.select(
        "language", "project", key_label(F.col("language"), F.col("project")).alias("label")
    )


def report_lines(totals: DataFrame, report: str) -> DataFrame:
    """One ``line`` per key, as the report file holds it."""
    return totals.select(report_line(report_key(report), F.col("total_requests")).alias("line"))


def sharded_lines(totals: DataFrame, report: str, shards: int = REPORT_SHARDS) -> DataFrame:
    """Report lines hash-partitioned on the key into ``shards`` and sorted within each."""
    keys = report_keys(report)
    ordered = totals.repartition(shards, *keys).sortWithinPartitions(*report_order(report))
    return ordered.select(report_line(report_key(report), F.col("total_requests")).alias("value"))


def write_report_files(totals: DataFrame, report: str, path: str, shards: int = REPORT_SHARDS) -> None:
    """Write the report as at most ``shards`` sorted text files under ``path``."""
    sharded_lines(totals, report, shards).write.mode("errorifexists").text(path)


def split_report_line(value: Column) -> tuple[Column, Column]:
    """(key text, total) of a published line, split at its last tab.

    Both are NULL without a tab; the total is NULL unless it is a signed
    64-bit decimal.
    """
    has_tab = F.instr(value, "\t") > 0
    total_text = F.substring_index(value, "\t", -1)
    key = F.when(has_tab, value.substr(F.lit(1), F.length(value) - F.length(total_text) - 1))
    total = F.when(
        has_tab & total_text.rlike(r"\A[+-]?[0-9]+\z"), total_text.try_cast("bigint")
    )
    return key, total


# Reference SQL (DuckDB dialect) for the report order and text, on top of the
# parse's common table expressions; tests compare each with its DataFrame job.

_ORDINAL = """CASE project WHEN 'WIKIPEDIA' THEN 0 WHEN 'WIKIBOOKS' THEN 1
  WHEN 'WIKTIONARY' THEN 2 WHEN 'WIKIMEDIA' THEN 3 WHEN 'WIKIPEDIA_MOBILE' THEN 4
  WHEN 'WIKINEWS' THEN 5 WHEN 'WIKIQUOTE' THEN 6 WHEN 'WIKISOURCE' THEN 7
  WHEN 'WIKIVERSITY' THEN 8 WHEN 'MEDIAWIKI' THEN 9 END"""

_TOTALS_CTE = """
, pairs AS (
  SELECT language, project, CAST(SUM(request_count) AS BIGINT) AS total_requests
  FROM pageviews GROUP BY language, project
), langs AS (
  SELECT language, CAST(SUM(request_count) AS BIGINT) AS total_requests
  FROM pageviews GROUP BY language
)
"""

SORTED_LANGUAGES_SQL = _PARSED + _TOTALS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY language) AS INT) AS position, language, total_requests
FROM langs
"""

SORTED_LANGUAGE_PROJECTS_SQL = _PARSED + _TOTALS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY language, """ + _ORDINAL + """) AS INT) AS position,
       language, project, total_requests
FROM pairs
"""

KEY_LABELS_SQL = _PARSED + _TOTALS_CTE + """
SELECT language, project,
       'LangProjectKey [language=' || language || ', project=' || project || ']' AS label
FROM pairs
"""

TEXT_REPORT_LINES_SQL = _PARSED + _TOTALS_CTE + """
SELECT 'lang_page_count' AS report, language || chr(9) || CAST(total_requests AS VARCHAR) AS line
FROM langs
UNION ALL
SELECT 'lang_project_page_count',
       'LangProjectKey [language=' || language || ', project=' || project || ']' || chr(9)
       || CAST(total_requests AS VARCHAR)
FROM pairs
"""


def read_report_files(spark, folder: str) -> DataFrame:
    """Lines of a written report with their file: file_name, line_no (1-based),
    language, total_requests.

    Each file is read whole; report files hold one line per key, so they stay
    small whatever the input size.
    """
    files = spark.read.text(folder, wholetext=True).select(
        F.substring_index(F.col("_metadata.file_path"), "/", -1).alias("file_name"),
        F.col("value").alias("text"),
    )
    lines = files.select(
        "file_name",
        F.posexplode(F.split(F.regexp_replace("text", "\n\\z", ""), "\n")).alias("pos", "value"),
    ).filter(F.col("value") != "")
    key, total = split_report_line(F.col("value"))
    return lines.select(
        "file_name",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        key.alias("language"),
        total.alias("total_requests"),
    )
