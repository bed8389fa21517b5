"""Reading earlier published reports back, and checking and comparing runs.

Published report lines live under ``<base>/<report>[<epoch millis>]/part-r-N``:
a folder without a suffix is the current run, a numeric suffix is the moment
the run was archived.  These functions turn such lines (path, line_no, value)
into typed totals and derive run listings, health checks and trends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetally.functions.projects import project_ordinal
from pagetally.functions.sums import checked_sum
from pagetally.operators.parse import PARSED_FOLDER_LINES_SQL
from pagetally.plans.reports import LANGUAGE_PROJECT_REPORT, LANGUAGE_REPORT, split_report_line

# Shape of a key in the language-and-project report.
KEY_LABEL_PATTERN = r"(?s)\ALangProjectKey \[language=(.*), project=(.*)\]\z"

# The last moment that a timestamp can hold in all clients: the end of the year 9999.
LAST_MILLIS = 253_402_300_799_999

# Number of part files every published report run is written as.
PART_FILES = 4


def report_history_parse(history: DataFrame) -> DataFrame:
    """path, line_no, report, run_dir, archived_at, language, project, total_requests."""
    run_dir = F.substring_index(F.substring_index(F.col("path"), "/part-r-", 1), "/", -1)
    report = (
        F.when(run_dir.startswith(LANGUAGE_PROJECT_REPORT), F.lit(LANGUAGE_PROJECT_REPORT))
        .when(run_dir.startswith(LANGUAGE_REPORT), F.lit(LANGUAGE_REPORT))
    )
    suffix = F.expr("substring(run_dir, length(report) + 1)")
    key, total = split_report_line(F.col("value"))
    labelled = F.col("_key").rlike(KEY_LABEL_PATTERN)
    parsed = history.select(
        "path", "line_no", "value", run_dir.alias("run_dir")
    ).withColumn("report", report)
    parsed = parsed.withColumn(
        "archived_at",
        F.when(
            suffix.rlike(r"\A[0-9]+\z") & (suffix.try_cast("bigint") <= LAST_MILLIS),
            F.timestamp_millis(suffix.try_cast("bigint")),
        ),
    ).withColumn("_key", key).withColumn("total_requests", total)
    language = F.when(F.col("report") == LANGUAGE_REPORT, F.col("_key")).when(
        labelled, F.regexp_extract(F.col("_key"), KEY_LABEL_PATTERN, 1)
    )
    project = F.when(
        (F.col("report") == LANGUAGE_PROJECT_REPORT) & labelled,
        F.regexp_extract(F.col("_key"), KEY_LABEL_PATTERN, 2),
    )
    return parsed.select(
        "path",
        "line_no",
        "report",
        "run_dir",
        "archived_at",
        language.alias("language"),
        project.alias("project"),
        "total_requests",
    )


def _part_number(path):
    return F.regexp_extract(path, r"part-r-([0-9]+)$", 1).try_cast("int")


def archive_run_listing(parsed: DataFrame) -> DataFrame:
    """Every run of each report in the order produced: archived runs by archive
    time, then the current run."""
    runs = parsed.groupBy("report", "run_dir").agg(
        F.first("archived_at", ignorenulls=True).alias("archived_at"),
        F.count_distinct("path").alias("files"),
        F.count(F.lit(1)).alias("lines"),
    )
    runs = runs.withColumn("is_current", F.col("run_dir") == F.col("report"))
    order = Window.partitionBy("report").orderBy(
        F.col("is_current"), F.col("archived_at"), F.col("run_dir")
    )
    return runs.select(
        "report",
        "run_dir",
        "archived_at",
        "is_current",
        "files",
        "lines",
        F.row_number().over(order).cast("int").alias("run_order"),
    )


def history_report_checks(parsed: DataFrame) -> DataFrame:
    """Per run: part files present and missing, lines, unparsable lines, negative
    (wrapped) totals and lines out of report order within their file."""
    unparsable = F.col("total_requests").isNull() | (
        (F.col("report") == LANGUAGE_PROJECT_REPORT) & F.col("language").isNull()
    )
    rows = parsed.withColumn("unparsable", unparsable).withColumn(
        "ordinal", project_ordinal(F.col("project"))
    )
    readable = rows.filter(~F.col("unparsable"))
    by_file = Window.partitionBy("path").orderBy("line_no")
    prev_language = F.lag("language").over(by_file)
    prev_ordinal = F.lag("ordinal").over(by_file)
    before = (F.col("language") < prev_language) | (
        (F.col("report") == LANGUAGE_PROJECT_REPORT)
        & (F.col("language") == prev_language)
        & (F.col("ordinal") < prev_ordinal)
    )
    ordered = readable.select("run_dir", F.coalesce(before, F.lit(False)).alias("out_of_order"))
    disorder = ordered.groupBy("run_dir").agg(
        F.count(F.when(F.col("out_of_order"), F.lit(1))).alias("out_of_order")
    )
    runs = rows.groupBy("run_dir").agg(
        F.first("report", ignorenulls=True).alias("report"),
        F.count_distinct("path").alias("files"),
        F.collect_set(_part_number(F.col("path"))).alias("_parts"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("unparsable"), F.lit(1))).alias("unparsable"),
        F.count(F.when(F.col("total_requests") < 0, F.lit(1))).alias("negative_totals"),
    )
    expected = F.array(*[F.lit(i) for i in range(PART_FILES)])
    missing = F.filter(expected, lambda n: ~F.array_contains(F.col("_parts"), n))
    joined = runs.join(disorder, "run_dir", "left")
    return joined.select(
        "run_dir",
        "report",
        "files",
        missing.alias("missing_files"),
        "lines",
        "unparsable",
        "negative_totals",
        F.coalesce(F.col("out_of_order"), F.lit(0)).cast("bigint").alias("out_of_order"),
    )


def current_language_totals(parsed: DataFrame) -> DataFrame:
    """language, total_requests of the current language report (stored totals)."""
    current = parsed.filter(
        (F.col("run_dir") == LANGUAGE_REPORT) & F.col("total_requests").isNotNull()
    )
    return current.groupBy("language").agg(checked_sum("total_requests").alias("total_requests"))


def history_totals_trend(parsed: DataFrame, listing: DataFrame) -> DataFrame:
    """Each language's total per run of the language report, with the previous
    run's total and the change."""
    totals = (
        parsed.filter((F.col("report") == LANGUAGE_REPORT) & F.col("total_requests").isNotNull())
        .groupBy("run_dir", "language")
        .agg(F.sum("total_requests").cast("bigint").alias("total_requests"))
    )
    orders = listing.filter(F.col("report") == LANGUAGE_REPORT).select("run_dir", "run_order")
    current = totals.join(orders, "run_dir")
    previous = current.select(
        "language",
        (F.col("run_order") + 1).alias("run_order"),
        F.col("total_requests").alias("previous_total"),
    )
    trend = current.join(previous, ["language", "run_order"], "left")
    return trend.select(
        "run_dir",
        "run_order",
        "language",
        "total_requests",
        "previous_total",
        (F.col("total_requests") - F.col("previous_total")).alias("change"),
    )


def report_diff(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Key-by-key comparison of stored and freshly computed language totals."""
    s = stored.select("language", F.col("total_requests").alias("stored_total"))
    c = computed.select("language", F.col("total_requests").alias("computed_total"))
    both = s.join(c, "language", "full_outer")
    status = (
        F.when(F.col("stored_total").isNull(), F.lit("new"))
        .when(F.col("computed_total").isNull(), F.lit("gone"))
        .when(F.col("stored_total") == F.col("computed_total"), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return both.select(
        "language",
        "stored_total",
        "computed_total",
        (F.col("computed_total") - F.col("stored_total")).alias("difference"),
        status.alias("status"),
    )


# Reference SQL (DuckDB dialect) over report_history; tests compare each with
# its DataFrame job.
HISTORY_CTES = r"""
hist_lines AS (
  SELECT path, line_no, value,
         regexp_extract(split_part(path, '/part-r-', 1), '[^/]*$') AS run_dir
  FROM report_history
), hist_split AS (
  SELECT *,
    CASE WHEN starts_with(run_dir, 'lang_project_page_count') THEN 'lang_project_page_count'
         WHEN starts_with(run_dir, 'lang_page_count') THEN 'lang_page_count' END AS report,
    CASE WHEN strpos(value, chr(9)) > 0
         THEN regexp_extract(value, '(?s)^(.*)\t[^\t]*$', 1) END AS key_text,
    CASE WHEN strpos(value, chr(9)) > 0
              AND regexp_full_match(regexp_extract(value, '[^\t]*$'), '[+-]?[0-9]+')
         THEN TRY_CAST(regexp_extract(value, '[^\t]*$') AS BIGINT) END AS total_requests
  FROM hist_lines
), parsed AS (
  SELECT path, line_no, report, run_dir,
    CASE WHEN regexp_full_match(substr(run_dir, length(report) + 1), '[0-9]+')
         THEN make_timestamp(CAST(substr(run_dir, length(report) + 1) AS BIGINT) * 1000) END
      AS archived_at,
    CASE WHEN report = 'lang_page_count' THEN key_text
         WHEN regexp_full_match(key_text, '(?s)LangProjectKey \[language=(.*), project=(.*)\]')
         THEN regexp_extract(key_text, '(?s)^LangProjectKey \[language=(.*), project=(.*)\]$', 1)
    END AS language,
    CASE WHEN report = 'lang_project_page_count'
          AND regexp_full_match(key_text, '(?s)LangProjectKey \[language=(.*), project=(.*)\]')
         THEN regexp_extract(key_text, '(?s)^LangProjectKey \[language=(.*), project=(.*)\]$', 2)
    END AS project,
    total_requests
  FROM hist_split
), runs AS (
  SELECT report, run_dir, MAX(archived_at) AS archived_at, MAX(archived_at) IS NULL AS is_current,
         COUNT(DISTINCT path) AS files, COUNT(*) AS lines
  FROM parsed GROUP BY report, run_dir
), listing AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY report
                 ORDER BY is_current, archived_at, run_dir) AS INT) AS run_order
  FROM runs
)
"""

HISTORY_PARSE_SQL_CTE = "WITH " + HISTORY_CTES

REPORT_HISTORY_PARSE_SQL = HISTORY_PARSE_SQL_CTE + """
SELECT path, line_no, report, run_dir, archived_at, language, project, total_requests FROM parsed
"""

ARCHIVE_RUN_LISTING_SQL = HISTORY_PARSE_SQL_CTE + """
SELECT report, run_dir, archived_at, is_current, files, lines, run_order FROM listing
"""

HISTORY_TOTALS_TREND_SQL = HISTORY_PARSE_SQL_CTE + """
, totals AS (
  SELECT p.run_dir, l.run_order, p.language, CAST(SUM(p.total_requests) AS BIGINT) AS total_requests
  FROM parsed p JOIN listing l ON l.run_dir = p.run_dir AND l.report = p.report
  WHERE p.report = 'lang_page_count' AND p.total_requests IS NOT NULL
  GROUP BY p.run_dir, l.run_order, p.language
)
SELECT t.run_dir, t.run_order, t.language, t.total_requests, prev.total_requests AS previous_total,
       t.total_requests - prev.total_requests AS change
FROM totals t LEFT JOIN totals prev
  ON prev.language = t.language AND prev.run_order = t.run_order - 1
"""

HISTORY_REPORT_CHECKS_SQL = HISTORY_PARSE_SQL_CTE + """
, flagged AS (
  SELECT *, (total_requests IS NULL
             OR (report = 'lang_project_page_count' AND language IS NULL)) AS unparsable,
         CASE project WHEN 'WIKIPEDIA' THEN 0 WHEN 'WIKIBOOKS' THEN 1 WHEN 'WIKTIONARY' THEN 2
           WHEN 'WIKIMEDIA' THEN 3 WHEN 'WIKIPEDIA_MOBILE' THEN 4 WHEN 'WIKINEWS' THEN 5
           WHEN 'WIKIQUOTE' THEN 6 WHEN 'WIKISOURCE' THEN 7 WHEN 'WIKIVERSITY' THEN 8
           WHEN 'MEDIAWIKI' THEN 9 END AS ordinal
  FROM parsed
), ordered AS (
  SELECT run_dir, report, language, ordinal,
         lag(language) OVER (PARTITION BY path ORDER BY line_no) AS prev_language,
         lag(ordinal) OVER (PARTITION BY path ORDER BY line_no) AS prev_ordinal
  FROM flagged WHERE NOT unparsable
), disorder AS (
  SELECT run_dir, COUNT(*) FILTER (WHERE language < prev_language
      OR (report = 'lang_project_page_count' AND language = prev_language
          AND ordinal < prev_ordinal)) AS out_of_order
  FROM ordered GROUP BY run_dir
), present AS (
  SELECT run_dir, list(DISTINCT CAST(regexp_extract(path, 'part-r-([0-9]+)$', 1) AS INT)) AS parts
  FROM parsed GROUP BY run_dir
)
SELECT f.run_dir, MAX(f.report) AS report, COUNT(DISTINCT f.path) AS files,
       [n for n in [0, 1, 2, 3] if NOT list_contains(MAX(p.parts), n)] AS missing_files,
       COUNT(*) AS lines, COUNT(*) FILTER (WHERE f.unparsable) AS unparsable,
       COUNT(*) FILTER (WHERE f.total_requests < 0) AS negative_totals,
       COALESCE(MAX(d.out_of_order), 0) AS out_of_order
FROM flagged f JOIN present p USING (run_dir) LEFT JOIN disorder d USING (run_dir)
GROUP BY f.run_dir
"""

REPORT_DIFF_VS_ARCHIVE_SQL = PARSED_FOLDER_LINES_SQL + ", " + HISTORY_CTES + """
, stored AS (
  SELECT language, CAST(SUM(total_requests) AS BIGINT) AS stored_total FROM parsed
  WHERE run_dir = 'lang_page_count' AND total_requests IS NOT NULL GROUP BY language
), computed AS (
  SELECT language, CAST(SUM(request_count) AS BIGINT) AS computed_total
  FROM pageviews GROUP BY language
)
SELECT COALESCE(s.language, c.language) AS language, s.stored_total, c.computed_total,
       c.computed_total - s.stored_total AS difference,
       CASE WHEN s.stored_total IS NULL THEN 'new' WHEN c.computed_total IS NULL THEN 'gone'
            WHEN s.stored_total = c.computed_total THEN 'same' ELSE 'changed' END AS status
FROM stored s FULL OUTER JOIN computed c ON c.language = s.language
"""
