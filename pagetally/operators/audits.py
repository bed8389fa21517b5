"""Audits of the landing and of the input folder, for the operator of the jobs.

They answer: which files does a job read, which hours are missing or doubled,
which deliveries came late or short, where did the landing repeat rows, and
how many lines of each file does the parser refuse, and why.  Every audit is an
aggregate over the landed lines or a join of such aggregates with the folder
listing (a few hundred rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.functions.dumpnames import base_name, codec_of, hour_of_path, is_visible, one_hour
from pagetally.functions.lines import extension_from, is_dots_only, language_of, site_parts
from pagetally.functions.projects import project_ordinal
from pagetally.functions.sums import checked_sum
from pagetally.operators.parse import PARSED_FOLDER_LINES_SQL

_MICROS_PER_HOUR = 3_600_000_000.0


def landed_positions_per_file(landed: DataFrame) -> DataFrame:
    """file_path, landed_lines: distinct byte offsets landed for each file."""
    positions = landed.select("file_path", "byte_offset").distinct()
    return positions.groupBy("file_path").agg(F.count(F.lit(1)).alias("landed_lines"))


def dump_file_inventory(listing: DataFrame, landed: DataFrame) -> DataFrame:
    """Every listed entry: visible, codec (last suffix), named hour, landed lines."""
    counts = landed_positions_per_file(landed).withColumnRenamed("file_path", "path")
    joined = listing.select("path").join(counts, "path", "left")
    return joined.select(
        "path",
        is_visible(F.col("path")).alias("visible"),
        codec_of(F.col("path")).alias("codec"),
        hour_of_path(F.col("path")).alias("hour"),
        F.coalesce(F.col("landed_lines"), F.lit(0)).cast("bigint").alias("landed_lines"),
    )


def _listed_hours(listing: DataFrame) -> DataFrame:
    return (
        listing.filter(is_visible(F.col("path")))
        .select(hour_of_path(F.col("path")).alias("hour"))
        .filter(F.col("hour").isNotNull())
        .distinct()
    )


def missing_hours(listing: DataFrame, landed: DataFrame) -> DataFrame:
    """Hours of the listed span with no visible listed file or no landed lines."""
    listed = _listed_hours(listing)
    bounds = listed.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    span = bounds.select(
        F.explode(
            F.when(F.col("lo").isNotNull(), F.sequence(F.col("lo"), F.col("hi"), one_hour())).otherwise(
                F.array().cast("array<timestamp>")
            )
        ).alias("hour")
    )
    landed_hours = (
        landed.filter(is_visible(F.col("file_path")))
        .select("file_path")
        .distinct()
        .select(hour_of_path(F.col("file_path")).alias("hour"))
        .filter(F.col("hour").isNotNull())
        .distinct()
    )
    marked = span.join(listed.withColumn("listed", F.lit(True)), "hour", "left").join(
        landed_hours.withColumn("landed", F.lit(True)), "hour", "left"
    )
    marked = marked.select(
        "hour",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        F.coalesce(F.col("landed"), F.lit(False)).alias("landed"),
    )
    return marked.filter(~F.col("listed") | ~F.col("landed"))


def late_deliveries(deliveries: DataFrame, max_hours_late: float = 6.0) -> DataFrame:
    """Deliveries that landed more than ``max_hours_late`` after their file's hour ended."""
    hour = hour_of_path(F.col("file_path"))
    late = deliveries.select(
        "delivery_id",
        "file_path",
        hour.alias("hour"),
        "received_at",
        "status",
    ).filter(F.col("hour").isNotNull())
    late = late.withColumn(
        "hours_late",
        (F.unix_micros("received_at") - F.unix_micros(F.col("hour") + one_hour())) / F.lit(_MICROS_PER_HOUR),
    )
    return late.filter(F.col("hours_late") > max_hours_late).select(
        "delivery_id", "file_path", "hour", "received_at", "hours_late", "status"
    )


def delivery_line_count_check(deliveries: DataFrame, landed: DataFrame) -> DataFrame:
    """Deliveries whose declared line count is NULL or differs from the landed lines."""
    landed_counts = (
        landed.select("delivery_id", "byte_offset")
        .distinct()
        .groupBy("delivery_id")
        .agg(F.count(F.lit(1)).alias("landed"))
    )
    joined = deliveries.join(landed_counts, "delivery_id", "left").select(
        "delivery_id",
        "file_path",
        "status",
        F.col("line_count").alias("declared"),
        F.coalesce(F.col("landed"), F.lit(0)).cast("bigint").alias("landed"),
    )
    return joined.filter(F.col("declared").isNull() | (F.col("declared") != F.col("landed")))


def duplicate_file_copies(listing: DataFrame, folder: DataFrame) -> DataFrame:
    """Hours named by two or more visible listed files, whether their folder lines
    hold the same (byte_offset, value) pairs, and how many lines they hold.

    The comparison is exact: a pair is shared by all copies exactly when it
    occurs under every path of the hour.
    """
    entries = (
        listing.filter(is_visible(F.col("path")))
        .select("path", hour_of_path(F.col("path")).alias("hour"))
        .filter(F.col("hour").isNotNull())
    )
    hours = entries.groupBy("hour").agg(
        F.array_sort(F.collect_list("path")).alias("paths"), F.count(F.lit(1)).alias("copies")
    ).filter(F.col("copies") >= 2)
    copy_paths = entries.join(hours.select("hour", "copies"), "hour")
    lines = folder.join(copy_paths.withColumnRenamed("path", "file_path"), "file_path")
    shared = lines.groupBy("hour", "copies", "byte_offset", "value").agg(
        F.count(F.lit(1)).alias("holders")
    )
    per_hour = shared.groupBy("hour").agg(
        F.min(F.col("holders") == F.col("copies")).alias("all_shared"),
        F.sum("holders").alias("lines"),
    )
    result = hours.join(per_hour, "hour", "left")
    return result.select(
        "hour",
        "paths",
        F.coalesce(F.col("all_shared"), F.lit(True)).alias("identical"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


def repeated_landed_rows(landed: DataFrame) -> DataFrame:
    """File positions landed more than once: copies, deliveries, conflicting values."""
    per_position = landed.groupBy("file_path", "byte_offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("delivery_id").alias("deliveries"),
        F.count("value").alias("_texts"),
        F.min("value").alias("_lo"),
        F.max("value").alias("_hi"),
    )
    repeated = per_position.filter(F.col("copies") > 1)
    conflicting = ((F.col("_texts") > 0) & (F.col("_texts") < F.col("copies"))) | (
        F.col("_lo") != F.col("_hi")
    )
    return repeated.select(
        "file_path",
        "byte_offset",
        "copies",
        "deliveries",
        F.coalesce(conflicting, F.lit(False)).alias("conflicting"),
    )


def orphan_and_unlisted_files(listing: DataFrame, landed: DataFrame) -> DataFrame:
    """Landed paths missing from the listing, and listed dump files that never landed."""
    landed_paths = landed.select(F.col("file_path").alias("path")).distinct()
    listed_paths = listing.select("path")
    not_listed = landed_paths.join(listed_paths, "path", "left_anti").select(
        "path", F.lit("not_listed").alias("issue")
    )
    dumps = listing.filter(
        is_visible(F.col("path")) & base_name(F.col("path")).startswith("pagecounts-")
    ).select("path")
    not_landed = dumps.join(landed_paths, "path", "left_anti").select(
        "path", F.lit("not_landed").alias("issue")
    )
    return not_listed.unionByName(not_landed)


def parse_quality_by_file(classified_folder: DataFrame) -> DataFrame:
    """Folder lines, accepted, rejected and reject rate per visible file."""
    per_file = classified_folder.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("accepted"),
        F.count("reason").alias("rejected"),
    )
    return per_file.withColumn(
        "reject_rate", F.col("rejected").cast("double") / F.col("lines").cast("double")
    )


def reject_reason_summary(rejects: DataFrame) -> DataFrame:
    """Rejected lines per file and reason, with the line at the smallest offset."""
    return rejects.groupBy("file_path", "reason").agg(
        F.count(F.lit(1)).alias("rejected"),
        F.min(F.struct("byte_offset", "value")).getField("value").alias("example_value"),
    )


def unknown_extension_census(classified_folder: DataFrame) -> DataFrame:
    """Lines rejected for an unknown extension, per extension: lines, distinct
    languages and the requests they would have carried."""
    unknown = classified_folder.filter(F.col("reason") == "unknown_project")
    return unknown.groupBy("extension").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("language").alias("languages"),
        checked_sum(F.coalesce(F.col("request_count"), F.lit(0)), "requests").alias("requests"),
    )


def site_code_counts(folder_codes: DataFrame) -> DataFrame:
    """site_code, lines: folder lines per raw site code."""
    return folder_codes.groupBy("site_code").agg(F.count(F.lit(1)).alias("lines"))


def normalize_site_codes(code_counts: DataFrame) -> DataFrame:
    """Each distinct raw site code with its language, extension and validity.

    The split runs once per distinct code, after the aggregate.
    """
    code = F.lower(F.col("site_code"))
    dots = is_dots_only(code)
    parts = site_parts(code)
    return code_counts.select(
        "site_code",
        F.when(~dots, language_of(parts)).alias("language"),
        F.when(~dots, extension_from(parts)).alias("extension"),
        (~dots).alias("valid"),
        "lines",
    )


def lookup_projects(normalized: DataFrame, known: DataFrame) -> DataFrame:
    """Every known or observed extension with its project, ordinal and folder lines.

    ``known`` is the ten-row projects table.
    """
    seen = (
        normalized.filter(F.col("valid"))
        .groupBy("extension")
        .agg(F.sum("lines").cast("bigint").alias("lines"))
    )
    both = known.select("extension").unionByName(seen.select("extension")).distinct()
    joined = both.join(seen, "extension", "left").join(
        known.select("extension", "project"), "extension", "left"
    )
    return joined.select(
        "extension",
        "project",
        project_ordinal(F.col("project")).alias("project_ordinal"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


def site_code_case_variants(code_counts: DataFrame) -> DataFrame:
    """Lower-cased site codes written in more than one letter case."""
    grouped = code_counts.groupBy(F.lower(F.col("site_code")).alias("site_code_lower")).agg(
        F.array_sort(F.collect_list("site_code")).alias("spellings"),
        F.sum("lines").cast("bigint").alias("lines"),
    )
    return grouped.filter(F.size("spellings") > 1)



# Reference SQL (DuckDB dialect); tests compare each with its DataFrame job.
_BASE = "regexp_extract({0}, '[^/]*$')"
_VISIBLE = "NOT (starts_with({b}, '_') OR starts_with({b}, '.'))"
_HOUR = """CASE WHEN regexp_matches({b}, '^pagecounts-[0-9]{{8}}-[0-9]{{6}}')
  THEN make_timestamptz(CAST(substr({b}, 12, 4) AS INT), CAST(substr({b}, 16, 2) AS INT),
                        CAST(substr({b}, 18, 2) AS INT), CAST(substr({b}, 21, 2) AS INT),
                        0, 0.0, 'UTC') END"""


def _visible_sql(col: str) -> str:
    return _VISIBLE.format(b=_BASE.format(col))


def _hour_sql(col: str) -> str:
    return _HOUR.format(b=_BASE.format(col))


DUMP_FILE_INVENTORY_SQL = f"""
WITH counts AS (
  SELECT file_path, COUNT(DISTINCT byte_offset) AS landed_lines
  FROM pagecount_lines GROUP BY file_path
)
SELECT path, {_visible_sql('path')} AS visible,
       CASE WHEN ends_with(path, '.gz') THEN 'gzip' WHEN ends_with(path, '.bz2') THEN 'bzip2'
            ELSE 'none' END AS codec,
       {_hour_sql('path')} AS hour,
       COALESCE(landed_lines, 0) AS landed_lines
FROM dump_listing LEFT JOIN counts ON counts.file_path = dump_listing.path
"""

MISSING_HOURS_SQL = f"""
WITH listed AS (
  SELECT DISTINCT {_hour_sql('path')} AS hour FROM dump_listing
  WHERE {_visible_sql('path')} AND {_hour_sql('path')} IS NOT NULL
), landed AS (
  SELECT DISTINCT {_hour_sql('file_path')} AS hour FROM pagecount_lines
  WHERE {_visible_sql('file_path')} AND {_hour_sql('file_path')} IS NOT NULL
), span AS (
  SELECT unnest(generate_series(MIN(hour), MAX(hour), INTERVAL 1 HOUR)) AS hour FROM listed
)
SELECT span.hour, listed.hour IS NOT NULL AS listed, landed.hour IS NOT NULL AS landed
FROM span LEFT JOIN listed ON listed.hour = span.hour LEFT JOIN landed ON landed.hour = span.hour
WHERE listed.hour IS NULL OR landed.hour IS NULL
"""

LATE_DELIVERIES_SQL = f"""
WITH d AS (SELECT *, {_hour_sql('file_path')} AS hour FROM deliveries)
SELECT delivery_id, file_path, hour, received_at,
       (epoch_us(received_at) - epoch_us(hour + INTERVAL 1 HOUR)) / 3600000000.0 AS hours_late,
       status
FROM d
WHERE hour IS NOT NULL
  AND (epoch_us(received_at) - epoch_us(hour + INTERVAL 1 HOUR)) / 3600000000.0 > 6
"""

DELIVERY_LINE_COUNT_CHECK_SQL = """
WITH landed AS (
  SELECT delivery_id, COUNT(DISTINCT byte_offset) AS landed FROM pagecount_lines
  GROUP BY delivery_id
)
SELECT d.delivery_id, d.file_path, d.status, d.line_count AS declared,
       COALESCE(l.landed, 0) AS landed
FROM deliveries d LEFT JOIN landed l USING (delivery_id)
WHERE d.line_count IS NULL OR d.line_count <> COALESCE(l.landed, 0)
"""

REPEATED_LANDED_ROWS_SQL = """
SELECT file_path, byte_offset, COUNT(*) AS copies, COUNT(DISTINCT delivery_id) AS deliveries,
       (COUNT(DISTINCT value) + MAX(CASE WHEN value IS NULL THEN 1 ELSE 0 END)) > 1 AS conflicting
FROM pagecount_lines GROUP BY file_path, byte_offset HAVING COUNT(*) > 1
"""

ORPHAN_AND_UNLISTED_FILES_SQL = f"""
SELECT DISTINCT file_path AS path, 'not_listed' AS issue FROM pagecount_lines
WHERE file_path NOT IN (SELECT path FROM dump_listing)
UNION ALL
SELECT path, 'not_landed' FROM dump_listing
WHERE {_visible_sql('path')} AND starts_with({_BASE.format('path')}, 'pagecounts-')
  AND path NOT IN (SELECT DISTINCT file_path FROM pagecount_lines)
"""

DUPLICATE_FILE_COPIES_SQL = PARSED_FOLDER_LINES_SQL + f"""
, entries AS (
  SELECT path, {_hour_sql('path')} AS hour FROM dump_listing
  WHERE {_visible_sql('path')} AND {_hour_sql('path')} IS NOT NULL
), hours AS (
  SELECT hour, list_sort(list(path)) AS paths, COUNT(*) AS copies FROM entries
  GROUP BY hour HAVING COUNT(*) >= 2
), pairs AS (
  SELECT e.hour, f.byte_offset, f.value, COUNT(*) AS holders
  FROM entries e JOIN folder_lines f ON f.file_path = e.path
  WHERE e.hour IN (SELECT hour FROM hours)
  GROUP BY e.hour, f.byte_offset, f.value
)
SELECT h.hour, h.paths,
       COALESCE(BOOL_AND(p.holders = h.copies), TRUE) AS identical,
       CAST(COALESCE(SUM(p.holders), 0) AS BIGINT) AS lines
FROM hours h LEFT JOIN pairs p ON p.hour = h.hour
GROUP BY h.hour, h.paths
"""

PARSE_QUALITY_BY_FILE_SQL = PARSED_FOLDER_LINES_SQL + """
SELECT file_path, COUNT(*) AS lines, COUNT(*) FILTER (WHERE reason IS NULL) AS accepted,
       COUNT(reason) AS rejected, CAST(COUNT(reason) AS DOUBLE) / COUNT(*) AS reject_rate
FROM classified GROUP BY file_path
"""

REJECT_REASON_SUMMARY_SQL = PARSED_FOLDER_LINES_SQL + """
SELECT file_path, reason, COUNT(*) AS rejected, arg_min(value, byte_offset) AS example_value
FROM classified WHERE reason IS NOT NULL GROUP BY file_path, reason
"""

UNKNOWN_EXTENSION_CENSUS_SQL = PARSED_FOLDER_LINES_SQL + """
SELECT extension, COUNT(*) AS lines, COUNT(DISTINCT language) AS languages,
       CAST(COALESCE(SUM(request_count), 0) AS BIGINT) AS requests
FROM classified WHERE reason = 'unknown_project' GROUP BY extension
"""

NORMALIZE_SITE_CODES_SQL = PARSED_FOLDER_LINES_SQL + """
, codes AS (SELECT site_code, COUNT(*) AS lines FROM typed GROUP BY site_code)
SELECT site_code,
       CASE WHEN NOT (lower(site_code) <> '' AND rtrim(lower(site_code), '.') = '')
            THEN string_split(rtrim(lower(site_code), '.'), '.')[1] END AS language,
       CASE WHEN NOT (lower(site_code) <> '' AND rtrim(lower(site_code), '.') = '')
            THEN coalesce(string_split(rtrim(lower(site_code), '.'), '.')[2], '') END AS extension,
       NOT (lower(site_code) <> '' AND rtrim(lower(site_code), '.') = '') AS valid,
       lines
FROM codes
"""

LOOKUP_PROJECTS_SQL = PARSED_FOLDER_LINES_SQL + """
, seen AS (SELECT extension, COUNT(*) AS lines FROM typed WHERE NOT dots_only GROUP BY extension)
, known(extension, project, project_ordinal) AS (VALUES
    ('', 'WIKIPEDIA', 0), ('b', 'WIKIBOOKS', 1), ('d', 'WIKTIONARY', 2), ('m', 'WIKIMEDIA', 3),
    ('mw', 'WIKIPEDIA_MOBILE', 4), ('n', 'WIKINEWS', 5), ('q', 'WIKIQUOTE', 6),
    ('s', 'WIKISOURCE', 7), ('v', 'WIKIVERSITY', 8), ('w', 'MEDIAWIKI', 9))
SELECT COALESCE(k.extension, s.extension) AS extension, k.project,
       CAST(k.project_ordinal AS INT) AS project_ordinal, COALESCE(s.lines, 0) AS lines
FROM known k FULL OUTER JOIN seen s ON s.extension = k.extension
"""

SITE_CODE_CASE_VARIANTS_SQL = PARSED_FOLDER_LINES_SQL + """
, codes AS (SELECT site_code, COUNT(*) AS lines FROM typed GROUP BY site_code)
SELECT lower(site_code) AS site_code_lower, list_sort(list(site_code)) AS spellings,
       CAST(SUM(lines) AS BIGINT) AS lines
FROM codes GROUP BY lower(site_code) HAVING COUNT(*) > 1
"""
