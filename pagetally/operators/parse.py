"""Parsing page-count lines into typed page views, and the lines that fail.

``classify`` adds the parsed fields and a ``reason`` to any DataFrame with a
``value`` column; ``reason`` is NULL exactly for accepted lines.  The checks
run in a fixed order and the first failure is the reason:

1. ``too_few_fields``: fewer than four space-separated pieces;
2. ``bad_site_code``: a non-empty site code made only of dots;
3. ``unknown_project``: an extension that is not one of the ten projects;
4. ``bad_request_count`` / 5. ``bad_content_size``: a number that is not an
   optional sign and ASCII digits within signed 64 bits.

An unknown project or a bad size rejects the line even in reports that never
show the project or the size, because that is what decides the totals.

The ``parsed_*`` helpers parse the landed table *before* choosing one copy per
file position (parsing is a pure function of the line), so the shuffle that
removes copies moves only the parsed fields a query asks for.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.functions.dumpnames import hour_of_path
from pagetally.functions.lines import (
    extension_from,
    is_dots_only,
    language_of,
    parse_error_message,
    site_code,
    site_parts,
    split_fields,
    to_count,
)
from pagetally.functions.projects import PROJECTS, project_of
from pagetally.operators.folder import earliest_copies, visible_landed

PAGEVIEW_COLUMNS = ("language", "project", "page_title", "request_count", "content_size")


def classify(lines: DataFrame, projects: Sequence[tuple[str, str]] = PROJECTS) -> DataFrame:
    """Add n_fields, site_code, language, extension, project, page_title,
    request_text, size_text, request_count, content_size and reason.

    ``projects`` lists the known ones as (name, site-code extension).
    """
    fields = lines.withColumn("_fields", split_fields(F.col("value")))
    fields = fields.withColumn("_code", F.lower(F.get(F.col("_fields"), 0))).withColumn(
        "_dots_only", is_dots_only(F.col("_code"))
    )
    parts = fields.withColumn(
        "_parts", F.when(~F.col("_dots_only"), site_parts(F.col("_code")))
    )
    typed = (
        parts.withColumn("n_fields", F.size("_fields"))
        .withColumn("site_code", site_code(F.col("value")))
        .withColumn("language", language_of(F.col("_parts")))
        .withColumn("extension", F.when(~F.col("_dots_only"), extension_from(F.col("_parts"))))
        .withColumn("page_title", F.get(F.col("_fields"), 1))
        .withColumn("request_text", F.get(F.col("_fields"), 2))
        .withColumn("size_text", F.get(F.col("_fields"), 3))
    )
    typed = (
        typed.withColumn("project", project_of(F.col("extension"), projects))
        .withColumn("request_count", to_count(F.col("request_text")))
        .withColumn("content_size", to_count(F.col("size_text")))
    )
    reason = (
        F.when(F.col("n_fields") < 4, F.lit("too_few_fields"))
        .when(F.col("_dots_only"), F.lit("bad_site_code"))
        .when(F.col("project").isNull(), F.lit("unknown_project"))
        .when(F.col("request_count").isNull(), F.lit("bad_request_count"))
        .when(F.col("content_size").isNull(), F.lit("bad_content_size"))
    )
    out = typed.withColumn("reason", reason).drop("_fields", "_code", "_dots_only", "_parts")
    # Pass the parsed row through a one-row generator: filters on ``reason``
    # then stay above the parse instead of being pushed below it, where
    # Catalyst would inline and re-run the splits for every predicate.
    return out.select(F.inline(F.array(F.struct(*[F.col(c) for c in out.columns]))))


def accepted(classified: DataFrame) -> DataFrame:
    """Only the lines that pass every rule."""
    return classified.filter(F.col("reason").isNull())


def rejected(classified: DataFrame) -> DataFrame:
    """Only the refused lines, with their message ``Can't parse data: <line>``."""
    return classified.filter(F.col("reason").isNotNull()).withColumn(
        "message", parse_error_message(F.col("value"))
    )


def parsed_folder_lines(landed: DataFrame, payload: Sequence[str]) -> DataFrame:
    """One row per visible file position with ``payload`` parsed from its earliest copy.

    ``payload`` may name ``value`` and any column ``classify`` adds.
    """
    return earliest_copies(classify(visible_landed(landed)), list(payload))


def pageviews(landed: DataFrame, columns: Sequence[str] = PAGEVIEW_COLUMNS) -> DataFrame:
    """Accepted page views: file_path, byte_offset and ``columns``."""
    cols = list(columns)
    rows = parsed_folder_lines(landed, [*cols, "reason"])
    return accepted(rows).select("file_path", "byte_offset", *cols)


def with_hour(df: DataFrame) -> DataFrame:
    """Add ``hour``, the UTC hour named by the file; NULL for files that name none."""
    return df.withColumn("hour", hour_of_path(F.col("file_path")))


def hourly_pageviews(landed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Accepted page views of files that name an hour, with that hour."""
    return with_hour(pageviews(landed, columns)).filter(F.col("hour").isNotNull())


def rejected_lines(landed: DataFrame) -> DataFrame:
    """file_path, byte_offset, value, reason, message for every refused folder line."""
    rows = parsed_folder_lines(landed, ["value", "reason"])
    return rejected(rows).select("file_path", "byte_offset", "value", "reason", "message")


def type_measures(landed: DataFrame) -> DataFrame:
    """Raw count and size text beside their strict 64-bit values, for lines with
    at least four pieces."""
    rows = parsed_folder_lines(
        landed, ["n_fields", "request_text", "size_text", "request_count", "content_size"]
    )
    return rows.filter(F.col("n_fields") >= 4).select(
        "file_path", "byte_offset", "request_text", "size_text", "request_count", "content_size"
    )


def request_counts(landed: DataFrame) -> DataFrame:
    """Accepted page views projected to the report keys and the request count."""
    return pageviews(landed, ["language", "project", "request_count"])


# Reference SQL (DuckDB dialect) for the folder lines and the parse, written
# independently of the DataFrame code above; tests compare the two.  Each
# query below appends its final SELECT to these common table expressions.
_PARSED_FOLDER_LINES_TEMPLATE = r"""
WITH folder_lines AS (
  SELECT file_path, byte_offset,
         regexp_replace(coalesce(value, ''), '\r$', '') AS value,
         received_at, delivery_id
  FROM {source}
  WHERE NOT (starts_with(regexp_extract(file_path, '[^/]*$'), '_')
             OR starts_with(regexp_extract(file_path, '[^/]*$'), '.'))
  QUALIFY row_number() OVER (PARTITION BY file_path, byte_offset
                             ORDER BY received_at, delivery_id) = 1
),
pieces AS (
  SELECT *, string_split(rtrim(value, ' '), ' ') AS f FROM folder_lines
),
sites AS (
  SELECT *, len(f) AS n_fields, lower(f[1]) AS code FROM pieces
),
split_sites AS (
  SELECT *, code <> '' AND rtrim(code, '.') = '' AS dots_only,
         string_split(rtrim(code, '.'), '.') AS parts
  FROM sites
),
typed AS (
  SELECT file_path, byte_offset, value, received_at, n_fields, dots_only,
         split_part(value, ' ', 1) AS site_code,
         CASE WHEN NOT dots_only THEN parts[1] END AS language,
         CASE WHEN NOT dots_only THEN coalesce(parts[2], '') END AS extension,
         f[2] AS page_title, f[3] AS request_text, f[4] AS size_text,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END
           AS request_count,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END
           AS content_size
  FROM split_sites
),
projected AS (
  SELECT *, CASE extension
      WHEN '' THEN 'WIKIPEDIA' WHEN 'b' THEN 'WIKIBOOKS' WHEN 'd' THEN 'WIKTIONARY'
      WHEN 'm' THEN 'WIKIMEDIA' WHEN 'mw' THEN 'WIKIPEDIA_MOBILE' WHEN 'n' THEN 'WIKINEWS'
      WHEN 'q' THEN 'WIKIQUOTE' WHEN 's' THEN 'WIKISOURCE' WHEN 'v' THEN 'WIKIVERSITY'
      WHEN 'w' THEN 'MEDIAWIKI' END AS project
  FROM typed
),
classified AS (
  SELECT *, CASE
      WHEN n_fields < 4 THEN 'too_few_fields'
      WHEN dots_only THEN 'bad_site_code'
      WHEN project IS NULL THEN 'unknown_project'
      WHEN request_count IS NULL THEN 'bad_request_count'
      WHEN content_size IS NULL THEN 'bad_content_size' END AS reason
  FROM projected
),
pageviews AS (
  SELECT file_path, byte_offset, language, project, page_title, request_count, content_size,
         received_at,
         CASE WHEN regexp_matches(regexp_extract(file_path, '[^/]*$'),
                                  '^pagecounts-[0-9]{8}-[0-9]{6}')
              THEN make_timestamptz(
                     CAST(substr(regexp_extract(file_path, '[^/]*$'), 12, 4) AS INT),
                     CAST(substr(regexp_extract(file_path, '[^/]*$'), 16, 2) AS INT),
                     CAST(substr(regexp_extract(file_path, '[^/]*$'), 18, 2) AS INT),
                     CAST(substr(regexp_extract(file_path, '[^/]*$'), 21, 2) AS INT),
                     0, 0.0, 'UTC') END AS hour
  FROM classified WHERE reason IS NULL
)
"""



def parsed_folder_lines_sql(source: str = "pagecount_lines") -> str:
    """The parse's common table expressions over ``source`` (a table or subquery)."""
    return _PARSED_FOLDER_LINES_TEMPLATE.replace("{source}", source)


PARSED_FOLDER_LINES_SQL = parsed_folder_lines_sql()

PARSE_PAGEVIEWS_SQL = PARSED_FOLDER_LINES_SQL + """
SELECT file_path, byte_offset, language, project, page_title, request_count, content_size
FROM pageviews
"""

REJECTED_LINES_SQL = PARSED_FOLDER_LINES_SQL + """
SELECT file_path, byte_offset, value, reason, 'Can''t parse data: ' || value AS message
FROM classified WHERE reason IS NOT NULL
"""

TYPE_MEASURES_SQL = PARSED_FOLDER_LINES_SQL + """
SELECT file_path, byte_offset, request_text, size_text, request_count, content_size
FROM classified WHERE n_fields >= 4
"""

REQUEST_COUNTS_SQL = PARSED_FOLDER_LINES_SQL + """
SELECT file_path, byte_offset, language, project, request_count FROM pageviews
"""

SCAN_VISIBLE_LINES_SQL = PARSED_FOLDER_LINES_SQL + """
SELECT file_path, byte_offset, value FROM folder_lines
"""
