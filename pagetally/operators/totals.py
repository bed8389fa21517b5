"""Request totals: the two report aggregates and the views built on them.

Every total is a hash aggregate with partial sums below the shuffle, so a hot
key (one language can hold a large share of all lines) costs one row per map
task.  Derived levels (per language, per project, overall) are computed from
the already small language-and-project totals rather than from the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.functions.projects import PROJECT_NAMES
from pagetally.functions.sums import checked_sum, count_where
from pagetally.operators.parse import PARSED_FOLDER_LINES_SQL as _P

LANGUAGE_KEYS = ("language",)
LANGUAGE_PROJECT_KEYS = ("language", "project")


def totals_by(views: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``request_count`` per ``keys`` into ``total_requests``."""
    return views.groupBy(*keys).agg(checked_sum("request_count").alias("total_requests"))


def requests_by_language(views: DataFrame) -> DataFrame:
    """language, total_requests: the language report's numbers."""
    return totals_by(views, LANGUAGE_KEYS)


def requests_by_language_project(views: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """language, project, total_requests: only pairs that occur, for each value of ``batch``."""
    return totals_by(views, [*batch, *LANGUAGE_PROJECT_KEYS])


def merge_totals(partials: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge totals computed on disjoint batches by summing equal keys.

    Also rolls totals up: merging language-and-project totals on ``language``
    alone gives the language totals.  Associative and order-free.
    """
    cols = [*keys, "total_requests"]
    stacked = partials[0].select(*cols)
    for part in partials[1:]:
        stacked = stacked.unionByName(part.select(*cols))
    return stacked.groupBy(*keys).agg(checked_sum("total_requests").alias("total_requests"))


def merged_levels(partials: Sequence[DataFrame]) -> DataFrame:
    """Merge language-and-project partial totals and emit both report levels.

    level, language, project (NULL at the language level), total_requests.
    """
    pairs = merge_totals(partials, LANGUAGE_PROJECT_KEYS)
    languages = merge_totals([pairs], LANGUAGE_KEYS)
    return pairs.select(
        F.lit("language_project").alias("level"), "language", "project", "total_requests"
    ).unionByName(
        languages.select(
            F.lit("language").alias("level"),
            "language",
            F.lit(None).cast("string").alias("project"),
            "total_requests",
        )
    )


def distinct_pages(views: DataFrame) -> DataFrame:
    """One row per (language, project, page_title); titles compare exactly."""
    return views.select("language", "project", "page_title").distinct()


def requests_by_project(views: DataFrame) -> DataFrame:
    """project, total_requests, languages (distinct languages with traffic)."""
    pairs = requests_by_language_project(views)
    return pairs.groupBy("project").agg(
        checked_sum("total_requests").alias("total_requests"),
        F.count(F.lit(1)).alias("languages"),
    )


def language_project_pivot(views: DataFrame) -> DataFrame:
    """One wide row per language: a total per project (0 when absent) and the sum."""
    pairs = requests_by_language_project(views)
    wide = pairs.groupBy("language").pivot("project", list(PROJECT_NAMES)).agg(
        F.sum("total_requests")
    )
    cols = [F.coalesce(F.col(p), F.lit(0)).cast("bigint").alias(p.lower()) for p in PROJECT_NAMES]
    wide = wide.select("language", *cols)
    total = sum((F.col(p.lower()) for p in PROJECT_NAMES[1:]), F.col(PROJECT_NAMES[0].lower()))
    return wide.withColumn("total", total)


def requests_grouping_sets(views: DataFrame) -> DataFrame:
    """Totals per language and project, per language, per project and overall.

    grouping_level names the level; NULL keys mean "rolled up".  The overall
    row exists even for empty input (total 0).
    """
    pairs = requests_by_language_project(views)
    levels = pairs.cube("language", "project").agg(
        checked_sum("total_requests").alias("total_requests"),
        F.grouping_id().alias("_gid"),
    )
    level_name = (
        F.when(F.col("_gid") == 0, F.lit("language_project"))
        .when(F.col("_gid") == 1, F.lit("language"))
        .when(F.col("_gid") == 2, F.lit("project"))
    )
    keyed = levels.filter(F.col("_gid") < 3).select(
        level_name.alias("grouping_level"), "language", "project", "total_requests"
    )
    overall = pairs.agg(
        F.coalesce(checked_sum("total_requests"), F.lit(0)).cast("bigint").alias("total_requests")
    ).select(
        F.lit("all").alias("grouping_level"),
        F.lit(None).cast("string").alias("language"),
        F.lit(None).cast("string").alias("project"),
        "total_requests",
    )
    return keyed.unionByName(overall)


def bytes_by_language_project(views: DataFrame) -> DataFrame:
    """total_bytes (sum of content_size), lines and total_requests per pair."""
    return views.groupBy("language", "project").agg(
        checked_sum("content_size").alias("total_bytes"),
        F.count(F.lit(1)).alias("lines"),
        checked_sum("request_count").alias("total_requests"),
    )


def zero_and_negative_counts(views: DataFrame) -> DataFrame:
    """Pairs with accepted lines whose request count is 0 or below."""
    low = views.filter(F.col("request_count") <= 0)
    return low.groupBy("language", "project").agg(
        count_where(F.col("request_count") == 0).alias("zero_lines"),
        count_where(F.col("request_count") < 0).alias("negative_lines"),
        F.coalesce(
            checked_sum(F.when(F.col("request_count") < 0, F.col("request_count")), "negative_sum"),
            F.lit(0),
        ).cast("bigint").alias("negative_sum"),
    )


def distinct_pages_by_language_project(views: DataFrame) -> DataFrame:
    """pages (distinct titles) and total_requests per pair, in two cheap aggregates."""
    per_page = views.groupBy("language", "project", "page_title").agg(
        checked_sum("request_count").alias("page_requests")
    )
    return per_page.groupBy("language", "project").agg(
        F.count(F.lit(1)).alias("pages"),
        checked_sum("page_requests").alias("total_requests"),
    )


def project_share_by_language(views: DataFrame) -> DataFrame:
    """Each pair's total beside its language total and the share as a double."""
    pairs = requests_by_language_project(views)
    languages = merge_totals([pairs], LANGUAGE_KEYS).withColumnRenamed(
        "total_requests", "language_total"
    )
    joined = pairs.join(languages, "language")
    return joined.select(
        "language",
        "project",
        "total_requests",
        "language_total",
        F.when(
            F.col("language_total") != 0,
            F.col("total_requests").cast("double") / F.col("language_total").cast("double"),
        ).alias("share"),
    )


def request_count_histogram(views: DataFrame) -> DataFrame:
    """Lines and requests per project and power-of-two bucket of the request count.

    bucket is -2 for negative counts, -1 for zero, else floor(log2(count)),
    computed exactly from the bit length.
    """
    rc = F.col("request_count")
    bucket = (
        F.when(rc < 0, F.lit(-2))
        .when(rc == 0, F.lit(-1))
        .otherwise(F.length(F.bin(rc)) - 1)
        .cast("int")
    )
    return views.withColumn("bucket", bucket).groupBy("project", "bucket").agg(
        F.count(F.lit(1)).alias("lines"), checked_sum("request_count").alias("requests")
    )


# Reference SQL (DuckDB dialect) for the totals, on top of the parse's common
# table expressions; tests compare each with its DataFrame job.

REQUESTS_BY_LANGUAGE_SQL = _P + """
SELECT language, CAST(SUM(request_count) AS BIGINT) AS total_requests
FROM pageviews GROUP BY language
"""

REQUESTS_BY_LANGUAGE_PROJECT_SQL = _P + """
SELECT language, project, CAST(SUM(request_count) AS BIGINT) AS total_requests
FROM pageviews GROUP BY language, project
"""

MERGED_LEVELS_SQL = _P + """
SELECT 'language_project' AS level, language, project,
       CAST(SUM(request_count) AS BIGINT) AS total_requests
FROM pageviews GROUP BY language, project
UNION ALL
SELECT 'language', language, NULL, CAST(SUM(request_count) AS BIGINT)
FROM pageviews GROUP BY language
"""

DISTINCT_PAGES_SQL = _P + """
SELECT DISTINCT language, project, page_title FROM pageviews
"""

REQUESTS_BY_PROJECT_SQL = _P + """
SELECT project, CAST(SUM(request_count) AS BIGINT) AS total_requests,
       COUNT(DISTINCT language) AS languages
FROM pageviews GROUP BY project
"""

LANGUAGE_PROJECT_PIVOT_SQL = _P + """
SELECT language,
  CAST(COALESCE(SUM(request_count) FILTER (WHERE project = 'WIKIPEDIA'), 0) AS BIGINT) AS wikipedia,
  CAST(COALESCE(SUM(request_count) FILTER (WHERE project = 'WIKIBOOKS'), 0) AS BIGINT) AS wikibooks,
  CAST(COALESCE(SUM(request_count) FILTER (WHERE project = 'WIKTIONARY'), 0) AS BIGINT) AS wiktionary,
  CAST(COALESCE(SUM(request_count) FILTER (WHERE project = 'WIKIMEDIA'), 0) AS BIGINT) AS wikimedia,
  CAST(COALESCE(SUM(request_count) FILTER (WHERE project = 'WIKIPEDIA_MOBILE'), 0) AS BIGINT)
    AS wikipedia_mobile,
  CAST(COALESCE(SUM(request_count) FILTER (WHERE project = 'WIKINEWS'), 0) AS BIGINT) AS wikinews,
  CAST(COALESCE(SUM(request_count) FILTER (WHERE project = 'WIKIQUOTE'), 0) AS BIGINT) AS wikiquote,
  CAST(COALESCE(SUM(request_count) FILTER (WHERE project = 'WIKISOURCE'), 0) AS BIGINT) AS wikisource,
  CAST(COALESCE(SUM(request_count) FILTER (WHERE project = 'WIKIVERSITY'), 0) AS BIGINT) AS wikiversity,
  CAST(COALESCE(SUM(request_count) FILTER (WHERE project = 'MEDIAWIKI'), 0) AS BIGINT) AS mediawiki,
  CAST(SUM(request_count) AS BIGINT) AS total
FROM pageviews GROUP BY language
"""

REQUESTS_GROUPING_SETS_SQL = _P + """
SELECT 'language_project' AS grouping_level, language, project,
       CAST(SUM(request_count) AS BIGINT) AS total_requests
FROM pageviews GROUP BY language, project
UNION ALL
SELECT 'language', language, NULL, CAST(SUM(request_count) AS BIGINT)
FROM pageviews GROUP BY language
UNION ALL
SELECT 'project', NULL, project, CAST(SUM(request_count) AS BIGINT)
FROM pageviews GROUP BY project
UNION ALL
SELECT 'all', NULL, NULL, CAST(COALESCE(SUM(request_count), 0) AS BIGINT) FROM pageviews
"""

BYTES_BY_LANGUAGE_PROJECT_SQL = _P + """
SELECT language, project, CAST(SUM(content_size) AS BIGINT) AS total_bytes,
       COUNT(*) AS lines, CAST(SUM(request_count) AS BIGINT) AS total_requests
FROM pageviews GROUP BY language, project
"""

ZERO_AND_NEGATIVE_COUNTS_SQL = _P + """
SELECT language, project,
       COUNT(*) FILTER (WHERE request_count = 0) AS zero_lines,
       COUNT(*) FILTER (WHERE request_count < 0) AS negative_lines,
       CAST(COALESCE(SUM(request_count) FILTER (WHERE request_count < 0), 0) AS BIGINT)
         AS negative_sum
FROM pageviews WHERE request_count <= 0 GROUP BY language, project
"""

DISTINCT_PAGES_BY_LANGUAGE_PROJECT_SQL = _P + """
SELECT language, project, COUNT(DISTINCT page_title) AS pages,
       CAST(SUM(request_count) AS BIGINT) AS total_requests
FROM pageviews GROUP BY language, project
"""

PROJECT_SHARE_BY_LANGUAGE_SQL = _P + """
, pairs AS (
  SELECT language, project, CAST(SUM(request_count) AS BIGINT) AS total_requests
  FROM pageviews GROUP BY language, project
), langs AS (
  SELECT language, CAST(SUM(total_requests) AS BIGINT) AS language_total
  FROM pairs GROUP BY language
)
SELECT p.language, p.project, p.total_requests, l.language_total,
       CASE WHEN l.language_total <> 0
            THEN CAST(p.total_requests AS DOUBLE) / CAST(l.language_total AS DOUBLE) END AS share
FROM pairs p JOIN langs l USING (language)
"""

REQUEST_COUNT_HISTOGRAM_SQL = _P + """
, bucketed AS (
  SELECT project, request_count,
         CASE WHEN request_count < 0 THEN -2 WHEN request_count = 0 THEN -1
              ELSE length(bin(request_count)) - 1 END AS bucket
  FROM pageviews
)
SELECT project, CAST(bucket AS INT) AS bucket, COUNT(*) AS lines,
       CAST(SUM(request_count) AS BIGINT) AS requests
FROM bucketed GROUP BY project, bucket
"""
