"""Page-level views: per-page hourly series, lifespans, newcomers, trends, tops.

A page is (language, project, page_title) with titles compared exactly.  The
per-page hourly series is the base: one aggregate, after which every view
works on at most one row per page and hour.  Per-group top-k uses
``row_number() <= k``, which Spark turns into a partial group limit before the
shuffle, so a language with millions of pages ships only k rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetally.functions.dumpnames import one_hour
from pagetally.functions.projects import project_ordinal
from pagetally.functions.sums import checked_sum
from pagetally.operators.parse import PARSED_FOLDER_LINES_SQL

PAGE = ("language", "project", "page_title")


def page_hourly_series(hourly_views: DataFrame) -> DataFrame:
    """requests and lines per page and hour."""
    return hourly_views.groupBy(*PAGE, "hour").agg(
        checked_sum("request_count").alias("requests"),
        F.count(F.lit(1)).alias("lines"),
    )


def page_lifespan(series: DataFrame) -> DataFrame:
    """First and last hour, hours seen and total requests of every page."""
    return series.groupBy(*PAGE).agg(
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
        F.count(F.lit(1)).alias("hours_seen"),
        checked_sum("requests").alias("total_requests"),
    )


def new_pages_per_hour(series: DataFrame) -> DataFrame:
    """Pages whose first hour is this hour, per hour and language."""
    first = series.groupBy(*PAGE).agg(F.min("hour").alias("hour"))
    return first.groupBy("hour", "language").agg(F.count(F.lit(1)).alias("new_pages"))


def hourly_trending_pages(series: DataFrame, top: int = 5) -> DataFrame:
    """Per hour, the ``top`` pages whose requests rose most over the hour before."""
    by_page = Window.partitionBy(*PAGE).orderBy("hour")
    prev_hour = F.lag("hour").over(by_page)
    prev_requests = F.lag("requests").over(by_page)
    stepped = series.select(
        *PAGE,
        "hour",
        "requests",
        F.when(prev_hour == F.col("hour") - one_hour(), prev_requests)
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("previous_requests"),
    )
    rising = stepped.withColumn("increase", F.col("requests") - F.col("previous_requests")).filter(
        F.col("increase") > 0
    )
    by_hour = Window.partitionBy("hour").orderBy(
        F.col("increase").desc(),
        F.col("language"),
        project_ordinal(F.col("project")),
        F.col("page_title"),
    )
    ranked = rising.withColumn("rank", F.row_number().over(by_hour)).filter(F.col("rank") <= top)
    return ranked.select(
        "hour",
        F.col("rank").cast("int").alias("rank"),
        *PAGE,
        "requests",
        "previous_requests",
        "increase",
    )


def page_totals(views: DataFrame) -> DataFrame:
    return views.groupBy(*PAGE).agg(checked_sum("request_count").alias("total_requests"))


def top_pages_by_language(views: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most requested pages of every language."""
    window = Window.partitionBy("language").orderBy(
        F.col("total_requests").desc(), project_ordinal(F.col("project")), F.col("page_title")
    )
    ranked = page_totals(views).withColumn("rank", F.row_number().over(window))
    return ranked.filter(F.col("rank") <= top).select(
        "language", F.col("rank").cast("int").alias("rank"), "project", "page_title", "total_requests"
    )


def pages_covering_traffic(views: DataFrame, shares: Sequence[int] = (50, 90, 99)) -> DataFrame:
    """How many of a language's busiest pages cover each share (in percent) of its requests.

    Pages with the same total are counted together first.  A language with S requests has
    fewer than sqrt(2 S) different totals, so its running sums stay small however many
    pages it has.
    """
    wide = "decimal(38,0)"
    levels = (
        page_totals(views)
        .where("total_requests > 0")
        .groupBy("language", F.col("total_requests").cast(wide).alias("total"))
        .agg(F.count(F.lit(1)).alias("pages"))
    )
    language = Window.partitionBy("language")
    busier = language.orderBy(F.desc("total")).rowsBetween(Window.unboundedPreceding, -1)
    held = (F.col("total") * F.col("pages")).cast(wide)
    steps = levels.select(
        "language",
        "total",
        held.alias("held"),
        F.coalesce(F.sum(held).over(busier), F.lit(0).cast(wide)).alias("before"),
        F.coalesce(F.sum("pages").over(busier), F.lit(0)).alias("pages_before"),
        F.sum(held).over(language).alias("all_requests"),
        F.sum("pages").over(language).alias("all_pages"),
    ).withColumn("share_percent", F.explode(F.array(*map(F.lit, shares))))
    # Hundredths of requests still missing before this level, and what one of its pages adds.
    missing = F.expr("cast(share_percent * all_requests - 100 * before as decimal(38,0))")
    reached = steps.withColumn("missing", missing).where("missing > 0 and missing <= 100 * held")
    return reached.select(
        "language",
        "share_percent",
        F.expr("pages_before + (missing + 100 * total - 1) div (100 * total)").alias("pages_needed"),
        "all_pages",
    )


def top_languages(language_totals: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` languages by requests, ranked (ties broken by language bytes).

    The ordered limit runs as a distributed top-k; only ``top`` rows meet in
    the final ranking window.
    """
    best = language_totals.orderBy(F.col("total_requests").desc(), F.col("language")).limit(top)
    window = Window.orderBy(F.col("total_requests").desc(), F.col("language"))
    return best.select(
        F.row_number().over(window).cast("int").alias("rank"), "language", "total_requests"
    )


# Reference SQL (DuckDB dialect) on top of the parse's common table
# expressions; tests compare each with its DataFrame job.
_ORDINAL_SQL = """CASE project WHEN 'WIKIPEDIA' THEN 0 WHEN 'WIKIBOOKS' THEN 1
  WHEN 'WIKTIONARY' THEN 2 WHEN 'WIKIMEDIA' THEN 3 WHEN 'WIKIPEDIA_MOBILE' THEN 4
  WHEN 'WIKINEWS' THEN 5 WHEN 'WIKIQUOTE' THEN 6 WHEN 'WIKISOURCE' THEN 7
  WHEN 'WIKIVERSITY' THEN 8 WHEN 'MEDIAWIKI' THEN 9 END"""

SERIES_SQL_CTE = """
, series AS (
  SELECT language, project, page_title, hour,
         CAST(SUM(request_count) AS BIGINT) AS requests, COUNT(*) AS lines
  FROM pageviews WHERE hour IS NOT NULL GROUP BY ALL
)
"""

PAGE_HOURLY_SERIES_SQL = PARSED_FOLDER_LINES_SQL + SERIES_SQL_CTE + """
SELECT language, project, page_title, hour, requests, lines FROM series
"""

PAGE_LIFESPAN_SQL = PARSED_FOLDER_LINES_SQL + SERIES_SQL_CTE + """
SELECT language, project, page_title, MIN(hour) AS first_hour, MAX(hour) AS last_hour,
       COUNT(DISTINCT hour) AS hours_seen, CAST(SUM(requests) AS BIGINT) AS total_requests
FROM series GROUP BY language, project, page_title
"""

NEW_PAGES_PER_HOUR_SQL = PARSED_FOLDER_LINES_SQL + SERIES_SQL_CTE + """
, firsts AS (SELECT language, project, page_title, MIN(hour) AS hour FROM series GROUP BY ALL)
SELECT hour, language, COUNT(*) AS new_pages FROM firsts GROUP BY hour, language
"""

HOURLY_TRENDING_PAGES_SQL = PARSED_FOLDER_LINES_SQL + SERIES_SQL_CTE + """
, stepped AS (
  SELECT s.*, COALESCE(p.requests, 0) AS previous_requests,
         s.requests - COALESCE(p.requests, 0) AS increase
  FROM series s LEFT JOIN series p
    ON p.language = s.language AND p.project = s.project AND p.page_title = s.page_title
   AND p.hour = s.hour - INTERVAL 1 HOUR
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY increase DESC, language,
         """ + _ORDINAL_SQL + """, page_title) AS rank
  FROM stepped WHERE increase > 0
)
SELECT hour, CAST(rank AS INT) AS rank, language, project, page_title, requests,
       previous_requests, increase
FROM ranked WHERE rank <= 5
"""

TOP_PAGES_BY_LANGUAGE_SQL = PARSED_FOLDER_LINES_SQL + """
, totals AS (
  SELECT language, project, page_title, CAST(SUM(request_count) AS BIGINT) AS total_requests
  FROM pageviews GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY language ORDER BY total_requests DESC,
         """ + _ORDINAL_SQL + """, page_title) AS rank
  FROM totals
)
SELECT language, CAST(rank AS INT) AS rank, project, page_title, total_requests
FROM ranked WHERE rank <= 10
"""

TOP_LANGUAGES_SQL = PARSED_FOLDER_LINES_SQL + """
, totals AS (
  SELECT language, CAST(SUM(request_count) AS BIGINT) AS total_requests
  FROM pageviews GROUP BY language
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY total_requests DESC, language) AS rank FROM totals
)
SELECT CAST(rank AS INT) AS rank, language, total_requests FROM ranked WHERE rank <= 20
"""

PAGES_COVERING_TRAFFIC_SQL = PARSED_FOLDER_LINES_SQL + """
, totals AS (
  SELECT language, project, page_title, SUM(request_count) AS total
  FROM pageviews GROUP BY ALL HAVING SUM(request_count) > 0
), running AS (
  SELECT language, SUM(total) OVER busiest AS covered, row_number() OVER busiest AS pages,
         SUM(total) OVER (PARTITION BY language) AS all_requests,
         COUNT(*) OVER (PARTITION BY language) AS all_pages
  FROM totals
  WINDOW busiest AS (PARTITION BY language ORDER BY total DESC, project, page_title
                     ROWS UNBOUNDED PRECEDING)
)
SELECT language, CAST(share AS INT) AS share_percent, MIN(pages) AS pages_needed, MIN(all_pages) AS all_pages
FROM running, (SELECT unnest([50, 90, 99]) AS share)
WHERE 100 * covered >= share * all_requests GROUP BY language, share
"""
