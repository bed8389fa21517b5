"""Pages that were probably requested by mistake: one character away from a far busier page.

Two titles are one character apart only if they become equal when at most one character is
left out of each.  So every title is listed under the hashes of its shortened forms, and only
titles that share one are compared.  The lists carry hashes, not titles, which keeps them
small for long titles; the titles themselves decide in the end.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.operators.titles import DECODED_TITLES_SQL_CTE
from pagetally.plans.workspace import materialize_small


# A title's hash is the sum of its characters times rising powers of an odd number, in 64 bits.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))


def form_hashes(title: str) -> np.ndarray:
    """Hashes of a title and of all that is left when one character goes, in time that grows with its length."""
    characters = np.frombuffer(title.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
    terms = characters * np.cumprod(np.full(len(characters), _BASE, np.uint64))
    until = np.cumsum(terms)
    whole = until[-1:] if len(until) else np.zeros(1, np.uint64)
    # The characters behind the one left out move up by one place.
    shorter = until - terms + (whole - until) * _INVERSE
    return np.unique(np.concatenate([whole, shorter])).view(np.int64)


def shortened_forms(title: str) -> Column:
    """Hashes of a title and of all that is left when one character goes."""
    return F.pandas_udf(lambda titles: titles.map(form_hashes), "array<bigint>")(title)


def misspelled_titles(decoded: DataFrame, times: int = 10) -> DataFrame:
    """Pages with a page of the same site one character apart that has `times` their requests.

    decoded holds the totals per decoded title.  Each page comes with the busiest such
    neighbour, on ties the one whose title is first by its bytes.
    """
    pages = materialize_small(
        decoded.where("total_requests > 0").select(
            "language",
            "project",
            F.col("decoded_title").alias("title"),
            "total_requests",
            F.xxhash64("language", "project", "decoded_title").alias("page"),
        )
    )
    forms = pages.select(
        "page", "total_requests", "language", "project", F.explode(shortened_forms("title")).alias("form")
    ).select("page", "total_requests", F.xxhash64("language", "project", "form").alias("form"))
    # Most pages have too few requests to be anyone's likely title.
    busy = forms.where(F.col("total_requests") >= times).select(
        F.col("page").alias("likely_page"), F.col("total_requests").alias("likely_requests"), "form"
    )
    enough = F.floor(F.col("likely_requests") / F.lit(times).cast("decimal(20,0)")) >= F.col("total_requests")
    pairs = forms.join(busy, "form").where(enough).select("page", "likely_page").distinct()
    likely = pages.select(
        F.col("language").alias("likely_language"),
        F.col("project").alias("likely_project"),
        F.col("title").alias("likely_title"),
        F.col("total_requests").alias("likely_requests"),
        F.col("page").alias("likely_page"),
    )
    # Hashes may coincide by chance, so everything is checked again on the pages themselves.
    found = (
        pages.join(pairs, "page")
        .join(likely, "likely_page")
        .where((F.col("language") == F.col("likely_language")) & (F.col("project") == F.col("likely_project")))
        .where(enough & (F.levenshtein("title", "likely_title", 1) == 1))
    )
    best = F.min(F.struct((-F.col("likely_requests")).alias("order"), "likely_title", "likely_requests"))
    return (
        found.groupBy("language", "project", "title", "total_requests")
        .agg(best.alias("best"))
        .select("language", "project", "title", "total_requests", "best.likely_title", "best.likely_requests")
    )


# Reference SQL (DuckDB dialect), which compares all pages of a site; tests compare it with the job.
MISSPELLED_TITLE_TRAFFIC_SQL = DECODED_TITLES_SQL_CTE + """
, pages AS (
  SELECT language, project, decoded_title AS title, total_requests, length(decoded_title) AS size
  FROM decoded_totals WHERE total_requests > 0
), near AS (
  SELECT a.language, a.project, a.title, a.total_requests, a.size,
         b.title AS likely_title, b.total_requests AS likely_requests, b.size AS likely_size
  FROM pages a JOIN pages b
    ON a.language = b.language AND a.project = b.project AND abs(a.size - b.size) <= 1
   AND b.total_requests >= 10 * CAST(a.total_requests AS HUGEINT)
   AND (left(a.title, least(a.size, b.size) // 2) = left(b.title, least(a.size, b.size) // 2)
        OR right(a.title, (least(a.size, b.size) + 1) // 2) = right(b.title, (least(a.size, b.size) + 1) // 2))
), apart AS (
  SELECT * FROM near WHERE CASE
    WHEN size = likely_size THEN
      len(list_filter(range(1, size + 1), lambda i: substr(title, i, 1) <> substr(likely_title, i, 1))) = 1
    WHEN size < likely_size THEN
      len(list_filter(range(1, likely_size + 1),
                      lambda i: left(likely_title, i - 1) || substr(likely_title, i + 1) = title)) > 0
    ELSE len(list_filter(range(1, size + 1),
                         lambda i: left(title, i - 1) || substr(title, i + 1) = likely_title)) > 0 END
)
SELECT language, project, title, total_requests, likely_title, likely_requests FROM apart
QUALIFY row_number() OVER (PARTITION BY language, project, title
                           ORDER BY likely_requests DESC, likely_title) = 1
"""
