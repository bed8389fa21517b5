"""Views that compare page titles after decoding or Unicode normalization.

The reports compare titles byte for byte, so ``Caf%C3%A9``, ``Café`` and a
decomposed ``Café`` are three pages.  These views show how traffic would merge
if titles were decoded or normalized.  Titles are first aggregated to one row
per raw page (JVM-side); only the distinct titles that need it (those with a
``%``, or with non-ASCII characters) pass through a small vectorized Python
helper, since Spark has no built-in percent decoding that keeps ``+`` or
Unicode normalization.
"""

from __future__ import annotations

import unicodedata
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetally.functions.sums import checked_sum
from pagetally.operators.parse import PARSED_FOLDER_LINES_SQL

def percent_decoded(title: str) -> Column:
    """The column with %XY escapes decoded to bytes and the result read as UTF-8.

    The title is kept verbatim when a % is not followed by two hex digits or
    when the decoded bytes are not valid UTF-8.  ``+`` and ``_`` stay as they are.
    """
    whole = ~F.col(title).rlike("%(?![0-9A-Fa-f]{2})")
    digits = F.transform(
        F.split(title, "%"),
        lambda part, i: F.when(i == 0, F.hex(part)).otherwise(
            F.concat(F.substring(part, 1, 2), F.hex(F.substring(part, 3, 2**31 - 1)))
        ),
    )
    decoded = F.when(whole, F.try_validate_utf8(F.unhex(F.array_join(digits, "")).cast("string")))
    return F.coalesce(decoded, F.col(title))


def nfc(title: str) -> str:
    return None if title is None else unicodedata.normalize("NFC", title)


def _nfc_batch(titles: pd.Series) -> pd.Series:
    return titles.map(nfc)


def _nfc_titles(col: str):
    return F.pandas_udf(_nfc_batch, T.StringType())(col)


def _per_raw_title(views: DataFrame) -> DataFrame:
    return views.groupBy("language", "project", "page_title").agg(
        checked_sum("request_count").alias("requests")
    )


def decoded_title_totals(views: DataFrame) -> DataFrame:
    """Totals per (language, project, decoded_title) and how many raw titles merged."""
    pages = _per_raw_title(views)
    has_escape = F.col("page_title").contains("%")
    decoded = pages.filter(has_escape).withColumn("decoded_title", percent_decoded("page_title"))
    plain = pages.filter(~has_escape).withColumn("decoded_title", F.col("page_title"))
    both = decoded.unionByName(plain)
    return both.groupBy("language", "project", "decoded_title").agg(
        checked_sum("requests").alias("total_requests"),
        F.count(F.lit(1)).alias("raw_titles"),
    )


# Namespaces that sites in every language know by these English names.
NAMESPACES = (
    "Media", "Special", "Talk", "User", "User_talk", "Project", "Project_talk", "File", "File_talk", "MediaWiki",
    "MediaWiki_talk", "Template", "Template_talk", "Help", "Help_talk", "Category", "Category_talk", "Portal",
    "Portal_talk",
)
ARTICLE = "Article"


def namespace_of(title: str) -> Column:
    """The namespace that a title names before its first colon, or Article.

    Only ASCII letters match in either case, and a space counts as an underscore.
    """
    named = F.translate(F.substring_index(title, ":", 1), f"{ascii_uppercase} ", f"{ascii_lowercase}_")
    known = F.create_map(*(F.lit(x) for name in NAMESPACES for x in (name.lower(), name)))
    return F.coalesce(F.when(F.contains(F.col(title), F.lit(":")), F.try_element_at(known, named)), F.lit(ARTICLE))


def requests_by_namespace(decoded: DataFrame) -> DataFrame:
    """Titles and requests of every site's namespaces, from its decoded title totals."""
    return decoded.groupBy("language", "project", namespace_of("decoded_title").alias("namespace")).agg(
        F.count(F.lit(1)).alias("titles"), checked_sum("total_requests").alias("total_requests")
    )


def title_unicode_variants(views: DataFrame) -> DataFrame:
    """Pages whose raw titles differ only in Unicode composition (same NFC form)."""
    pages = _per_raw_title(views)
    non_ascii = F.col("page_title").rlike("[^\\x00-\\x7F]")
    normalized = pages.filter(non_ascii).withColumn("nfc_title", _nfc_titles("page_title"))
    ascii_only = pages.filter(~non_ascii).withColumn("nfc_title", F.col("page_title"))
    both = normalized.unionByName(ascii_only)
    grouped = both.groupBy("language", "project", "nfc_title").agg(
        F.array_sort(F.collect_list("page_title")).alias("variants"),
        checked_sum("requests").alias("total_requests"),
    )
    return grouped.filter(F.size("variants") > 1)


# Reference SQL (DuckDB dialect) for the title views; tests compare it with the DataFrame jobs.
DECODED_TITLES_SQL_CTE = PARSED_FOLDER_LINES_SQL + r"""
, raw_pages AS (
  SELECT language, project, page_title, SUM(request_count) AS requests FROM pageviews GROUP BY ALL
), hexed AS (
  SELECT *, CASE WHEN NOT regexp_matches(page_title, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')
    THEN array_to_string(list_transform(string_split(page_title, '%'), lambda part, i:
           CASE WHEN i = 1 THEN hex(encode(part))
                ELSE substr(part, 1, 2) || hex(encode(substr(part, 3))) END), '') END AS digits
  FROM raw_pages
), decoded_totals AS (
  SELECT language, project, coalesce(TRY(decode(unhex(digits))), page_title) AS decoded_title,
         CAST(SUM(requests) AS BIGINT) AS total_requests, COUNT(*) AS raw_titles
  FROM hexed GROUP BY ALL
)
"""

DECODED_TITLE_TOTALS_SQL = DECODED_TITLES_SQL_CTE + """
SELECT language, project, decoded_title, total_requests, raw_titles FROM decoded_totals
"""

REQUESTS_BY_NAMESPACE_SQL = DECODED_TITLES_SQL_CTE + """
, names AS (
  SELECT unnest(['Media', 'Special', 'Talk', 'User', 'User_talk', 'Project', 'Project_talk', 'File', 'File_talk',
                 'MediaWiki', 'MediaWiki_talk', 'Template', 'Template_talk', 'Help', 'Help_talk', 'Category',
                 'Category_talk', 'Portal', 'Portal_talk']) AS name
)
SELECT language, project, coalesce(name, 'Article') AS namespace, COUNT(*) AS titles,
       CAST(SUM(total_requests) AS BIGINT) AS total_requests
FROM decoded_totals LEFT JOIN names
  ON contains(decoded_title, ':')
 AND translate(split_part(decoded_title, ':', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz_')
     = lower(name)
GROUP BY ALL
"""

TITLE_UNICODE_VARIANTS_SQL = PARSED_FOLDER_LINES_SQL + """
, pages AS (
  SELECT language, project, page_title, SUM(request_count) AS requests FROM pageviews GROUP BY ALL
)
SELECT language, project, nfc_normalize(page_title) AS nfc_title,
       list_sort(list(page_title)) AS variants, CAST(SUM(requests) AS BIGINT) AS total_requests
FROM pages GROUP BY language, project, nfc_normalize(page_title) HAVING COUNT(*) > 1
"""
