"""Totals as they would be if spaces inside page titles belonged to the title.

A title with a space shifts the fields behind it, so its line is refused or counts a wrong
number.  Read from its end, such a line gives the numbers that were meant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.functions.lines import split_fields, to_count
from pagetally.functions.sums import checked_sum, count_where
from pagetally.operators.folder import earliest_copies, visible_landed
from pagetally.operators.parse import PARSED_FOLDER_LINES_SQL, classify


def restate_spaced_titles(landed: DataFrame) -> DataFrame:
    """Each site's requests as published and as restated, with the lines that make the difference.

    A line with surplus fields and a site code is read again with its last two fields as the
    numbers.  If they are none, the line counts, or is refused, as before.
    """
    fields = split_fields(F.col("value"))
    requests, size = (to_count(F.try_element_at(fields, F.lit(i))) for i in (-2, -1))
    spaced = (F.col("n_fields") > 4) & (F.col("site_code") != "") & F.col("project").isNotNull()
    read = classify(visible_landed(landed)).select(
        "*",
        F.when(F.col("reason").isNull(), F.col("request_count")).alias("published"),
        F.when(spaced, F.when(size.isNotNull(), requests)).alias("respaced"),
    )
    lines = earliest_copies(read, ["language", "project", "published", "respaced"])
    restated = lines.withColumn("restated", F.coalesce("respaced", "published")).where("restated is not null")
    return restated.groupBy("language", "project").agg(
        F.coalesce(checked_sum("published"), F.lit(0)).cast("bigint").alias("total_requests"),
        checked_sum("restated").alias("restated_requests"),
        count_where(F.col("published").isNull()).alias("recovered_lines"),
        count_where(F.col("published") != F.col("restated")).alias("changed_lines"),
    )


# Reference SQL (DuckDB dialect); tests compare it with the job.
RESTATE_SPACED_TITLES_SQL = PARSED_FOLDER_LINES_SQL + """
, ends AS (
  SELECT language, project, reason, request_count, n_fields, f[1] AS first_field,
         CASE WHEN regexp_full_match(f[-2], '[+-]?[0-9]+') THEN TRY_CAST(f[-2] AS BIGINT) END AS requests,
         CASE WHEN regexp_full_match(f[-1], '[+-]?[0-9]+') THEN TRY_CAST(f[-1] AS BIGINT) END AS size
  FROM (SELECT *, string_split(rtrim(value, ' '), ' ') AS f FROM classified)
), readings AS (
  SELECT language, project, reason IS NULL AS counted, request_count,
         n_fields > 4 AND first_field <> '' AND project IS NOT NULL AND requests IS NOT NULL
           AND size IS NOT NULL AS again, requests
  FROM ends
)
SELECT language, project,
       CAST(coalesce(SUM(request_count) FILTER (WHERE counted), 0) AS BIGINT) AS total_requests,
       CAST(SUM(CASE WHEN again THEN requests ELSE request_count END) AS BIGINT) AS restated_requests,
       COUNT(*) FILTER (WHERE NOT counted) AS recovered_lines,
       COUNT(*) FILTER (WHERE counted AND again AND requests <> request_count) AS changed_lines
FROM readings WHERE counted OR again GROUP BY language, project
"""
