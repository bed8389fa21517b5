"""The hourly dumps split into separate data for each site, a language and project.

Every accepted line is stored as it stood in the dump, in the part of its site, so that one
site can be read without the others.  Refused lines lie in a part of their own, with reasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions.sums import checked_sum
from pagetally.operators.parse import PARSED_FOLDER_LINES_SQL, parsed_folder_lines, with_hour
from pagetally.plans.versions import Version, commit, current_version, read_version, write_parts

LINES = (
    "file_path string, byte_offset bigint, hour timestamp, value string, language string, project string, "
    "request_count bigint, reason string"
)
REFUSED = "refused"


def site_part(language: Column, project: Column) -> Column:
    """The name of a site's part, such as en.WIKIPEDIA.

    A language that isn't a short plain word is named by its hash, since it may hold any
    characters, such as slashes, or none.
    """
    plain = language.rlike(r"\A[a-z0-9-]{1,60}\z")
    return F.concat_ws(".", F.when(plain, language).otherwise(F.sha2(language, 256)), project)


def split_by_site(spark: SparkSession, landed: DataFrame, store: str) -> Version:
    """Store the landed lines by site, in place of what the store held of these sites."""
    columns = ["value", "language", "project", "request_count", "reason"]
    lines = with_hour(parsed_folder_lines(landed, columns)).select("file_path", "byte_offset", "hour", *columns)
    part = F.when(F.col("reason").isNull(), site_part(F.col("language"), F.col("project"))).otherwise(REFUSED)
    return commit(spark, store, current_version(spark, store), {"lines": write_parts(lines, part, store, "lines")})


def read_site(spark: SparkSession, store: str, language: str, project: str) -> DataFrame:
    """The stored lines of one site; no other site's files are opened."""
    part = spark.range(1).select(site_part(F.lit(language), F.lit(project))).first()[0]
    return read_version(spark, store, current_version(spark, store), "lines", LINES, [part])


def refused_lines(spark: SparkSession, store: str) -> DataFrame:
    """The lines that belong to no site, with the reason for each."""
    return read_version(spark, store, current_version(spark, store), "lines", LINES, [REFUSED])


def site_summaries(spark: SparkSession, store: str) -> DataFrame:
    """Lines, requests, bytes of text and first and last hour of every stored site."""
    version = current_version(spark, store)
    sites = [x for x in version.parts("lines") if x != REFUSED]
    return read_version(spark, store, version, "lines", LINES, sites).groupBy("language", "project").agg(
        F.count(F.lit(1)).alias("lines"),
        checked_sum("request_count").alias("total_requests"),
        F.sum(F.octet_length("value")).alias("text_bytes"),
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
    )


# Reference SQL (DuckDB dialect) for the summaries; tests compare it with the stored sites.
SPLIT_DUMPS_BY_SITE_SQL = PARSED_FOLDER_LINES_SQL + """
SELECT language, project, COUNT(*) AS lines, CAST(SUM(request_count) AS BIGINT) AS total_requests,
       CAST(SUM(strlen(value)) AS BIGINT) AS text_bytes, MIN(hour) AS first_hour, MAX(hour) AS last_hour
FROM pageviews JOIN folder_lines USING (file_path, byte_offset) GROUP BY language, project
"""
