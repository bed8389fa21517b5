"""Dump files that largely repeat another file's lines, whatever their names.

Comparing every two files that share any line would pair all files through the most common
lines.  Instead, a file looks for partners by its rarest lines, three quarters of it: whoever
shares half of the file must share some of those.  Only such pairs are then counted in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetally.operators.parse import PARSED_FOLDER_LINES_SQL


def _spread_lines(lines: DataFrame) -> DataFrame:
    """file_path, value, the times it stands there and the number of files that hold it."""
    return lines.groupBy("file_path", "value").agg(F.count(F.lit(1)).alias("times")).withColumn(
        "files", F.count(F.lit(1)).over(Window.partitionBy("value"))
    )


def _rare_parts(held: DataFrame) -> DataFrame:
    """Per file, its lines and how widely spread its rarest three quarters are at most."""
    levels = held.groupBy("file_path", "files").agg(F.sum("times").alias("lines"))
    file = Window.partitionBy("file_path")
    rarest = file.orderBy("files").rowsBetween(Window.unboundedPreceding, 0)
    return (
        levels.select(
            "file_path", "files", F.sum("lines").over(rarest).alias("rare"), F.sum("lines").over(file).alias("lines")
        )
        .where("4 * rare >= 3 * lines")
        .groupBy("file_path", "lines")
        .agg(F.min("files").alias("rare_files"), F.min("rare").alias("rare"))
    )


def repeated_contents(spark: SparkSession, lines: DataFrame, work: str) -> DataFrame:
    """Pairs of files that share at least half of the lines of the one with fewer lines.

    lines holds file_path and value; repeated lines count as often as both files have them.
    `work` names a new folder for the counted lines.
    """
    _spread_lines(lines).write.parquet(work)
    held = spark.read.parquet(work)
    files = _rare_parts(held)
    shared = held.where("files > 1")
    own = shared.join(files, "file_path")
    other = own.select(
        "value", F.col("file_path").alias("other_path"), F.col("lines").alias("other_lines"), F.col("times").alias("other_times")
    )
    fewer = F.struct("lines", "file_path") < F.struct(F.col("other_lines").alias("lines"), F.col("other_path").alias("file_path"))
    common = F.sum(F.least("times", "other_times"))
    pair = ["file_path", "other_path", "lines", "other_lines"]
    likely = (
        own.where("files <= rare_files")
        .join(other, "value")
        .where(fewer)
        .groupBy(*pair, "rare")
        .agg(common.alias("common"))
        .where("2 * (common + lines - rare) >= lines")
        .select(*pair)
    )
    counted = (
        likely.join(shared.select("file_path", "value", "times"), "file_path")
        .join(other.select("other_path", "value", "other_times"), ["other_path", "value"])
        .groupBy(*pair)
        .agg(common.alias("shared_lines"))
        .where("2 * shared_lines >= lines")
    )
    in_order = F.col("file_path") < F.col("other_path")
    first = lambda a, b: F.when(in_order, F.col(a)).otherwise(F.col(b)).alias(a)
    second = lambda a, b: F.when(in_order, F.col(b)).otherwise(F.col(a)).alias(b)
    return counted.select(
        first("file_path", "other_path"),
        second("file_path", "other_path"),
        first("lines", "other_lines"),
        second("lines", "other_lines"),
        "shared_lines",
    )


# Reference SQL (DuckDB dialect), which compares all files; tests compare it with the job.
REPEATED_FILE_CONTENTS_SQL = PARSED_FOLDER_LINES_SQL + """
, counted AS (SELECT file_path, value, COUNT(*) AS times FROM folder_lines GROUP BY ALL),
sizes AS (SELECT file_path, COUNT(*) AS lines FROM folder_lines GROUP BY ALL),
pairs AS (
  SELECT a.file_path, b.file_path AS other_path, SUM(least(a.times, b.times)) AS shared_lines
  FROM counted a JOIN counted b ON a.value = b.value AND a.file_path < b.file_path GROUP BY ALL
)
SELECT p.file_path, other_path, a.lines, b.lines AS other_lines, CAST(shared_lines AS BIGINT) AS shared_lines
FROM pairs p JOIN sizes a ON a.file_path = p.file_path JOIN sizes b ON b.file_path = other_path
WHERE 2 * shared_lines >= least(a.lines, b.lines)
"""
