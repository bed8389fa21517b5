"""A stored table of hourly language totals, restated in place when late lines land.

The table is partitioned by the hour (as epoch seconds, so folder names do
not depend on the session time zone).  Restating writes fresh totals for the
changed hours only, with dynamic partition overwrite: every other hour's files
stay untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HOUR_KEY = "hour_key"


def _keyed(hourly: DataFrame) -> DataFrame:
    return hourly.select("hour", "language", "total_requests").withColumn(
        HOUR_KEY, F.unix_seconds("hour")
    )


def store_hourly(hourly: DataFrame, path: str) -> None:
    """Write hourly totals (hour, language, total_requests) as a new stored table."""
    # One file per hour: the table holds one row per hour and language only.
    _keyed(hourly).repartition(HOUR_KEY).write.partitionBy(HOUR_KEY).parquet(path)


def restate_hours(hourly: DataFrame, hours: DataFrame, path: str) -> None:
    """Replace the stored totals of the hours listed in ``hours`` (column hour)
    with those of ``hourly``; other hours are left as they are."""
    fresh = _keyed(hourly).join(hours.select("hour").distinct(), "hour", "left_semi").repartition(HOUR_KEY)
    fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        HOUR_KEY
    ).parquet(path)


def read_hourly(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("hour", "language", "total_requests")
