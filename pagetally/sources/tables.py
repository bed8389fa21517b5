"""Readers for the stored tables the jobs start from.

The landing process stores every dump line it receives in ``pagecount_lines``
(one row per line, with the file, byte offset and delivery that carried it),
logs each delivered chunk in ``deliveries``, keeps the input folder listing in
``dump_listing`` and the lines of earlier published reports in
``report_history``.  All four are Parquet tables under one folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_LINES = "pagecount_lines"
DELIVERIES = "deliveries"
DUMP_LISTING = "dump_listing"
REPORT_HISTORY = "report_history"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """pagecount_lines: delivery_id, file_path, byte_offset, value, received_at."""
    return read_table(spark, tables_dir, LANDED_LINES)


def deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """deliveries: delivery_id, file_path, received_at, line_count, status."""
    return read_table(spark, tables_dir, DELIVERIES)


def dump_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """dump_listing: path, size_bytes, modified_at."""
    return read_table(spark, tables_dir, DUMP_LISTING)


def report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """report_history: path, line_no, value."""
    return read_table(spark, tables_dir, REPORT_HISTORY)
