"""Intermediate tables that several steps of one run read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.plans.workspace import new_work_dir


def stored(df: DataFrame, label: str, codec: str = "snappy") -> DataFrame:
    """Write df as Parquet in the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a read of the stored rows, not
    another run of the steps that made them.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", codec).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, label: str) -> DataFrame:
    """(number, row): the rows of df, stored, each under a number of its own.

    Ids may repeat or be missing; the numbers tell such rows apart.
    """
    rows = df.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row"))
    return stored(rows, label, codec="zstd")  # whole texts, so a smaller copy is worth the time
