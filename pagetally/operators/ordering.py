"""Positions in a global order without gathering the rows in one task.

``orderBy`` range-partitions and sorts the rows across tasks.  Each partition
then numbers its own rows, and a small table of row counts per partition (one
row per partition) turns those into global positions by prefix sums.  The
sorted rows are checkpointed once; use this on aggregates (one row per key).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetally.plans.workspace import materialize_small


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (ties broken
    arbitrarily, so give a total order)."""
    # Materialized once, so the counts and the numbering see the same
    # partitions and row order.
    ordered = materialize_small(
        df.orderBy(*order).select(
            "*",
            F.spark_partition_id().alias("_part"),
            F.monotonically_increasing_id().alias("_seq"),
        )
    )
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy("_part").orderBy("_seq")
    # One row per partition: bounded by the partition count, safe to broadcast.
    numbered = ordered.withColumn("_local", F.row_number().over(local)).join(
        F.broadcast(offsets), "_part"
    )
    return numbered.withColumn(name, (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_part", "_seq", "_local", "_offset"
    )
