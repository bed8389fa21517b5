"""Folder lines: the landed lines as the input folder holds them.

The landing table may hold a file position more than once: chunks are
re-delivered and some rows are repeated exactly.  A file position
(file_path, byte_offset) is one line of the folder, so every job keeps one row
per position, from the earliest landed copy (earliest ``received_at``, then
smallest ``delivery_id``).  Hidden files are never read by the report jobs.

The choice of copy is a plain aggregate, ``min(struct(received_at,
delivery_id, payload...))`` grouped by position, so Spark combines copies
map-side before the shuffle; a position repeated millions of times costs one
row per map task, not one hot reducer.  Callers pass only the payload columns
they need, so the shuffle carries a few parsed fields rather than whole lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetally.functions.dumpnames import is_visible
from pagetally.functions.lines import clean_landed_value

POSITION = ("file_path", "byte_offset")
_ORDER = ("received_at", "delivery_id")
_FIRST = "_first_copy"


def earliest_copies(
    landed: DataFrame,
    payload: Sequence[str],
    copies: str | None = None,
) -> DataFrame:
    """One row per file position with ``payload`` taken from its earliest copy.

    ``copies`` names an optional column counting the rows that shared the
    position.
    """
    order = [F.col(c).alias(f"_order_{c}") for c in _ORDER]
    aggs: list[Column] = [
        F.min(F.struct(*order, *[F.col(c) for c in payload])).alias(_FIRST)
    ]
    if copies:
        aggs.append(F.count(F.lit(1)).alias(copies))
    # Offsets differ sooner than paths, which makes the sort behind this aggregate cheap.
    picked = landed.groupBy(*reversed(POSITION)).agg(*aggs)
    cols = [F.col(c) for c in POSITION] + [F.col(f"{_FIRST}.{c}").alias(c) for c in payload]
    if copies:
        cols.append(F.col(copies))
    return picked.select(*cols)


def visible_landed(landed: DataFrame) -> DataFrame:
    """Landed rows of visible files, with the line cleaned as the file held it."""
    return landed.filter(is_visible(F.col("file_path"))).withColumn(
        "value", clean_landed_value(F.col("value"))
    )


def folder_lines(landed: DataFrame) -> DataFrame:
    """One row per visible file position: file_path, byte_offset, value."""
    return earliest_copies(visible_landed(landed), ["value"])


def dedupe_landed_lines(landed: DataFrame) -> DataFrame:
    """Every landed position, hidden files included, from its earliest copy.

    Columns: file_path, byte_offset, delivery_id, value (verbatim), received_at,
    copies.
    """
    kept = earliest_copies(landed, ["delivery_id", "value", "received_at"], copies="copies")
    return kept.select(
        "file_path", "byte_offset", "delivery_id", "value", "received_at", "copies"
    )


# Reference SQL (DuckDB dialect) for the landing dedupe; tests compare it with
# the DataFrame job.
DEDUPE_LANDED_LINES_SQL = """
SELECT file_path, byte_offset, delivery_id, value, received_at, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY file_path, byte_offset
                               ORDER BY received_at, delivery_id) AS rn,
         COUNT(*) OVER (PARTITION BY file_path, byte_offset) AS copies
  FROM pagecount_lines
) WHERE rn = 1
"""
