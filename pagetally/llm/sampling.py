"""Which documents a model may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_part(doc_id: str | Column, parts: int) -> Column:
    """The document's part, 0 to parts - 1, by the CRC-32 of its id as text; -1 without an id."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts, F.lit(-1))


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About `size` rows of any input, the same ones each time; all rows if there are no more."""
    share = min(1.0, size / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(share * (1 << 30)))


def even_level(counts: list[int], size: int) -> float:
    """The most rows that any group may give so that all give `size` rows together.

    What small groups cannot give is shared among the larger ones.
    """
    left = size
    for k, count in enumerate(sorted(counts)):
        level = left / (len(counts) - k)
        if count > level:
            return level
        left -= count
    return float(max(counts, default=0))


def even_sample(rows: DataFrame, key: str, group: str, size: int) -> DataFrame:
    """About `size` rows, the same ones each time, drawn evenly from the groups.

    A rare group keeps all its rows where an even share allows it.  The groups must be
    few, such as languages: a number for each goes to the driver.  Null is no group.
    """
    counts = {x[0]: x[1] for x in rows.where(F.col(group).isNotNull()).groupBy(group).count().collect()}
    if not counts:
        return rows.limit(0)
    level = even_level(list(counts.values()), size)
    bounds = [F.lit(x) for name, n in counts.items() for x in (name, int(min(1.0, level / n) * (1 << 30)))]
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < F.create_map(*bounds)[F.col(group)])
