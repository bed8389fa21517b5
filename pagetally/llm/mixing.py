"""Mixing document sources to target weights.

Every source's documents lie end to end in a pseudo-random order and are cut into blocks
of words.  A source's target says how many of its blocks the mix takes.  These quotas are
split among the output shards by a tree: each node divides its blocks between its two
halves as a draw without replacement would (multivariate hypergeometric), so that every
shard is a fair sample of the mix and the totals stay exact.  Blocks are then drawn in a
permuted order, none twice in a pass, and each shard is shuffled on its own.

Sources are few: one small row for each goes to the driver and to every task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import gcd
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetally.llm.storage import numbered, stored

WORD = r"[^\x20\x09-\x0D]+"
SPANS = "array<struct<first: long, words: long, pass: int, shard: long>>"


def source_targets(sizes: np.ndarray, weights: np.ndarray, share: float, most: float) -> np.ndarray:
    """Words to take from each source: share of all words, by weight, at most `most` times its size.

    What a source cannot give is shared among the others by their weights.
    """
    targets, free, left = np.zeros(len(sizes)), np.ones(len(sizes), bool), share * sizes.sum()
    while free.any():
        level = weights * left / weights[free].sum()
        full = free & (level >= most * sizes)
        if not full.any():
            targets[free] = level[free]
            break
        targets[full] = most * sizes[full]
        left -= targets[full].sum()
        free &= ~full
    return targets


class Draw(NamedTuple):
    """How one source's blocks are drawn: whole passes, then `rest` words of one more."""

    size: int
    blocks: int
    width: int
    passes: int
    rest: int
    step: int
    shift: int

    @classmethod
    def of(cls, size: int, target: float, block_words: int, seed: int) -> Draw:
        blocks = max(1, -(-size // block_words))
        width = max(1, -(-size // blocks))
        blocks = max(1, -(-size // width))
        random = np.random.default_rng(seed)
        step = int(random.integers(1, blocks + 1))
        while gcd(step, blocks) != 1:
            step += 1
        passes = int(target // size) if size else 0
        rest = round(target - passes * size)
        return cls(size, blocks, width, passes, rest, step, int(random.integers(blocks)))

    def place(self, block: np.ndarray) -> np.ndarray:
        """Where the block comes in the permuted order of a pass."""
        return (block * self.step + self.shift) % self.blocks

    def words_before(self, place: np.ndarray) -> np.ndarray:
        """Words in the blocks before this place; the source's last block may be short."""
        short = self.blocks * self.width - self.size
        return place * self.width - short * (self.place(np.int64(self.blocks - 1)) < place)

    def quota(self) -> int:
        """Number of blocks drawn in all."""
        last = int(np.searchsorted([int(self.words_before(np.int64(x))) for x in self._near()], self.rest))
        return self.passes * self.blocks + min(self.blocks, self._near()[0] + last)

    def _near(self) -> range:
        start = self.rest // self.width
        return range(start, start + 3)


def shard_of(quotas: np.ndarray, shards: int, source: np.ndarray, place: np.ndarray) -> np.ndarray:
    """The output shard of each drawn block, by descending the splitting tree from its root.

    A node's split depends only on its shards, so all tasks find the same tree.
    """
    found = np.zeros(len(source), np.int64)
    waiting = [(0, shards, quotas, np.arange(len(source)), place)]
    while waiting:
        low, high, counts, rows, places = waiting.pop()
        if high - low == 1 or not len(rows):
            found[rows] = low
            continue
        middle = (low + high) // 2
        part = int(counts.sum()) * (middle - low) // (high - low)
        random = np.random.default_rng([low, high])
        left = random.multivariate_hypergeometric(counts, part, method="marginals")
        own = left[source[rows]]
        first = places < own
        waiting.append((low, middle, left, rows[first], places[first]))
        waiting.append((middle, high, counts - left, rows[~first], (places - own)[~first]))
    return found


def laid_out(sized: DataFrame, rows: int, bucket_rows: int = 20_000) -> DataFrame:
    """sized with `start`, the words of its source that lie before each document.

    Documents are ordered by a hash of their id, or of their number if they have none.  Running sums are taken within ranges of
    hashes and then over the ranges' totals, so a source of any size is spread over tasks.
    """
    bits = max(1, (rows // bucket_rows).bit_length())
    hashed = sized.withColumn("hash", F.xxhash64(F.coalesce("doc_id", "number"))).withColumn(
        "range", F.shiftright("hash", 64 - bits)
    )
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        hashed.groupBy("source", "range")
        .agg(F.sum("size").alias("words"))
        .select(
            F.col("source").alias("of"),
            F.col("range").alias("at"),
            F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"),
        )
    )
    inner = (
        Window.partitionBy("source", "range")
        .orderBy("hash", "doc_id", "number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        hashed.withColumn("inner", F.coalesce(F.sum("size").over(inner), F.lit(0)))
        .join(ranges, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("at")))
        .withColumn("start", F.col("base") + F.col("inner"))
        .drop("hash", "range", "inner", "of", "at", "base")
    )


def mix_plan(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 4096,
    shard_words: int = 50_000_000,
) -> DataFrame:
    """What the mix takes of each document: (doc_id, size, source_size, target, spans).

    Sources in the order of their names, null last, get the weights in turn, again and
    again.  spans lists runs of words (first word, number of words) with the shard that
    takes them; a document has none, some or, over two passes, up to twice its words.
    A null or empty text has no words and no spans.  The same rows give the same plan, if
    their ids are unique.
    """
    rows = docs.withColumn("number", F.monotonically_increasing_id())
    return _numbered_plan(rows, weights, share, most, block_words, shard_words).drop("number")


def _numbered_plan(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 4096,
    shard_words: int = 50_000_000,
) -> DataFrame:
    """The plan of mix_plan for docs with a unique `number`, which it keeps."""
    sized = stored(
        docs.select(
            "number", "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
        ),
        "document-sizes",
    )
    sources = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
        .orderBy(F.col("source").asc_nulls_last())
        .collect()
    )
    sizes = np.array([x["size"] for x in sources], dtype=np.int64)
    targets = source_targets(sizes, np.resize(weights, len(sizes)).astype(float), share, most)
    draws = [
        Draw.of(int(size), target, block_words, seed)
        for seed, (size, target) in enumerate(zip(sizes, targets, strict=True))
    ]
    quotas = np.array([x.quota() for x in draws], dtype=np.int64)
    shards = max(1, round(targets.sum() / shard_words))
    index = {x["source"]: k for k, x in enumerate(sources)}

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            source = np.array([index[x] for x in batch.pop("source")], dtype=np.int64)
            batch["source_size"], batch["target"] = sizes[source], targets[source]
            spans: list[list[tuple]] = [[] for _ in range(len(batch))]
            start, size = batch.pop("start").to_numpy(), batch["size"].to_numpy()
            for k in np.unique(source):
                draw, rows = draws[k], np.flatnonzero((source == k) & (size > 0))
                if not len(rows):
                    continue
                first = start[rows] // draw.width
                count = (start[rows] + size[rows] - 1) // draw.width - first + 1
                row = np.repeat(rows, count)
                block = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
                low = np.maximum(block * draw.width, start[row])
                high = np.minimum((block + 1) * draw.width, start[row] + size[row])
                place = draw.place(block)
                for turn in range(draw.passes + 1):
                    end = high
                    if turn == draw.passes:  # the last block drawn is cut where the target is met
                        end = np.minimum(high, block * draw.width + draw.rest - draw.words_before(place))
                    kept = np.flatnonzero(end > low)
                    shard = shard_of(
                        quotas, shards, np.full(len(kept), k), turn * draw.blocks + place[kept]
                    )
                    for i, at in zip(kept, shard, strict=True):
                        spans[row[i]].append((low[i] - start[row[i]], end[i] - low[i], turn, at))
            batch["spans"] = [
                [dict(zip(("first", "words", "pass", "shard"), map(int, x), strict=True)) for x in own]
                for own in spans
            ]
            yield batch

    laid = laid_out(sized, sum(x["rows"] for x in sources))
    columns = laid.select("number", "doc_id", "source", "size", "start")
    return columns.mapInPandas(
        take, f"number long, doc_id long, size long, source_size long, target double, spans {SPANS}"
    )


def taken_words(plan: DataFrame) -> DataFrame:
    """(doc_id, size, source_size, target, taken): words the mix takes, repeats counted."""
    taken = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["words"])
    return plan.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def _cut(text: str, first: int, words: int) -> str:
    """The text from its word number `first` on, `words` words long, white space as it was."""
    edges = [m.span() for m in re.finditer(WORD, text)][first : first + words]
    return text[edges[0][0] : edges[-1][1]] if edges else ""


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself, with the columns of docs: a row for each run of words that it takes.

    Rows lie in their shard in a shuffled order, each shard in several files.  A document
    taken whole keeps its text; one that a block's edge cuts gives several rows under its id.
    n_chars, where docs has it, is counted anew.  Documents may share an id or have none.
    """
    given = numbered(docs, "numbered-documents")
    texts = given.select("number", "row.doc_id", "row.source", "row.text")
    spans = _numbered_plan(texts, **options).select("number", "size", F.explode("spans").alias("span"))
    rows = given.join(spans, "number")
    cut = F.pandas_udf(
        lambda text, first, words: pd.Series(map(_cut, text, first, words), dtype=object), "string"
    )
    text = F.when(F.col("size") == F.col("span.words"), F.col("row.text")).otherwise(F.col("piece"))
    own = {"text": text, "n_chars": F.length(text).cast("long")}
    whole = F.col("size") == F.col("span.words")
    order = F.xxhash64(F.coalesce("row.doc_id", "number"), "span.first", "span.pass")
    # Made up in full before the shuffle, which then moves no more of a cut text than is taken.
    made = rows.withColumn(
        "piece", cut(F.when(whole, "").otherwise(F.col("row.text")), "span.first", "span.words")
    ).select(
        F.struct(*(own.get(x, F.col("row")[x]).alias(x) for x in docs.columns)).alias("row"),
        F.col("span.shard").alias("shard"),
        order.alias("order"),
    )
    return (
        made.repartition("shard", F.shiftright("order", 59)).sortWithinPartitions("shard", "order").select("row.*")
    )
