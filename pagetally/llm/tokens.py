"""Token counts of whole texts under a byte-level BPE vocabulary.

A piece of text starts as one symbol per byte.  Its adjacent pairs wait in a heap by
merge rank, and the symbols form a linked list.  The lowest pair is merged again and
again; the count is the number of symbols at the start less the number of merges.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.llm.memo import Memo
from pagetally.llm.vocabulary import (
    PIECES,
    TouchesSpace,
    byte_letters,
    own_word,
    parsed,
    read_vocabulary,
    special_strings,
)


def merged_count(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many symbols stay when the adjacent pair of lowest rank is merged until none is left."""
    end = len(symbols)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    heap = [
        (ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks
    ]
    heapq.heapify(heap)
    count = end
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i]
        if symbols[i] != left or j == end or symbols[j] != right:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = left + right, ""
        count -= 1
        after[i] = after[j]
        if after[j] < end:
            before[after[j]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < end and (pair := (symbols[a], symbols[b])) in ranks:
                heapq.heappush(heap, (ranks[pair], a, *pair))
    return count


@lru_cache(maxsize=1)
def counter(vocabulary: str) -> Callable[[str], int]:
    """A function that counts a text's tokens.  It remembers the counts of frequent words."""
    letters = byte_letters()
    ranks = {tuple(pair): rank for rank, pair in enumerate(parsed(vocabulary)["model"]["merges"])}
    specials = re.compile("|".join(map(re.escape, special_strings(vocabulary))) or r"(?!)")
    pieces = Memo(lambda piece: merged_count([letters[b] for b in piece.encode()], ranks))
    words = Memo(lambda word: sum(pieces[piece] for piece in PIECES.findall(own_word(word))))

    def plain(text: str) -> int:
        first, *rest = text.split(" ")
        try:
            if rest:
                own_word(first)
            return sum(map(pieces.__getitem__, PIECES.findall(first))) + sum(
                map(words.__getitem__, rest)
            )
        except TouchesSpace:
            return sum(pieces[piece.group()] for piece in PIECES.finditer(text))

    def count(text: str) -> int:
        parts = specials.split(text)
        return len(parts) - 1 + sum(map(plain, parts))

    return count


def token_counts(
    docs: DataFrame, vocabulary_path: str, limit: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of docs.

    Counts cover the whole text, without added begin or end tokens.  A null text
    counts as empty: no bytes, no tokens.  Repeated rows and null ids stay as they are.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = counter(shared.value)
        for batch in texts:
            yield pd.Series([tokens(x) if x else 0 for x in batch], dtype="int64")

    n_tokens = F.pandas_udf(count, "long")
    counted = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens(F.col(text)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
