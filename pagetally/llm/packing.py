"""Packing tokenized documents into training sequences of a fixed length.

Documents are tokenized where they lie.  Only the lengths and places of their pieces
are shuffled, in groups of bounded size, and each group is packed on its own, longest
pieces first, by the sum-of-squares rule: a piece goes where the squared counts of
open sequences per free length become smallest.  That keeps sequences of many
different free lengths open, so that later pieces find one that they fill.  A new
sequence is opened only when a piece fits in none.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.llm.memo import Memo
from pagetally.llm.storage import stored
from pagetally.llm.vocabulary import (
    PIECES,
    TouchesSpace,
    byte_letters,
    own_word,
    parsed,
    read_vocabulary,
    special_strings,
)

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED_SCHEMA = f"{PIECE_SCHEMA}, sequence_id long, offset long"


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Callable[[str], bytes]:
    """A function that gives a text's token ids as little-endian 32-bit integers.

    It remembers the ids of frequent words.
    """
    byte_of = {letter: value for value, letter in enumerate(byte_letters())}
    specials = special_strings(vocabulary)
    coder = tiktoken.Encoding(
        "byte_bpe",
        pat_str=PIECES.pattern,
        mergeable_ranks={
            bytes(byte_of[letter] for letter in token): rank
            for token, rank in parsed(vocabulary)["model"]["vocab"].items()
            if token not in specials
        },
        special_tokens=specials,
    )

    def whole(text: str) -> bytes:
        return np.array(coder.encode(text, allowed_special="all"), "<u4").tobytes()

    def one(word: str) -> bytes:
        return array("I", coder.encode_ordinary(own_word(word))).tobytes()

    words = Memo(one, limit=400_000)

    def encode(text: str) -> bytes:
        if any(x in text for x in specials):
            return whole(text)
        first, *rest = text.split(" ")
        try:
            if rest:
                own_word(first)
            return whole(first) + b"".join(map(words.__getitem__, rest))
        except TouchesSpace:
            return whole(text)

    return encode


def token_pieces(
    docs: DataFrame,
    vocabulary_path: str,
    capacity: int,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Each document's token ids with end_id behind them, cut only where longer than capacity.

    All pieces of a cut document are full but the first, which takes what is over.
    Returns each piece's place in its document, length and the CRC-32 of its ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(shared.value)
        for batch in batches:
            rows = []
            for key, value in zip(batch["doc_id"], batch["text"], strict=True):
                ids = memoryview(encode(value or "") + end)
                total = len(ids) // 4
                cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((key, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    return docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")
    ).mapInPandas(pieces, PIECE_SCHEMA)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each length, taken in the given order.

    Moving a sequence from free length g to g - s changes the sum of squares by
    2 (N[g - s] - N[g] + 1); full sequences are not counted.  Ties go to the fullest one.
    """
    counts = np.zeros(capacity + 1, np.int64)
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    places, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    used = 0
    for i, size in enumerate(lengths.tolist()):
        if size == capacity:
            places[i], offsets[i], used = used, 0, used + 1
            continue
        fits = np.flatnonzero(counts[size:])
        if len(fits):
            change = 2 * (counts[fits] - counts[fits + size] + 1)
            change[fits == 0] -= 1
            left = int(fits[change.argmin()])
            place = open_at[left + size].pop()
            counts[left + size] -= 1
        else:
            left, place, used = capacity - size, used, used + 1
        places[i], offsets[i] = place, capacity - left - size
        if left:
            open_at[left].append(place)
            counts[left] += 1
    return places, offsets


def packed(pieces: DataFrame, capacity: int, group_rows: int = 100_000) -> DataFrame:
    """pieces with the sequence and the offset at which each one lies.

    Pieces are dealt by hash into groups of about group_rows, each packed by one task;
    a group leaves a few sequences partly empty, which is little beside its size.
    """
    groups = max(1, -(-pieces.count() // group_rows))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        places, offsets = sum_of_squares(rows["length"].to_numpy(), capacity)
        group = rows.pop("group").to_numpy()
        return rows.assign(sequence_id=places * groups + group, offset=offsets)

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("group").applyInPandas(pack, PLACED_SCHEMA)


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    capacity: int = 1024,
    end_id: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Where every piece of every document lies in sequences of at most `capacity` tokens.

    A null or empty text is a document of one token, end_id.  Repeated rows are packed
    as often as they occur.
    """
    return packed(
        stored(token_pieces(docs, vocabulary_path, capacity, end_id, doc_id, text), "token-pieces"),
        capacity,
    )
