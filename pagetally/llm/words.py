"""Whole Arrow columns of texts as arrays of bytes, word hashes and shingles.

A word is a run of bytes other than space and the control characters 9 to 13.
Letters A to Z are lower-cased.  Words are 64-bit hashes that agree between
processes and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.where(np.isin(np.arange(256), np.arange(65, 91)), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

_BLOCK = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]


def _powers(base: int) -> np.ndarray:
    factors = np.full(_BLOCK, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_POWERS, _INVERSES = _powers(_BASE), _powers(_INVERSE)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can be used."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (and the end).

    A null text has no bytes.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    every = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return every[bounds[0] : bounds[-1]], bounds - bounds[0]


def portions(texts: pa.Array, size: int = 1 << 22) -> Iterator[pa.Array]:
    """The texts in runs of about `size` bytes, or of one longer text, to bound a step's memory."""
    bounds = text_bytes(texts)[1]
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(bounds, bounds[low] + size, "right")) - 1)
        yield texts.slice(low, high - low)
        low = high


def word_edges(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and each text's range in that list of words."""
    inside = ~SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    breaks = bounds[(bounds > 0) & (bounds < len(data))]
    first[breaks] = inside[breaks]
    last[breaks - 1] = inside[breaks - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of every word, from running sums over blocks of bytes."""
    found = np.zeros(len(starts), np.uint64)
    inverse = np.empty(len(starts), np.uint64)
    total, power, unpower = np.zeros(1, np.uint64), 1, 1
    for low in range(0, len(data), _BLOCK):
        block = data[low : low + _BLOCK]
        sums = np.concatenate([total, _CODES[block] * _POWERS[: len(block)] * np.uint64(power)])
        np.cumsum(sums, out=sums)
        a, b = np.searchsorted(starts, [low, low + len(block)])
        found[a:b] -= sums[starts[a:b] - low]
        inverse[a:b] = _INVERSES[starts[a:b] - low] * np.uint64(unpower)
        a, b = np.searchsorted(ends, [low + 1, low + len(block) + 1])
        found[a:b] += sums[ends[a:b] - low]
        total = sums[-1:]
        power = power * pow(_BASE, _BLOCK, 1 << 64) % (1 << 64)
        unpower = unpower * pow(_INVERSE, _BLOCK, 1 << 64) % (1 << 64)
    return mixed(found * inverse)


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each text's range among them."""
    data, bounds = text_bytes(texts)
    starts, ends, ranges = word_edges(data, bounds)
    return word_hashes(data, starts, ends), ranges


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct runs of `width` words, as sorted 64-bit hashes.

    A text with fewer words has one run, all of it; a text without words has none.
    """
    for part in portions(texts):
        yield from _shingle_sets(part, width)


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    words, ranges = hashed_words(texts)
    for low, high in zip(ranges[:-1], ranges[1:], strict=True):
        own = words[low:high]
        count = min(width, len(own))
        if not count:
            yield own
            continue
        runs = np.full(len(own) - count + 1, count, np.uint64)
        for k in range(count):
            runs = mixed(runs + own[k : k + len(runs)])
        yield np.unique(runs)
