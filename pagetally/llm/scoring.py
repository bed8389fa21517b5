"""Log-probabilities of whole texts under a hashed maximum-entropy language model.

Every word belongs to a slot: the most frequent words have one each, the others share slots
by their last letters.  Slots are grouped into classes.  The model first gives the class
from the words before, then the slot within the class, each by a softmax over weights of
hashed n-gram and skip features; a slot's words share its probability by their counts.

Counts cover the whole training part.  Those of frequent words, a bounded number, go to all
tasks; the others are joined by shuffle, where no key is hot.  Weights are trained by tasks
that take gradient steps on their own documents and are averaged after each round.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetally.llm.sampling import hash_part
from pagetally.llm.storage import stored
from pagetally.llm.words import LOWER, mixed, portions, text_bytes, word_edges, word_hashes

ENDINGS = 128
CLASSES = SLOTS = 16
BUCKETS = 2048
FEATURES = 6
END = np.int64(0x5E17 * ENDINGS)
_MARK = np.isin(np.arange(256), np.frombuffer(b".,;:!?)\"'", np.uint8))
_CHUNK = 32_768


def token_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words, each text's followed by END, and each text's range among them.

    A code's last seven bits tell the word's ending, whatever marks follow it.
    """
    data, bounds = text_bytes(texts)
    starts, ends, ranges = word_edges(data, bounds)
    last = ends - 1
    last = np.where(_MARK[data[last]] & (last > starts), last - 1, last)
    before = LOWER[data[np.maximum(last - 1, starts)]].astype(np.int64)
    ending = (LOWER[data[last]].astype(np.int64) * 37 + before * 11) % ENDINGS
    codes = (word_hashes(data, starts, ends).view(np.int64) & ~np.int64(ENDINGS - 1)) | ending
    return np.insert(codes, ranges[1:], END), ranges + np.arange(len(ranges))


def word_counts(docs: DataFrame) -> DataFrame:
    """(code, count) of every distinct token in docs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (x for batch in batches for x in portions(batch.column(0))):
            codes, counts = np.unique(token_codes(texts)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["code", "count"])

    counted = docs.select("text").mapInArrow(count, "code long, count long")
    return counted.groupBy("code").agg(F.sum("count").alias("count"))


class Vocabulary(NamedTuple):
    """Counts of the frequent words, sorted by code, and what slots need to know."""

    codes: np.ndarray
    counts: np.ndarray
    own_slots: np.ndarray  # sorted codes of words with a slot of their own
    weights: np.ndarray  # of each slot: counts of its words plus one for each, and for an unseen one

    def slots(self, codes: np.ndarray) -> np.ndarray:
        if not len(self.own_slots):
            return ENDINGS + codes % ENDINGS
        at = np.minimum(np.searchsorted(self.own_slots, codes), len(self.own_slots) - 1)
        return np.where(self.own_slots[at] == codes, at, ENDINGS + codes % ENDINGS)


def frequent_words(counts: DataFrame, most: int) -> DataFrame:
    """The words counted most often, as many as fit into `most`, cut at a step of the counts."""
    step = F.floor(F.log2("count") * 16)
    steps = counts.groupBy(step.alias("step")).agg(F.count("*").alias("n")).collect()
    total, least = 0, None
    for x in sorted(steps, key=lambda x: -x["step"]):
        total += x["n"]
        if total > most:
            break
        least = x["step"]
    return counts.where(step >= least if least is not None else F.lit(False))


def vocabulary(counts: DataFrame, frequent: DataFrame) -> Vocabulary:
    known = frequent.toPandas().sort_values("code")
    codes, own = known["code"].to_numpy(np.int64), known["count"].to_numpy(np.int64)
    top = np.sort(np.lexsort((codes, -own))[:ENDINGS])
    weights = np.ones(2 * ENDINGS)
    for x in counts.groupBy((F.pmod("code", F.lit(ENDINGS))).alias("ending")).agg(F.sum(F.col("count") + 1).alias("n")).collect():
        weights[ENDINGS + x["ending"]] += x["n"]
    np.subtract.at(weights, ENDINGS + codes[top] % ENDINGS, own[top] + 1)
    weights[: len(top)] = own[top] + 1
    return Vocabulary(codes, own, codes[top], weights)


def features(codes: np.ndarray, slots: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Buckets of each token's features: the slots one to four words back (skips), the last
    two together and the last word itself.  Before a text's first word lies a slot of its own."""
    starts = np.repeat(ranges[:-1], np.diff(ranges))
    place = np.arange(len(codes)) - starts
    back = []
    for k in range(1, 5):
        shifted = np.concatenate([np.zeros(min(k, len(slots)), slots.dtype), slots[:-k]])
        back.append(np.where(place >= k, shifted, 2 * ENDINGS))
    word = np.where(place >= 1, np.concatenate([codes[:1], codes[:-1]]), 0)
    values = [*back, back[0] * 1000 + back[1], word]
    return np.stack(
        [mixed(x.astype(np.uint64) * np.uint64(8) + np.uint64(k)) % np.uint64(BUCKETS) for k, x in enumerate(values)], axis=1
    ).astype(np.int64)


class Weights(NamedTuple):
    to_class: np.ndarray  # BUCKETS x CLASSES
    to_slot: np.ndarray  # (BUCKETS * CLASSES) x SLOTS, by bucket and class

    @classmethod
    def empty(cls) -> Weights:
        return cls(
            np.zeros((BUCKETS, CLASSES), np.float32), np.zeros((BUCKETS * CLASSES, SLOTS), np.float32)
        )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _log_chances(weights: Weights, prior: np.ndarray, buckets: np.ndarray, slots: np.ndarray):
    """Log-probabilities of all classes, and of all slots in each token's class."""
    own = slots // SLOTS
    shares = np.log(prior.reshape(CLASSES, SLOTS)).astype(np.float32)
    to_class = np.tile(np.log(prior.reshape(CLASSES, SLOTS).sum(axis=1)).astype(np.float32), (len(slots), 1))
    to_slot = shares[own]
    for k in range(FEATURES):
        to_class += weights.to_class[buckets[:, k]]
        to_slot += weights.to_slot[buckets[:, k] * CLASSES + own]
    return _log_softmax(to_class), _log_softmax(to_slot)


def slot_scores(weights: Weights, prior: np.ndarray, buckets: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The log-probability of each token's slot after the words before it."""
    found = np.empty(len(slots))
    for low in range(0, len(slots), _CHUNK):
        own = slots[low : low + _CHUNK]
        classes, inside = _log_chances(weights, prior, buckets[low : low + _CHUNK], own)
        line = np.arange(len(own))
        found[low : low + _CHUNK] = classes[line, own // SLOTS] + inside[line, own % SLOTS]
    return found


def _step(table: np.ndarray, rows: np.ndarray, error: np.ndarray, rate: float) -> None:
    """Move each row against its mean error; rows seen rarely move less."""
    width = table.shape[1]
    cells = (rows[:, None] * width + np.arange(width)).ravel()
    total = np.bincount(cells, error.ravel(), table.size).reshape(table.shape)
    seen = np.bincount(rows, minlength=len(table))[:, None]
    table -= (rate * total / (seen + 20)).astype(np.float32)


def train_on(weights: Weights, prior: np.ndarray, buckets: np.ndarray, slots: np.ndarray, rate: float) -> None:
    """Gradient steps on the tokens, in chunks, in place."""
    for low in range(0, len(slots), _CHUNK):
        own, near = slots[low : low + _CHUNK], buckets[low : low + _CHUNK]
        classes, inside = map(np.exp, _log_chances(weights, prior, near, own))
        line = np.arange(len(own))
        classes[line, own // SLOTS] -= 1
        inside[line, own % SLOTS] -= 1
        for k in range(FEATURES):
            _step(weights.to_class, near[:, k], classes, rate)
            _step(weights.to_slot, near[:, k] * CLASSES + own // SLOTS, inside, rate)


def trained(docs: DataFrame, words, rounds: int = 2, parts: int = 32) -> Weights:
    """Weights averaged over the tasks' own, by their numbers of tokens, after each round.

    Each round takes other documents, and all of them take every document once.
    Tables are cut into parts of rows, so that no task adds up more than one part.
    """
    weights = Weights.empty()
    for turn in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast(weights)

        def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, seen = Weights(*(x.copy() for x in shared.value)), 0
            known = words.value
            for texts in (x for b in batches for x in portions(pa.array(b["text"], pa.string()))):
                codes, ranges = token_codes(texts)
                slots = known.slots(codes)
                train_on(own, known.weights, features(codes, slots, ranges), slots, 1.0 / (turn + 1))
                seen += len(codes)
            if seen:
                for name, table in enumerate(own):
                    cuts = np.array_split(table, parts)
                    yield pd.DataFrame({"table": name, "part": range(parts), "seen": seen, "values": [x.tobytes() for x in cuts]})

        def average(rows: pd.DataFrame) -> pd.DataFrame:
            total = sum(
                n * np.frombuffer(x, np.float32).astype(float)
                for n, x in zip(rows["seen"], rows["values"], strict=True)
            )
            mean = (total / rows["seen"].sum()).astype(np.float32)
            return rows[["table", "part"]].head(1).assign(values=[mean.tobytes()])

        rows = (
            docs.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn)
            .select("text")
            .mapInPandas(learn, "table int, part int, seen long, values binary")
            .groupBy("table", "part")
            .applyInPandas(average, "table int, part int, values binary")
            .orderBy("table", "part")
            .collect()
        )
        if rows:
            weights = Weights(
                *(
                    np.frombuffer(b"".join(x["values"] for x in rows if x["table"] == k), np.float32).reshape(old.shape)
                    for k, old in enumerate(weights)
                )
            )
    return weights


def text_scores(
    docs: DataFrame,
    held_out_part: tuple[int, int] = (2, 7),
    frequent: int = 400_000,
) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row of docs.

    base_score is the log10-probability of the text's tokens by their smoothed counts alone,
    score that under the model.  A null text is an empty one: its only token is the end.
    Documents whose id hashes to part held_out_part[0] of held_out_part[1] teach nothing;
    counts and weights come from all others.
    """
    part, parts = held_out_part
    context = docs.sparkSession.sparkContext
    training = docs.where(hash_part("doc_id", parts) != part)
    counts = stored(word_counts(training), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    common = frequent_words(counts, frequent)
    words = context.broadcast(vocabulary(counts, common))
    weights = context.broadcast(trained(training, words))

    def scores(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([score(x) for x in portions(texts)] or [score(texts)])

    def score(texts):
        known = words.value
        codes, ranges = token_codes(texts)
        slots = known.slots(codes)
        chances = slot_scores(weights.value, known.weights, features(codes, slots, ranges), slots)
        chances = chances / np.log(10) - np.log10(known.weights[slots])
        at = np.minimum(np.searchsorted(known.codes, codes), max(0, len(known.codes) - 1))
        found = known.codes[at] == codes if len(known.codes) else np.zeros(len(codes), bool)
        logs = np.zeros(len(codes))
        logs[found] = np.log10(known.counts[at[found]] + 1)
        sums = lambda x: np.add.reduceat(x, ranges[:-1]) if len(codes) else np.zeros(0)
        rest = np.concatenate([[0], np.cumsum(~found)])[ranges]
        return pa.StructArray.from_arrays(
            [
                pa.array(np.diff(ranges)),
                pa.array(sums(found.astype(np.int64))),
                pa.array(sums(logs)),
                pa.array(sums(chances)),
                pa.ListArray.from_arrays(pa.array(rest, pa.int32()), pa.array(codes[~found])),
            ],
            names=["n_tokens", "n_known", "logs", "chances", "rare"],
        )

    fields = "n_tokens long, n_known long, logs double, chances double, rare array<long>"
    scored = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            (hash_part("doc_id", parts) == part).alias("held_out"),
            F.arrow_udf(scores, fields)("text").alias("found"),
        ).select("row", "doc_id", "held_out", "found.*"),
        "text-scores",
    )
    rare = (
        scored.select("row", F.explode("rare").alias("code"))
        .join(counts, "code")
        .groupBy("row")
        .agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("count") + 1)).alias("more_logs"))
    )
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (logs + F.col("chances")).alias("score"),
    )
