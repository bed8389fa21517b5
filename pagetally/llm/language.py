"""Language identification by averaged embeddings of hashed subwords.

A text is the average of the embeddings of its subwords, runs of three and four bytes
within words and their edges.  A linear softmax turns it into probabilities.  Both are
trained by stochastic gradient descent; a temperature fitted on texts kept apart
makes the probabilities honest, and sets below which one a text is rejected.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.llm.sampling import even_sample, hash_part
from pagetally.llm.words import LOWER, SPACE, text_bytes

UNDETERMINED = "und"
BUCKETS = 1 << 13
_BLOCK = 1 << 20
_FOLD = np.where(SPACE, 32, LOWER).astype(np.uint32)


class LanguageModel(NamedTuple):
    languages: list[str]
    logits: np.ndarray  # of each bucket (rows) for each language, the temperature included
    bias: np.ndarray
    reject_below: float


def subword_counts(text: np.ndarray) -> np.ndarray:
    """How many of the text's subwords fall into each bucket."""
    counts = np.zeros(BUCKETS)
    padded = np.concatenate([[32], text, [32]]).astype(np.uint8)
    for low in range(0, len(padded), _BLOCK):
        codes = _FOLD[padded[low : low + _BLOCK + 3]]
        inner = codes != 32
        pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
        for width in (3, 4):
            places = min(len(codes) - width + 1, _BLOCK)
            if places <= 0:
                continue
            ends = (codes if width == 3 else pairs)[2 : 2 + places]
            kept = inner[1 : 1 + places] & (inner[2 : 2 + places] if width == 4 else True)
            hashes = (pairs[:places] * np.uint32(0x85EBCA6B) + ends + np.uint32(width)) * np.uint32(0xC2B2AE35)
            counts += np.bincount((hashes >> np.uint32(19))[kept], minlength=BUCKETS)
    return counts


def _histograms(texts: pa.Array) -> pa.Array:
    """The share of each text's subwords in every bucket, compressed, as most buckets are empty."""
    data, bounds = text_bytes(texts)
    counts = (subword_counts(data[a:b]) for a, b in zip(bounds, bounds[1:]))
    return pa.array([zlib.compress((x / max(1, x.sum())).astype("<f2").tobytes(), 1) for x in counts], pa.binary())


def _unpacked(histograms: pd.Series) -> np.ndarray:
    """The histograms as rows of one matrix of half precision."""
    found = np.empty((len(histograms), BUCKETS), "<f2")
    for row, packed in zip(found, histograms, strict=True):
        row[:] = np.frombuffer(zlib.decompress(packed), "<f2")
    return found


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def trained(
    inputs: np.ndarray, labels: np.ndarray, taught: np.ndarray, classes: int, width: int = 16, epochs: int = 30
) -> tuple[np.ndarray, np.ndarray]:
    """Each bucket's logits and the biases, by gradient steps on 32 of the taught rows at a time.

    inputs may be of half precision: only the texts of a step are widened.
    """
    random = np.random.default_rng(0)
    embeddings = random.normal(0, 0.1, (inputs.shape[1], width)).astype(np.float32)
    output, bias = np.zeros((width, classes), np.float32), np.zeros(classes, np.float32)
    wanted = np.eye(classes, dtype=np.float32)[labels]
    for epoch in range(epochs):
        rate = 1 - epoch / epochs
        order = random.permutation(taught)
        for rows in np.split(order, range(32, len(order), 32)):
            x = inputs[rows].astype(np.float32)
            hidden = x @ embeddings
            error = (softmax(hidden @ output + bias) - wanted[rows]) / len(rows)
            back = x.T @ (error @ output.T)
            output -= rate * (hidden.T @ error)
            bias -= 0.1 * rate * error.sum(axis=0)
            embeddings -= 100 * rate * back
    return embeddings @ output, bias


def fit_languages(
    docs: DataFrame, held_out_part: tuple[int, int] = (2, 4), max_rows: int = 2_500
) -> LanguageModel:
    """A model learned from the text and lang of at most about max_rows documents.

    They are drawn evenly from the languages, so that a rare one is learned too.
    Documents without lang teach nothing, nor do those whose id hashes to part
    held_out_part[0] of held_out_part[1].  Every fifth text only serves to calibrate.
    """
    part, parts = held_out_part
    known = docs.select("doc_id", "lang").where(
        F.col("lang").isNotNull() & (hash_part("doc_id", parts) != part)
    )
    sample = even_sample(known, "doc_id", "lang", max_rows).select("doc_id").distinct()
    rows = (
        docs.select("doc_id", "text", "lang")
        .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", "lang", F.arrow_udf(_histograms, "binary")("text").alias("subwords"))
        .toPandas()
        .sort_values(["doc_id", "lang"])
    )
    languages = sorted(rows["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 0.0)
    inputs = _unpacked(rows.pop("subwords"))
    labels = rows["lang"].map(languages.index).to_numpy()
    apart = np.arange(len(rows)) % 5 == 4
    logits, bias = trained(inputs, labels, np.flatnonzero(~apart), len(languages))
    if not apart.any():
        return LanguageModel(languages, logits, bias, 0.0)
    raw, own = inputs[apart].astype(np.float32) @ logits + bias, (np.arange(apart.sum()), labels[apart])
    scales = np.geomspace(0.1, 10, 60)
    scale = min(scales, key=lambda s: -np.log(softmax(raw * s)[own] + 1e-12).sum())
    reject_below = min(0.5, float(np.quantile(softmax(raw * scale)[own], 0.001)))
    return LanguageModel(languages, logits * scale, bias * scale, reject_below)


def language_udf(spark: SparkSession, model: LanguageModel):
    """A column function of a text: its most likely language and that one's probability."""
    shared = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        languages, logits, bias, _ = shared.value
        data, bounds = text_bytes(texts)
        found, scores = [], []
        for a, b in zip(bounds, bounds[1:]):
            counts = subword_counts(data[a:b])
            likely = softmax(counts @ logits / max(1, counts.sum()) + bias) if languages else np.zeros(1)
            found.append(languages[likely.argmax()] if languages else UNDETERMINED)
            scores.append(float(likely.max()))
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores, pa.float64())], names=["lang", "score"])

    return F.arrow_udf(predict, "lang string, score double")


def predicted_languages(docs: DataFrame, held_out_part: tuple[int, int] = (2, 4)) -> DataFrame:
    """(doc_id, held_out, lang_pred, score, rejected) for every row of docs.

    A null text or one without letters is `und` with score 0, and rejected; so is every
    text if no document has a language to learn from.
    """
    model = fit_languages(docs, held_out_part)
    predict = language_udf(docs.sparkSession, model)
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (
        docs.select(
            "doc_id",
            (hash_part("doc_id", held_out_part[1]) == held_out_part[0]).alias("held_out"),
            lettered.alias("lettered"),
            predict("text").alias("found"),
        )
        .select(
            "doc_id",
            "held_out",
            F.when(F.col("lettered"), F.col("found.lang")).otherwise(UNDETERMINED).alias("lang_pred"),
            F.when(F.col("lettered"), F.col("found.score")).otherwise(0.0).alias("score"),
        )
        .withColumn(
            "rejected", (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < model.reject_below)
        )
    )


def documents_in_known_languages(docs: DataFrame) -> DataFrame:
    """The rows of docs whose language the model tells with confidence, with all their columns.

    Texts without letters go, and those whose best probability is below the calibrated bound.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    predict = language_udf(docs.sparkSession, model)
    return (
        docs.where(F.col("text").rlike(r"\p{L}"))
        .select(F.struct("*").alias("row"), predict("text").alias("found"))
        .where(F.col("found.score") >= model.reject_below)
        .select("row.*")
    )
