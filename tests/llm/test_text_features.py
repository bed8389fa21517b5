"""What the classifiers see of a text, against plain loops, and the samples they learn from."""

import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pagetally.llm import language
from pagetally.llm.quality import (
    STATISTICS,
    fires,
    fit_quality,
    lasso_logistic,
    quality_score,
    statistics_of,
    text_statistics,
)
from pagetally.llm.sampling import even_level, even_sample

TEXTS = [
    "The cat saw the dog. The Cat!",
    "a a a b\nb\t c  42 €7 <p>",
    "  ÄÖ über çe\r\nqué ",
    "x",
    "",
    None,
    " \n\t",
    "word " * 5000 + "END",
]


def plain_statistics(text):
    data = (text or "").encode()
    words = re.findall(rb"[^\x20\x09-\x0D]+", data)
    if not words:
        return [0.0] * len(STATISTICS)
    lower, n = [x.lower() for x in words], len(words)
    counts = Counter(lower)
    share = lambda pattern: len(re.findall(pattern, data)) / len(data)
    return [
        n,
        sum(map(len, words)) / n,
        len(counts) / n,
        max(counts.values()) / n,
        sum(a == b for a, b in zip(lower, lower[1:])) / n,
        sum(len(x) == 1 for x in words) / n,
        share(rb"[A-Z]"),
        share(rb"[0-9]"),
        share(rb"[!#$%&*+/<=>@\[\\\]^_`{|}~]"),
        share(rb"\n"),
    ]


def test_text_statistics_match_a_plain_loop():
    found = statistics_of(pa.array(TEXTS)).to_pylist()
    assert len(found) == len(TEXTS)
    for text, row in zip(TEXTS, found):
        assert list(row.values()) == pytest.approx(plain_statistics(text))


def plain_subwords(text):
    codes = [32, *[32 if x in b" \t\n\v\f\r" else x + 32 if 65 <= x <= 90 else x for x in text], 32]
    counts, pair = Counter(), lambda i: codes[i] * 0x9E3779B1 + codes[i + 1]
    for i in range(len(codes) - 2):
        if codes[i + 1] == 32:
            continue
        counts[(pair(i) * 0x85EBCA6B + codes[i + 2] + 3) * 0xC2B2AE35 % 2**32 >> 19] += 1
        if i + 3 < len(codes) and codes[i + 2] != 32:
            counts[(pair(i) * 0x85EBCA6B + pair(i + 2) + 4) * 0xC2B2AE35 % 2**32 >> 19] += 1
    return counts


@pytest.mark.parametrize("block", [7, 1 << 20])
def test_subword_counts_match_a_plain_loop(monkeypatch, block):
    monkeypatch.setattr(language, "_BLOCK", block)
    for text in TEXTS:
        data = (text or "").encode()[:3000]
        found = language.subword_counts(np.frombuffer(data, np.uint8))
        assert {k: found[k] for k in np.flatnonzero(found)} == plain_subwords(data)


def test_rules_as_columns_agree_with_rules_in_numpy(spark):
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice(["ka", "to", "mi", "A", "7", "!!"], rng.integers(1, 60)))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(x.count("!") < 12)) for i, x in rows], "doc_id long, quality int")
    bias, rules = model = fit_quality(docs, labels)
    assert rules
    found = docs.select("doc_id", quality_score(model, text_statistics("text")).alias("score")).orderBy("doc_id")
    values = np.array([list(x.values()) for x in statistics_of(pa.array([x[1] for x in rows])).to_pylist()])
    total = bias + sum(weight * fires(rule, values) for rule, weight in rules.items())
    assert [x["score"] for x in found.collect()] == pytest.approx((1 / (1 + np.exp(-total))).tolist())


def test_learning_quality_needs_little_more_than_the_fired_rules():
    random = np.random.default_rng(3)
    inputs = random.random((20_000, 200)) < 0.2
    labels = (random.random(20_000) < np.where(inputs[:, 7], 0.9, 0.2)).astype(float)
    tracemalloc.start()
    try:
        _, weights = lasso_logistic(inputs, labels, 0.0005, steps=40)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert weights.argmax() == 7 and peak < 3 * inputs.nbytes


def test_packed_histograms_come_back_whole():
    texts = ["the cat saw the dog", "x", "", "ÄÖ über çe " * 300]
    found = language._unpacked(language._histograms(pa.array(texts)).to_pandas())
    for text, row in zip(texts, found, strict=True):
        counts = language.subword_counts(np.frombuffer(text.encode(), np.uint8))
        assert (row == (counts / max(1, counts.sum())).astype("<f2")).all()


def test_the_language_sample_travels_in_a_fraction_of_its_size():
    packed = language._histograms(pa.array(["the cat saw the dog " * 20] * 10))
    assert packed.nbytes < 10 * language.BUCKETS * 2 / 4


def test_samples_are_even_over_languages(spark):
    assert even_level([10, 1000, 1000], 510) == 250
    assert even_level([5, 3], 100) == 5
    assert even_level([], 100) == 0
    name = F.when(F.col("id") % 500 == 0, "rare").when(F.col("id") % 7 == 0, F.lit(None)).otherwise("common")
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), name.alias("lang"))
    drawn = dict(map(tuple, even_sample(rows, "doc_id", "lang", 1000).groupBy("lang").count().collect()))
    assert drawn.keys() == {"rare", "common"} and drawn["rare"] == 40
    assert 850 < drawn["common"] < 1070
    assert even_sample(rows.limit(0), "doc_id", "lang", 1000).count() == 0
