"""Models trained on small made-up texts: accuracy on texts kept apart, and exact baselines."""

import random
import zlib
from collections import Counter
from math import log10

import pytest
from pyspark.sql import functions as F

from pagetally.llm.language import documents_in_known_languages, predicted_languages
from pagetally.llm.quality import good_documents, quality_scores
from pagetally.llm.scoring import text_scores

# Invented languages: each has its own syllables.
SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["eau", "oi", "çe", "qué"]}
SCHEMA = "doc_id long, text string, lang string, source string, score double, statistics int"


def made_up_text(rng, language, words):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4))) for _ in range(words))


def corpus(seed=3, size=400):
    rng = random.Random(seed)
    rows = []
    for i in range(size):
        language = rng.choice(list(SYLLABLES))
        rows.append((i, made_up_text(rng, language, rng.randrange(3, 80)), language, "s", 0.0, 1))
    return rows


def is_part(doc_id, parts, part):
    return zlib.crc32(str(doc_id).encode()) % parts == part


def test_languages_on_texts_kept_apart(spark):
    rows = corpus()
    odd = [(1000, None, "aa", None, None, None), (1001, "12 !?", "aa", None, None, None), (1002, "", None, None, None, None), (None, "katomi ruka", None, None, None, None), (1003, "eauoi " * 20_000, None, None, None, None)]
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    found = {x["doc_id"]: x for x in predicted_languages(docs).collect()}
    apart = [x for x in rows if is_part(x[0], 4, 2)]
    assert all(found[x[0]]["held_out"] == is_part(x[0], 4, 2) for x in rows)
    assert sum(found[x[0]]["lang_pred"] == x[2] for x in apart) >= 0.97 * len(apart)
    assert [found[x]["lang_pred"] for x in (1000, 1001, 1002, None, 1003)] == ["und", "und", "und", "aa", "cc"]
    assert all(0 <= x["score"] <= 1 for x in found.values())
    kept = documents_in_known_languages(docs)
    assert kept.columns == docs.columns
    assert {x["doc_id"] for x in kept.collect()} >= {x[0] for x in rows[:50]}


def test_languages_with_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None, None, None, None)], SCHEMA)
    assert [tuple(x)[2:] for x in predicted_languages(docs).collect()] == [("und", 0.0, True)]
    assert predicted_languages(docs.limit(0)).collect() == []
    assert documents_in_known_languages(docs).count() == 1


def test_quality_on_texts_kept_apart(spark):
    rng = random.Random(1)
    rows, labels = [], []
    for i, text, *rest in corpus(8, 600):
        good = i % 4 > 0
        if not good:  # deliberately corrupted for the test
            text = rng.choice([text.upper().replace(" ", "!! "), " ".join([text.split()[0]] * 60)])
        rows.append((i, text, *rest))
        labels.append((i, int(good), 0))
    rows += [(1000, None, None, None, None, None), (1001, "", None, None, None, None), (None, "ka to", None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    table = spark.createDataFrame([*labels, (1001, None, None)], "doc_id long, quality int, toxic int")
    found = {x["doc_id"]: x for x in quality_scores(docs, table).collect()}
    assert len(found) == len(rows)
    apart = [x for x in labels if is_part(x[0], 5, 0)]
    assert sum(found[i]["predicted"] == good for i, good, _ in apart) >= 0.95 * len(apart)
    assert all(0 <= x["score"] <= 1 and x["predicted"] == int(x["score"] >= 0.3) for x in found.values())
    kept = good_documents(docs, table)
    assert kept.columns == docs.columns
    assert {x["doc_id"] for x in kept.collect()} == {i for i, x in found.items() if x["predicted"]}
    assert quality_scores(docs.limit(0), table).collect() == []
    assert {x["score"] for x in quality_scores(docs, table.limit(0)).collect()} == {0.5}


@pytest.mark.parametrize("frequent", [0, 50, 400_000])
def test_text_scores(spark, frequent):
    """Counts are exact however many of them are joined by shuffle, and the model beats them."""
    rows = corpus(5, 500) + [(1000, None, *[None] * 4), (1001, " \n", *[None] * 4), (None, "never seen", *[None] * 4)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {x["doc_id"]: x for x in text_scores(docs, frequent=frequent).collect()}
    tokens = {x[0]: [*(x[1] or "").encode().lower().split(), None] for x in rows}
    counts = Counter(w for i, own in tokens.items() if i is None or not is_part(i, 7, 2) for w in own)
    total, distinct = sum(counts.values()), len(counts)
    for i, own in tokens.items():
        row = found[i]
        assert (row["n_tokens"], row["train_tokens"]) == (len(own), total)
        assert row["n_known"] == sum(counts[w] > 0 for w in own)
        assert row["base_score"] == pytest.approx(sum(log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
        assert row["score"] < 0
    apart = [x for x in found.values() if x["held_out"]]
    assert sum(x["score"] for x in apart) > sum(x["base_score"] for x in apart)


@pytest.mark.parametrize("part", range(4))
def test_every_part_of_the_documents_trains_the_model(spark, part):
    docs = spark.createDataFrame(corpus(5, 1000), SCHEMA).where(F.pmod(F.xxhash64("doc_id"), F.lit(4)) == part)
    apart = text_scores(docs).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert apart[0] > apart[1]


def test_text_scores_without_rows(spark):
    assert text_scores(spark.createDataFrame([], SCHEMA)).collect() == []
    assert text_scores(spark.createDataFrame([(1, "a", *[None] * 4)], SCHEMA).where(F.lit(True))).count() == 1
