"""The stages in a row, from made-up documents with odd rows to packed sequences."""

import os

import numpy as np
import pytest

import corpus_pipeline
from pagetally.llm.storage import stored

WORDS = {
    "en": "the of and to in is that it was for on with as his they at be this from have".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, label string, number int"


def made_up(rng, lang, words):
    return " ".join(rng.choice(WORDS[lang], words)) + "."


@pytest.fixture
def tables(spark, scratch):
    rng = np.random.default_rng(0)
    rows = [(i, made_up(rng, ("en", "de")[i % 2], 40 + i % 60), ("en", "de")[i % 2], f"s{i % 3}") for i in range(600)]
    rows += [(i, "$$ 77 #! 99 %% 12 " * 30, "en", "s0") for i in range(600, 800)]
    copied = made_up(rng, "en", 80)
    rows += [(i, copied, "en", "s1") for i in range(800, 840)] + [(800, copied, "en", "s1")] * 2
    rows += [(900, None, None, None), (901, "", "en", "s1"), (None, made_up(rng, "de", 50), "de", None)]
    rows += [(902, made_up(rng, "en", 60_000), "en", "s2")]
    docs = spark.createDataFrame([(*x, len(x[1] or ""), "x", 1) for x in rows], SCHEMA)
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(x[0], int(not x[1].startswith("$")), 0) for x in rows if x[0] is not None and x[0] < 800]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_every_stage_does_its_part(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        assert name == "packing" or stage(spark, docs, tables).columns == docs.columns
        docs = stored(stage(spark, docs, tables), name)
        kept[name] = docs.collect()
    good = {x.doc_id for x in kept["quality"]}
    assert set(range(600)) <= good and not good & set(range(600, 800))
    known = [x.doc_id for x in kept["language"]]
    assert len(set(known) & set(range(600))) >= 590 and 900 not in known
    left = [x.doc_id for x in kept["near_duplicates"]]
    assert left.count(800) == 1 and not set(left) & set(range(801, 840)) and None in left
    assert set(left) >= set(known) - set(range(801, 840))
    assert {x.doc_id for x in kept["mixing"]} <= set(left)
    tokens = {}
    for x in kept["packing"]:
        tokens[x.sequence_id] = tokens.get(x.sequence_id, 0) + x.length
    assert tokens and max(tokens.values()) <= 1024


def test_no_documents(spark, tables, scratch):
    empty = os.path.join(scratch, "empty")
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).collect() == []
