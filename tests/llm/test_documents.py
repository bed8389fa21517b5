"""Near-duplicates, token counts, mixing and packing of documents against plain Python."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagetally.llm import neardup
from pagetally.llm.mixing import mix_plan, mixed_documents, source_targets, taken_words
from pagetally.llm.neardup import similar_documents, without_near_duplicates
from pagetally.llm.packing import pack_documents, sum_of_squares
from pagetally.llm.storage import stored
from pagetally.llm.tokens import token_counts
from pagetally.llm.vocabulary import vocabulary_path

# All texts here are made up for the tests.
ODD_TEXTS = [
    None,
    "",
    "  \n\t ",
    "one",
    "One\ttwo",
    "it's  two   spaces\n\nand lines ",
    " <|endoftext|> inside<|endoftext|>",
    "x" * 5000,
    "é 日本   \u0085 \x1c !!! 12345",
    "same words here again",
    "SAME words here again",
]


def documents(spark, texts, sources=None, ids=None):
    """Rows with the texts, and with extra columns named like those the operators use."""
    rows = [
        ((ids or range(len(texts)))[i], x, None, (sources or ["a"] * len(texts))[i], 1, 1.0, 7)
        for i, x in enumerate(texts)
    ]
    return spark.createDataFrame(
        rows,
        "doc_id long, text string, lang string, source string, n_chars long, score double, size int",
    ).withColumns({x: F.lit(0) for x in ("row", "node", "kept", "component_id", "piece", "span")})


def shingles(text, width):
    words = (text or "").encode().lower().split()
    count = min(width, len(words))
    return {tuple(words[i : i + count]) for i in range(len(words) - count + 1)} if count else set()


def brute_components(texts, width, percent):
    sets, smallest = [shingles(x, width) for x in texts], list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b) and smallest[i] != smallest[j]:
                    smallest[i] = smallest[j] = min(smallest[i], smallest[j])
                    changed = True
    return smallest


def varied_copies(seed, originals, copies, changes):
    """Texts of random words, each followed by copies in which a few words are replaced."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(5000)}"
    texts = []
    for _ in range(originals):
        base = [word() for _ in range(rng.randrange(5, 120))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(copies + 1)):
            own = list(base)
            for _ in range(rng.randrange(changes + 1)):
                own[rng.randrange(len(own))] = word()
            texts.append(" ".join(own))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed", [1, 2])
def test_near_duplicates_match_brute_force(spark, seed):
    texts = varied_copies(seed, 40, 6, 3) + ODD_TEXTS
    found = {x["doc_id"]: x for x in similar_documents(documents(spark, texts)).collect()}
    wanted = brute_components(texts, 3, 85)
    assert [found[i]["component_id"] for i in range(len(texts))] == wanted
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(shingles(x, 3)) for x in texts]
    assert [found[i]["kept"] for i in range(len(texts))] == [i == x for i, x in enumerate(wanted)]


def test_large_groups_and_a_shared_passage(spark):
    """More close copies than a small node holds, beside documents that share one passage."""
    rng = random.Random(5)
    base = [f"b{i}" for i in range(200)]
    copies = [" ".join(base[:i] + ["changed"] + base[i + 1 :]) for i in range(100)]
    passage = " ".join(f"p{i}" for i in range(40))
    sharing = [f"{passage} " + " ".join(f"s{rng.randrange(10**6)}" for _ in range(60)) for _ in range(100)]
    rows = similar_documents(documents(spark, copies + sharing), small=16).collect()
    assert Counter(x["component_id"] for x in rows) == {0: 100} | {i: 1 for i in range(100, 200)}


def test_near_copies_meet_others_in_few_nodes(spark, monkeypatch):
    """Close copies of one text and looser ones, which all go the same ways."""
    rng, base = random.Random(9), [f"b{i}" for i in range(150)]
    texts = []
    for i in range(400):
        own = list(base)
        for _ in range(2 if i % 2 else 7):
            own[rng.randrange(150)] = f"c{rng.randrange(10**6)}"
        texts.append(" ".join(own))
    met = []

    def counted(df, label, codec="snappy"):
        rows = stored(df, label, codec)
        met.extend([rows.count()] if label == "likely-members" else [])
        return rows

    monkeypatch.setattr(neardup, "stored", counted)
    found = similar_documents(documents(spark, texts), small=16).select("doc_id", "component_id").collect()
    assert [x["component_id"] for x in sorted(found)] == brute_components(texts, 3, 85)
    # Four trees with two nodes each at the first depth.
    assert 0 < met[0] <= 8 * len(texts)


def test_near_duplicates_without_ids_and_without_rows(spark):
    docs = documents(spark, ["a b c d", "a b c d", "other text without id"], ids=[4, None, None])
    rows = {(x["doc_id"], x["component_id"], x["kept"]) for x in similar_documents(docs).collect()}
    assert rows == {(4, 4, True), (None, 4, False), (None, None, True)}
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {(x["doc_id"], x["text"]) for x in kept.collect()} == {(4, "a b c d"), (None, "other text without id")}
    assert similar_documents(docs.limit(0)).collect() == []


def test_one_row_stays_of_a_document_loaded_twice(spark):
    texts = ["one two three four five six", "seven eight nine ten eleven twelve"] * 2
    kept = without_near_duplicates(documents(spark, texts, ids=[1, 2, 1, 2]))
    assert sorted(x["doc_id"] for x in kept.collect()) == [1, 2]


def test_token_counts_equal_the_tokenizer(spark):
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "the", " of", "'s", "12", "!?", "é", "<|endoftext|>", "日本", "　", "Zu"]
    texts = ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(300)]
    tokenizer = Tokenizer.from_file(vocabulary_path())
    rows = token_counts(documents(spark, texts), vocabulary_path(), limit=100).collect()
    for row, text in zip(sorted(rows), texts, strict=True):
        count = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert tuple(row)[1:] == (len((text or "").encode()), count, count > 100), repr(text)
    assert token_counts(documents(spark, texts).limit(0), vocabulary_path(), 1).count() == 0


def test_packed_pieces_rebuild_the_documents(spark):
    texts = ODD_TEXTS + varied_copies(3, 60, 1, 1) + ["long text " * 700, "again and " * 512]
    rows = pack_documents(documents(spark, texts), vocabulary_path(), capacity=256).collect()
    tokenizer = Tokenizer.from_file(vocabulary_path())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for x in sorted(rows, key=lambda x: (x["doc_id"], x["piece"])):
        pieces[x["doc_id"]].append(x)
        sequences[x["sequence_id"]].append((x["offset"], x["length"]))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert [x["start"] for x in pieces[i]] == [0, *np.cumsum([x["length"] for x in pieces[i]])[:-1]]
        assert sum(x["length"] for x in pieces[i]) == len(ids)
        assert all(x["length"] == 256 for x in pieces[i][1:])
        for x in pieces[i]:
            assert x["ids_crc32"] == zlib.crc32(ids[x["start"] : x["start"] + x["length"]].tobytes())
    for places in sequences.values():
        places.sort()
        ends = np.cumsum([length for _, length in places])
        assert [offset for offset, _ in places] == [0, *ends[:-1]]
        assert ends[-1] <= 256
    assert len(sequences) <= sum(x["length"] for x in rows) / 256 * 1.1 + 2
    assert pack_documents(documents(spark, texts).limit(0), vocabulary_path()).count() == 0


def test_sum_of_squares_fills_sequences():
    lengths = np.array([600, 424, 512, 512, 1024, 1000, 24] * 50)
    places, _ = sum_of_squares(np.sort(lengths)[::-1], 1024)
    assert places.max() + 1 == lengths.sum() // 1024


def test_mix_meets_every_source_target(spark):
    rng = random.Random(4)
    texts = [" ".join(["w"] * rng.choice([0, 1, 5, 40, 900])) for _ in range(400)] + [None]
    sources = [rng.choice(["x", "x", "x", "b", "ä", "Z", None]) for _ in texts]
    docs = documents(spark, texts, sources)
    rows = sorted(taken_words(mix_plan(docs, block_words=64)).collect())
    taken, size, target = Counter(), Counter(), {}
    for row, source, text in zip(rows, sources, texts, strict=True):
        assert row["size"] == len((text or "").split())
        assert row["taken"] <= 2 * row["size"]
        taken[source] += row["taken"]
        size[source] += row["size"]
        target[source] = row["target"]
    order = ["Z", "b", "x", "ä", None]
    wanted = source_targets(np.array([size[x] for x in order]), np.array([3.0, 1, 2, 3, 1]), 1.5, 2.0)
    assert [target[x] for x in order] == pytest.approx(list(wanted))
    assert sum(wanted) == pytest.approx(1.5 * sum(size.values()))
    assert all(abs(taken[x] - target[x]) <= 1 for x in order)
    assert rows == sorted(taken_words(mix_plan(docs.repartition(7), block_words=64)).collect())


def test_mix_of_documents_with_repeated_and_missing_ids(spark):
    texts = [" ".join(f"d{i}w{k}" for k in range(30)) for i in range(40)]
    docs = documents(spark, texts, ["a"] * 40, ids=[7, 7, 7, None] * 10)
    mix = mixed_documents(docs, share=1.0, block_words=50).collect()
    assert sorted(w for x in mix for w in x["text"].split()) == sorted(w for x in texts for w in x.split())


def test_mixed_documents_hold_the_planned_words(spark):
    texts = [" ".join(f"d{i}w{k}" for k in range(i * 3)) for i in range(40)]
    docs = documents(spark, texts, ["a", "b"] * 20)
    plan = {x["doc_id"]: x["taken"] for x in taken_words(mix_plan(docs, block_words=50)).collect()}
    mix = mixed_documents(docs, block_words=50, shard_words=200)
    assert mix.columns == docs.columns
    words = Counter()
    for x in mix.collect():
        assert x["text"] in texts[x["doc_id"]]
        assert x["n_chars"] == len(x["text"])
        words[x["doc_id"]] += len(x["text"].split())
    assert words == Counter({k: v for k, v in plan.items() if v})
    assert mixed_documents(docs.limit(0)).count() == 0


def test_water_filling_caps_small_sources():
    targets = source_targets(np.array([100, 10, 0]), np.array([1.0, 1.0, 1.0]), 1.5, 2.0)
    assert list(targets) == [145, 20, 0]
