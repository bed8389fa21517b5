"""Stored totals with their history, and dumps split by site, on lines made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from pagetally.operators.misspellings import misspelled_titles
from pagetally.plans import changes, contents, sites
from pagetally.plans.versions import current_version

FILE = "/dumps/pagecounts-20300301-050000.gz"
LANDED = "delivery_id long, file_path string, byte_offset long, value string, received_at timestamp"


def at(minute):
    return dt.datetime(2030, 3, 1, 6, minute, tzinfo=dt.timezone.utc)


def landed(spark, rows):
    """rows: (minute of landing, place in the file, line)"""
    return spark.createDataFrame([(minute, FILE, place, line, at(minute)) for minute, place, line in rows], LANDED)


LINES = [
    (1, 0, "en Page 5 1"),
    (1, 1, "en Other 2 1"),
    (2, 0, "en Page 9 1"),  # another copy of a counted place
    (3, 2, "en Page x 1"),  # refused, and so is its place
    (4, 2, "en Page 4 1"),
    (5, 3, "en Page 3 1"),
    (5, 4, "en Page -3 1"),  # nothing in sum
    (6, 5, "en Page -7 1"),
    (6, 6, "de Seite 0 1"),
]


def history(spark, store):
    rows = changes.read_history(spark, store).select("language", F.minute("valid_from"), F.minute("valid_to"), "total_requests")
    return sorted(map(tuple, rows.collect()), key=str)


def test_history_is_the_same_however_landings_are_split(spark, scratch):
    expected = [("de", 6, None, 0), ("en", 1, 6, 7), ("en", 6, None, 0)]
    changes.add_landed(spark, landed(spark, LINES), f"{scratch}/once")
    assert history(spark, f"{scratch}/once") == expected
    for minute in (1, 2, 4, 5, 6):
        run = [x for x in LINES if x[0] == minute or (minute == 4 and x[0] == 3)]
        changes.add_landed(spark, landed(spark, run), f"{scratch}/often")
    assert history(spark, f"{scratch}/often") == expected


def test_a_repeated_run_leaves_the_history_alone(spark, scratch):
    version = changes.add_landed(spark, landed(spark, LINES), scratch)
    assert changes.add_landed(spark, landed(spark, LINES[:4]), scratch) == version
    assert current_version(spark, scratch) == version


def test_sites_with_odd_names_stay_apart(spark, scratch):
    names = ["en", "a/b", "a%2fb", "a*", "a{b}", "", "x" * 300]
    rows = [(1, i, f"{name} Page {i} 1") for i, name in enumerate(names)]
    sites.split_by_site(spark, landed(spark, [*rows, (1, 99, "en.voy Page 1 1"), (1, 98, "EN  1 1")]), scratch)
    for i, name in enumerate(names):
        found = {x.value for x in sites.read_site(spark, scratch, name, "WIKIPEDIA").collect()}
        assert found == {f"{name} Page {i} 1"} | ({"EN  1 1"} if name == "en" else set())
    assert [x.reason for x in sites.refused_lines(spark, scratch).collect()] == ["unknown_project"]
    assert {x.language: x.lines for x in sites.site_summaries(spark, scratch).collect()} == {
        name: 2 if name == "en" else 1 for name in names
    }


def test_misspelled_titles_on_edges(spark):
    totals = {"": 1, "a": 10, "b": 1, "ab": 1, "ba": 99, "aba": 9, "caf\u00e9": 100, "cafe": 10, "cafes": 1, "\U0001f600": 1}
    rows = [("en", "WIKIPEDIA", k, v) for k, v in totals.items()] + [("de", "WIKIPEDIA", "", 1)]
    found = misspelled_titles(
        spark.createDataFrame(rows, "language string, project string, decoded_title string, total_requests long")
    )
    assert {x.title: x.likely_title for x in found.collect()} == {
        "": "a", "b": "ba", "ab": "a", "aba": "ba", "cafe": "caf\u00e9", "cafes": "cafe", "\U0001f600": "a",
    }


def test_repeated_contents_count_repeats_and_common_lines(spark, scratch):
    files = {
        "a": ["", "", "x", "y"],
        "b": ["", "x", "z1", "z2", "z3"],  # half of a
        "c": ["", "p", "q", "r"],  # only the line that all share
        "d": [""],  # half of every other
    }
    lines = spark.createDataFrame([(k, x) for k, own in files.items() for x in own], "file_path string, value string")
    found = contents.repeated_contents(spark, lines, f"{scratch}/lines").collect()
    assert sorted(map(tuple, found)) == [
        ("a", "b", 4, 5, 2), ("a", "d", 4, 1, 1), ("b", "d", 5, 1, 1), ("c", "d", 4, 1, 1),
    ]
