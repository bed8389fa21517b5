"""Parsing rules of the dump format, one DataFrame of edge cases."""

import pytest
from pyspark.sql import functions as F

from pagetally.functions.lines import REJECT_REASONS
from pagetally.operators.parse import classify

# Lines made up for the test: three plain cases, then the edge cases of each rule.
CASES = [
    ("fi Version_2.1 31 90812", ("fi", "WIKIPEDIA", "Version_2.1", 31, 90812)),
    ("pt.b Receitas/P%C3%A3o_de_queijo 4 1650",
     ("pt", "WIKIBOOKS", "Receitas/P%C3%A3o_de_queijo", 4, 1650)),
    ("pt.nowhere Receitas/P%C3%A3o_de_queijo 4 1650", "unknown_project"),
    ("en.d A 1 2", ("en", "WIKTIONARY", "A", 1, 2)),
    ("commons.m A 1 2", ("commons", "WIKIMEDIA", "A", 1, 2)),
    ("en.mw en 1 2", ("en", "WIKIPEDIA_MOBILE", "en", 1, 2)),
    ("en.n A 1 2", ("en", "WIKINEWS", "A", 1, 2)),
    ("en.q A 1 2", ("en", "WIKIQUOTE", "A", 1, 2)),
    ("en.s A 1 2", ("en", "WIKISOURCE", "A", 1, 2)),
    ("en.v A 1 2", ("en", "WIKIVERSITY", "A", 1, 2)),
    ("www.w A 1 2", ("www", "MEDIAWIKI", "A", 1, 2)),
    ("EN.B Main_Page 1 2", ("en", "WIKIBOOKS", "Main_Page", 1, 2)),
    ("en. A 1 2", ("en", "WIKIPEDIA", "A", 1, 2)),
    ("en..b A 1 2", ("en", "WIKIPEDIA", "A", 1, 2)),
    ("en.m.d A 1 2", ("en", "WIKIMEDIA", "A", 1, 2)),
    (".b A 1 2", ("", "WIKIBOOKS", "A", 1, 2)),
    ("..b A 1 2", ("", "WIKIPEDIA", "A", 1, 2)),
    (" A 1 2", ("", "WIKIPEDIA", "A", 1, 2)),
    ("en  1 2", ("en", "WIKIPEDIA", "", 1, 2)),
    ("en A 1 2 ", ("en", "WIKIPEDIA", "A", 1, 2)),
    ("en A 1 2 extra", ("en", "WIKIPEDIA", "A", 1, 2)),
    ("en Apollo 11 5 900", ("en", "WIKIPEDIA", "Apollo", 11, 5)),
    ('en "A 1 2', ("en", "WIKIPEDIA", '"A', 1, 2)),
    ("en A\tB 1 2", ("en", "WIKIPEDIA", "A\tB", 1, 2)),
    ("en A -3 0", ("en", "WIKIPEDIA", "A", -3, 0)),
    ("en A +7 007", ("en", "WIKIPEDIA", "A", 7, 7)),
    ("en A -0 0", ("en", "WIKIPEDIA", "A", 0, 0)),
    ("en A 9223372036854775807 -9223372036854775808",
     ("en", "WIKIPEDIA", "A", 9223372036854775807, -9223372036854775808)),
    ("", "too_few_fields"),
    ("    ", "too_few_fields"),
    ("en A 1", "too_few_fields"),
    ("en A 1 ", "too_few_fields"),
    ("en\tA\t1\t2", "too_few_fields"),
    (". A 1 2", "bad_site_code"),
    ("... A 1 2", "bad_site_code"),
    ("en.voy A 1 2", "unknown_project"),
    ("en.zero A x y", "unknown_project"),
    ("en A  1 2", "bad_request_count"),
    (" en A 1 2", "bad_request_count"),
    ("en A 1.5 2", "bad_request_count"),
    ("en A 1e3 2", "bad_request_count"),
    ("en A 1_000 2", "bad_request_count"),
    ("en A 0x10 2", "bad_request_count"),
    ("en A ١٢ 2", "bad_request_count"),
    ("en A 9223372036854775808 2", "bad_request_count"),
    ("en A 1 x", "bad_content_size"),
    ("en A 1 -", "bad_content_size"),
    ("en A 1 2\t", "bad_content_size"),
    ("en A 1 2\n", "bad_content_size"),
    ("en A 1 2\r", "bad_content_size"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(CASES)], "i int, value string")
    return {r.i: r for r in classify(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_case(parsed, i):
    line, expected = CASES[i]
    row = parsed[i]
    if isinstance(expected, str):
        assert row.reason == expected, line
    else:
        assert row.reason is None, line
        got = (row.language, row.project, row.page_title, row.request_count, row.content_size)
        assert got == expected, line


def test_reasons_are_the_known_five(parsed):
    seen = {r.reason for r in parsed.values() if r.reason}
    assert seen <= set(REJECT_REASONS)
    assert seen == set(REJECT_REASONS)


def test_parse_runs_without_python_evaluation(spark):
    df = classify(spark.createDataFrame([("en A 1 2",)], "value string"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_ansi_off_does_not_change_verdicts(spark):
    rows = [(v,) for v, _ in CASES]
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = [r.reason for r in classify(spark.createDataFrame(rows, "value string")).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    on = [r.reason for r in classify(spark.createDataFrame(rows, "value string")).collect()]
    assert off == on


def test_message_carries_the_line(spark):
    from pagetally.operators.parse import rejected

    df = rejected(classify(spark.createDataFrame([("en.trash A 1 2",)], "value string")))
    assert df.select(F.col("message")).first()[0] == "Can't parse data: en.trash A 1 2"
