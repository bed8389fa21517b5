"""Properties of the parse and the totals over generated lines."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagetally.operators import totals
from pagetally.operators.parse import accepted, classify, rejected

SITE = st.sampled_from(["en", "EN", "de.b", "fr.mw", "ja.d", ".b", "..", "en.zz", "", "zh.m.d"])
TITLE = st.sampled_from(["A", "Main_Page", "", "Caf%C3%A9", "x.y", "Ä"])
NUMBER = st.one_of(
    st.integers(min_value=-5, max_value=10**12).map(str),
    st.sampled_from(["1.5", "x", "", "+3", "007", "-0", "9223372036854775808"]),
)
LINE = st.tuples(SITE, TITLE, NUMBER, NUMBER, st.sampled_from(["", " ", " extra", "\t"])).map(
    lambda t: f"{t[0]} {t[1]} {t[2]} {t[3]}{t[4]}"
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, lines):
    rows = [(f"/in/pagecounts-2030030{1 + i % 2}-000000.gz", i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, byte_offset bigint, value string")


@SETTINGS
@given(st.lists(LINE, max_size=40))
def test_accepted_and_rejected_partition_the_input(spark, lines):
    c = classify(frame(spark, lines))
    assert accepted(c).count() + rejected(c).count() == len(lines)


@SETTINGS
@given(st.lists(LINE, max_size=40))
def test_rollup_and_merge_equal_one_pass(spark, lines):
    views = accepted(classify(frame(spark, lines)))
    direct = {r.language: r.total_requests for r in totals.requests_by_language(views).collect()}
    pairs = totals.requests_by_language_project(views)
    rolled = {r.language: r.total_requests for r in totals.merge_totals([pairs], ["language"]).collect()}
    assert rolled == direct
    first = views.filter(F.col("file_path").contains("20300301"))
    rest = views.filter(~F.col("file_path").contains("20300301"))
    merged = totals.merged_levels(
        [totals.requests_by_language_project(rest), totals.requests_by_language_project(first)]
    )
    by_level = {
        r.language: r.total_requests for r in merged.filter(F.col("level") == "language").collect()
    }
    assert by_level == direct


@SETTINGS
@given(st.lists(LINE, max_size=40), st.integers(min_value=1, max_value=7))
def test_partition_count_does_not_change_totals(spark, lines, parts):
    base = frame(spark, lines)
    one = sorted(map(tuple, totals.requests_by_language_project(accepted(classify(base))).collect()))
    many = sorted(
        map(tuple, totals.requests_by_language_project(accepted(classify(base.repartition(parts)))).collect())
    )
    assert one == many


@SETTINGS
@given(st.lists(st.text(alphabet="abcé.", max_size=4), max_size=60, unique=True), st.integers(1, 6))
def test_global_position_matches_a_sort(spark, keys, parts):
    from pagetally.operators.ordering import with_global_position

    df = spark.createDataFrame([(k,) for k in keys], "k string").repartition(parts)
    got = sorted((r.position, r.k) for r in with_global_position(df, [F.col("k")]).collect())
    want = list(enumerate(sorted(keys, key=lambda k: k.encode("utf-8")), start=1))
    assert got == want
