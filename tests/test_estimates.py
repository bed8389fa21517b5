"""Estimates and samples against exact answers computed on the same data."""

import math
import os
import re
from datetime import datetime, timedelta, timezone
from urllib.parse import unquote_to_bytes

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pagetally import entrypoints as jobs
from pagetally.operators.approx import approx_top_pages
from pagetally.operators.titles import nfc, percent_decoded


def percent_decode(title):
    """Plain decoding of one title, to compare the column function with."""
    if re.search("%(?![0-9A-Fa-f]{2})", title):
        return title
    try:
        return unquote_to_bytes(title).decode()
    except UnicodeDecodeError:
        return title


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_pages_within_ten_percent(spark, tables):
    est = {r.language: r.estimated_pages for r in jobs.approx_distinct_pages_by_language(spark, tables).collect()}
    exact = {
        r.language: r["count"]
        for r in jobs.distinct_pages(spark, tables).groupBy("language").count().collect()
    }
    assert set(est) == set(exact)
    for lang, n in exact.items():
        assert abs(est[lang] - n) <= 0.1 * n, lang


def test_quantiles_within_rank_bounds(spark, tables):
    views = jobs.parse_pageviews(spark, tables).select("project", "request_count").toPandas()
    for r in jobs.approx_request_quantiles_by_project(spark, tables).collect():
        values = sorted(views.loc[views.project == r.project, "request_count"])
        n = len(values)
        assert r.lines == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for v in values if v < got)
            hi = sum(1 for v in values if v <= got)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (r.project, q)


def test_sample_is_reproducible_and_within_bound(spark, tables):
    first = jobs.sample_accepted_lines(spark, tables)
    again = jobs.sample_accepted_lines(spark, tables).repartition(3)
    key = ["file_path", "byte_offset"]
    assert sorted(map(tuple, first.select(key).collect())) == sorted(map(tuple, again.select(key).collect()))
    sampled = {r.language: r["count"] for r in first.groupBy("language").count().collect()}
    for r in jobs.parse_pageviews(spark, tables).groupBy("language").count().collect():
        n = r["count"]
        assert abs(sampled.get(r.language, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 2


def test_percent_decoding_rules(spark):
    wanted = {
        "Caf%C3%A9": "Café",
        "caf%c3%a9_x+y": "café_x+y",
        "é%41": "éA",
        "%%41": "%%41",
        "100%": "100%",
        "%zz": "%zz",
        "%FF%FE": "%FF%FE",
        "%ED%A0%80": "%ED%A0%80",
        "%C0%AF": "%C0%AF",
        "%41" * 9000: "A" * 9000,
        "": "",
        None: None,
    }
    titles = spark.createDataFrame([(x,) for x in wanted], "title string")
    assert dict(titles.select("title", percent_decoded("title")).collect()) == wanted
    assert all(percent_decode(x) == y for x, y in wanted.items() if x is not None)
    assert nfc("Cafe\u0301") == "Caf\u00e9"


def test_decoded_title_totals_match_a_direct_computation(spark, tables):
    views = jobs.parse_pageviews(spark, tables).select(
        "language", "project", "page_title", "request_count"
    ).toPandas()
    views["decoded_title"] = views.page_title.map(percent_decode)
    want = views.groupby(["language", "project", "decoded_title"]).agg(
        total_requests=("request_count", "sum"), raw_titles=("page_title", "nunique")
    ).reset_index()
    got = jobs.decoded_title_totals(spark, tables).toPandas()
    cols = ["language", "project", "decoded_title"]
    merged = want.merge(got, on=cols, how="outer", suffixes=("_want", "_got"), indicator=True)
    assert (merged["_merge"] == "both").all()
    assert (merged.total_requests_want == merged.total_requests_got).all()
    assert (merged.raw_titles_want == merged.raw_titles_got).all()


def test_ewma_matches_the_recursion(spark, tables):
    hourly = jobs.hourly_requests_by_language(spark, tables).toPandas()
    got = jobs.hourly_ewma_baseline(spark, tables).toPandas()
    span = pd.date_range(hourly.hour.min(), hourly.hour.max(), freq="h")
    assert len(got) == len(span) * hourly.language.nunique()
    for lang, rows in got.groupby("language"):
        rows = rows.sort_values("hour")
        x = (
            hourly[hourly.language == lang].set_index("hour").total_requests.reindex(span, fill_value=0)
        )
        level = None
        for value, baseline, total in zip(x.values, rows.baseline.values, rows.hour_total.values):
            level = float(value) if level is None else 0.3 * value + 0.7 * level
            assert total == value
            assert math.isclose(baseline, level, rel_tol=1e-12, abs_tol=1e-9)


def test_clusters_and_forecast_cover_every_language(spark, tables):
    languages = {r.language for r in jobs.requests_by_language(spark, tables).collect()}
    clusters = jobs.kmeans_language_profiles(spark, tables).collect()
    assert {r.language for r in clusters} == languages
    assert all(0 <= r.cluster < 4 and 0 <= r.peak_hour < 24 for r in clusters)
    assert all(math.isclose(sum(r.profile), 1.0, abs_tol=1e-9) for r in clusters if r.total_requests)
    forecast = jobs.forecast_next_day_requests(spark, tables)
    rows = forecast.collect()
    assert all(r.forecast_requests >= 0 for r in rows)
    assert len({r.forecast_day for r in rows}) == 1


def test_top_pages_hold_every_heavy_hitter(spark, tables):
    views = jobs.parse_pageviews(spark, tables)
    totals = views.groupBy("language", "project", "page_title").agg(F.sum("request_count").alias("t"))
    grand = views.agg(F.sum("request_count")).first()[0]
    heavy = {tuple(r[:3]) for r in totals.filter(F.col("t") >= 0.001 * grand).collect()}
    got = {tuple(r[:3]) for r in jobs.approx_top_pages(spark, tables).collect()}
    assert heavy <= got
    low = {tuple(r[:3]) for r in totals.filter(F.col("t") < 0.0005 * grand).collect()}
    assert not (got & low)


@pytest.mark.parametrize("capacity", [10, 300, 10_000])
@pytest.mark.parametrize("negative", [0, 4_000, 60_000])
def test_heavy_pages_with_few_counters_and_negative_counts(spark, capacity, negative):
    """Made-up counts; with many negative ones the counters' error could hide pages."""
    counts = [(f"P{i % 2000}", 1 + i % 7) for i in range(20_000)] + [("Heavy", 900), ("Falls", 5000), ("Falls", -4990)]
    counts += [("Below", -negative)] * bool(negative)
    views = spark.createDataFrame([("en", "WIKIPEDIA", *x) for x in counts], "language string, project string, page_title string, request_count long")
    totals = {}
    for page, n in counts:
        totals[page] = totals.get(page, 0) + n
    want = {k: v for k, v in totals.items() if v >= 0.01 * sum(totals.values())}
    found = approx_top_pages(views.repartition(6), share=0.01, capacity=capacity).collect()
    assert {x.page_title: x.estimated_requests for x in found} == want


def made_up_hours(spark, days, total, last_hours=24):
    """Hourly totals of languages over some days, of which the last may be cut short."""
    start = datetime(2031, 5, 1, tzinfo=timezone.utc)
    rows = [
        (start + timedelta(days=d, hours=h), name, int(value))
        for d in range(days)
        for h in range(24 if d < days - 1 else last_hours)
        for name, value in total(d).items()
    ]
    return spark.createDataFrame(rows, "hour timestamp, language string, total_requests long")
