"""Steps that keep jobs fast on large inputs."""

import datetime as dt
import os

from pyspark.sql import functions as F

from pagetally import entrypoints as jobs
from pagetally.operators.approx import page_counters
from pagetally.operators.misspellings import form_hashes
from pagetally.plans import daily, dimension, withdraw
from pagetally.plans.versions import Version, read_version

T0 = dt.datetime(2030, 3, 1, tzinfo=dt.timezone.utc)


def plan_text(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_page_counters_hold_no_titles(spark):
    """Made-up counts in one task: one page is busy, the others were requested once."""
    rows = [("en", "WIKIPEDIA", f"P{i}" if i % 4 else "Busy", 1) for i in range(8000)]
    views = spark.createDataFrame(rows, "language string, project string, page_title string, request_count long")
    found = page_counters(views.coalesce(1), 10)
    assert dict(found.dtypes) == {"page": "bigint", "at_least": "double", "total": "string", "error": "double"}
    busy = views.where("page_title = 'Busy'").select(F.xxhash64("language", "project", "page_title")).first()[0]
    counts = {x.page: x.at_least for x in found.where("total is null").collect()}
    last = found.where("total is not null").first()
    assert len(counts) <= 10 and last.total == "8000"
    assert 2000 - last.error <= counts[busy] <= 2000


def test_restated_hours_rest_on_stored_sums(spark, sf0001):
    changes = jobs.restate_late_hours(spark, sf0001)
    assert not [x for x in changes.inputFiles() if "pagecount_lines" in x]


def test_a_load_parses_only_its_own_hours(spark, sf0001, monkeypatch):
    loads = []
    monkeypatch.setattr(dimension, "load_hours", lambda spark, series, *_: loads.append(series))
    monkeypatch.setattr(dimension, "page_totals", lambda *_: None)
    jobs.page_dimension_load(spark, sf0001)
    assert len(loads) == 2
    # Below the parse stands the condition on the hour in the file's name.
    assert all("pagecounts-" in plan_text(x).split("Generate")[-1].split("\n", 1)[1] for x in loads)


def test_rows_are_not_read_for_a_join_with_a_table_not_stored_yet(spark, scratch):
    hours = spark.range(3).select(F.timestamp_seconds("id").alias("hour"))
    stored = read_version(spark, scratch, Version(), "traffic", dimension.TRAFFIC)
    assert "Range" not in plan_text(stored.join(hours, "hour", "left_anti"))
    kept = hours.join(stored, "hour", "left_anti")
    assert "Join" not in plan_text(kept) and kept.count() == 3


def test_hourly_totals_of_stored_copies_read_no_titles(spark, scratch):
    spark.createDataFrame([], withdraw.COPIES).write.parquet(f"{scratch}/copies")
    copies = spark.read.schema(withdraw.COPIES).parquet(f"{scratch}/copies")
    steps = plan_text(withdraw._hourly(copies)).split("Relation")[0]
    assert "language" in steps and "page_title" not in steps


def test_titles_one_character_apart_share_a_form():
    title = "Zürich_𝄞" * 3000
    for other in (title[:500] + "x" + title[501:], title[:-1], "x" + title, title[:7000] + "é" + title[7000:]):
        assert set(form_hashes(title)) & set(form_hashes(other))
    assert not set(form_hashes(title)) & set(form_hashes(title[2:]))
    assert set(form_hashes("")) == set(form_hashes("a")) & set(form_hashes("b"))
    assert len(form_hashes("abc")) == 4


def test_a_day_is_archived_and_checked_in_one_pass_over_its_lines(spark, scratch):
    """Made-up lines that count how often they are computed."""
    seen = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def counted(n):
        seen.add(1)
        return n

    views = spark.range(100).select(
        F.lit("en").alias("language"), F.lit("WIKIPEDIA").alias("project"), F.concat(F.lit("P"), F.col("id") % 7).alias("page_title"),
        F.timestamp_seconds(F.lit(1_898_553_600) + F.col("id") % 30 * 3600).alias("hour"),
        counted("id").alias("request_count"), F.lit(1).cast("long").alias("content_size"),
    )
    daily.archive_days(spark, views, scratch)
    assert seen.value == 100
    assert daily.read_days(spark, scratch).agg(F.sum("total_requests")).first()[0] == 4950


def test_the_check_of_an_archive_adds_up_only_hours_with_lines(spark, scratch, monkeypatch):
    """A made-up page that was requested in one hour."""
    checked, sums = [], daily._sums
    monkeypatch.setattr(daily, "_sums", lambda rows, *x: checked.append(rows.select(x[-1])) or sums(rows, *x))
    views = spark.createDataFrame(
        [("en", "WIKIPEDIA", "A", T0, 5, 10)],
        "language string, project string, page_title string, hour timestamp, request_count long, content_size long",
    )
    daily.archive_days(spark, views, scratch)
    assert "filter(hourly_requests" in plan_text(checked[-1])
    assert checked[-1].first()[0] == 5
