"""Pages with lasting ids and the daily archive, over several loads and replaced days."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from pagetally import entrypoints as jobs
from pagetally.plans import daily, dimension
from pagetally.plans.versions import current_version, read_version

SERIES = "language string, project string, page_title string, hour timestamp, requests bigint"


def hour(day, at):
    return dt.datetime(2030, 3, day, at, tzinfo=dt.timezone.utc)


def series(spark, rows):
    return spark.createDataFrame([("en", "WIKIPEDIA", *x) for x in rows], SERIES)


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_pages_after_two_loads_match_reference_sql(spark, data_root, table):
    tables_dir = os.path.join(data_root, table)
    pages = jobs.page_dimension_load(spark, tables_dir).cache()
    assert pages.where("page_id is null").isEmpty()
    assert pages.select("page_id").distinct().count() == pages.count()
    assert_same(pages.drop("page_id"), dimension.PAGE_DIMENSION_SQL, tables_dir)


def test_ids_survive_later_and_repeated_loads(spark, scratch):
    """Made-up traffic; the second load brings an hour of a day that the first one began."""
    first = series(spark, [(f"P{i}", hour(1, i % 3), i) for i in range(50)]).repartition(7)
    second = series(spark, [(f"P{i}", hour(1, 5), i) for i in range(40, 60)] + [("P1", hour(2, 0), -4)])
    ids = lambda: {x.page_title: x.page_id for x in read_version(
        spark, scratch, current_version(spark, scratch), "pages", dimension.PAGES).collect()}
    dimension.load_hours(spark, first, scratch, 1)
    old = ids()
    assert len(set(old.values())) == 50
    version = dimension.load_hours(spark, second, scratch, 2)
    new = ids()
    assert {k: new[k] for k in old} == old and len(set(new.values())) == len(new) == 60
    everything = rows(first.unionAll(second))
    assert rows(dimension.stored_series(spark, scratch, version)) == everything
    for again in (second, first):
        version = dimension.load_hours(spark, again, scratch, 3)
        assert ids() == new and rows(dimension.stored_series(spark, scratch, version)) == everything
    totals = {x.page_title: (x.first_load, x.hours, x.total_requests) for x in
              dimension.page_totals(spark, scratch, version).collect()}
    assert (totals["P1"], totals["P45"], totals["P55"]) == ((1, 2, -3), (1, 2, 90), (2, 1, 55))


def test_odd_rows_are_loaded_as_they_come(spark, scratch):
    """Made-up traffic: a page without a title, an empty title, a row that comes twice; then a load without rows."""
    odd = series(spark, [(None, hour(1, 0), 5), ("A", hour(1, 0), 1), ("A", hour(1, 0), 1), ("", hour(1, 1), 2)])
    for load, brought in ((1, odd), (2, odd.where("false"))):
        version = dimension.load_hours(spark, brought, scratch, load)
        totals = {x.page_title: (x.first_load, x.hours, x.total_requests) for x in
                  dimension.page_totals(spark, scratch, version).collect()}
        assert totals == {None: (1, 0, 0), "A": (1, 2, 2), "": (1, 1, 2)}


def test_a_day_of_the_archive_is_replaced_alone(spark, scratch):
    views = series(spark, [("A", hour(1, 0), 5), ("A", hour(1, 0), 2), ("A", hour(1, 23), 0), ("B", hour(2, 7), 9)])
    views = views.withColumnRenamed("requests", "request_count").withColumn("content_size", F.lit(10).cast("long"))
    before = daily.archive_days(spark, views, scratch)
    found = {(str(x.day), x.page_title): x for x in daily.read_days(spark, scratch).collect()}
    assert found["2030-03-01", "A"].hourly_requests == [7, *[None] * 22, 0]
    assert found["2030-03-01", "A"].total_bytes == 30
    after = daily.archive_days(spark, views.where("page_title = 'B'").withColumn("request_count", F.lit(1).cast("long")), scratch)
    assert after.parts("daily")["2030-03-01"] == before.parts("daily")["2030-03-01"]
    assert [x.total_requests for x in daily.read_days(spark, scratch, ["2030-03-02"]).collect()] == [1]


def test_a_faulty_archive_takes_no_day_over(spark, scratch, monkeypatch):
    views = series(spark, [("A", hour(1, 0), 5), ("B", hour(1, 1), 6)])
    views = views.withColumnRenamed("requests", "request_count").withColumn("content_size", F.lit(10).cast("long"))
    before = daily.archive_days(spark, views, scratch)
    real = daily.daily_pages
    monkeypatch.setattr(daily, "daily_pages", lambda x: real(x).where("page_title = 'A'"))
    with pytest.raises(daily.ArchiveMismatch, match="2030-03-01"):
        daily.archive_days(spark, views, scratch)
    assert current_version(spark, scratch) == before


def test_odd_lines_are_archived_as_they_come(spark, scratch):
    """Made-up lines: one without a title comes twice, one has no count; hours before 1970 are refused."""
    views = series(spark, [(None, hour(1, 0), 5), (None, hour(1, 0), 5), ("", hour(1, 23), None), ("", hour(1, 2), 0)])
    views = views.withColumnRenamed("requests", "request_count").withColumn("content_size", F.lit(10).cast("long"))
    daily.archive_days(spark, views, scratch)
    found = {x.page_title: (x.total_requests, x.total_bytes, x.hourly_requests) for x in daily.read_days(spark, scratch).collect()}
    assert found == {None: (10, 20, [10, *[None] * 23]), "": (0, 20, [None, None, 0, *[None] * 21])}
    with pytest.raises(daily.ArchiveMismatch, match="1969-12-31"):
        daily.archive_days(spark, views.withColumn("hour", F.timestamp_seconds(F.lit(-7200))), scratch)


def test_archive_spread_out_equals_the_hourly_series(spark, sf0001):
    spread = daily.hourly_series(jobs.daily_page_archive(spark, sf0001))
    want = jobs.page_hourly_series(spark, sf0001).select(*spread.columns)
    assert spread.exceptAll(want).isEmpty() and want.exceptAll(spread).isEmpty()
