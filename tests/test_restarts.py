"""Jobs that keep state: results survive stops and restarts without double counting."""

import datetime as dt
import os

import pytest

from pagetally.operators.parse import pageviews
from pagetally.operators.totals import requests_by_language
from pagetally.plans import backfill, store
from pagetally.plans.files import FileOps

T0 = dt.datetime(2030, 3, 1, 1, 0, tzinfo=dt.timezone.utc)

# Landed rows made up for the test: two files, a re-delivered chunk with one
# conflicting copy, an exact repeat, a hidden file, a NULL line and a reject.
ROWS = [
    (1, "/in/pagecounts-20300301-000000.gz", 0, "en A 5 1", T0),
    (1, "/in/pagecounts-20300301-000000.gz", 9, "de B 7 1", T0),
    (1, "/in/pagecounts-20300301-000000.gz", 9, "de B 7 1", T0),
    (2, "/in/pagecounts-20300301-010000.gz", 0, "en.b C 3 1", T0 + dt.timedelta(hours=1)),
    (2, "/in/pagecounts-20300301-010000.gz", 11, "en.trash D 4 1", T0 + dt.timedelta(hours=1)),
    (2, "/in/pagecounts-20300301-010000.gz", 20, None, T0 + dt.timedelta(hours=1)),
    (3, "/in/pagecounts-20300301-000000.gz", 0, "en A 5 1", T0 + dt.timedelta(hours=30)),
    (3, "/in/pagecounts-20300301-000000.gz", 9, "de B 700 1", T0 + dt.timedelta(hours=30)),
    (4, "/in/_pagecounts-20300301-020000.gz.tmp", 0, "en Hidden 99 1", T0 + dt.timedelta(hours=31)),
    (5, "/in/pagecounts-20300302-080000.gz", 0, "fr E 2 1", T0 + dt.timedelta(hours=32)),
]
SCHEMA = "delivery_id bigint, file_path string, byte_offset bigint, value string, received_at timestamp"


@pytest.fixture
def landed(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def expected_language_totals(landed):
    return sorted(map(tuple, requests_by_language(pageviews(landed, ["language", "request_count"])).collect()))


def test_batch_totals_use_the_earliest_copy(landed):
    assert expected_language_totals(landed) == [("de", 7), ("en", 8), ("fr", 2)]


def test_upsert_is_idempotent(spark, scratch):
    path = os.path.join(scratch, "store")
    store.initialize(spark, path, spark.createDataFrame([("en", 10), ("de", 1)], "language string, total_requests bigint"))
    batch = spark.createDataFrame([("en", 5), ("fr", 2)], "language string, total_requests bigint")
    assert store.upsert_batch(spark, path, batch, "b1")
    assert not store.upsert_batch(spark, path, batch, "b1")
    got = sorted(map(tuple, store.current_totals(spark, path).collect()))
    assert got == [("de", 1, "stored"), ("en", 15, "both"), ("fr", 2, "batch")]


def test_backfill_stopped_after_every_file_operation(spark, scratch, monkeypatch):
    class Stopped(BaseException):
        """Ends the job as a killed process would, past any handler."""

    hours = [dt.datetime(2030, 3, 1, h, tzinfo=dt.timezone.utc) for h in range(4)]
    hourly = spark.createDataFrame(
        [(hours[0], "en", 1), (hours[1], "en", 2), (hours[2], "en", 4), (hours[3], "en", 8)],
        "hour timestamp, language string, total_requests bigint",
    )
    base, stage = os.path.join(scratch, "out"), os.path.join(scratch, "stage")

    def stopping(operation):
        def run(*args):
            operation(*args)
            raise Stopped

        return run

    stops, folders = 0, None
    while folders is None:
        with monkeypatch.context() as patched:
            for name in ("rename", "write_text"):
                patched.setattr(FileOps, name, stopping(getattr(FileOps, name)))
            try:
                folders = backfill.backfill_language_reports(spark, hourly, base, stage)
            except Stopped:
                stops += 1
    assert stops == 4 + 4 + 3  # labels, promoted reports, archived reports
    got = sorted((r.as_of_hour.hour, r.total_requests) for r in backfill.read_backfill(spark, folders).collect())
    assert got == [(0, 1), (1, 3), (2, 7), (3, 15)]


def test_restating_replaces_only_changed_hours(spark, scratch):
    from pagetally.plans import restate

    h = [dt.datetime(2030, 3, 1, i, tzinfo=dt.timezone.utc) for i in range(3)]
    schema = "hour timestamp, language string, total_requests bigint"
    before = spark.createDataFrame([(h[0], "en", 1), (h[1], "en", 2), (h[2], "de", 3)], schema)
    after = spark.createDataFrame([(h[0], "en", 1), (h[1], "en", 5), (h[1], "fr", 1), (h[2], "de", 3)], schema)
    path = os.path.join(scratch, "hourly")
    restate.store_hourly(before, path)
    untouched = sorted(f for f in os.listdir(path) if f.startswith("hour_key="))
    stamp = {d: sorted(os.listdir(os.path.join(path, d))) for d in untouched}
    restate.restate_hours(after, spark.createDataFrame([(h[1],)], "hour timestamp"), path)
    got = sorted((r.hour.hour, r.language, r.total_requests) for r in restate.read_hourly(spark, path).collect())
    assert got == [(0, "en", 1), (1, "en", 5), (1, "fr", 1), (2, "de", 3)]
    for d in untouched:
        if not d.endswith(str(int(h[1].timestamp()))):
            assert sorted(os.listdir(os.path.join(path, d))) == stamp[d]


def test_backfill_publishes_hours_with_only_rejected_lines(spark, scratch):
    hours = [dt.datetime(2030, 3, 1, h, tzinfo=dt.timezone.utc) for h in range(3)]
    hourly = spark.createDataFrame(
        [(hours[0], "en", 1), (hours[2], "en", 4)], "hour timestamp, language string, total_requests bigint"
    )
    every = spark.createDataFrame([(h,) for h in hours], "hour timestamp")
    base = os.path.join(scratch, "out")
    folders = backfill.backfill_language_reports(spark, hourly, base, os.path.join(scratch, "stage"), every)
    got = sorted((r.as_of_hour.hour, r.language, r.total_requests) for r in backfill.read_backfill(spark, folders).collect())
    assert got == [(0, "en", 1), (1, "en", 1), (2, "en", 5)]
