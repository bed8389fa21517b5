"""Correcting stored numbers: withdrawn deliveries and rejects judged again, also after stops."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pagetally.operators.parse import PAGEVIEW_COLUMNS, hourly_pageviews, pageviews
from pagetally.plans import jobs, rejudge, withdraw
from pagetally.plans.files import FileOps
from pagetally.plans.versions import Version, current_version, read_version

T0 = dt.datetime(2030, 3, 1, 1, 0, tzinfo=dt.timezone.utc)
DAY1, DAY2 = "/in/pagecounts-20300301-000000.gz", "/in/pagecounts-20300302-080000.gz"

# Landed rows made up for the test.  Delivery 3 brings two lines of delivery 1 again, one of them
# changed; delivery 4 a rejected first copy of a line whose later copy is fine.
ROWS = [
    (1, DAY1, 0, "en A 5 1", T0),
    (1, DAY1, 9, "de B 7 1", T0),
    (1, DAY1, 18, "de Only 4 1", T0),
    (3, DAY1, 0, "en A 5 1", T0 + dt.timedelta(hours=2)),
    (3, DAY1, 9, "de B 70 1", T0 + dt.timedelta(hours=2)),
    (4, DAY2, 0, "fr C x 1", T0 + dt.timedelta(hours=32)),
    (5, DAY2, 0, "fr C 6 1", T0 + dt.timedelta(hours=33)),
    (5, DAY2, 9, "en.voy D 2 1", T0 + dt.timedelta(hours=33)),
    (5, DAY2, 19, "en.VOY D 3 1", T0 + dt.timedelta(hours=33)),
    (5, DAY2, 30, "en.zero E - 1", T0 + dt.timedelta(hours=33)),
    (5, DAY2, 41, "en.trash F 9 1", T0 + dt.timedelta(hours=33)),
    (6, "/in/md5sums.txt", 0, "en Sum 8 1", T0 + dt.timedelta(hours=34)),
]
SCHEMA = "delivery_id bigint, file_path string, byte_offset bigint, value string, received_at timestamp"
VOYAGE = [("WIKIVOYAGE", "voy"), ("WIKIPEDIA_ZERO", "zero")]


@pytest.fixture
def landed(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def stored(spark, store, version, table, schema):
    return rows(read_version(spark, store, version, table, schema))


def ids(spark, *numbers):
    return spark.createDataFrame([(x,) for x in numbers], "delivery_id bigint")


def test_rejects_join_the_totals_once_their_project_is_known(spark, landed, scratch):
    jobs.write_snapshot(jobs.classified_landed(landed), f"{scratch}/_run")
    rejudge.store_run(spark, jobs.read_snapshot(spark, f"{scratch}/_run"), scratch)
    after = rejudge.judge_again(spark, scratch, VOYAGE)
    totals = {tuple(x) for x in stored(spark, scratch, after, "totals", rejudge.TOTALS)}
    assert ("en", "WIKIVOYAGE", 5, 2, 5) in totals and ("de", "WIKIPEDIA", 11, 0, 0) in totals
    reasons = {x[2]: x[3] for x in stored(spark, scratch, after, "rejects", rejudge.REJECTS)}
    assert reasons == {
        "en.zero E - 1": "bad_request_count", "fr C x 1": "bad_request_count", "en.trash F 9 1": "unknown_project"
    }
    assert rejudge.judge_again(spark, scratch, VOYAGE) == after


def stop_at(monkeypatch, step):
    """Make the file operation of this number fail, half done if it writes."""
    calls = []
    for name in ("write_text", "rename", "mkdirs"):
        real = getattr(FileOps, name)

        def counted(self, *args, real=real, name=name):
            calls.append(name)
            if len(calls) == step:
                if name == "write_text":
                    real(self, args[0], args[1][: len(args[1]) // 2])
                raise OSError("made up for the test")
            return real(self, *args)

        monkeypatch.setattr(FileOps, name, counted)
    return calls


def test_empty_tables(spark, landed, scratch):
    withdraw.store_copies(spark, landed.limit(0), scratch)
    before, after = withdraw.withdraw(spark, ids(spark, 1), scratch)
    assert withdraw.changed_hours(spark, scratch, before, after).collect() == []
    assert current_version(spark, f"{scratch}/none") == Version()
