"""Boundaries of the landing audits, on made-up deliveries and listings."""

import datetime as dt

from pagetally.operators.audits import late_deliveries, missing_hours

UTC = dt.timezone.utc


def test_six_hours_late_is_not_late(spark):
    end = dt.datetime(2030, 3, 1, 1, tzinfo=UTC)
    rows = [
        (1, "/in/pagecounts-20300301-000000.gz", end + dt.timedelta(hours=6), 1, "complete"),
        (2, "/in/pagecounts-20300301-000000.gz", end + dt.timedelta(hours=6, seconds=1), 1, None),
        (3, "/in/md5sums.txt", end + dt.timedelta(days=9), 1, "complete"),
    ]
    df = spark.createDataFrame(
        rows, "delivery_id bigint, file_path string, received_at timestamp, line_count bigint, status string"
    )
    got = [(r.delivery_id, r.status) for r in late_deliveries(df).collect()]
    assert got == [(2, None)]


def test_missing_hours(spark):
    listing = spark.createDataFrame(
        [
            ("/in/pagecounts-20300301-000000.gz", 1, dt.datetime(2030, 3, 1, tzinfo=UTC)),
            ("/in/pagecounts-20300301-030000.gz", 1, dt.datetime(2030, 3, 1, tzinfo=UTC)),
            ("/in/_pagecounts-20300301-010000.gz.tmp", 1, dt.datetime(2030, 3, 1, tzinfo=UTC)),
        ],
        "path string, size_bytes bigint, modified_at timestamp",
    )
    landed = spark.createDataFrame(
        [(1, "/in/pagecounts-20300301-000000.gz", 0, "en A 1 1", dt.datetime(2030, 3, 1, 1, tzinfo=UTC)),
         (2, "/in/pagecounts-20300301-020000.gz", 0, "en A 1 1", dt.datetime(2030, 3, 1, 3, tzinfo=UTC))],
        "delivery_id bigint, file_path string, byte_offset bigint, value string, received_at timestamp",
    )
    got = sorted((r.hour.hour, r.listed, r.landed) for r in missing_hours(listing, landed).collect())
    assert got == [(1, False, False), (2, False, True), (3, True, False)]
    empty = spark.createDataFrame([], "path string, size_bytes bigint, modified_at timestamp")
    assert missing_hours(empty, landed).count() == 0
