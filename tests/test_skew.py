"""Hot keys: a file position landed thousands of times and a dominant language."""

import datetime as dt

import pandas as pd

from pagetally.operators.folder import dedupe_landed_lines, folder_lines
from pagetally.operators.parse import pageviews
from pagetally.operators.totals import requests_by_language

T0 = dt.datetime(2030, 3, 1, 1, 0, tzinfo=dt.timezone.utc)
HOT = "/in/pagecounts-20300301-000000.gz"


def landed_rows():
    # Made up for the test: position 0 of one file landed 3000 times with
    # conflicting lines (the earliest copy says "de Z 500 1"), plus 2000 lines
    # of which most are English.
    rows = []
    for i in range(3000):
        rows.append((1000 + i, HOT, 0, f"en A {i + 1} 1", T0 + dt.timedelta(seconds=3000 - i)))
    rows.append((999_999, HOT, 0, "de Z 500 1", T0))
    for i in range(2000):
        lang = "en" if i % 10 else ["de", "fr", "ja"][i % 3]
        rows.append((5, HOT, 10 + i, f"{lang} P{i % 7} {i % 5} 1", T0))
    return rows


def brute_force(rows):
    df = pd.DataFrame(rows, columns=["delivery_id", "file_path", "byte_offset", "value", "received_at"])
    first = df.sort_values(["received_at", "delivery_id"]).groupby(["file_path", "byte_offset"]).head(1)
    parts = first.value.str.split(" ", expand=True)
    first = first.assign(language=parts[0], requests=parts[2].astype(int))
    return first.groupby("language").requests.sum().to_dict()


def test_hot_position_and_language(spark):
    rows = landed_rows()
    landed = spark.createDataFrame(
        rows, "delivery_id bigint, file_path string, byte_offset bigint, value string, received_at timestamp"
    ).repartition(7)
    got = {r.language: r.total_requests for r in requests_by_language(pageviews(landed, ["language", "request_count"])).collect()}
    assert got == brute_force(rows)
    kept = folder_lines(landed).filter("byte_offset = 0").collect()
    assert [r.value for r in kept] == ["de Z 500 1"]
    copies = dedupe_landed_lines(landed).filter("byte_offset = 0").first()
    assert copies.copies == 3001 and copies.delivery_id == 999_999
