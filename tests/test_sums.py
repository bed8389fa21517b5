"""Sums fail on 64-bit overflow whatever the ANSI setting."""

import pytest

from pagetally.operators.totals import requests_by_language


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_overflow_raises(spark, ansi):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        views = spark.createDataFrame(
            [("en", 9223372036854775807), ("en", 1), ("de", 5)], "language string, request_count bigint"
        )
        with pytest.raises(Exception, match="overflow"):
            requests_by_language(views).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_negative_counts_add_as_they_are(spark):
    views = spark.createDataFrame(
        [("en", 9223372036854775807), ("en", -7), ("de", 0)], "language string, request_count bigint"
    )
    got = {r.language: r.total_requests for r in requests_by_language(views).collect()}
    assert got == {"en": 9223372036854775800, "de": 0}


def test_partial_overflow_that_comes_back_is_exact(spark):
    rows = [("en", 9223372036854775807), ("en", 1), ("en", -2), ("en", -9223372036854775807)] * 3
    views = spark.createDataFrame(rows, "language string, request_count bigint").repartition(4)
    got = requests_by_language(views).collect()
    assert [(r.language, r.total_requests) for r in got] == [("en", -3)]


def test_extremes_sum_exactly(spark):
    rows = [("a", -9223372036854775808), ("b", 9223372036854775807), ("c", -1), ("c", 1)]
    views = spark.createDataFrame(rows, "language string, request_count bigint")
    got = {r.language: r.total_requests for r in requests_by_language(views).collect()}
    assert got == {"a": -9223372036854775808, "b": 9223372036854775807, "c": 0}
