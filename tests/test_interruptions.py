"""Publishing, the totals store and streaming when a step fails or a table is many files."""

import os

import pytest

from pagetally import entrypoints as jobs
from pagetally.operators.parse import PAGEVIEW_COLUMNS
from pagetally.plans import publish, store
from pagetally.plans.files import FileOps
from pagetally.sources.tables import landed_lines


@pytest.mark.parametrize("throws", [True, False])
@pytest.mark.parametrize("failing", [1, 2])
def test_current_report_survives_a_failed_rename(spark, scratch, monkeypatch, throws, failing):
    def write(text):
        return lambda path: FileOps(spark, path).write_text(f"{path}/part-0", text)

    publish.publish(spark, scratch, "report", write("old"))
    rename, calls = FileOps.rename, []

    def broken(self, source, target):
        calls.append(target)
        if len(calls) != failing:
            return rename(self, source, target)
        if throws:
            raise OSError("made up for the test")
        return False

    monkeypatch.setattr(FileOps, "rename", broken)
    with pytest.raises(publish.PublishError):
        publish.publish(spark, scratch, "report", write("new"))
    with open(os.path.join(scratch, "report", "part-0")) as file:
        assert file.read() == "old"


def test_store_update_can_be_retried_after_a_stop(spark, scratch, monkeypatch):
    totals = spark.createDataFrame([("en", 5)], "language string, total_requests bigint")
    store.initialize(spark, scratch, totals)
    write_text = FileOps.write_text

    def stopped(self, path, text):
        raise OSError("made up for the test")

    monkeypatch.setattr(FileOps, "write_text", stopped)
    with pytest.raises(OSError):
        store.upsert_batch(spark, scratch, totals, "day")
    monkeypatch.setattr(FileOps, "write_text", write_text)
    assert store.upsert_batch(spark, scratch, totals, "day")
    assert [x["total_requests"] for x in store.current_totals(spark, scratch).collect()] == [10]


def test_store_stopped_within_a_marker_stays_readable(spark, scratch, monkeypatch):
    totals = spark.createDataFrame([("en", 5)], "language string, total_requests bigint")
    store.initialize(spark, scratch, totals)
    write_text = FileOps.write_text

    def cut_off(self, path, text):
        write_text(self, path, text[:3])
        raise OSError("made up for the test")

    with monkeypatch.context() as patched:
        patched.setattr(FileOps, "write_text", cut_off)
        with pytest.raises(OSError):
            store.upsert_batch(spark, scratch, totals, "day")
    assert [x["total_requests"] for x in store.current_totals(spark, scratch).collect()] == [5]
    assert store.upsert_batch(spark, scratch, totals, "day")


def test_streaming_reads_a_table_of_part_files(spark, sf0001, scratch):
    lines = spark.read.parquet(f"{sf0001}/pagecount_lines.parquet")
    lines.repartition(4).write.parquet(f"{scratch}/pagecount_lines.parquet")
    for job in (jobs.streaming_language_totals, jobs.streaming_hourly_windows_late_cutoff):
        rows = sorted(job(spark, scratch).collect())
        assert rows and rows == sorted(job(spark, sf0001).collect())
