"""Going back to a sound archived run, and reports that count every hour once."""

import os

import pytest

from pagetally.operators.history import archive_run_listing, report_history_parse
from pagetally.plans import once, publish, restore
from pagetally.plans.files import FileOps
from pagetally.plans.jobs import classified_landed, read_published, run_reports

SCHEMA = "delivery_id bigint, file_path string, byte_offset bigint, value string, received_at timestamp"


def landed(spark, *lines):
    rows = [(1, f"/in/{name}", at * 100, value, None) for at, (name, value) in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMA).selectExpr(
        "delivery_id", "file_path", "byte_offset", "value", "timestamp '2030-03-01 00:00:00' as received_at"
    )


def make_run(base, name, files):
    """A made-up run folder of part files."""
    os.makedirs(f"{base}/{name}")
    for number, text in enumerate(files):
        with open(f"{base}/{name}/part-r-{number:05d}", "w") as file:
            file.write(text)


def contents(base):
    return sorted(
        "".join(open(f"{base}/{x}/{y}").read() for y in sorted(os.listdir(f"{base}/{x}")) if y.startswith("part"))
        for x in os.listdir(base) if not x.startswith("_")
    )


@pytest.fixture
def base(scratch):
    make_run(scratch, "lang_page_count", ["de\tbroken\n", "", "", ""])
    make_run(scratch, "lang_page_count1000", ["de\t1\n", "en\t2\n", "fr\t3\n", "it\t3\n"])
    make_run(scratch, "lang_page_count2000", ["de\t4\nen\t5\n", "es\t7\n", "fr\t8\n", "it\t1\n"])
    make_run(scratch, "lang_page_count3000", ["de\t-4\n", "en\t1\n", "fr\t1\n", "it\t1\n"])
    make_run(scratch, "lang_page_count4000", ["de\t6\n", "en\t1\n"])
    make_run(scratch, "lang_page_count5000", ["en\t6\nde\t1\n", "es\t1\n", "fr\t1\n", "it\t1\n"])
    make_run(scratch, "lang_project_page_count", ["LangProjectKey [language=de, project=WIKIPEDIA]\t9\n"])
    return scratch


def test_latest_sound_run_becomes_current(spark, base):
    """Of the archived runs, 3000 has a negative total, 4000 lacks files and 5000 is out of order."""
    before = contents(base)
    restored = restore.restore_previous(spark, base)
    assert restored == {"lang_page_count": "lang_page_count2000", "lang_project_page_count": None}
    rows = restore.current_lines(spark, base, restored).collect()
    assert {(x.restored_from, x.file_name, x.value) for x in rows} == {
        ("lang_page_count2000", "part-r-00000", "de\t4"),
        ("lang_page_count2000", "part-r-00000", "en\t5"),
        ("lang_page_count2000", "part-r-00001", "es\t7"),
        ("lang_page_count2000", "part-r-00002", "fr\t8"),
        ("lang_page_count2000", "part-r-00003", "it\t1"),
        (None, "part-r-00000", "LangProjectKey [language=de, project=WIKIPEDIA]\t9"),
    }
    assert contents(base) == before


def test_run_written_by_spark_is_sound_without_empty_files(spark, scratch):
    first, second = (landed(spark, ("pagecounts-20300301-000000.gz", f"en A {x} 1")) for x in (5, 6))
    for lines in (first, second):
        run_reports(spark, classified_landed(lines), scratch, ["lang_page_count"])
    restored = restore.restore_previous(spark, scratch)
    assert restored["lang_page_count"] and restored["lang_project_page_count"] is None
    rows = restore.current_lines(spark, scratch, restored).collect()
    assert [(x.report, x.restored_from, x.value) for x in rows] == [("lang_page_count", restored["lang_page_count"], "en\t5")]


@pytest.mark.parametrize("failing", [1, 2])
def test_no_run_is_lost_when_a_rename_fails(spark, scratch, monkeypatch, failing):
    make_run(scratch, "lang_page_count", ["de\t1\n", "en\t1\n", "fr\t1\n", "it\t1\n"])
    make_run(scratch, "lang_page_count1000", ["de\t2\n", "en\t2\n", "fr\t2\n", "it\t2\n"])
    before, rename, calls = contents(scratch), FileOps.rename, []

    def broken(self, source, target):
        calls.append(target)
        if len(calls) == failing:
            raise OSError("made up for the test")
        return rename(self, source, target)

    monkeypatch.setattr(FileOps, "rename", broken)
    with pytest.raises(publish.PublishError):
        restore.restore_previous(spark, scratch)
    assert contents(scratch) == before
    with open(f"{scratch}/lang_page_count/part-r-00000") as file:
        assert file.read() == "de\t1\n"
    assert restore.restore_previous(spark, scratch)["lang_page_count"] == "lang_page_count1000"
    assert contents(scratch) == before


def test_folders_without_a_real_archive_time(spark):
    paths = [(f"/out/lang_page_count{x}/part-r-00000", 1, "en\t1") for x in ("", "9" * 18, "1000", "x")]
    runs = archive_run_listing(report_history_parse(spark.createDataFrame(paths, "path string, line_no bigint, value string")))
    found = {x.run_dir.removeprefix("lang_page_count"): (x.archived_at is None, x.is_current) for x in runs.collect()}
    assert found == {"": (True, True), "9" * 18: (True, False), "1000": (False, False), "x": (True, False)}


def test_copies_of_an_hour_are_left_out_whole(spark, scratch):
    """Made up: the second copy has more lines, though fewer accepted ones."""
    a, b, c = "pagecounts-20300301-000000.gz", "pagecounts-20300301-000000.gz.raw", "pagecounts-20300301-010000.gz"
    lines = landed(
        spark, (a, "en A 5 1"), (a, "fr A 1 1"), (b, "en A 4 1"), (b, "broken"), (b, "also broken"),
        (c, "de B 2 1"), ("other.gz", "en C 3 1"),
    )
    run, left_out = once.publish_once(spark, classified_landed(lines), scratch)
    published = read_published(spark, run.path, run.report).collect()
    assert {x.report_key: x.total_requests for x in published} == {"en": 7, "de": 2}
    assert {tuple(x) for x in left_out.collect()} == {("en", 5), ("fr", 1)}
    files = once.left_out_files(spark, run.path).collect()
    assert [(x.file_path, x.lines, x.hour is None) for x in files] == [(f"/in/{a}", 2, False)]
