"""Both reports from raw dump files: exact lines, order, files and archiving."""

import bz2
import gzip
import os

import pytest

from pagetally.plans import jobs
from pagetally.plans.reports import LANGUAGE_PROJECT_REPORT, LANGUAGE_REPORT

# Lines made up for the test: eight accepted, then two refused ones
# (unknown project, bad size).
LINES = [
    "en Main_Page 10 1000",
    "en Main_Page 5 500",
    "EN Spark 1 100",
    "en.b Cookbook 4 400",
    "en.w Manual 2 200",
    "de Hauptseite 7 700",
    "de.d Haus 3 300",
    "fr.mw fr 3000000000 1",
    "en.trash Lost 99 1",
    "de Broken 50 x",
]

LANGUAGE_LINES = ["de\t10", "en\t22", "fr\t3000000000"]
PAIR_LINES = [
    "LangProjectKey [language=de, project=WIKIPEDIA]\t7",
    "LangProjectKey [language=de, project=WIKTIONARY]\t3",
    "LangProjectKey [language=en, project=WIKIPEDIA]\t16",
    "LangProjectKey [language=en, project=WIKIBOOKS]\t4",
    "LangProjectKey [language=en, project=MEDIAWIKI]\t2",
    "LangProjectKey [language=fr, project=WIKIPEDIA_MOBILE]\t3000000000",
]


def write(path, lines, opener=open, end="\n"):
    with opener(path, "wt", encoding="utf-8", newline="") as f:
        f.write("".join(line + end for line in lines))


def part_files(folder):
    names = sorted(n for n in os.listdir(folder) if n.startswith("part-"))
    out = []
    for n in names:
        with open(os.path.join(folder, n), encoding="utf-8") as f:
            text = f.read()
        out.append(text.splitlines())
    return [lines for lines in out if lines]


def order_key_language(line):
    return line.split("\t")[0].encode("utf-8")


@pytest.fixture
def dumps(scratch):
    folder = os.path.join(scratch, "pageviews")
    os.makedirs(folder)
    write(os.path.join(folder, "pagecounts-20130101-000000.gz.raw"), LINES[:4])
    write(os.path.join(folder, "pagecounts-20130101-010000.gz"), LINES[4:7], gzip.open)
    write(os.path.join(folder, "pagecounts-20130101-020000.bz2"), LINES[7:], bz2.open)
    write(os.path.join(folder, "_pagecounts-20130101-030000.gz.tmp"), ["en Hidden 1000 1"])
    write(os.path.join(folder, ".pagecounts-20130101-030000.gz.crc"), ["en Hidden 1000 1"])
    return folder


def test_language_report_lines_and_order(spark, dumps, scratch):
    base = os.path.join(scratch, "output")
    run = jobs.run_report(spark, "lang_page_count", dumps + "/*", base)
    files = part_files(run.path)
    assert 1 <= len(files) <= 4
    assert sorted(line for f in files for line in f) == LANGUAGE_LINES
    for f in files:
        assert f == sorted(f, key=order_key_language)


def test_language_project_report_uses_project_ordinal(spark, dumps, scratch):
    base = os.path.join(scratch, "output")
    run = jobs.run_report(spark, "lang_project_page_count", dumps + "/*", base)
    files = part_files(run.path)
    assert 1 <= len(files) <= 4
    assert sorted(line for f in files for line in f) == sorted(PAIR_LINES)
    position = {line: i for i, line in enumerate(PAIR_LINES)}
    for f in files:
        assert [position[x] for x in f] == sorted(position[x] for x in f)


def test_second_run_archives_the_first(spark, dumps, scratch):
    base = os.path.join(scratch, "output")
    first = jobs.run_report(spark, "lang_page_count", dumps + "/*", base)
    assert first.archive is None
    second = jobs.run_report(spark, "lang_page_count", dumps + "/*", base)
    assert second.archive is not None
    name = os.path.basename(second.archive)
    assert name.startswith(LANGUAGE_REPORT) and name[len(LANGUAGE_REPORT):].isdigit()
    assert sorted(x for f in part_files(second.archive) for x in f) == LANGUAGE_LINES
    third = jobs.run_report(spark, "lang_page_count", dumps + "/*", base)
    assert third.archive != second.archive and os.path.exists(second.archive)


def test_rejects_are_set_aside(spark, dumps, scratch):
    base = os.path.join(scratch, "output")
    snapshot, _ = jobs.run_reports(
        spark, jobs.classified_files(spark, dumps + "/*"), base, [LANGUAGE_REPORT]
    )
    rejects = sorted((r.value, r.reason, r.message) for r in snapshot.rejects.collect())
    assert rejects == [
        ("de Broken 50 x", "bad_content_size", "Can't parse data: de Broken 50 x"),
        ("en.trash Lost 99 1", "unknown_project", "Can't parse data: en.trash Lost 99 1"),
    ]


def test_both_reports_from_one_input(spark, dumps, scratch):
    base = os.path.join(scratch, "output")
    runs = jobs.run_all_reports(spark, dumps + "/*", base)
    assert [r.report for r in runs] == [LANGUAGE_REPORT, LANGUAGE_PROJECT_REPORT]
    assert sorted(x for f in part_files(runs[1].path) for x in f) == sorted(PAIR_LINES)


def test_missing_input_raises_and_keeps_current_report(spark, dumps, scratch):
    base = os.path.join(scratch, "output")
    jobs.run_report(spark, "lang_page_count", dumps + "/*", base)
    with pytest.raises(Exception):
        jobs.run_report(spark, "lang_page_count", os.path.join(scratch, "nothing-here-*"), base)
    assert sorted(x for f in part_files(os.path.join(base, LANGUAGE_REPORT)) for x in f) == LANGUAGE_LINES
    assert [n for n in os.listdir(base) if n.startswith(LANGUAGE_REPORT)] == [LANGUAGE_REPORT]


def test_overflow_fails_the_run_and_keeps_current_report(spark, dumps, scratch):
    base = os.path.join(scratch, "output")
    jobs.run_report(spark, "lang_page_count", dumps + "/*", base)
    big = os.path.join(scratch, "big")
    os.makedirs(big)
    write(os.path.join(big, "pagecounts-20130101-000000"), ["en A 9223372036854775807 1", "en B 1 1"])
    with pytest.raises(Exception):
        jobs.run_report(spark, "lang_page_count", big + "/*", base)
    assert sorted(x for f in part_files(os.path.join(base, LANGUAGE_REPORT)) for x in f) == LANGUAGE_LINES


def test_only_rejected_lines_publish_an_empty_report(spark, scratch):
    folder = os.path.join(scratch, "bad")
    os.makedirs(folder)
    write(os.path.join(folder, "pagecounts-20130101-000000"), ["en.trash A 1 1", ""])
    run = jobs.run_report(spark, "lang_page_count", folder + "/*", os.path.join(scratch, "output"))
    assert part_files(run.path) == []


def test_empty_input_publishes_an_empty_report(spark, scratch):
    folder = os.path.join(scratch, "empty")
    os.makedirs(folder)
    open(os.path.join(folder, "pagecounts-20130101-000000"), "w").close()
    runs = jobs.run_all_reports(spark, folder + "/*", os.path.join(scratch, "output"))
    assert [part_files(r.path) for r in runs] == [[], []]


def test_keys_with_a_carriage_return_read_back_whole(spark, scratch):
    # A made-up landed line whose language holds a carriage return inside it;
    # only the landed table can carry one (a dump file would end the line there).
    landed = spark.createDataFrame(
        [(1, "/in/pagecounts-20130101-000000", 0, "e\rn A 1 2", None)],
        "delivery_id bigint, file_path string, byte_offset bigint, value string, received_at timestamp",
    )
    _, runs = jobs.run_reports(
        spark, jobs.classified_landed(landed), os.path.join(scratch, "output"), [LANGUAGE_REPORT]
    )
    got = [(r.report_key, r.total_requests) for r in jobs.read_published(spark, runs[0].path, LANGUAGE_REPORT).collect()]
    assert got == [("e\rn", 1)]
