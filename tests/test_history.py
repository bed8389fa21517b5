"""Reading published report lines back: runs, archive times and awkward keys."""

import datetime as dt

from pagetally.operators.history import archive_run_listing, history_report_checks, report_history_parse

# Published lines made up for the test.
ROWS = [
    ("/out/lang_page_count/part-r-00000", 1, "\t7"),
    ("/out/lang_page_count/part-r-00000", 2, "en\t-5"),
    ("/out/lang_page_count/part-r-00000", 3, "de\t3"),
    ("/out/lang_page_count/part-r-00001", 1, "no tab here"),
    ("/out/lang_page_count/part-r-00001", 2, "fr\t1.5"),
    ("/out/lang_page_count1700000000000/part-r-00000", 1, "en\t4"),
    ("/out/lang_project_page_count/part-r-00002", 1, "LangProjectKey [language=, project=WIKIBOOKS]\t2"),
    ("/out/lang_project_page_count/part-r-00002", 2, "LangProjectKey [language=en, project=WIKIPEDIA]\t1"),
    ("/out/lang_project_page_count/part-r-00002", 3, "en WIKIPEDIA\t1"),
]


def parsed(spark):
    df = spark.createDataFrame(ROWS, "path string, line_no bigint, value string")
    return report_history_parse(df)


def test_parse(spark):
    by = {(r.path, r.line_no): r for r in parsed(spark).collect()}
    first = by[("/out/lang_page_count/part-r-00000", 1)]
    assert (first.report, first.run_dir, first.archived_at) == ("lang_page_count", "lang_page_count", None)
    assert first.language == ""
    assert by[("/out/lang_page_count/part-r-00000", 2)].total_requests == -5
    assert by[("/out/lang_page_count/part-r-00001", 1)].language is None
    assert by[("/out/lang_page_count/part-r-00001", 2)].total_requests is None
    archived = by[("/out/lang_page_count1700000000000/part-r-00000", 1)]
    assert archived.run_dir == "lang_page_count1700000000000"
    assert archived.archived_at.replace(tzinfo=None) == dt.datetime(2023, 11, 14, 22, 13, 20)
    label = by[("/out/lang_project_page_count/part-r-00002", 1)]
    assert (label.report, label.language, label.project) == ("lang_project_page_count", "", "WIKIBOOKS")
    bad = by[("/out/lang_project_page_count/part-r-00002", 3)]
    assert bad.language is None and bad.project is None and bad.total_requests == 1


def test_checks_and_listing(spark):
    p = parsed(spark)
    checks = {r.run_dir: r for r in history_report_checks(p).collect()}
    current = checks["lang_page_count"]
    assert (current.files, current.missing_files, current.lines) == (2, [2, 3], 5)
    assert (current.unparsable, current.negative_totals, current.out_of_order) == (2, 1, 1)
    project = checks["lang_project_page_count"]
    assert (project.unparsable, project.out_of_order, project.missing_files) == (1, 0, [0, 1, 3])
    listing = {r.run_dir: r.run_order for r in archive_run_listing(p).collect()}
    assert listing["lang_page_count1700000000000"] == 1 and listing["lang_page_count"] == 2
