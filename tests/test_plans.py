"""Shapes of the physical plans the core jobs run with."""

import os

from pagetally import entrypoints as jobs
from pagetally.plans.jobs import classified_files, snapshot_rows


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_totals_stay_in_the_jvm_with_partial_sums(spark, data_root):
    df = jobs.requests_by_language_project(spark, os.path.join(data_root, "sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "Python" not in text and "ArrowEval" not in text
    physical = df._jdf.queryExecution().sparkPlan().toString()
    assert "partial_sum" in physical
    assert "partial_min" in physical


def test_scan_reads_only_needed_columns(spark, data_root):
    df = jobs.late_deliveries(spark, os.path.join(data_root, "sf0.001"))
    physical = df._jdf.queryExecution().sparkPlan().toString()
    assert "line_count" not in physical.split("ReadSchema")[-1].split("\n")[0]


def test_top_pages_limit_each_group_before_the_shuffle(spark, data_root):
    df = jobs.top_pages_by_language(spark, os.path.join(data_root, "sf0.001"))
    physical = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in physical


def test_totals_and_rejects_of_dump_files_come_from_one_scan(spark, scratch):
    with open(os.path.join(scratch, "pagecounts-20300301-000000"), "w") as file:
        file.write("en A 5 1\nen B 2 1\nbad\nbad\n")
    rows = snapshot_rows(classified_files(spark, f"{scratch}/*"))
    assert rows._jdf.queryExecution().sparkPlan().toString().count("FileScan text") == 1
    got = sorted((r.part, r.language, r.total_requests, r.value) for r in rows.collect())
    assert got == [("rejects", None, None, "bad")] * 2 + [("totals", "en", 7, None)]
