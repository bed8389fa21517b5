"""Runnable jobs over a folder of stored tables, one function per job.

Each function takes a SparkSession and the folder holding the Parquet tables
(``pagecount_lines``, ``deliveries``, ``dump_listing``, ``report_history``)
and returns a DataFrame.  Jobs that publish or store data write under a fresh
folder inside the session's checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetally.functions.dumpnames import hour_of_path, is_visible, utc_instant
from pagetally.functions.projects import projects_table
from pagetally.functions.sums import checked_sum
from pagetally.operators import approx as approx_ops
from pagetally.operators import audits as audit_ops
from pagetally.operators import folder as folder_ops
from pagetally.operators import history as history_ops
from pagetally.operators import misspellings as misspelling_ops
from pagetally.operators import pages as page_ops
from pagetally.operators import parse as parse_ops
from pagetally.operators import profiles as profile_ops
from pagetally.operators import respaced as respaced_ops
from pagetally.operators import timeseries as series_ops
from pagetally.operators import titles as title_ops
from pagetally.operators import totals as totals_ops
from pagetally.plans.files import FileOps
from pagetally.plans import backfill as backfill_plan
from pagetally.plans import changes as change_plan
from pagetally.plans import contents as content_plan
from pagetally.plans import daily as daily_plan
from pagetally.plans import dimension as dimension_plan
from pagetally.plans import ingest as ingest_plan
from pagetally.plans import jobs as jobs_plan
from pagetally.plans import once as once_plan
from pagetally.plans import rejudge as rejudge_plan
from pagetally.plans import reports as report_ops
from pagetally.plans import restate as restate_plan
from pagetally.plans import sites as site_plan
from pagetally.plans import store as store_plan
from pagetally.plans import versions as version_plan
from pagetally.plans import withdraw as withdraw_plan
from pagetally.plans.workspace import materialize_small, new_work_dir
from pagetally.sources import tables
from pagetally.streaming import jobs as stream_jobs
from pagetally.streaming import tally as stream_tally

# The covered fortnight of dumps: week one starts 2030-03-01 00:00 UTC, week
# two 2030-03-08 00:00 UTC, and the span ends before 2030-03-15 00:00 UTC.
WEEK1_START = (2030, 3, 1)
WEEK2_START = (2030, 3, 8)
SPAN_END = (2030, 3, 15)

# Late deliveries are restated as of this instant, when hours were first
# reported (2030-03-12 00:00 UTC).
RESTATE_CUTOFF = (2030, 3, 12)


def _landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.landed_lines(spark, tables_dir)


def _views(spark: SparkSession, tables_dir: str, columns=parse_ops.PAGEVIEW_COLUMNS) -> DataFrame:
    return parse_ops.pageviews(_landed(spark, tables_dir), columns)


def scan_visible_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folder lines: one row per visible file position, earliest landed copy."""
    return folder_ops.folder_lines(_landed(spark, tables_dir))


def dedupe_landed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed file position once, hidden files included, with its copy count."""
    return folder_ops.dedupe_landed_lines(_landed(spark, tables_dir))


def parse_pageviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed page views of every accepted folder line."""
    return _views(spark, tables_dir)


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every refused folder line with its first failing rule and error message."""
    return parse_ops.rejected_lines(_landed(spark, tables_dir))


def type_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw count and size text beside the strictly typed values."""
    return parse_ops.type_measures(_landed(spark, tables_dir))


def request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines projected to the report keys and the request count."""
    return parse_ops.request_counts(_landed(spark, tables_dir))


def requests_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total requests per language."""
    return totals_ops.requests_by_language(_views(spark, tables_dir, ["language", "request_count"]))


def requests_by_language_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total requests per language and project."""
    return totals_ops.requests_by_language_project(
        _views(spark, tables_dir, ["language", "project", "request_count"])
    )


def merge_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of two disjoint batches (first week by file hour, the rest) merged,
    at both report levels."""
    views = _views(spark, tables_dir, ["language", "project", "request_count"])
    hour = hour_of_path(F.col("file_path"))
    first = hour < utc_instant(*WEEK2_START)
    batches = views.withColumn("batch", F.coalesce(first, F.lit(False)))
    return totals_ops.merged_levels([totals_ops.requests_by_language_project(batches, ["batch"])])


def distinct_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (language, project, page_title)."""
    return totals_ops.distinct_pages(_views(spark, tables_dir, ["language", "project", "page_title"]))


def sorted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language totals with their position in report order."""
    return report_ops.sorted_languages(requests_by_language(spark, tables_dir))


def sorted_language_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-and-project totals with their position in report order."""
    return report_ops.sorted_language_projects(requests_by_language_project(spark, tables_dir))


def key_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Composite key label of every language-and-project pair."""
    return report_ops.key_labels(requests_by_language_project(spark, tables_dir))


def text_report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exact lines of both reports, tagged with the report name."""
    pairs = requests_by_language_project(spark, tables_dir)
    languages = totals_ops.merge_totals([pairs], ["language"])
    return report_ops.report_lines(languages, report_ops.LANGUAGE_REPORT).select(
        F.lit(report_ops.LANGUAGE_REPORT).alias("report"), "line"
    ).unionByName(
        report_ops.report_lines(pairs, report_ops.LANGUAGE_PROJECT_REPORT).select(
            F.lit(report_ops.LANGUAGE_PROJECT_REPORT).alias("report"), "line"
        )
    )


def requests_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total requests per project and the number of languages with traffic in it."""
    return totals_ops.requests_by_project(_views(spark, tables_dir, ["language", "project", "request_count"]))


def language_project_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per language with a request total per project and overall."""
    return totals_ops.language_project_pivot(
        _views(spark, tables_dir, ["language", "project", "request_count"])
    )


def requests_grouping_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request totals per language and project, per language, per project and overall."""
    return totals_ops.requests_grouping_sets(
        _views(spark, tables_dir, ["language", "project", "request_count"])
    )


def bytes_by_language_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Content bytes, lines and requests per language and project."""
    return totals_ops.bytes_by_language_project(
        _views(spark, tables_dir, ["language", "project", "request_count", "content_size"])
    )


def zero_and_negative_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-project pairs with accepted lines of zero or negative requests."""
    return totals_ops.zero_and_negative_counts(
        _views(spark, tables_dir, ["language", "project", "request_count"])
    )


def distinct_pages_by_language_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct page titles and request totals per language and project."""
    return totals_ops.distinct_pages_by_language_project(
        _views(spark, tables_dir, ["language", "project", "page_title", "request_count"])
    )


def project_share_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each project's share of its language's requests."""
    return totals_ops.project_share_by_language(
        _views(spark, tables_dir, ["language", "project", "request_count"])
    )


def request_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and requests per project in power-of-two buckets of the request count."""
    return totals_ops.request_count_histogram(
        _views(spark, tables_dir, ["project", "request_count"])
    )


def _hourly_views(spark: SparkSession, tables_dir: str, columns) -> DataFrame:
    return parse_ops.hourly_pageviews(_landed(spark, tables_dir), columns)


def hourly_requests_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per file hour and language."""
    return series_ops.hourly_requests_by_language(
        _hourly_views(spark, tables_dir, ["language", "request_count"])
    )


def daily_requests_by_language_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per UTC day, language and project."""
    return series_ops.daily_requests_by_language_project(
        _hourly_views(spark, tables_dir, ["language", "project", "request_count"])
    )


def language_rank_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of languages by daily requests."""
    return series_ops.language_rank_by_day(daily_requests_by_language_project(spark, tables_dir))


def cumulative_hourly_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running total of each language's requests, hour by hour."""
    return series_ops.cumulative_hourly_requests(hourly_requests_by_language(spark, tables_dir))


def hourly_anomalies_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours of unusually high traffic per language (above mean + 3 sigma)."""
    return series_ops.hourly_anomalies_by_language(hourly_requests_by_language(spark, tables_dir))


def week_over_week_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Second week's requests against the first week's, per language."""
    return series_ops.week_over_week(
        hourly_requests_by_language(spark, tables_dir),
        utc_instant(*WEEK1_START),
        utc_instant(*WEEK2_START),
        utc_instant(*SPAN_END),
    )


def hourly_ewma_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exponentially weighted hourly baseline per language over the whole span."""
    return series_ops.hourly_ewma_baseline(hourly_requests_by_language(spark, tables_dir))


def gap_filled_hourly_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly requests per language, estimated in hours that have no dump lines."""
    files = _landed(spark, tables_dir).where(is_visible(F.col("file_path"))).select("file_path").distinct()
    covered = files.select(hour_of_path(F.col("file_path")).alias("hour"))
    return series_ops.gap_filled_hourly_requests(hourly_requests_by_language(spark, tables_dir), covered)


def restate_late_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly language totals that change once late deliveries are counted; the
    changed hours are also replaced in a stored hourly table.

    One pass: a position's copies landed by the cutoff include its earliest
    copy exactly when that copy landed by then, so the totals known at the
    cutoff come from folder lines whose kept copy landed by the cutoff.
    """
    cutoff = utc_instant(*RESTATE_CUTOFF)
    views = _hourly_views(spark, tables_dir, ["language", "request_count", "received_at"])
    # Stored as sums, on which both totals and all steps below rest, so that lines are parsed once.
    known = (F.col("received_at") <= cutoff).alias("known")
    sums = views.groupBy("hour", "language", known).agg(checked_sum("request_count").alias("request_count"))
    sums = materialize_small(sums)
    before = series_ops.hourly_requests_by_language(sums.where("known"))
    after = series_ops.hourly_requests_by_language(sums)
    changes = series_ops.hourly_changes(before, after, cutoff)
    stored = new_work_dir(spark, "hourly-totals")
    restate_plan.store_hourly(before, stored)
    restate_plan.restate_hours(after, changes, stored)
    return changes


def page_hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and lines per page and hour."""
    return page_ops.page_hourly_series(
        _hourly_views(spark, tables_dir, ["language", "project", "page_title", "request_count"])
    )


def page_lifespan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last hour, hours seen and total requests of every page."""
    return page_ops.page_lifespan(page_hourly_series(spark, tables_dir))


def new_pages_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages first seen in each hour, per language."""
    return page_ops.new_pages_per_hour(page_hourly_series(spark, tables_dir))


def hourly_trending_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five pages per hour whose requests rose most over the hour before."""
    return page_ops.hourly_trending_pages(page_hourly_series(spark, tables_dir))


def top_pages_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most requested pages of every language."""
    return page_ops.top_pages_by_language(
        _views(spark, tables_dir, ["language", "project", "page_title", "request_count"])
    )


def top_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty languages with the most requests."""
    return page_ops.top_languages(requests_by_language(spark, tables_dir))


def _classified(spark: SparkSession, tables_dir: str, payload) -> DataFrame:
    return parse_ops.parsed_folder_lines(_landed(spark, tables_dir), payload)


def parse_quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and rejected folder lines per file."""
    return audit_ops.parse_quality_by_file(_classified(spark, tables_dir, ["reason"]))


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per file and reason with an example line."""
    return audit_ops.reject_reason_summary(rejected_lines(spark, tables_dir))


def unknown_extension_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines refused for an unknown extension, summarized per extension."""
    return audit_ops.unknown_extension_census(
        _classified(spark, tables_dir, ["extension", "language", "request_count", "reason"])
    )


def _site_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_ops.site_code_counts(_classified(spark, tables_dir, ["site_code"]))


def normalize_site_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw site code with its language, extension and validity."""
    return audit_ops.normalize_site_codes(_site_code_counts(spark, tables_dir))


def lookup_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known or observed extension with its project and ordinal."""
    return audit_ops.lookup_projects(normalize_site_codes(spark, tables_dir), projects_table(spark))


def site_code_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site codes written in several letter cases."""
    return audit_ops.site_code_case_variants(_site_code_counts(spark, tables_dir))


def dump_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a job would read from the input folder, entry by entry."""
    return audit_ops.dump_file_inventory(
        tables.dump_listing(spark, tables_dir), _landed(spark, tables_dir)
    )


def missing_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours of the listed span without a visible listed file or without landed lines."""
    return audit_ops.missing_hours(tables.dump_listing(spark, tables_dir), _landed(spark, tables_dir))


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that landed more than six hours after their file's hour ended."""
    return audit_ops.late_deliveries(tables.deliveries(spark, tables_dir))


def delivery_line_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries whose declared line count differs from the lines landed."""
    return audit_ops.delivery_line_count_check(
        tables.deliveries(spark, tables_dir), _landed(spark, tables_dir)
    )


def duplicate_file_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours named by several visible files, and whether the copies hold the same lines."""
    return audit_ops.duplicate_file_copies(
        tables.dump_listing(spark, tables_dir), scan_visible_lines(spark, tables_dir)
    )


def repeated_landed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File positions landed more than once, and whether the copies disagree."""
    return audit_ops.repeated_landed_rows(_landed(spark, tables_dir))


def orphan_and_unlisted_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files missing from the listing, and listed dump files that never landed."""
    return audit_ops.orphan_and_unlisted_files(
        tables.dump_listing(spark, tables_dir), _landed(spark, tables_dir)
    )


def report_history_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier published report lines as typed totals with their run."""
    return history_ops.report_history_parse(tables.report_history(spark, tables_dir))


def archive_run_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published run of each report, in the order produced."""
    return history_ops.archive_run_listing(report_history_parse(spark, tables_dir))


def history_report_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Health of every published run: lost files, unreadable lines, wrapped totals, order."""
    return history_ops.history_report_checks(report_history_parse(spark, tables_dir))


def history_totals_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's total across successive runs of the language report."""
    parsed = report_history_parse(spark, tables_dir)
    return history_ops.history_totals_trend(parsed, history_ops.archive_run_listing(parsed))


def report_diff_vs_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fresh language totals against the currently published language report."""
    stored = history_ops.current_language_totals(report_history_parse(spark, tables_dir))
    return history_ops.report_diff(stored, requests_by_language(spark, tables_dir))


def _report_base(spark: SparkSession, label: str) -> str:
    return new_work_dir(spark, label)


def _published_totals(spark: SparkSession, folder: str, report: str) -> DataFrame:
    lines = jobs_plan.read_published(spark, folder, report)
    if report == report_ops.LANGUAGE_REPORT:
        return lines.select(F.col("report_key").alias("language"), "total_requests")
    label = history_ops.KEY_LABEL_PATTERN
    return lines.select(
        F.regexp_extract("report_key", label, 1).alias("language"),
        F.regexp_extract("report_key", label, 2).alias("project"),
        "total_requests",
    )


def lang_page_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the language report over the folder lines and read it back."""
    base = _report_base(spark, "lang-page-count")
    classified = jobs_plan.classified_landed(_landed(spark, tables_dir))
    _, runs = jobs_plan.run_reports(spark, classified, base, [report_ops.LANGUAGE_REPORT])
    return _published_totals(spark, runs[0].path, report_ops.LANGUAGE_REPORT)


def lang_project_page_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the language-and-project report over the folder lines and read it back."""
    base = _report_base(spark, "lang-project-page-count")
    classified = jobs_plan.classified_landed(_landed(spark, tables_dir))
    _, runs = jobs_plan.run_reports(spark, classified, base, [report_ops.LANGUAGE_PROJECT_REPORT])
    return _published_totals(spark, runs[0].path, report_ops.LANGUAGE_PROJECT_REPORT)


def two_report_workflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both reports from one read of the folder lines, language report first."""
    base = _report_base(spark, "two-reports")
    classified = jobs_plan.classified_landed(_landed(spark, tables_dir))
    _, runs = jobs_plan.run_reports(spark, classified, base, report_ops.REPORTS)
    first, second = (jobs_plan.read_published(spark, r.path, r.report) for r in runs)
    return first.unionByName(second)


def publish_with_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the language report for the first week, then for everything, to one
    base; read the current and the archived run back."""
    base = _report_base(spark, "publish-archive")
    landed = _landed(spark, tables_dir)
    first_week = hour_of_path(F.col("file_path")) < utc_instant(*WEEK2_START)
    early = jobs_plan.classified_landed(landed).filter(F.coalesce(first_week, F.lit(False)))
    jobs_plan.run_reports(spark, early, base, [report_ops.LANGUAGE_REPORT])
    _, runs = jobs_plan.run_reports(
        spark, jobs_plan.classified_landed(landed), base, [report_ops.LANGUAGE_REPORT]
    )
    current = _published_totals(spark, runs[0].path, report_ops.LANGUAGE_REPORT)
    archived = _published_totals(spark, runs[0].archive, report_ops.LANGUAGE_REPORT)
    return current.select(F.lit("current").alias("run"), "*").unionByName(
        archived.select(F.lit("archived").alias("run"), "*")
    )


def report_rejects_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish both reports for the first week, then for everything; list the lines that each
    run refused, found through its reports."""
    base = _report_base(spark, "report-rejects")
    classified = jobs_plan.classified_landed(_landed(spark, tables_dir))
    first_week = hour_of_path(F.col("file_path")) < utc_instant(*WEEK2_START)
    jobs_plan.run_reports(spark, classified.filter(F.coalesce(first_week, F.lit(False))), base)
    _, runs = jobs_plan.run_reports(spark, classified, base)
    rejects = [
        jobs_plan.report_rejects(spark, folder).select(
            F.lit(published.report).alias("report"), F.lit(run).alias("run"), "*"
        )
        for published in runs
        for run, folder in (("current", published.path), ("archived", published.archive))
    ]
    return reduce(DataFrame.unionByName, rejects)


def sharded_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the language report as at most four sorted files and list their lines."""
    folder = new_work_dir(spark, "sharded-report")
    report_ops.write_report_files(
        requests_by_language(spark, tables_dir), report_ops.LANGUAGE_REPORT, folder
    )
    return report_ops.read_report_files(spark, folder)


def ingest_pageviews_with_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store typed page views (by hour) and rejects in one pass; list every folder
    line once with its verdict, read back from the two stored tables."""
    root = new_work_dir(spark, "ingest")
    ingest_plan.ingest_with_rejects(_landed(spark, tables_dir), root)
    pageviews, rejects = ingest_plan.read_ingested(spark, root)
    return pageviews.select(
        "file_path", "byte_offset", "hour", F.lit(True).alias("accepted"),
        F.lit(None).cast("string").alias("reason"),
    ).unionByName(
        rejects.select(
            "file_path", "byte_offset", "hour", F.lit(False).alias("accepted"), "reason"
        )
    )


# Deliveries ingested per run by the incremental ingest job.
DELIVERIES_PER_RUN = 200


def incremental_ingest_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest deliveries in committed runs of a bounded size: one invocation makes
    a single run and stops, a second resumes from the commit markers until no
    delivery is pending; then read the resulting page-view table."""
    table = new_work_dir(spark, "incremental")
    landed = _landed(spark, tables_dir)
    ingest_plan.ingest_deliveries(spark, landed, table, DELIVERIES_PER_RUN, max_runs=1)
    ingest_plan.ingest_deliveries(spark, landed, table, DELIVERIES_PER_RUN)
    return ingest_plan.read_ingested_pageviews(spark, table)


def cumulative_totals_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start a store from the published language report, upsert the totals of all
    folder lines twice (the second time is a no-op), and return the store."""
    store = new_work_dir(spark, "cumulative")
    stored = history_ops.current_language_totals(report_history_parse(spark, tables_dir))
    store_plan.initialize(spark, store, stored)
    batch = requests_by_language(spark, tables_dir)
    batch_id = f"folder-lines:{tables_dir.rstrip('/')}"
    store_plan.upsert_batch(spark, store, batch, batch_id)
    store_plan.upsert_batch(spark, store, batch, batch_id)
    return store_plan.current_totals(spark, store)


def backfill_hourly_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Republish the language report once per hour named by the folder's files,
    in order, and read every run back."""
    base = new_work_dir(spark, "backfill")
    visible = _landed(spark, tables_dir).filter(is_visible(F.col("file_path")))
    hours = (
        visible.select("file_path").distinct()
        .select(hour_of_path(F.col("file_path")).alias("hour"))
        .filter(F.col("hour").isNotNull())
        .distinct()
    )
    folders = backfill_plan.backfill_language_reports(
        spark, hourly_requests_by_language(spark, tables_dir), base, f"{base}/_stage", hours
    )
    return backfill_plan.read_backfill(spark, folders)


def withdraw_bad_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all page views, then withdraw the deliveries whose declared line count is wrong;
    the hourly language totals that change."""
    store = new_work_dir(spark, "pageviews")
    withdraw_plan.store_copies(spark, _landed(spark, tables_dir), store)
    bad = delivery_line_count_check(spark, tables_dir).where("declared is not null")
    return withdraw_plan.changed_hours(spark, store, *withdraw_plan.withdraw(spark, bad, store))


# Projects that joined the site codes after the first ten: name and site-code extension.
NEW_PROJECTS = (("WIKIVOYAGE", "voy"), ("WIKIPEDIA_ZERO", "zero"))


def reprocess_rejects_new_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store totals and rejected lines, then accept the rejects whose project has since become
    known; the new totals, with what came out of the rejects."""
    store = new_work_dir(spark, "judged")
    run = f"{store}/_run"
    jobs_plan.write_snapshot(jobs_plan.classified_landed(_landed(spark, tables_dir)), run)
    rejudge_plan.store_run(spark, jobs_plan.read_snapshot(spark, run), store)
    version = rejudge_plan.judge_again(spark, store, NEW_PROJECTS)
    return version_plan.read_version(spark, store, version, "totals", rejudge_plan.TOTALS)


def page_dimension_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the first week's hourly traffic, then the rest, giving every page a lasting id; each
    page with its stored hours and requests."""
    store = new_work_dir(spark, "page-traffic")
    landed, first = _landed(spark, tables_dir), hour_of_path(F.col("file_path")) < utc_instant(*WEEK2_START)
    # The hour is in the file's name, so each load parses only its own lines.
    for load, chosen in ((1, first), (2, ~first)):
        views = parse_ops.hourly_pageviews(landed.where(chosen), [*page_ops.PAGE, "request_count"])
        version = dimension_plan.load_hours(spark, page_ops.page_hourly_series(views), store, load)
    return dimension_plan.page_totals(spark, store, version)


def daily_page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every day's page views as one row per page with its 24 hourly counts."""
    store = new_work_dir(spark, "daily-archive")
    columns = ["language", "project", "page_title", "request_count", "content_size"]
    daily_plan.archive_days(spark, _hourly_views(spark, tables_dir, columns), store)
    return daily_plan.read_days(spark, store)


def publish_each_hour_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the language report without extra copies of an hour's file; its totals, with the
    requests that the copies held."""
    base = _report_base(spark, "hours-once")
    run, left_out = once_plan.publish_once(spark, jobs_plan.classified_landed(_landed(spark, tables_dir)), base)
    published = _published_totals(spark, run.path, run.report)
    return (
        published.join(left_out, "language", "full_outer")
        .na.fill(0, ["total_requests", "left_out_requests"])
        .select("language", "total_requests", "left_out_requests")
    )


# Fraction and seed of the exploration sample of accepted lines.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20300301


def approx_distinct_pages_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct pages per language (HyperLogLog++)."""
    return approx_ops.approx_distinct_pages_by_language(
        _views(spark, tables_dir, ["language", "project", "page_title"])
    )


def approx_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages carrying at least a thousandth of all requests."""
    return approx_ops.approx_top_pages(
        _views(spark, tables_dir, ["language", "project", "page_title", "request_count"])
    )


def approx_request_quantiles_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of per-line requests per project."""
    return approx_ops.approx_request_quantiles_by_project(
        _views(spark, tables_dir, ["project", "request_count"])
    )


def sample_accepted_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible one-percent sample of accepted page views."""
    return approx_ops.sample_lines(_views(spark, tables_dir), SAMPLE_FRACTION, SAMPLE_SEED)


def decoded_title_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per page with percent escapes decoded."""
    return title_ops.decoded_title_totals(
        _views(spark, tables_dir, ["language", "project", "page_title", "request_count"])
    )


def requests_by_namespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's requests split into articles and other kinds of pages."""
    return title_ops.requests_by_namespace(decoded_title_totals(spark, tables_dir))


def misspelled_title_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages one character away from a page of the same site that is requested far more often."""
    return misspelling_ops.misspelled_titles(decoded_title_totals(spark, tables_dir))


def pages_covering_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of a language's busiest pages cover 50, 90 and 99 percent of its requests."""
    return page_ops.pages_covering_traffic(
        _views(spark, tables_dir, ["language", "project", "page_title", "request_count"])
    )


def restate_spaced_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each site's requests if spaces inside titles belonged to the title."""
    return respaced_ops.restate_spaced_titles(_landed(spark, tables_dir))


def repeated_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of files that share at least half of the smaller one's lines."""
    work = new_work_dir(spark, "file-contents")
    return content_plan.repeated_contents(spark, scan_visible_lines(spark, tables_dir), work)


def hourly_totals_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the landed lines to a store in three runs; every version of the hourly language totals."""
    store = new_work_dir(spark, "totals-history")
    landed, received = _landed(spark, tables_dir), F.col("received_at")
    second, third = utc_instant(*WEEK2_START), utc_instant(*RESTATE_CUTOFF)
    for since_last in (received < second, (received >= second) & (received < third), received >= third):
        change_plan.add_landed(spark, landed.where(since_last), store)
    return change_plan.read_history(spark, store)


def split_dumps_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the dumps' lines apart for each language and project; what each site holds."""
    store = new_work_dir(spark, "sites")
    site_plan.split_by_site(spark, _landed(spark, tables_dir), store)
    return site_plan.site_summaries(spark, store)


def title_unicode_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages whose raw titles differ only in Unicode composition."""
    return title_ops.title_unicode_variants(
        _views(spark, tables_dir, ["language", "project", "page_title", "request_count"])
    )


def kmeans_language_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages clustered by the shape of their daily traffic cycle."""
    return profile_ops.kmeans_language_profiles(hourly_requests_by_language(spark, tables_dir))


def forecast_next_day_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's requests forecast for the day after the span."""
    return profile_ops.forecast_next_day(hourly_requests_by_language(spark, tables_dir))


def _stream_tally(spark: SparkSession, tables_dir: str, tally, label: str) -> DataFrame:
    """Run a streaming tally over the landed lines, then restart it from its
    checkpoint (which finds nothing new) and return the totals.

    The table may be one file or a folder of part files, of which a batch takes
    up to 1,000.
    """
    work = new_work_dir(spark, label)
    table = tables.table_path(tables_dir, tables.LANDED_LINES)
    if FileOps(spark, table).is_folder(table):
        stream = stream_jobs.landed_stream(spark, table, "*.parquet", files_per_batch=1000)
    else:
        stream = stream_jobs.landed_stream(spark, tables_dir, f"{tables.LANDED_LINES}.parquet")
    for _ in range(2):
        query = stream_tally.start(spark, stream, f"{work}/state", f"{work}/checkpoint", tally)
        query.awaitTermination()
    return stream_tally.latest_totals(spark, f"{work}/state", tally)


def streaming_language_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language totals kept up to date from the landed lines read as a stream."""
    return _stream_tally(spark, tables_dir, stream_jobs.LANGUAGE_TOTALS, "stream-language-totals")


def streaming_hourly_windows_late_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly language totals by file hour, closing each hour a day after it ends."""
    return _stream_tally(
        spark, tables_dir, stream_jobs.HOURLY_WITH_LATE_CUTOFF, "stream-hourly-late"
    )


def streaming_reject_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per landing hour and reason, from the stream."""
    return _stream_tally(spark, tables_dir, stream_jobs.REJECT_MONITOR, "stream-rejects")
