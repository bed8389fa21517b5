"""Judging stored rejected lines again once more projects are known.

The store holds the totals by language and project and the rejected lines, which together
account for every line.  When site-code extensions join the list of projects, only stored
rejects with one of these are read and judged by all rules.  Lines accepted now leave the
rejects and join the totals in the same step, so no line is ever counted twice or lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pagetally.functions.projects import PROJECTS
from pagetally.functions.sums import checked_sum
from pagetally.operators.parse import accepted, classify, parsed_folder_lines_sql
from pagetally.plans.jobs import Snapshot
from pagetally.plans.versions import Version, commit, current_version, read_version, write_parts

TOTALS = "language string, project string, total_requests bigint, recovered_lines bigint, recovered_requests bigint"
REJECTS = "file_path string, byte_offset bigint, value string, reason string"


def store_run(spark: SparkSession, run: Snapshot, store: str) -> Version:
    """Start a store from the totals and rejected lines of a report run."""
    none = F.lit(0).cast("bigint")
    totals = run.pair_totals.withColumns({"recovered_lines": none, "recovered_requests": none})
    rejects = run.rejects.select("file_path", "byte_offset", "value", "reason")
    parts = {
        "totals": write_parts(totals, F.lit("all"), store, "totals"),
        "rejects": write_parts(rejects, F.col("reason"), store, "rejects"),
    }
    return commit(spark, store, current_version(spark, store), parts)


def judge_again(spark: SparkSession, store: str, added: Sequence[tuple[str, str]]) -> Version:
    """Accept stored rejects whose project is in `added`, pairs of (name, site-code extension).

    A line that breaks a later rule stays rejected, now for that reason.  Without such lines,
    as in a second run, nothing changes.
    """
    before = current_version(spark, store)
    unknown = read_version(spark, store, before, "rejects", REJECTS, ["unknown_project"])
    judged = classify(unknown.drop("reason"), [*PROJECTS, *added])
    if judged.where("reason is null or reason != 'unknown_project'").isEmpty():
        return before
    columns = [x.split()[0] for x in REJECTS.split(", ")]
    rejects = write_parts(judged.where("reason is not null").select(columns), F.col("reason"), store, "rejects")
    # Lines now refused for another reason join those already stored under it.
    changed = {k: [*before.parts("rejects").get(k, []), *v] for k, v in rejects.items()}
    changed["unknown_project"] = rejects.get("unknown_project", [])

    requests = F.col("request_count")
    fresh = accepted(judged).select(
        "language", "project", requests.alias("total_requests"), F.lit(1).cast("bigint"), requests
    )
    values = ("total_requests", "recovered_lines", "recovered_requests")
    totals = (
        read_version(spark, store, before, "totals", TOTALS)
        .unionAll(fresh)
        .groupBy("language", "project")
        .agg(*[checked_sum(x).alias(x) for x in values])
    )
    return commit(
        spark, store, before, {"totals": write_parts(totals, F.lit("all"), store, "totals"), "rejects": changed}
    )


# Reference SQL (DuckDB dialect) for the totals once the extensions voy and zero are known, from
# one pass over all lines; tests compare it with the stored totals.
REPROCESS_REJECTS_SQL = parsed_folder_lines_sql().replace(
    "WHEN 'w' THEN 'MEDIAWIKI' END", "WHEN 'w' THEN 'MEDIAWIKI' WHEN 'voy' THEN 'WIKIVOYAGE' WHEN 'zero' THEN 'WIKIPEDIA_ZERO' END"
) + """
SELECT language, project, CAST(SUM(request_count) AS BIGINT) AS total_requests,
       CAST(COUNT(*) FILTER (WHERE project IN ('WIKIVOYAGE', 'WIKIPEDIA_ZERO')) AS BIGINT) AS recovered_lines,
       CAST(COALESCE(SUM(request_count) FILTER (WHERE project IN ('WIKIVOYAGE', 'WIKIPEDIA_ZERO')), 0) AS BIGINT)
         AS recovered_requests
FROM pageviews GROUP BY language, project
"""
