"""Command line for the report jobs.

    spark-submit --py-files pagetally.zip pagetally/__main__.py \\
        --report lang_page_count --input '/wikidata/pageviews/*' --output-base /wikidata/output/

``--report all`` runs both reports from one read of the input, the language
report first, stopping at the first failure.  A failed run exits non-zero and
leaves the current reports as they were.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from pagetally.plans import jobs
from pagetally.plans.publish import DEFAULT_OUTPUT_BASE
from pagetally.plans.reports import REPORTS
from pagetally.sources.dumpfiles import DEFAULT_INPUT_GLOB


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="pagetally", description=__doc__.splitlines()[0])
    parser.add_argument("--report", choices=[*REPORTS, "all"], default="all")
    parser.add_argument("--input", default=DEFAULT_INPUT_GLOB, help="file, folder or glob of dumps")
    parser.add_argument("--output-base", default=DEFAULT_OUTPUT_BASE)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"pagetally-{args.report}").getOrCreate()
    if args.report == "all":
        runs = jobs.run_all_reports(spark, args.input, args.output_base)
    else:
        runs = [jobs.run_report(spark, args.report, args.input, args.output_base)]
    for run in runs:
        print(f"{run.report}: published {run.path}; archived previous as {run.archive}; refused lines in {run.snapshot}")


if __name__ == "__main__":
    main()
