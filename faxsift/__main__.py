"""Command line for the batch jobs: ``python -m faxsift <job> ...``.

Examples::

    python -m faxsift report --roster roster.parquet --fetches crawl_fetches.parquet \
        --report-out out/report --summary-out out/summary
    python -m faxsift gaps --roster roster.csv --fetches crawl_fetches.parquet --out out/gaps

Spark settings come from ``spark-submit`` or the environment; with no
master configured the jobs run on ``local[*]``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from faxsift.operators.archive import add_fetches
from faxsift.plans import jobs
from faxsift.session import build_session, temporary_stages


def _run(spark: SparkSession, a: argparse.Namespace) -> None:
    if a.job == "report":
        jobs.report_job(spark, a.roster, a.fetches, a.report_out, a.summary_out, a.website_column, a.as_of,
                        a.csv_out, a.progress_out)
    elif a.job == "file-report":
        jobs.file_report_job(spark, a.roster, a.fetches, a.out, a.website_column)
    elif a.job == "send-list":
        jobs.send_list_job(spark, a.roster, a.fetches, a.verifications, a.out)
    elif a.job == "crawl-plan":
        jobs.crawl_plan_job(spark, a.roster, a.fetches, a.out, a.pause_ms)
    elif a.job == "archive":
        add_fetches(spark.read.parquet(a.fetches), a.archive)
    elif a.job == "snapshot":
        jobs.snapshot_job(spark, a.fetches, a.out, a.as_of)
    elif a.job == "dedup":
        jobs.fetch_dedup_job(spark, a.fetches, a.out)
    elif a.job == "page-hits":
        jobs.page_hits_job(spark, a.roster, a.fetches, a.out)
    elif a.job == "validate-roster":
        jobs.roster_validation_job(spark, a.roster, a.usable_out, a.quarantine_out, a.website_column)
    elif a.job == "gaps":
        jobs.snapshot_gaps_job(spark, a.roster, a.fetches, a.out)
    elif a.job == "resume":
        jobs.resume_frontier_job(spark, a.roster, a.fetches, a.batches, a.out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="faxsift", description="Fax-number crawl report jobs.")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("report", help="site report and run summary")
    p.add_argument("--roster", required=True)
    p.add_argument("--fetches", required=True)
    p.add_argument("--report-out", required=True)
    p.add_argument("--summary-out", required=True)
    p.add_argument("--website-column", default="website")
    p.add_argument("--as-of", default=None, help="count only fetches landed by this timestamp")
    p.add_argument("--csv-out", default=None, help="also write the report as headed CSV in roster order")
    p.add_argument("--progress-out", default=None, help="also write the running counts at every checkpoint")

    p = sub.add_parser("file-report", help="roster CSV files in; CSV report, progress counts and totals out")
    p.add_argument("--roster", required=True, help="a file, a folder or a pattern of headed CSV files")
    p.add_argument("--fetches", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--website-column", default="WEBSITE")

    p = sub.add_parser("send-list", help="the one line to fax for every roster row")
    p.add_argument("--roster", required=True)
    p.add_argument("--fetches", required=True)
    p.add_argument("--verifications", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("crawl-plan", help="pages to fetch in the next crawl, in order per host")
    p.add_argument("--roster", required=True)
    p.add_argument("--fetches", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--pause-ms", type=int, default=500)

    p = sub.add_parser("archive", help="add fetches to an archive that keeps each page body once")
    p.add_argument("--fetches", required=True)
    p.add_argument("--archive", required=True)

    p = sub.add_parser("snapshot", help="one stored response per lookup key")
    p.add_argument("--fetches", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--as-of", default=None)

    p = sub.add_parser("dedup", help="fetch table without redelivered copies")
    p.add_argument("--fetches", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("page-hits", help="accepted fax hits of every usable page")
    p.add_argument("--roster", required=True)
    p.add_argument("--fetches", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("validate-roster", help="usable start URLs and quarantined rows")
    p.add_argument("--roster", required=True)
    p.add_argument("--usable-out", required=True)
    p.add_argument("--quarantine-out", required=True)
    p.add_argument("--website-column", default="website")

    p = sub.add_parser("gaps", help="needed URLs with no stored response")
    p.add_argument("--roster", required=True)
    p.add_argument("--fetches", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("resume", help="pages a stopped crawl still has to fetch")
    p.add_argument("--roster", required=True)
    p.add_argument("--fetches", required=True)
    p.add_argument("--batches", required=True)
    p.add_argument("--out", required=True)

    a = parser.parse_args(argv)
    spark = build_session()
    with temporary_stages(spark):
        _run(spark, a)


if __name__ == "__main__":
    main()
