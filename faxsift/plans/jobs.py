"""Batch jobs that write their tables: what a scheduler runs.

Each job reads its inputs from the paths it is given, computes with the
same plans as the catalog queries, and writes Parquet output to
new folders. Roster input may be Parquet or headed CSV; the website
column is checked before any work starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faxsift.operators import fetches as fx
from faxsift.operators import roster as rost
from faxsift.operators.ordering import with_position
from faxsift.plans import followup, history
from faxsift.plans import outputs as out
from faxsift.plans.crawl import REPORT_COLUMNS, CrawlRun
from faxsift.plans.export import CSV_COLUMNS
from faxsift.session import stage_table
from faxsift.sources.csv_files import SEED_COLUMN, load_roster_csv, read_headed_csv, read_report_csv, write_report_csv


def read_roster(spark: SparkSession, path: str, website_column: str = "website") -> DataFrame:
    """Roster rows from Parquet, or from headed CSV when ``path`` ends in '.csv'.

    Fails, naming the columns found, when ``website_column`` is missing.
    CSV rows without a ``roster_id`` column are numbered in file order.
    """
    if not path.rstrip("/").endswith(".csv"):
        raw = spark.read.parquet(path)
        if website_column not in raw.columns:
            raise ValueError(f"roster has no {website_column!r} column; columns found: {raw.columns}")
        return raw.withColumnRenamed(website_column, "website") if website_column != "website" else raw
    raw = read_headed_csv(spark, path, website_column).withColumnRenamed(website_column, "website")
    if "roster_id" in raw.columns:
        return raw.withColumn("roster_id", F.col("roster_id").cast("bigint")).drop("_file", "_block", "_line")
    numbered = with_position(raw.select("website", "_file", "_block", "_line"),
                             [F.col("_file"), F.col("_block"), F.col("_line")], "roster_id")
    return numbered.select("roster_id", "website", F.lit("").alias("list_name"))


def report_job(spark: SparkSession, roster_path: str, fetches_path: str, report_out: str, summary_out: str,
               website_column: str = "website", as_of=None, csv_out: str | None = None,
               progress_out: str | None = None) -> DataFrame:
    """Write the site report (sorted by roster_id) and its run summary; returns the written report.

    ``csv_out`` also gets the report as headed CSV in roster order, and
    ``progress_out`` the running counts at every checkpoint.
    """
    roster = read_roster(spark, roster_path, website_column)
    run = CrawlRun(roster, spark.read.parquet(fetches_path), as_of=as_of)
    run.report.select(*REPORT_COLUMNS).orderBy("roster_id").write.parquet(report_out)
    report = spark.read.parquet(report_out)
    out.run_summary(report).write.parquet(summary_out)
    if csv_out:
        write_report_csv(report, csv_out, CSV_COLUMNS)
    if progress_out:
        out.running_counts(report).write.parquet(progress_out)
    return report


def file_report_job(spark: SparkSession, roster_files: str, fetches_path: str, out_dir: str,
                    website_column: str = SEED_COLUMN) -> DataFrame:
    """Report on every line of headed roster CSV files; returns the written report, numbered in file order.

    Writes ``report`` (headed CSV in file order), ``progress`` (running counts at
    every checkpoint) and ``totals`` under ``out_dir``. A file without the website
    column stops the job before anything is written.
    """
    lines = load_roster_csv(spark, roster_files, website_column).withColumnRenamed("row_no", "roster_id")
    report = stage_table(CrawlRun(lines, spark.read.parquet(fetches_path)).report, "report")
    write_report_csv(report, f"{out_dir}/report", CSV_COLUMNS)
    out.running_counts(report).write.parquet(f"{out_dir}/progress")
    out.run_summary(report).write.parquet(f"{out_dir}/totals")
    written = read_report_csv(spark, f"{out_dir}/report", CSV_COLUMNS)
    return written.select(F.col("position").alias("row_no"), *CSV_COLUMNS)


def send_list_job(spark: SparkSession, roster_path: str, fetches_path: str, verifications_path: str,
                  send_out: str) -> DataFrame:
    """Write the one line to fax for every roster row."""
    run = CrawlRun(read_roster(spark, roster_path), spark.read.parquet(fetches_path))
    lines = followup.fax_send_list(run, spark.read.parquet(verifications_path))
    lines.write.parquet(send_out)
    return spark.read.parquet(send_out)


def crawl_plan_job(spark: SparkSession, roster_path: str, fetches_path: str, plan_out: str,
                   pause_ms: int = followup.PAUSE_MS) -> DataFrame:
    """Write the pages to fetch in the next crawl, in order per host."""
    run = CrawlRun(read_roster(spark, roster_path), spark.read.parquet(fetches_path))
    followup.next_crawl_plan(run, pause_ms).write.parquet(plan_out)
    return spark.read.parquet(plan_out)


def snapshot_job(spark: SparkSession, fetches_path: str, snapshot_out: str, as_of=None) -> DataFrame:
    """Write the one-response-per-lookup-key snapshot."""
    fx.fetch_snapshot(spark.read.parquet(fetches_path), as_of).write.parquet(snapshot_out)
    return spark.read.parquet(snapshot_out)


def fetch_dedup_job(spark: SparkSession, fetches_path: str, dedup_out: str) -> DataFrame:
    """Write the fetch table with each fetch_id once and its copy count."""
    fx.fetch_dedup(spark.read.parquet(fetches_path)).write.parquet(dedup_out)
    return spark.read.parquet(dedup_out)


def page_hits_job(spark: SparkSession, roster_path: str, fetches_path: str, hits_out: str) -> DataFrame:
    """Write every usable snapshot page's accepted fax hits."""
    run = CrawlRun(read_roster(spark, roster_path), spark.read.parquet(fetches_path))
    out.page_faxes(run).write.parquet(hits_out)
    return spark.read.parquet(hits_out)


def roster_validation_job(spark: SparkSession, roster_path: str, usable_out: str, quarantine_out: str,
                          website_column: str = "website") -> tuple[DataFrame, DataFrame]:
    """Write usable start URLs and, separately, the quarantined rows with their reason."""
    checked = rost.roster_validation(read_roster(spark, roster_path, website_column))
    checked.filter("usable").select("roster_id", "normalized").write.parquet(usable_out)
    checked.filter("NOT usable").select("roster_id", "normalized", "reason").write.parquet(
        quarantine_out
    )
    return spark.read.parquet(usable_out), spark.read.parquet(quarantine_out)


def snapshot_gaps_job(spark: SparkSession, roster_path: str, fetches_path: str, gaps_out: str) -> DataFrame:
    """Write the URLs the report needs that have no stored response, for the fetcher."""
    run = CrawlRun(read_roster(spark, roster_path), spark.read.parquet(fetches_path))
    out.snapshot_gaps(run).write.parquet(gaps_out)
    return spark.read.parquet(gaps_out)


def resume_frontier_job(spark: SparkSession, roster_path: str, fetches_path: str, batches_path: str,
                        frontier_out: str) -> DataFrame:
    """Write the pages a stopped crawl still has to fetch."""
    roster = read_roster(spark, roster_path)
    run = CrawlRun(roster, spark.read.parquet(fetches_path))
    usable = rost.roster_validation(roster).filter("usable")
    pages = history.resume_frontier(run, spark.read.parquet(batches_path), usable)
    pages.write.parquet(frontier_out)
    return spark.read.parquet(frontier_out)
