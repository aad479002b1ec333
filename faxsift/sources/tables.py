"""Reading the crawl's Parquet tables by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("site_roster", "crawl_fetches", "crawl_batches", "fax_verifications")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def finished_folders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the tables under ``folder`` whose write finished (their success marker exists)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    parent = path(folder)
    files = parent.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(parent):
        return []
    tables = [status.getPath() for status in files.listStatus(parent) if status.isDirectory()]
    return sorted(table.getName() for table in tables if files.exists(path(table, "_SUCCESS")))
