"""Exporting the site report as a headed CSV and checking it reads back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faxsift.operators.ordering import with_position
from faxsift.sources.csv_files import read_report_csv, write_report_csv

CSV_COLUMNS = ("website", "site_title", "fax_numbers", "found_on", "errors")


def report_csv_export(report: DataFrame, path: str) -> DataFrame:
    """Write the report's five columns to the new folder ``path`` in roster order, then read them back.

    The returned rows are the file's rows, each with the roster_id at the
    same position of the roster order, so a reader can check the round trip.
    """
    write_report_csv(report, path, CSV_COLUMNS)
    spark = report.sparkSession
    back = read_report_csv(spark, path, CSV_COLUMNS)
    ids = with_position(report.select("roster_id"), [F.col("roster_id")])
    return back.join(ids, "position", "inner").select("roster_id", *CSV_COLUMNS)
