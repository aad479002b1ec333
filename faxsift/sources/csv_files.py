"""Headed CSV files in and out: the roster list and the report export.

The dialect is the one common CSV readers and writers share: ',' between
fields, '"' around fields that need it, a quote inside a field doubled,
empty strings written bare, and spaces at either end of a field kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from faxsift.operators.ordering import with_position

SEED_COLUMN = "WEBSITE"

# Reader and writer options of the shared dialect.
CSV_DIALECT = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_headed_csv(spark: SparkSession, path: str, column: str) -> DataFrame:
    """All rows of the headed CSV files under ``path``, each file by its own header.

    Columns are matched by name, case-sensitively, and read as strings; a column that
    a file lacks is null there. A file without ``column`` fails the load with the
    header names found. ``_file``, ``_block`` and ``_line`` give the file order.

    Quoted cells may hold line breaks, so each file is read whole by one
    task; roster lists are small next to the crawl.
    """
    reader = lambda: spark.read.options(**CSV_DIALECT).option("multiLine", "true").option("mode", "PERMISSIVE")
    files = spark.read.format("binaryFile").load(path).select("path").collect()
    tables = []
    for file in sorted(r["path"] for r in files) or [path]:
        names = reader().csv(file).columns
        if column not in names:
            raise ValueError(f"column {column!r} not found in roster CSV {file}; columns found: {names}")
        schema = StructType([StructField(n, StringType(), True) for n in names])
        tables.append(reader().schema(schema).csv(file).select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_line"),
        ))
    return reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), tables)


def load_roster_csv(spark: SparkSession, path: str, column: str = SEED_COLUMN) -> DataFrame:
    """(row_no, website) for every data row of headed roster CSV files.

    Files are read by ``read_headed_csv``. Completely empty lines are skipped; an
    empty cell reads as null; white space inside a cell is kept. ``row_no`` counts
    rows 1, 2, ... in file order (files in path order), densely.
    """
    raw = read_headed_csv(spark, path, column).select(F.col(column).alias("website"), "_file", "_block", "_line")
    numbered = with_position(raw, [F.col("_file"), F.col("_block"), F.col("_line")], "row_no")
    return numbered.select("row_no", "website")


def write_report_csv(report: DataFrame, path: str, columns: tuple[str, ...], order: str = "roster_id") -> None:
    """Write a headed CSV of ``columns`` to the new folder ``path``, sorted by ``order``.

    The global sort range-partitions rows, so part files in name order hold
    the rows in ``order``. Every part file starts with the header line.
    """
    (
        report.orderBy(order)
        .select(*columns)
        .write.options(**CSV_DIALECT)
        .option("emptyValue", "")
        .option("quoteAll", "false")
        .csv(path)
    )


def read_report_csv(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    """Read an exported report back in file order; ``position`` numbers its rows.

    Empty fields read back as '' (the export writes no nulls).
    """
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    raw = (
        spark.read.options(**CSV_DIALECT)
        .option("multiLine", "true")
        .option("nullValue", None)
        .option("emptyValue", "")
        .schema(schema)
        .csv(path)
        .select(
            *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns],
            F.col("_metadata.file_name").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_line"),
        )
    )
    return with_position(raw, [F.col("_file"), F.col("_block"), F.col("_line")]).drop("_file", "_block", "_line")
