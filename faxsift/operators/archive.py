"""An archive of stored responses that keeps each distinct page body once.

Layout under the archive's root folder, one pair of folders per addition:

    log/ID      the added fetches without their bodies, with each body's digest
    bodies/ID   the bodies that no earlier addition had, by digest

An addition counts once its log is complete. One that dies before that is
never read, and adding the same fetches again changes nothing. Only one
addition may run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faxsift.functions.urls import lookup_key
from faxsift.operators.fetches import fetch_dedup
from faxsift.sources.tables import finished_folders


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(*[f"{root}/{table}/{name}" for name in finished_folders(spark, f"{root}/log")])


def add_fetches(fetches: DataFrame, root: str) -> None:
    """Add fetches to the archive, storing only bodies that it does not have yet."""
    spark = fetches.sparkSession
    rows = fetches.withColumn("body_id", F.sha2("html", 256)).withColumn("chars", F.length("html").cast("bigint"))
    log = fetch_dedup(rows.drop("html")).drop("copies")
    bodies = rows.filter("html IS NOT NULL").select("body_id", "html").dropDuplicates(["body_id"])
    if finished_folders(spark, f"{root}/log"):
        log = log.join(_read(spark, root, "log").select("fetch_id"), "fetch_id", "left_anti")
        bodies = bodies.join(_read(spark, root, "bodies").select("body_id"), "body_id", "left_anti")
    name = uuid.uuid4().hex
    bodies.write.parquet(f"{root}/bodies/{name}")
    log.write.parquet(f"{root}/log/{name}")


def rebuild_fetches(spark: SparkSession, root: str) -> DataFrame:
    """Every archived fetch with its body, as it was added."""
    return _read(spark, root, "log").join(_read(spark, root, "bodies"), "body_id", "left").drop("body_id", "chars")


def lost_fetches(fetches: DataFrame, root: str) -> DataFrame:
    """fetch_id of the given fetches that the archive does not give back with all columns unchanged."""
    values = [value for c in fetches.columns for value in (F.col(c), F.col(c).isNull())]
    digest = lambda rows: rows.select("fetch_id", F.xxhash64(*values).alias("digest"))
    back = digest(rebuild_fetches(fetches.sparkSession, root))
    return digest(fetches).join(back, ["fetch_id", "digest"], "left_anti").select("fetch_id").distinct()


def archived_bodies(spark: SparkSession, root: str) -> DataFrame:
    """(first_fetch_id, fetches, urls, chars) of every distinct body in the archive."""
    return _read(spark, root, "log").filter("body_id IS NOT NULL").groupBy("body_id", "chars").agg(
        F.min("fetch_id").alias("first_fetch_id"), F.count(F.lit(1)).alias("fetches"),
        F.count_distinct(lookup_key(F.col("url"))).alias("urls"),
    ).select("first_fetch_id", "fetches", "urls", "chars")
