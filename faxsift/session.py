"""Spark session settings suited to the crawl jobs."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution for runtime join choice,
# partition coalescing and skew splitting; UTC so timestamps print alike
# everywhere; Arrow for the Python parsing step; RocksDB for streaming state
# (the de-duplicating ingest keeps every fetch_id it has seen).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.driver.memory": "16g",
    "spark.sql.maxPlanStringLength": "100000",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


# Folders that stage_table made in this process.
_STAGED: list[str] = []


def build_session(master: str | None = None, shuffle_partitions: int | None = None, **conf) -> SparkSession:
    """A session with the job settings; arguments override them.

    Under ``spark-submit`` the submitted settings stay as they are, and the job
    settings only fill in what was left open. Otherwise the session runs on
    ``local[*]`` with 8 shuffle partitions unless told differently.
    """
    builder = SparkSession.builder.appName("faxsift")
    settings = {k.replace("__", "."): str(v) for k, v in conf.items()}
    if master:
        settings["spark.master"] = master
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    submitted = "PYSPARK_GATEWAY_PORT" in os.environ  # set by spark-submit for the program it runs
    if not submitted:
        settings = DEFAULT_CONF | {"spark.master": "local[*]", "spark.sql.shuffle.partitions": "8"} | settings
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if submitted:
        given = spark.sparkContext.getConf()
        for key, value in DEFAULT_CONF.items():
            if not given.contains(key) and spark.conf.isModifiable(key):
                spark.conf.set(key, value)
    spark.sparkContext.setLogLevel("ERROR")
    _ship_package(spark)
    return spark


def _ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, which may not find it on their own path."""
    package = os.path.dirname(os.path.abspath(__file__))
    sent = {os.path.basename(path) for path in spark.sparkContext.listFiles}
    if "faxsift.zip" not in sent and os.path.isdir(package):  # no folder: it came with --py-files
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="faxsift-code-"), "faxsift"), "zip",
                                      os.path.dirname(package), os.path.basename(package))
        spark.sparkContext.addPyFile(archive)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a fresh local one when unset and Spark runs locally.

    Jobs that write intermediate or output tables without an explicit path
    put them under this folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="faxsift-"))
    return spark.sparkContext.getCheckpointDir()


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Used for intermediate tables that several later steps read: the written
    table survives lost executors (unlike cached blocks), cuts the lineage
    so plans stay small, and gives the optimizer its real size. Each call
    writes to a new folder, so nothing existing is overwritten.
    """
    spark = df.sparkSession
    folder = f"{shared_dir(spark).rstrip('/')}/stage-{uuid.uuid4().hex}"
    _STAGED.append(folder)
    df.write.mode("errorifexists").parquet(f"{folder}/{label}")
    return spark.read.parquet(f"{folder}/{label}")


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that are staged inside the block when it ends.

    For jobs that write their results elsewhere: a DataFrame that still reads a
    staged table cannot be used afterwards.
    """
    before = len(_STAGED)
    try:
        yield
    finally:
        for folder in _STAGED[before:]:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        del _STAGED[before:]
