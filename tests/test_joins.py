"""The hot-key-aware join gives exactly the plain join."""

from __future__ import annotations

from pyspark.sql import functions as F

from faxsift.operators.joins import hot_keys, join_hot_aware


def test_hot_aware_join_equals_plain_join(spark):
    # Made-up rows for the test. Key 1 holds half of the probe rows, key None some more, the rest are spread.
    probe_rows = [(i, 1) for i in range(500)] + [(500 + i, None) for i in range(20)] + [(1000 + i, i % 300) for i in range(480)]
    probe = spark.createDataFrame(probe_rows, "pid long, k long")
    build = spark.createDataFrame([(k, f"v{k}") for k in range(0, 250)], "bk long, v string")
    assert sorted(hot_keys(probe, "k")) == [1]
    for how in ("left", "inner"):
        cond = F.col("k") == F.col("bk")
        want = sorted(tuple(r) for r in probe.join(build, cond, how).collect())
        got = sorted(tuple(r) for r in join_hot_aware(probe, "k", build, "bk", cond, how).collect())
        assert got == want
