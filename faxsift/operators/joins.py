"""Joins whose probe side has a few very frequent keys.

Every school under a district host visits the same root-path pages, so a
handful of lookup keys (and their fetch ids) can carry a large share of all
visits. A shuffle join sends each of those keys to one task. Here the keys
holding more than ``share`` of the probe side's rows are found first: there
are at most ``1 / share`` of them, so the list is small by construction and
is brought to the driver. The matching rows of the (key-unique) build side
are then at most that many and are broadcast to the hot probe rows wherever
they are; all other rows take an ordinary shuffle join. The two parts are
disjoint and together give exactly the plain join. With no hot key the plain
join is used as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_SHARE = 0.01


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Non-null values of ``key`` on more than ``share`` of the rows (at most ``1 / share`` values)."""
    total = df.count()
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    return [r[0] for r in counts.filter(F.col("_rows") > F.lit(share * total)).select(key).collect()]


def join_hot_aware(probe: DataFrame, probe_key: str, build: DataFrame, build_key: str,
                   condition: Column, how: str = "left", share: float = HOT_SHARE) -> DataFrame:
    """``probe.join(build, condition, how)`` with the hot probe keys broadcast.

    ``build`` must hold at most one row per ``build_key``, and ``condition``
    must include ``probe[probe_key] == build[build_key]``. ``how`` is
    'inner' or 'left'.
    """
    hot = hot_keys(probe, probe_key, share)
    if not hot:
        return probe.join(build, condition, how)
    is_hot = F.col(probe_key).isin(hot)
    hot_build = build.filter(F.col(build_key).isin(hot))
    hot_part = probe.filter(is_hot).join(F.broadcast(hot_build), condition, how)
    cold_part = probe.filter(~F.coalesce(is_hot, F.lit(False))).join(build, condition, how)
    return hot_part.unionByName(cold_part)
