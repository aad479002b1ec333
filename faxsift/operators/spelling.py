"""Websites that never answer, and the answering hosts they may have meant.

Two names are at most two edits apart only if some string comes from both by
deleting at most two characters. So every host is filed under all its versions with up
to two characters deleted, and only hosts that meet there are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faxsift.functions.urls import host_key
from faxsift.operators.roster import roster_validation
from faxsift.session import stage_table

MOST_EDITS = 2
# No longer host name can be looked up, so none can answer.
LONGEST_HOST = 253


def shortened(name: str) -> Column:
    """Hashes of a column's text with zero, one or two characters deleted."""
    less = lambda text: f"transform(sequence(1, length({text})), i -> concat(left({text}, i - 1), substring({text}, i + 1)))"
    once = f"array_distinct({less(name)})"
    twice = f"flatten(transform(filter({once}, t -> t <> ''), t -> {less('t')}))"
    return F.expr(f"array_distinct(transform(concat(array({name}), {once}, {twice}), t -> xxhash64(t)))")


def website_typo_hints(roster: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per silent host of the roster, the nearest answering hosts within two edits (all of them on a tie).

    A host answers if any stored fetch of it has a status. It is silent if it was
    fetched and never answered. 'www.' and letter case don't matter.
    """
    hosts = stage_table(
        fetches.select(host_key(F.col("url")).alias("host"), F.col("status").isNotNull().alias("answered"))
        .filter("host <> ''").groupBy("host").agg(F.max("answered").alias("answered")), "hosts")
    listed = (
        roster_validation(roster).filter("usable").groupBy(host_key(F.col("normalized")).alias("host_key"))
        .agg(F.count(F.lit(1)).alias("sites"))
    )
    silent = listed.join(hosts.filter("NOT answered"), F.col("host_key") == F.col("host")).select("host_key", "sites")
    silent = silent.filter(F.length("host_key") <= LONGEST_HOST + MOST_EDITS)
    answering = hosts.filter("answered").filter(F.length("host") <= LONGEST_HOST).select(F.col("host").alias("suggestion"))
    # A host has hundreds of shortened versions, which the sizes known before the join leave out. Without the hint,
    # Spark would send all those of the answering hosts to every executor.
    near = (
        silent.withColumn("short", F.explode(shortened("host_key")))
        .join(answering.withColumn("short", F.explode(shortened("suggestion"))).hint("merge"), "short")
        .select("host_key", "sites", "suggestion").distinct()
        .withColumn("edits", F.levenshtein("host_key", "suggestion")).filter(F.col("edits") <= MOST_EDITS)
    )
    near = stage_table(near, "near_hosts")  # read twice below
    least = near.groupBy("host_key").agg(F.min("edits").alias("edits"))
    return near.join(least, ["host_key", "edits"]).select("host_key", "suggestion", "edits", "sites")
