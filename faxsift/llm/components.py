"""Connected components of a link table, as repeated DataFrame joins.

Alternates two steps until nothing changes: every node hands its larger
neighbours to its smallest one, then its smaller neighbours. Each step keeps
the components intact and flattens them, so the links end as one star per
component around its smallest node. The number of passes grows with the
logarithm of the longest chain. A node with very many links only meets
grouped minimums (combined before the shuffle) and joins that adaptive
execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faxsift.session import stage_table


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
    least = both.groupBy("node").agg(F.min("parent").alias("least"))
    return (
        both.filter(F.col("parent") > F.col("node"))
        .join(least, "node")
        .select(F.col("parent").alias("node"), F.least("node", "least").alias("parent"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("parent").alias("least"))
    moved = links.join(least, "node").filter(F.col("parent") != F.col("least"))
    return (
        least.select("node", F.col("least").alias("parent"))
        .unionByName(moved.select(F.col("parent").alias("node"), F.col("least").alias("parent")))
        .distinct()
    )


def _digest(links: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see whether a pass changed anything."""
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def component_roots(links: DataFrame) -> DataFrame:
    """(node, parent): the smallest node of the component of each linked node.

    ``links`` has two bigint columns, node and parent, in any order and with
    repeats. Roots themselves, and nodes without links, are not in the result.
    """
    current = stage_table(
        links.filter(F.col("node") != F.col("parent"))
        .select(F.greatest("node", "parent").alias("node"), F.least("node", "parent").alias("parent"))
        .distinct(),
        "links",
    )
    before = _digest(current)
    while True:
        current = stage_table(_small_star(_large_star(current)), "links")
        after = _digest(current)
        if after == before:
            return current
        before = after
