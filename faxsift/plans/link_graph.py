"""How a crawl's pages link to each other: clicks from the homepages, and a score per page.

A link counts if it stays on its site. It leads to the page that its URL ends
at after redirects, or nowhere if no such page is stored.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faxsift.functions.urls import host_key, lookup_key
from faxsift.operators.joins import join_hot_aware
from faxsift.operators.links import annotate_links, kept_links
from faxsift.plans.crawl import CrawlRun
from faxsift.session import shared_dir, stage_table

# A reader follows a link of the page with this probability, else goes to any page of the host.
FOLLOWS = 0.85
# Hosts with no more pages and links than this are scored in one task each.
HOST_SIZE = 1_000_000
STEPS_PER_TABLE = 8


def site_links(run: CrawlRun) -> DataFrame:
    """(source, target): fetch_ids of linked pages, each pair once.

    A homepage's links are resolved against the websites that lead to it, those of
    any other page against its own URL.
    """
    urls = lambda anchors: F.explode(F.array_distinct(F.transform(kept_links(anchors, "same_site"), lambda a: a["url"])))
    homes = run.homepages.select(F.col("final_fetch_id").alias("source"), urls(F.col("anchors")).alias("url"))
    others = (
        run.page_facts.select("fetch_id", "links")
        .join(run.homepages.select(F.col("final_fetch_id").alias("fetch_id")), "fetch_id", "left_anti")
        .join(run.heads.select("fetch_id", F.col("url").alias("page_url")), "fetch_id")
        .select(F.col("fetch_id").alias("source"), urls(annotate_links(F.col("links"), F.col("page_url"))).alias("url"))
    )
    wanted = stage_table(homes.unionByName(others).select("source", lookup_key(F.col("url")).alias("wanted")).distinct(), "wanted")
    ends = run.gate.filter("outcome = 'ok'").select("lookup_key", F.col("final_fetch_id").alias("target"))
    # Most pages of a host link to its homepage.
    found = join_hot_aware(wanted, "wanted", ends, "lookup_key", F.col("wanted") == F.col("lookup_key"), "inner")
    return stage_table(found.select("source", "target").distinct(), "links")


def clicks_from(starts: DataFrame, links: DataFrame) -> DataFrame:
    """(fetch_id, clicks) of every page that links lead to from ``starts`` (fetch_id), by the shortest way.

    One pass per click: each takes the links of the pages found last and keeps the
    pages not found before.
    """
    spark = links.sparkSession
    folder = f"{shared_dir(spark).rstrip('/')}/clicks-{uuid.uuid4().hex}"
    found, clicks = starts.select("fetch_id").distinct(), 0
    while True:
        found.write.parquet(f"{folder}/clicks={clicks}")
        reached = spark.read.schema("fetch_id bigint, clicks int").parquet(folder)
        last = reached.filter(F.col("clicks") == clicks)
        if last.isEmpty():
            return reached
        found = (
            links.join(last, F.col("source") == F.col("fetch_id")).select(F.col("target").alias("fetch_id")).distinct()
            .join(reached, "fetch_id", "left_anti")
        )
        clicks += 1


def homepage_clicks(run: CrawlRun) -> DataFrame:
    """(fetch_id, clicks, fax_numbers, visited, missed) of every stored page.

    ``clicks`` is null where no links lead. ``missed`` marks pages with a fax number
    that the report never visits.
    """
    starts = run.sites.filter("outcome = 'ok'").select(F.col("final_fetch_id").alias("fetch_id"))
    visited = run.visits.filter("outcome = 'ok'").select(
        F.col("final_fetch_id").alias("fetch_id"), F.lit(True).alias("seen")).distinct()
    pages = run.page_facts.select("fetch_id", F.size("hits").cast("bigint").alias("fax_numbers"))
    seen = F.coalesce("seen", F.lit(False))
    return (
        pages.join(clicks_from(starts, site_links(run)), "fetch_id", "left").join(visited, "fetch_id", "left")
        .select("fetch_id", "clicks", "fax_numbers", seen.alias("visited"), ((F.col("fax_numbers") > 0) & ~seen).alias("missed"))
    )


# The long-run shares x solve x = FOLLOWS * (x over links) + c, where c is the same for all pages
# of a host: pages without links add to it only. So x is proportional to the y that
# solves y = FOLLOWS * (y over links) + 1, which needs no sums over the host on the way.

def _score_host(steps: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(pages: pd.DataFrame) -> pd.DataFrame:
        pages = pages.sort_values("fetch_id", ignore_index=True)
        degree = pages["targets"].map(len).to_numpy()
        source = np.repeat(np.arange(len(pages)), degree)
        target = np.searchsorted(pages["fetch_id"], np.concatenate(pages["targets"].to_list()))
        weight = FOLLOWS / degree[source]
        score = np.ones(len(pages))
        for _ in range(steps if len(source) else 0):
            score = 1 + np.bincount(target, weight * score[source], len(pages))
        return pd.DataFrame({"fetch_id": pages["fetch_id"], "link_score": score / score.sum()})

    return run


def _score_large_hosts(pages: DataFrame, steps: int) -> DataFrame:
    """The same passes over links that are spread over all tasks."""
    links = stage_table(pages.select(
        F.col("fetch_id").alias("source"), (F.lit(FOLLOWS) / F.size("targets")).alias("weight"), F.explode("targets").alias("target")), "weights")
    ones = pages.select("fetch_id", F.lit(1.0).alias("score"))
    scores = ones
    for step in range(1, steps + 1):
        passed = links.join(scores, F.col("source") == F.col("fetch_id")).select(
            F.col("target").alias("fetch_id"), (F.col("weight") * F.col("score")).alias("score"))
        scores = ones.unionByName(passed).groupBy("fetch_id").agg(F.sum("score").alias("score"))
        if step % STEPS_PER_TABLE == 0 or step == steps:
            scores = stage_table(scores, "scores")
    scores = pages.select("fetch_id", "host_key").join(scores, "fetch_id")
    sums = stage_table(scores.groupBy("host_key").agg(F.sum("score").alias("total")), "sums")
    return scores.join(sums, "host_key").select("fetch_id", (F.col("score") / F.col("total")).alias("link_score"))


def link_scores(pages: DataFrame, links: DataFrame, host_size: int = HOST_SIZE, precision: float = 1e-10) -> DataFrame:
    """(fetch_id, link_score): the share of steps that a reader who follows links spends on each page of a host.

    ``pages`` has fetch_id and host_key, ``links`` source and target. Only links
    between different pages of one host count. The scores of a host add up to 1, and
    their errors to ``precision`` at most.
    """
    host_of = lambda page: pages.select(F.col("fetch_id").alias(f"{page}_id"), F.col("host_key").alias(f"{page}_host"))
    inside = links.filter("source <> target").distinct().join(host_of("source"), F.col("source") == F.col("source_id"))
    inside = join_hot_aware(stage_table(inside, "sources"), "target", host_of("target"), "target_id",
                            F.col("target") == F.col("target_id"), "inner").filter("source_host = target_host")
    targets = inside.groupBy(F.col("source").alias("fetch_id")).agg(F.collect_list("target").alias("targets"))
    linked = stage_table(pages.select("fetch_id", "host_key").join(targets, "fetch_id", "left").withColumn(
        "targets", F.coalesce("targets", F.array().cast("array<bigint>"))), "linked")
    # Few by construction: each holds more than host_size pages and links.
    large = stage_table(linked.groupBy("host_key").agg(F.sum(F.size("targets") + 1).alias("n"))
                        .filter(F.col("n") > host_size).select("host_key"), "large")
    steps = math.ceil(math.log(precision * (1 - FOLLOWS)) / math.log(FOLLOWS))
    scores = linked.join(large, "host_key", "left_anti").groupBy("host_key").applyInPandas(
        _score_host(steps), "fetch_id bigint, link_score double")
    if large.isEmpty():
        return scores
    return scores.unionByName(_score_large_hosts(stage_table(linked.join(large, "host_key", "left_semi"), "large_hosts"), steps))


def page_link_scores(run: CrawlRun) -> DataFrame:
    """(fetch_id, host_key, link_score, fax_numbers) of every stored page."""
    pages = stage_table(
        run.page_facts.select("fetch_id", F.size("hits").cast("bigint").alias("fax_numbers"))
        .join(run.heads.select("fetch_id", host_key(F.col("url")).alias("host_key")), "fetch_id"), "pages")
    return pages.join(link_scores(pages, site_links(run)), "fetch_id").select("fetch_id", "host_key", "link_score", "fax_numbers")
