"""Pages are dealt out to all tasks before they are parsed."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from faxsift.functions.text import accepted_hits, first_label_context, has_label, phone_matches, ranked_numbers, scored_matches
from faxsift.operators.pages import page_facts, parse_usable

FETCH = ("200 AS status", "'text/html' AS content_type", "CAST(NULL AS string) AS location", "CAST(NULL AS string) AS error_class")


def test_pages_of_one_file_are_parsed_by_several_tasks(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # so few pages would fit one task
    try:
        fetches = spark.range(200).coalesce(1).selectExpr(
            "id AS fetch_id", "200 AS status", "'text/html' AS content_type", "CAST(NULL AS string) AS location",
            "CAST(NULL AS string) AS error_class", "concat('<p>page ', id, '</p>') AS html")
        rows = parse_usable(fetches).select("fetch_id", "text", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set(setting, before)
    assert {r.fetch_id: r.text for r in rows} == {i: f"page {i}" for i in range(200)}
    assert len({r.task for r in rows}) > 1


def test_small_pages_are_read_by_more_tasks_than_one(spark):
    """Adaptive execution merges small partitions, but reading a page takes long for its size."""
    fetches = spark.range(400).coalesce(1).selectExpr("id % 200 AS fetch_id", *FETCH, "concat('<p>Fax 360-555-0', 100 + id % 200) AS html")
    rows = page_facts(fetches).select("fetch_id", "hits.digits", F.spark_partition_id().alias("task")).collect()
    assert sorted((r.fetch_id, r.digits) for r in rows) == [(i, [f"3605550{100 + i}"]) for i in range(200)]
    assert len({r.task for r in rows}) >= spark.sparkContext.defaultParallelism


def test_facts_equal_the_column_functions(spark):
    """Texts made up for the test, of labels, near-labels and invented numbers."""
    rng = random.Random(5)
    parts = ["Fax:", "FAX", "Fairfax", "facsimile", "fac\u017fimile", "FACS\u0130M\u0130LE", "faxes", "_fax", "fax\u00e9", "\u6ce8fax", "\u0664fax", "+1 (360) 555-0142",
             "360-555-0142", "360.555.0143", "1 360 555 0144", "(360)555-0145", "555-0146", "98501", "- (", "\u0663\u0666\u0660-555-0147", "x" * 33, "y" * 110]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(400)]
    df = spark.createDataFrame(list(enumerate(texts)), "fetch_id bigint, html string").filter("html <> ''")
    matches = scored_matches(phone_matches(F.col("html")))
    want = df.select("fetch_id", "html", matches.alias("m"), has_label(F.col("html")).alias("flag")).select(
        "fetch_id", "flag", F.size("m").alias("n"), ranked_numbers(F.col("m")).alias("ranked"), F.when(F.col("flag"), first_label_context(F.col("html"))).alias("c"))
    want = want.withColumn("hits", accepted_hits(F.col("ranked"), F.col("flag")))
    got = page_facts(df.selectExpr("fetch_id", *FETCH, "html")).select("fetch_id", "mentions_fax", "n_matches", "ranked", "label_context", "hits")
    want, got = (sorted(map(tuple, x.collect()), key=lambda r: r[0]) for x in (want, got))
    assert got == want
    assert {r[1] for r in got} == {True, False}
