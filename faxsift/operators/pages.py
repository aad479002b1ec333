"""Page facts: what each stored page says, computed once per fetch.

The fetch table is filtered to pages usable by their own columns, which are
dealt out to all cores and reduced in Python batches to compact facts (title,
anchors, ranked numbers); Spark adds the accepted hits. Only those facts move
through joins; bodies never do.

Pages are keyed by ``fetch_id``. Redelivered copies are collapsed before the
pages are read. Callers that need some pages only name them, and the others
are neither moved nor read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faxsift.functions.markup import LINK_TYPE, links_array, parse_pages, read_page
from faxsift.functions.text import accepted_hits, collapse_ws, has_label, page_numbers, phone_matches, scored_matches
from faxsift.operators.fetches import own_usable
from faxsift.session import stage_table

# Session setting: the number of tasks that read pages.
PARSE_PARTITIONS = "spark.faxsift.parsePartitions"

RANKED_FIELDS = [pa.field("hit_rank", pa.int32()), pa.field("number", pa.string()), pa.field("digits", pa.string()),
                 pa.field("score", pa.int32()), pa.field("context", pa.string()), pa.field("match_pos", pa.int32())]
_READ_SCHEMA = pa.schema([
    ("fetch_id", pa.int64()), ("title", pa.string()), ("links", LINK_TYPE), ("n_matches", pa.int32()),
    ("ranked", pa.list_(pa.struct(RANKED_FIELDS))), ("label_context", pa.string())])
_READ_DDL = (
    "fetch_id bigint, title string, links array<struct<href:string, anchor_text:string>>, n_matches int, "
    "ranked array<struct<hit_rank:int, number:string, digits:string, score:int, context:string, match_pos:int>>, "
    "label_context string")


def _fetches_among(fetches: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``fetches`` whose fetch_id is in ``wanted``; null is never in it.

    Sixty-four neighbouring ids become one row with a bit each, so for ids without
    large gaps Spark can broadcast the set, and the bodies of other rows stay where they are.
    """
    bit = "cast(fetch_id & 63 as int)"
    ids = stage_table(
        wanted.filter("fetch_id IS NOT NULL").groupBy(F.shiftright("fetch_id", 6).alias("_word"))
        .agg(F.expr(f"bit_or(shiftleft(1L, {bit}))").alias("_bits")), "wanted_pages")
    inside = (F.shiftright("fetch_id", 6) == F.col("_word")) & F.expr(f"shiftrightunsigned(_bits, {bit}) & 1 = 1")
    return fetches.join(ids, inside, "left_semi")


def usable_pages(fetches: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """(fetch_id, html) of every usable page, or of those in ``wanted``, each fetch once, dealt out evenly.

    Reading a page takes far longer than moving it, and a table of few or unequal
    files would keep few cores busy. The number of tasks is fixed, because adaptive
    execution would merge them by size to about one per core, and the last one
    to end would then run alone.
    """
    spark = fetches.sparkSession
    tasks = spark.conf.get(PARSE_PARTITIONS, None) or max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    pages = fetches.filter(own_usable(fetches)).select("fetch_id", "html")
    if wanted is not None:
        pages = _fetches_among(pages, wanted)
    return pages.repartition(int(tasks), "fetch_id").dropDuplicates(["fetch_id"])


def parse_usable(fetches: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """(fetch_id, text, title, links) of every usable page, or of those with a fetch_id in ``wanted``."""
    return parse_pages(usable_pages(fetches, wanted))


def with_matches(parsed: DataFrame) -> DataFrame:
    """Add collapsed text, the label flag and scored matches to parsed pages."""
    return (
        parsed.withColumn("collapsed", collapse_ws(F.col("text")))
        .withColumn("mentions_fax", has_label(F.col("collapsed")))
        .withColumn("matches", scored_matches(phone_matches(F.col("collapsed"))))
    )


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        titles, links, counts, ranked, ends, contexts = [], [], [], [], [0], []
        for html in batch.column("html").to_pylist():
            pieces, title, anchors = read_page(html)
            context, count, numbers = page_numbers(" ".join(" ".join(pieces).split()))
            titles.append(title)
            links.append(anchors)
            contexts.append(context)
            counts.append(count)
            ranked += numbers
            ends.append(len(ranked))
        columns = zip(*ranked) if ranked else [()] * len(RANKED_FIELDS)
        numbers = pa.StructArray.from_arrays(
            [pa.array(column, field.type) for column, field in zip(columns, RANKED_FIELDS)], fields=RANKED_FIELDS)
        yield pa.RecordBatch.from_arrays(
            [batch.column("fetch_id"), pa.array(titles, pa.string()), links_array(links), pa.array(counts, pa.int32()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), numbers), pa.array(contexts, pa.string())],
            schema=_READ_SCHEMA)


def page_facts(fetches: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Compact facts of every usable page, or of those with a fetch_id in ``wanted``.

    Columns: fetch_id, title, links, mentions_fax, n_matches, ranked,
    label_context, hits. One row per fetch_id.
    """
    read = usable_pages(fetches, wanted).mapInArrow(_read_batches, _READ_DDL)
    mentions_fax = F.col("label_context").isNotNull()
    return read.select(
        "fetch_id", "title", "links", mentions_fax.alias("mentions_fax"), "n_matches", "ranked", "label_context",
        accepted_hits(F.col("ranked"), mentions_fax).alias("hits"),
    )
