"""Numbers in a host's page template, such as a footer, and numbers of single pages.

A template repeats blocks of text on many pages of a host. Pages are cut into
the blocks between their markup, and each block is counted once per page. Only
blocks that could be part of a phone number travel, as digests.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faxsift.functions.markup import text_pieces
from faxsift.functions.text import find_numbers
from faxsift.functions.urls import host_key
from faxsift.operators.fetches import own_usable
from faxsift.plans.crawl import CrawlRun
from faxsift.session import stage_table

LEAST_PAGES = 3
LEAST_SHARE = 0.1
# A block with a digit, one that ends where a number may begin, or punctuation inside one.
NUMBER_LIKE = re.compile(r"\d|[(+]$|^[-+.() ]+$")

BLOCKS = "fetch_id bigint, blocks array<binary>, numbers array<struct<digits:string,blocks:array<binary>>>"
_DIGESTS = pa.list_(pa.binary())
_NUMBERS = pa.list_(pa.struct([("digits", pa.string()), ("blocks", _DIGESTS)]))


def page_blocks(html: str) -> tuple[list[bytes], list[dict]]:
    """Digests of a page's number-like blocks, and for every number those of the blocks it runs over."""
    blocks = [" ".join(piece.split()) for piece in text_pieces(html)]
    starts = list(accumulate((len(b) + 1 for b in blocks), initial=0))
    digests = [hashlib.blake2b(b.encode("utf-8", "surrogatepass"), digest_size=16).digest() if NUMBER_LIKE.search(b) else None
               for b in blocks]
    numbers = []
    for found in find_numbers(" ".join(blocks)):
        first = bisect_right(starts, found["start"]) - 1
        last = bisect_right(starts, found["start"] + len(found["number"]) - 1) - 1
        numbers.append({"digits": found["digits"], "blocks": digests[first:last + 1]})
    return list({d for d in digests if d}), numbers


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [page_blocks(html.as_py()) for html in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("fetch_id"), pa.array([b for b, _ in pages], _DIGESTS), pa.array([n for _, n in pages], _NUMBERS)],
            ["fetch_id", "blocks", "numbers"])


def template_numbers(run: CrawlRun, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE) -> DataFrame:
    """'template' or 'page' for every accepted number of every page of the snapshot.

    A block is template text of a host when at least ``least_pages`` of its pages
    and at least ``least_share`` of them have it. A number is from the template
    when each of its occurrences on the page lies wholly in such blocks.
    """
    urls = run.heads.select("fetch_id", host_key(F.col("url")).alias("host_key"))
    pages = stage_table(
        run.fetches.filter(own_usable(run.fetches)).select("fetch_id", "html").mapInArrow(_read_blocks, BLOCKS)
        .join(run.snapshot_pages.select("fetch_id"), "fetch_id", "left_semi").dropDuplicates(["fetch_id"]).join(urls, "fetch_id"),
        "page_blocks")
    enough = F.greatest(F.lit(least_pages), F.lit(least_share) * F.col("host_pages"))
    template = (
        pages.select("host_key", F.explode("blocks").alias("block")).groupBy("host_key", "block").agg(F.count(F.lit(1)).alias("n"))
        .join(pages.groupBy("host_key").agg(F.count(F.lit(1)).alias("host_pages")), "host_key")
        .filter(F.col("n") >= enough).select("host_key", "block", F.lit(True).alias("repeated"))
    )
    hits = run.page_facts.select("fetch_id", F.explode("hits.digits").alias("digits"))
    sources = (
        pages.select("fetch_id", "host_key", F.explode("numbers").alias("number"))
        .select("fetch_id", "host_key", "number.digits", F.explode("number.blocks").alias("block"))
        .join(hits, ["fetch_id", "digits"], "left_semi").join(template, ["host_key", "block"], "left")
        .groupBy("fetch_id", "digits", "host_key").agg(F.every(F.coalesce("repeated", F.lit(False))).alias("repeated"))
    )
    return sources.select("fetch_id", "digits", "host_key", F.when(F.col("repeated"), "template").otherwise("page").alias("source"))
