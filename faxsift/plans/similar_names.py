"""Organisations that are probably listed twice under different spellings of their name.

Names are compared by the pieces of three characters that they share. Comparing
all names with each other would not scale, and most names share common words such as
"school district", so names are brought together by their rarest pieces. Two
names that are similar enough have so few pieces of their own that two of the rarest
of each, or one in very short and very long names, must be the same. No pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faxsift.functions.text import collapse_ws
from faxsift.plans.followup import composed
from faxsift.session import stage_table

LEAST_SIMILARITY = 0.75
# Names of more pieces meet by single pieces, since the pairs of their rarest pieces would be too many.
MOST_PAIRED = 64
# So many of the most frequent pieces are put in order of frequency; the others count as equally rare.
RANKED_PIECES = 50_000
_ROUNDING = 1e-9


def pieces(name: str) -> Column:
    """The different runs of three characters of a column's text; a shorter text is its own only piece."""
    runs = "transform(sequence(1, size(c) - 2), i -> concat(element_at(c, i), element_at(c, i + 1), element_at(c, i + 2)))"
    # The characters are split once, as the only element of an array.
    return F.expr(f"if(length({name}) < 3, array({name}), array_distinct(flatten(transform(array(filter(split({name}, ''), x -> x <> '')), c -> {runs}))))")


def rare_pieces(rarest_first: list[str], least: float, larger: bool, paired: bool) -> list[str]:
    """Keys under which a name meets every similar one, as the larger of the two or as the other.

    Of the larger name's n pieces, at least ``least * n`` are shared; of the other's, at least
    ``2 * least / (1 + least) * n``. So the first shared pieces stand near the start of both.
    The larger name has either pairs of pieces (``paired``) or single ones as its keys.
    """
    n = len(rarest_first)
    own = n - ceil(n * (least if larger else 2 * least / (1 + least)) - _ROUNDING)
    tiny = n * least <= 1 + _ROUNDING  # may share one piece only
    if paired:
        return [] if n > MOST_PAIRED or larger and tiny else ["\n".join(two) for two in combinations(rarest_first[:own + 2], 2)]
    single = n > MOST_PAIRED if larger else n >= least * MOST_PAIRED
    return rarest_first[:own + 1] if tiny or single else []


def _marks(grams: list[str], words: int) -> list[int]:
    """Words of 64 bits, each bit telling if an odd number of pieces falls on it: names differ in at least as many pieces as bits."""
    bits = 0
    for gram in grams:
        bits ^= 1 << crc32(gram.encode()) % (64 * words)
    return [(bits >> 64 * i & (1 << 64) - 1) - (1 << 63) for i in range(words)]


def _met(names: DataFrame, rank: dict[str, int], least: float, paired: bool) -> DataFrame:
    marks = [f"marks_{i}" for i in range(2 if paired else 16)]
    fields = [("meets", pa.string()), ("larger", pa.bool_()), ("key", pa.int64()), ("size", pa.int32()), *((m, pa.int64()) for m in marks)]

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1_000):
                part, rows = batch.slice(start, 1_000), []
                for key, grams in zip(part.column("key").to_pylist(), part.column("pieces").to_pylist()):
                    grams.sort(key=lambda g: (-rank.get(g, RANKED_PIECES), g))
                    meets = [(k, larger) for larger in (True, False) for k in rare_pieces(grams, least, larger, paired)]
                    if meets:
                        name = (key, len(grams), *_marks(grams, len(marks)))
                        rows += [m + name for m in meets]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), fields)], schema=pa.schema(fields))

    ddl = "meets string, larger boolean, key bigint, size int, " + ", ".join(f"{m} bigint" for m in marks)
    rows = names.select("key", "pieces").mapInArrow(keyed, ddl)
    rows = stage_table(rows.withColumn("meets", F.xxhash64("meets")), "rare_pieces")
    a, b = rows.filter("larger").alias("a"), rows.filter("NOT larger").alias("b")
    differing = F.expr(" + ".join(f"bit_count(a.{m} ^ b.{m})" for m in marks))
    most = F.expr("a.size + b.size") * ((1 - least) / (1 + least)) + _ROUNDING
    once = F.expr("a.size > b.size OR a.size = b.size AND a.key > b.key")
    return a.join(b, (F.col("a.meets") == F.col("b.meets")) & once & (differing <= most)).select(
        F.col("a.key").alias("key_a"), F.col("b.key").alias("key_b"))


def met_names(names: DataFrame, least: float) -> DataFrame:
    """(key_a, key_b), each once: pairs of ``names`` (key, pieces) that may be similar, with all that are."""
    counts = names.select(F.explode("pieces").alias("piece")).groupBy("piece").count()
    rank = {r.piece: i for i, r in enumerate(counts.orderBy(F.desc("count"), "piece").limit(RANKED_PIECES).collect())}
    return _met(names, rank, least, paired=True).union(_met(names, rank, least, paired=False)).distinct()


def similar_org_names(roster: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """(name_a, name_b, similarity, first_id_a, first_id_b): pairs of names that share most of their pieces.

    Letter case and white space don't matter. ``similarity`` is the number of shared pieces over
    all pieces of both, and the ids are those of the first roster rows with each name.
    """
    name = F.trim(collapse_ws(F.lower(composed(F.col("org_name")))))
    names = roster.select("roster_id", name.alias("name")).filter("name <> ''").groupBy("name").agg(F.min("roster_id").alias("first_id"))
    names = stage_table(names.select(F.monotonically_increasing_id().alias("key"), "name", "first_id", pieces("name").alias("pieces")), "names")
    side = lambda x: names.select(*[F.col(c).alias(f"{c}_{x}") for c in names.columns])
    both = met_names(names, least).join(side("a"), "key_a").join(side("b"), "key_b")
    shared = F.size(F.array_intersect("pieces_a", "pieces_b"))
    similarity = shared / (F.size("pieces_a") + F.size("pieces_b") - shared)
    first, second = (F.struct(F.col(f"name_{x}").alias("name"), F.col(f"first_id_{x}").alias("first_id")) for x in "ab")
    pair = both.select(similarity.alias("similarity"), F.least(first, second).alias("a"), F.greatest(first, second).alias("b"))
    return pair.filter(F.col("similarity") >= least).select(
        F.col("a.name").alias("name_a"), F.col("b.name").alias("name_b"), "similarity",
        F.col("a.first_id").alias("first_id_a"), F.col("b.first_id").alias("first_id_b"))
