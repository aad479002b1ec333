"""Passages that stand in more than one place of a corpus, found to the byte and cut out.

A byte goes when some string of ``length`` bytes around it starts at another
place too. Merged Burrows-Wheeler transforms find these strings (see
``bwt``). One merge of a whole corpus would be one endless task, so the
strings are first brought together by content:

1. Every string is filed under its smallest gram hash: of all the shorter
   strings inside it, the one whose hash is least. Equal strings get equal keys, and
   neighbouring strings mostly share theirs, so a text falls into a few runs
   per page. Runs whose key occurs once in the corpus hold nothing repeated.
2. The text of the other runs is cut out as pieces, equal pieces are counted
   as one, and those with equal keys meet in one bucket.
3. Each bucket deals its pieces to shards, whose transforms are merged.

A key that very many different pieces share would make a huge bucket. Its
pieces are filed again by longer grams, which more and more of the pieces
don't share, until a gram is the whole string.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faxsift.llm import bwt
from faxsift.llm.id_sets import rows_with_ids, split_by_ids
from faxsift.session import stage_table

# Gram lengths of the first and of each further filing, as shares of the string length.
GRAM_SHARES = (0.32, 0.64, 0.88, 1.0)
# Bytes of pieces that meet in one bucket, and that one key may bring to it.
BUCKET_BYTES = 2_000_000
KEY_BYTES = 1_000_000
SHARDS = 16
# Bytes of text looked at together, and starts in one run at most.
STEP = 1 << 20
RUN_STARTS = 256

RUNS = "source binary, key bigint, at bigint, starts int, again boolean"
RUN_FIELDS = ("at", "starts", "key", "again")
STARTS = "piece_id binary, at bigint, starts int"


def _mixed(x: np.ndarray, factor: int) -> np.ndarray:
    x = x * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A 64-bit hash of the ``gram`` bytes at every position."""
    hashes, size = _mixed(data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15), 1
    while size < gram:
        more = min(size, gram - size)
        hashes = _mixed(hashes[:-more] * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[more:], 0x165667B19E3779F9)
        size += more
    return hashes


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of the ``width`` values from each position on."""
    size = 1
    while size < width:
        more = min(size, width - size)
        values = np.minimum(values[:-more], values[more:])
        size += more
    return values


def runs_of(data: np.ndarray, starts_at: np.ndarray, ends: np.ndarray, length: int, gram: int) -> tuple:
    """(text, at, starts, key, again) of the runs of strings with one key, over several texts in a row.

    ``again`` marks runs whose key gram occurs more than once in them, as in
    periodic text, so that strings in the run may equal each other.
    """
    hashes = gram_hashes(data, gram)
    # The leading bits decide, then the position, so the first of equal grams counts.
    place_bits = np.uint64(max(1, len(hashes)).bit_length())
    marked = hashes >> place_bits << place_bits | np.arange(len(hashes), dtype=np.uint64)
    least = (_least(marked, length - gram + 1) & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    key = hashes[least]
    text = np.repeat(np.arange(len(ends)), ends - starts_at)[:len(key)]
    valid = np.arange(len(key)) + length <= ends[text]
    head = np.r_[True, (key[1:] != key[:-1]) | (text[1:] != text[:-1]) | (valid[1:] != valid[:-1])]
    moved = np.cumsum(np.r_[False, least[1:] != least[:-1]])
    first = np.flatnonzero(head)
    after = np.r_[first[1:], len(key)]
    first, after = first[valid[first]], after[valid[first]]
    again = moved[after - 1] > moved[first]
    parts = -(-(after - first) // RUN_STARTS)
    begin = np.repeat(first, parts) + RUN_STARTS * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    starts = np.minimum(np.repeat(after, parts) - begin, RUN_STARTS)
    return text[begin], begin - starts_at[text[begin]], starts, key[begin].view(np.int64), np.repeat(again, parts)


def _groups(texts: list[bytes], length: int) -> Iterator[tuple[list[int], list[int], list[bytes]]]:
    """(text numbers, offsets, parts) of about ``STEP`` bytes; parts of a long text overlap by a string less a byte."""
    numbers, offsets, parts, held = [], [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, len(text) - length + 1, STEP):
            part = text[at:at + STEP + length - 1] if len(text) > STEP else text
            numbers.append(i), offsets.append(at), parts.append(part)
            held += len(part)
            if held >= STEP:
                yield numbers, offsets, parts
                numbers, offsets, parts, held = [], [], [], 0
    if parts:
        yield numbers, offsets, parts


def _find_runs(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """``RUNS`` of each row of (source, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources = batch.column(0)
            for numbers, offsets, parts in _groups(batch.column(1).to_pylist(), length):
                ends = np.cumsum([len(p) for p in parts])
                text, at, starts, key, again = runs_of(
                    np.frombuffer(b"".join(parts), np.uint8), np.r_[0, ends[:-1]], ends, length, gram)
                yield pa.RecordBatch.from_arrays([
                    sources.take(pa.array(np.array(numbers)[text])), pa.array(key), pa.array(at + np.array(offsets)[text]),
                    pa.array(starts.astype(np.int32)), pa.array(again)], ["source", "key", "at", "starts", "again"])

    return texts.select("source", "text").mapInArrow(run, RUNS)


def _merge_bucket(length: int):
    """Repeated strings among one bucket's pieces, as runs of starts."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")  # pieces with one key are dealt to different shards
        pieces = table["piece"].to_pylist()
        shards = min(SHARDS, len(pieces))
        dealt = np.concatenate([np.arange(s, len(pieces), shards) for s in range(shards)])
        found = bwt.repeated_starts([pieces[s::shards] for s in range(shards)], table["copies"].to_numpy()[dealt], length)
        rows = []
        for i, starts in zip(dealt, found):
            for some in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1) if len(starts) else []:
                rows.append((i, some[0], len(some)))
        which, at, starts = np.array(rows, np.int64).reshape(-1, 3).T
        return pa.table({"piece_id": table["piece_id"].take(pa.array(which)), "at": at, "starts": starts.astype(np.int32)})

    return run


def _repeats_among(pieces: DataFrame, length: int, level: int) -> DataFrame:
    """``STARTS`` of the strings that occur more than once in a staged table of pieces.

    ``pieces`` has piece_id, key, piece, copies (rows with one piece_id add up) and again.
    """
    spark = pieces.sparkSession
    distinct = stage_table(
        pieces.groupBy("piece_id").agg(F.first("key").alias("key"), F.first("piece").alias("piece"),
                                       F.sum("copies").alias("copies"), F.max("again").alias("again")), "distinct")
    keys = stage_table(
        distinct.groupBy("key").agg(F.sum(F.length("piece")).alias("bytes"), F.sum("copies").alias("copies"), F.max("again").alias("again"))
        .filter("copies > 1 or again").select("key", "bytes"), "keys")
    last = level + 1 == len(GRAM_SHARES)
    fits = F.lit(True) if last else F.col("bytes") <= KEY_BYTES
    total = keys.filter(fits).agg(F.sum("bytes")).first()[0] or 0
    buckets = F.lit(max(1, math.ceil(total / BUCKET_BYTES)))
    found = (
        distinct.join(keys.filter(fits).select("key"), "key")
        .groupBy(F.pmod(F.xxhash64("key"), buckets).alias("bucket")).applyInArrow(_merge_bucket(length), STARTS)
    )
    crowded = keys.filter(~fits).select("key")
    if last or crowded.isEmpty():
        return found
    texts = distinct.join(crowded, "key").select(F.col("piece_id").alias("source"), F.col("piece").alias("text"), "copies")
    runs = _find_runs(texts, length, _gram(length, level + 1)).groupBy("source").agg(F.collect_list(F.struct(*RUN_FIELDS)).alias("runs"))
    return found.unionByName(
        _repeats_in(texts.join(runs, "source"), length, level + 1).withColumnRenamed("source", "piece_id"))


def _digest(column) -> F.Column:
    """128 bits of SHA-256, which name a text. They travel with every run, so their size counts."""
    return F.unhex(F.substring(F.sha2(column, 256), 1, 32))


def _gram(length: int, level: int) -> int:
    return max(1, round(GRAM_SHARES[level] * length))


def _repeats_in(texts: DataFrame, length: int, level: int) -> DataFrame:
    """(source, at, starts) of the strings of each text that occur more than once.

    ``texts`` has source (unique), text, copies, and the runs to look at.
    """
    cut = F.expr(f"""transform(runs, r -> struct(r.at as at, r.key as key, r.again as again,
        substring(text, int(r.at + 1), r.starts + {length - 1}) as piece))""")
    pieces = stage_table(
        texts.select("source", "copies", F.explode(cut).alias("r")).select("source", "copies", "r.*")
        .withColumn("piece_id", _digest("piece")), "pieces")
    found = _repeats_among(pieces, length, level)
    return (
        pieces.select("source", "piece_id", F.col("at").alias("from"))
        .join(found, "piece_id").select("source", (F.col("from") + F.col("at")).alias("at"), "starts")
    )


def _joined(runs: list, length: int) -> list[tuple[int, int]]:
    """Maximal spans [start, end) covered by strings that start in the given runs."""
    spans: list[tuple[int, int]] = []
    for at, starts in sorted((r["at"], r["starts"]) for r in runs):
        end = at + starts + length - 1
        if spans and at <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(end, spans[-1][1])
        else:
            spans.append((at, end))
    return spans


def repeated_runs(docs: DataFrame, length: int = 200) -> DataFrame:
    """(source, runs) for each distinct text that holds a repeated string of ``length`` bytes.

    ``docs`` has doc_id, source (the text's digest) and text (bytes). Copies of
    a text all count as places. ``runs`` lists where such strings start, as
    (at, starts) for ``starts`` consecutive ones.
    """
    if length < bwt.PACKED:
        raise ValueError(f"length must be at least {bwt.PACKED} bytes")
    runs = stage_table(_find_runs(docs, length, _gram(length, 0)), "runs")
    shared = runs.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.max("again").alias("again")).filter("n > 1 or again")
    # Every copy of a text has the same runs, so its rows are a multiple of the distinct ones.
    wanted = stage_table(
        runs.join(shared.select("key"), "key").groupBy("source")
        .agg(F.collect_set(F.struct(*RUN_FIELDS)).alias("runs"), F.count(F.lit(1)).alias("n"))
        .select("source", "runs", (F.col("n") / F.size("runs")).cast("bigint").alias("copies")), "wanted")
    # One document stands for all copies of a text.
    first = docs.groupBy("source").agg(F.min("doc_id").alias("doc_id")).join(wanted, "source", "left_semi")
    texts = rows_with_ids(docs, first.select("doc_id")).join(wanted, "source").dropDuplicates(["source"])
    return _repeats_in(texts, length, 0).groupBy("source").agg(F.collect_set(F.struct("at", "starts")).alias("runs"))


def without_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) for every row of ``docs``.

    ``kept`` is the text's UTF-8 bytes without those covered by a string of
    ``length`` bytes that starts at another place as well, in the same or
    another document; every copy goes, and strings may overlap. It is binary,
    since a cut may fall inside a character. Null counts as empty. Repeated rows
    are copies of each other, whatever their ids. Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = docs.select("doc_id", _digest(text).alias("source"), text.alias("text"))
    runs = stage_table(repeated_runs(docs, length), "repeats")
    # Only texts that lose something travel to their runs; the others stay where they are.
    touched, whole = split_by_ids(docs, docs.select("doc_id", "source").join(runs, "source", "left_semi").select("doc_id"))
    found = touched.join(runs, "source", "left").unionByName(whole, allowMissingColumns=True)

    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, runs in batches:
            kept, removed, count = [], [], []
            for text, some in zip(texts.to_pylist(), runs.to_pylist()):
                spans = _joined(some or [], length)
                edges = [0, *(x for span in spans for x in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(len(text) - len(kept[-1]))
                count.append(len(spans))
            yield pa.StructArray.from_arrays(
                [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(count, pa.int64())],
                ["kept", "n_removed", "n_spans"])

    cut = F.arrow_udf(run, "kept binary, n_removed bigint, n_spans bigint")(F.col("text"), F.col("runs"))
    return found.select("doc_id", F.length("text").cast("bigint").alias("n_bytes"), cut.alias("cut")).select(
        "doc_id", "cut.kept", "n_bytes", "cut.n_removed", "cut.n_spans")
