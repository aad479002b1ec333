"""Pack documents into training sequences of several permitted lengths.

Best fit with variable capacities: pieces go, longest first, into the open
sequence with the least room that still holds them. When none does, a new one
is opened at the length whose cost per token that can still fill it is least.
At the end every sequence shrinks to the shortest permitted length that holds
its contents.

Pieces are dealt to groups by a hash, and each group is packed by itself in
one task. A group has enough pieces that the last, half-empty sequences do not
matter, and few enough to pack in memory.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faxsift.session import stage_table

CAPACITIES = (2048, 4096, 8192, 16384)
# Cost of computing a sequence of n tokens, in tokens: n, a fixed part, and
# attention, which costs as much as all the rest at ATTENTION_TOKENS.
SEQUENCE_OVERHEAD = 256
ATTENTION_TOKENS = 65_536
PIECES_PER_GROUP = 100_000

PACKED = ("sequence_id bigint, capacity int, used int, position int, doc_id bigint, start bigint, length int")


def best_fit(lengths: list[int], costs: Mapping[int, float]) -> tuple[list[int], list[int], list[int]]:
    """Pack pieces, given longest first, into bins of the sizes in ``costs``.

    Returns each piece's bin and its position there, and each bin's final size.
    """
    sizes = sorted(costs)
    left = sum(lengths)
    rooms: list[int] = []  # distinct free spaces of open bins, ascending
    with_room: dict[int, list[int]] = {}
    bins, positions, used, opened = [], [], [], []
    for length in lengths:
        i = bisect_left(rooms, length)
        if i < len(rooms):
            room = rooms[i]
            chosen = with_room[room].pop()
            if not with_room[room]:
                del with_room[room], rooms[i]
        else:
            room = min(sizes[bisect_left(sizes, length):], key=lambda size: (costs[size] / min(size, left), size))
            chosen = len(used)
            used.append(0)
            opened.append(room)
        bins.append(chosen)
        positions.append(used[chosen])
        used[chosen] += length
        left -= length
        room -= length
        if room:
            if room not in with_room:
                insort(rooms, room)
                with_room[room] = []
            with_room[room].append(chosen)
    return bins, positions, [sizes[bisect_left(sizes, n)] for n in used]


def _pack_rows(table: pa.Table, costs: Mapping[int, float], first_id: int) -> pa.RecordBatch:
    lengths = table["length"].to_pylist()
    bins, positions, sizes = best_fit(lengths, costs)
    bins = np.array(bins)
    used = np.bincount(bins, weights=lengths).astype(np.int32)
    return pa.RecordBatch.from_arrays([
        pa.array(first_id + bins), pa.array(np.array(sizes, np.int32)[bins]), pa.array(used[bins]),
        pa.array(np.array(positions, np.int32)), *(table[c].combine_chunks() for c in ("doc_id", "start", "length")),
    ], ["sequence_id", "capacity", "used", "position", "doc_id", "start", "length"])


def _pack_groups(costs: Mapping[int, float]):
    """Pack rows that arrive group by group, longest first within each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held, rows, block = None, [], 0, 0
        for batch in batches:
            groups = batch.column("group").to_numpy()
            cuts = np.r_[0, np.flatnonzero(np.diff(groups)) + 1, len(groups)] if len(groups) else [0]
            for a, b in zip(cuts[:-1], cuts[1:]):
                # Many equal rows can make a group large; it is then packed in several blocks.
                if held and (groups[a] != group or rows >= 4 * PIECES_PER_GROUP):
                    yield _pack_rows(pa.Table.from_batches(held), costs, (group << 32) + (block << 24))
                    block = block + 1 if groups[a] == group else 0
                    held, rows = [], 0
                group = int(groups[a])
                held.append(batch.slice(a, b - a))
                rows += b - a
        if held:
            yield _pack_rows(pa.Table.from_batches(held), costs, (group << 32) + (block << 24))

    return run


def pack_sequences(docs: DataFrame, length: F.Column, costs: Mapping[int, float]) -> DataFrame:
    """Where each document goes: one row per piece of a document.

    ``length`` is a document's number of tokens (a column of ``docs``) and
    ``costs`` the cost of one sequence of each permitted length. Documents longer
    than the largest length are cut into pieces of that length and a rest;
    nothing is dropped. Columns: sequence_id, capacity (the sequence's final
    length), used (tokens in it), position (where the piece begins there),
    doc_id, start (where the piece begins in its document), length. Documents
    whose length is null or zero have no row. Repeated rows are packed each.
    """
    largest = max(costs)
    sized = docs.select("doc_id", length.cast("bigint").alias("tokens")).filter("tokens > 0")
    pieces = stage_table(
        sized.select("doc_id", "tokens",
                     F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("tokens") - 1, F.lit(largest).cast("bigint"))).alias("start"))
        .select("doc_id", "start", F.least(F.lit(largest), F.col("tokens") - F.col("start")).cast("int").alias("length")),
        "pieces",
    )
    groups = -(-pieces.count() // PIECES_PER_GROUP) or 1
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "length"), F.lit(groups)))
    return (
        dealt.repartition(groups, "group")
        .sortWithinPartitions("group", F.desc("length"), "doc_id", "start")
        .mapInArrow(_pack_groups(dict(costs)), PACKED)
    )


def byte_tokens(text: F.Column) -> F.Column:
    """Tokens of a text for a byte-level model: its UTF-8 bytes and an end mark (null counts as empty)."""
    return F.octet_length(F.coalesce(text, F.lit(""))) + 1


def pack_documents(docs: DataFrame, capacities: tuple[int, ...] = CAPACITIES) -> DataFrame:
    """``pack_sequences`` for byte-level tokens and the cost of a transformer's sequences."""
    costs = {size: size + SEQUENCE_OVERHEAD + size * size / ATTENTION_TOKENS for size in capacities}
    return pack_sequences(docs, byte_tokens(F.col("text")), costs)
