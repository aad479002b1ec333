"""Exact de-duplication by an exchange of compressed fingerprints.

1. Each scan task reduces its texts to short fingerprints, sorts them by owner
   (the leading bits) and Golomb-codes them. Document ids and text digests are
   written beside them and stay where they are.
2. Only the codes are shuffled to their owners. An owner merges its lists,
   and returns one bit per code: seen elsewhere or not.
3. Documents whose fingerprint repeats are suspects. Only their texts are
   grouped by content, which compares them byte by byte.

A text copied millions of times is sent once per scan task, both as a code
and in the grouping of suspects.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faxsift.llm.bitcodes import golomb_decode, golomb_encode, golomb_width
from faxsift.llm.id_sets import rows_with_ids
from faxsift.session import stage_table

# Fingerprints are the leading bits of the text's SHA-256. A chance match only
# makes a suspect, which the text comparison clears.
FINGERPRINT_BITS = 48
# Documents whose ids and digests one task holds before it writes them out.
BLOCK_ROWS = 250_000
WHITE = r"[\x20\x09-\x0D]+"

BLOCKS = "owner int, block bigint, n int, width int, codes binary, repeats binary, doc_ids array<bigint>, digests binary"


def normalised(text: bytes) -> bytes:
    """Each run of ASCII white space as one space (``WHITE``, on bytes)."""
    words = b" ".join(text.split())
    if not words:
        return b" " if text else b""
    return b" " * text[:1].isspace() + words + b" " * text[-1:].isspace()


def _block_rows(ids: list, digests: list, owner_bits: int, block: int) -> pa.RecordBatch:
    """One row per owner that the documents' fingerprints belong to."""
    joined = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 32)
    prints = joined[:, :8].copy().view(">u8").ravel().astype(np.uint64) >> np.uint64(64 - FINGERPRINT_BITS)
    order = np.argsort(prints, kind="stable")
    prints, joined = prints[order], joined[order]
    local_bits = FINGERPRINT_BITS - owner_bits
    owners = (prints >> np.uint64(local_bits)).astype(np.int64)
    cuts = np.r_[np.flatnonzero(np.r_[True, owners[1:] != owners[:-1]]), len(owners)]
    rows = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        codes, repeats = np.unique(prints[a:b] & np.uint64((1 << local_bits) - 1), return_counts=True)
        width = golomb_width(local_bits, len(codes))
        rows.append({
            "owner": int(owners[a]), "block": block, "n": len(codes), "width": width,
            "codes": golomb_encode(codes, width), "repeats": repeats.astype("<u4").tobytes(),
            "doc_ids": [ids[i] for i in order[a:b]], "digests": joined[a:b].tobytes(),
        })
    schema = pa.schema([("owner", pa.int32()), ("block", pa.int64()), ("n", pa.int32()), ("width", pa.int32()),
                        ("codes", pa.binary()), ("repeats", pa.binary()), ("doc_ids", pa.list_(pa.int64())),
                        ("digests", pa.binary())])
    return pa.RecordBatch.from_pylist(rows, schema)


def _fingerprint_blocks(owner_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, digests = [], []
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids += batch.column("doc_id").to_pylist()
            for text in batch.column("text").cast(pa.binary()):
                digests.append(hashlib.sha256(normalised(text.as_py() or b"")).digest())
            if len(ids) >= BLOCK_ROWS:
                yield _block_rows(ids, digests, owner_bits, block)
                ids, digests, block = [], [], block + 1
        if ids:
            yield _block_rows(ids, digests, owner_bits, block)

    return run


def _find_repeats(owner_bits: int):
    """For one owner: which codes of each block another block has too."""
    def run(table: pa.Table) -> pa.Table:
        lists = [golomb_decode(c.as_py(), w.as_py(), n.as_py())
                 for c, w, n in zip(table["codes"], table["width"], table["n"])]
        merged = np.sort(np.concatenate(lists))
        shared = np.unique(merged[1:][merged[1:] == merged[:-1]])
        return pa.table({
            "owner": table["owner"], "block": table["block"],
            "seen": pa.array([np.packbits(np.isin(x, shared)).tobytes() for x in lists], pa.binary()),
        })

    return run


def _spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Back to one row per document: its id, digest, and whether its fingerprint repeats."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in ("n", "repeats", "seen", "digests", "doc_ids")}
            repeats = np.frombuffer(row["repeats"].as_py(), "<u4")
            seen = np.unpackbits(np.frombuffer(row["seen"].as_py(), np.uint8), count=row["n"].as_py()).astype(bool)
            digests = row["digests"].as_py()
            yield pa.RecordBatch.from_arrays([
                row["doc_ids"].values,
                pa.array([digests[a:a + 32] for a in range(0, len(digests), 32)], pa.binary()),
                pa.array(np.repeat(seen | (repeats > 1), repeats)),
            ], ["doc_id", "digest", "suspect"])


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs``.

    Texts are equal when their bytes are, after each run of ASCII white space
    became one space; null counts as empty. Of equal texts the row with the
    smallest doc_id stays. Rows that repeat a doc_id count towards group_size
    and are all marked like the first. Null ids come last; when a group has no
    other id, keep_id is null and its rows are kept. Other columns are ignored.
    """
    spark = docs.sparkSession
    # Owners only spread the codes; any number of them finds the same repeats.
    owner_bits = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length())
    blocks = stage_table(docs.select("doc_id", "text").mapInArrow(_fingerprint_blocks(owner_bits), BLOCKS), "blocks")
    seen = (
        blocks.select("owner", "block", "n", "width", "codes").groupBy("owner")
        .applyInArrow(_find_repeats(owner_bits), "owner int, block bigint, seen binary")
    )
    marked = stage_table(
        blocks.drop("codes", "width").join(seen, ["owner", "block"])
        .mapInArrow(_spell_out, "doc_id bigint, digest binary, suspect boolean"),
        "marked",
    )
    text = F.regexp_replace(F.coalesce("text", F.lit("")), WHITE, " ")
    groups = (
        rows_with_ids(docs.select("doc_id", "text"), marked.filter("suspect").select("doc_id"))
        .groupBy(text.alias("same"))
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.unhex(F.sha2("same", 256)).alias("group_digest"), "keep_id", "group_size")
    )
    # Suspects that share an id with another text can form groups of one; those change nothing.
    found = marked.join(groups.filter("group_size > 1"), F.col("digest") == F.col("group_digest"), "left")
    keep = F.when(F.col("group_digest").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
