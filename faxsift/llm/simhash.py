"""Near-duplicate documents by SimHash fingerprints, linked with ball hashing.

A fingerprint has one bit per position that is set in more than half of the
64-bit hashes of a document's word shingles. Two fingerprints differ in at
most ``2r`` bits exactly when some value lies within ``r`` bits of both. So
each fingerprint emits every value within ``r`` bits of itself, equal values
meet in one place, and the fingerprints found there are linked.

With 64 bits and r = 2 that is 2,081 values per fingerprint, too many to
shuffle one by one. Values that share their leading bits go to the same place
anyway, so they travel as one row (leading bits, fingerprint), a few dozen
per fingerprint, and are spelled out after the shuffle in numpy. The result
is the same. Copies share a fingerprint and are represented once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faxsift.llm.components import component_roots
from faxsift.session import stage_table

HASH_SEED = 42
LANES = np.uint64(0x0101010101010101)
# Hashes turned into fingerprints at a time, and values spelled out at a time.
HASHES_PER_STEP = 400_000
VALUES_PER_STEP = 2_000_000
# Distinct fingerprints per value of the leading bits, on average.
FINGERPRINTS_PER_PREFIX = 1_500


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """XXH64 of each run of ``shingle_words`` lower-cased words (repeats included)."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    n = max(1, len(words) - shingle_words + 1)
    return np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(HASH_SEED)), np.uint64, n)


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One fingerprint per document from its ``counts[i]`` consecutive hashes.

    Bits are counted eight at a time in byte lanes, over at most 255 hashes so
    that no lane overflows. A document without hashes gets zero.
    """
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    n = counts[full]
    parts = (n + 254) // 255
    first = np.cumsum(parts) - parts
    starts = np.repeat(np.cumsum(n) - n - 255 * first, parts) + 255 * np.arange(parts.sum())
    bits = np.zeros(len(full), np.uint64)
    for shift in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(shift)) & LANES, starts)
        ones = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        for byte in range(8):
            bits |= (2 * ones[:, byte] > n).astype(np.uint64) << np.uint64(8 * byte + shift)
    out[full] = bits
    return out


def _fingerprint_batches(batches: Iterator[pa.Array], shingle_words: int) -> Iterator[pa.Array]:
    for texts in batches:
        done, hashes, counts, held = [], [], [], 0
        for text in texts.cast(pa.binary()):
            hashes.append(shingle_hashes(text.as_py() or b"", shingle_words))
            counts.append(len(hashes[-1]))
            held += counts[-1]
            if held > HASHES_PER_STEP:
                done.append(majority_bits(np.concatenate(hashes), np.array(counts)))
                hashes, counts, held = [], [], 0
        if counts:
            done.append(majority_bits(np.concatenate(hashes), np.array(counts)))
        yield pa.array(np.concatenate(done).view(np.int64) if done else [], pa.int64())


def fingerprint_column(text, shingle_words: int):
    """The fingerprint of a text column, as a signed 64-bit integer."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _fingerprint_batches(batches, shingle_words)

    return F.arrow_udf(run, "bigint")(text)


def flips(width: int, most: int) -> np.ndarray:
    """Every mask of ``width`` bits with at most ``most`` of them set."""
    return np.array([sum(1 << b for b in chosen) for k in range(most + 1) for chosen in combinations(range(width), k)],
                    np.uint64)


def _local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``n`` nodes over the links a[i]-b[i]."""
    root = np.arange(n)
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while not np.array_equal(up := root[root], root):
            root = up
        open_links = root[a] != root[b]
        a, b = a[open_links], b[open_links]
    return root


def _meetings(prints: np.ndarray, flipped: np.ndarray, low_bits: int, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in ``prints`` that share a value, one star per value.

    ``flipped`` says how many leading bits each print already spent to get
    here; the rest of its radius goes to the low bits. Large groups are spelled
    out one slice of the value space at a time, each value once.
    """
    low = np.uint64((1 << low_bits) - 1)
    masks = [flips(low_bits, radius - d) for d in range(radius + 1)]
    rows = [np.flatnonzero(flipped == d) for d in range(radius + 1)]
    total = sum(len(m) * len(r) for m, r in zip(masks, rows))
    slices = 1 << max(0, math.ceil(math.log2(max(1, total / VALUES_PER_STEP))))
    ending = np.uint64(slices - 1)
    # A print reaches a slice with the masks that turn its last bits into the slice's.
    for part in range(slices):
        values, owners = [], []
        for mask, own in zip(masks, rows):
            turns = (prints[own] & ending) ^ np.uint64(part)
            for turn in np.unique(mask & ending):
                some, fitting = own[turns == turn], mask[mask & ending == turn]
                values.append(((prints[some] & low)[:, None] ^ fitting[None, :]).ravel())
                owners.append(np.repeat(some, len(fitting)).astype(np.int32))
        value, owner = np.concatenate(values), np.concatenate(owners)
        del values, owners
        ranked = np.sort(value)
        shared = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
        del ranked
        if not len(shared):
            continue
        # A bitmap of hashed values leaves few candidates for the exact look-up.
        fold = lambda x: ((x * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(42)).astype(np.int64)
        seen = np.zeros(1 << 22, bool)
        seen[fold(shared)] = True
        near = np.flatnonzero(seen[fold(value)])
        value, owner = value[near], owner[near]
        at = np.minimum(np.searchsorted(shared, value), len(shared) - 1)
        same = shared[at] == value
        at, owner = at[same], owner[same]
        order = np.lexsort((owner, at))
        at, owner = at[order], owner[order]
        head = np.r_[True, at[1:] != at[:-1]]
        star = owner[np.maximum.accumulate(np.where(head, np.arange(len(at)), 0))]
        pairs = np.unique(star[~head].astype(np.int64) * len(prints) + owner[~head])
        yield pairs // len(prints), pairs % len(prints)


def _link_group(table: pa.Table, prefix_bits: int, radius: int) -> pa.Table:
    """Links inside one value of the leading bits, reduced to one star per linked set."""
    prefix = np.uint64(table["prefix"][0].as_py())
    prints = np.unique(table["fingerprint"].to_numpy().view(np.uint64))
    low_bits = 64 - prefix_bits
    flipped = np.bitwise_count((prints >> np.uint64(low_bits)) ^ prefix)
    a, b = [], []
    for x, y in _meetings(prints, flipped, low_bits, radius):
        near = np.bitwise_count(prints[x] ^ prints[y]) <= 2 * radius
        a.append(x[near])
        b.append(y[near])
    none = [np.empty(0, np.int64)]
    root = _local_roots(len(prints), np.concatenate(a or none), np.concatenate(b or none))
    node = np.flatnonzero(root != np.arange(len(prints)))
    signed = prints.view(np.int64)
    return pa.table({"node": signed[node], "parent": signed[root[node]]})


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """(node, parent) links that join all fingerprints within ``max_bits`` of each other.

    ``prints`` has one bigint column, fingerprint, without repeats. Each row of
    the result joins two fingerprints of one linked set; together they connect
    exactly the sets that single links connect. An odd ``max_bits`` cannot be
    halved and is refused.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: each side covers half of it")
    radius = max_bits // 2
    n = prints.count()
    prefix_bits = min(24, max(4, math.ceil(math.log2(max(1, n / FINGERPRINTS_PER_PREFIX)))))
    masks = F.array(*[F.lit(int(m)).cast("bigint") for m in flips(prefix_bits, radius)])
    spread = prints.select(
        "fingerprint",
        F.explode(F.transform(masks, lambda m: F.shiftrightunsigned("fingerprint", 64 - prefix_bits).bitwiseXOR(m)))
        .alias("prefix"),
    )
    link = partial(_link_group, prefix_bits=prefix_bits, radius=radius)

    def run(table: pa.Table) -> pa.Table:
        return link(table)

    return spread.groupBy("prefix").applyInArrow(run, "node bigint, parent bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text with fewer words than a shingle is one shingle; one without words
    (null, empty, blank) has fingerprint zero and is linked like any other.
    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    component_id is the smallest doc_id reachable over links (null only when the
    whole component has null ids). Repeated rows stay. Other columns are ignored.
    """
    marked = stage_table(
        docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints"
    )
    groups = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = component_roots(fingerprint_links(groups.select("fingerprint"), max_bits))
    rooted = groups.join(roots, groups["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("parent", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
