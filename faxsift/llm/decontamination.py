"""Find benchmark passages in documents with Wu-Manber search over words.

The strings searched for are windows of consecutive benchmark words. Words
become numbers first (words no window has are zero), so the search works on
integer arrays. A table over blocks of words tells how far a position can
move on before any window could end there; at positions that cannot move, the
hash of the last words picks a bucket of windows, and each of those is compared
word by word. Many stretches of text are walked side by side, which keeps every
step a numpy operation.

The windows are broadcast in blocks of bounded size. There is one block unless
the benchmark is very large; further blocks search the documents again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faxsift.session import stage_table

# Everything in ASCII but digits and letters separates words; A-Z become a-z.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
BLOCK_WORDS = 3  # words hashed for the shift table
SUFFIX_WORDS = 6  # words hashed for the buckets
SHIFT_BITS = 20
LANE_WORDS = 256  # stretch of text that one lane walks
WORDS_PER_STEP = 500_000
# Benchmark words broadcast at a time (a few hundred bytes each at most).
WORDS_PER_BLOCK = 2_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: bytes) -> list[bytes]:
    """The lower-cased words of a UTF-8 text."""
    return text.translate(FOLD).split()


def _hash_back(ids: np.ndarray, words: int) -> np.ndarray:
    """At each position, a hash of the ``words`` words that end there (wrapping at the start)."""
    out = np.zeros(len(ids), np.uint64)
    for back in range(words - 1, -1, -1):
        out = (out ^ np.roll(ids, back).astype(np.uint64)) * MIX
        out ^= out >> np.uint64(29)
    return out


class WindowSet:
    """Search tables for windows that all have the same number of words."""

    def __init__(self, windows: np.ndarray):
        self.windows = windows
        self.length = length = windows.shape[1]
        self.block = min(BLOCK_WORDS, length)
        self.suffix = min(SUFFIX_WORDS, length)
        flat = windows.ravel()
        blocks = (_hash_back(flat, self.block) >> np.uint64(64 - SHIFT_BITS)).reshape(windows.shape)
        self.shift = np.full(1 << SHIFT_BITS, length - self.block + 1, np.uint8 if length < 250 else np.int32)
        for end in range(self.block - 1, length):
            np.minimum.at(self.shift, blocks[:, end], length - 1 - end)
        suffixes = _hash_back(flat, self.suffix).reshape(windows.shape)[:, -1]
        self.order = np.argsort(suffixes, kind="stable")
        self.keys, self.starts = np.unique(suffixes[self.order], return_index=True)
        self.sizes = np.diff(np.r_[self.starts, len(suffixes)])

    def find(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(last position, window) pairs for every occurrence in ``ids``."""
        if len(ids) < self.length:
            return
        blocks = (_hash_back(ids, self.block) >> np.uint64(64 - SHIFT_BITS)).astype(np.int32)
        at = np.arange(self.length - 1, len(ids), LANE_WORDS)
        end = np.minimum(at + LANE_WORDS, len(ids))
        stops = []
        while len(at):
            move = self.shift[blocks[at]]
            stops.append(at[move == 0])
            at = at + np.maximum(move, 1)
            on = at < end
            at, end = at[on], end[on]
        stops = np.concatenate(stops)
        suffixes = _hash_back(ids, self.suffix)[stops]
        bucket = np.minimum(np.searchsorted(self.keys, suffixes), len(self.keys) - 1)
        same = self.keys[bucket] == suffixes
        stops, bucket = stops[same], bucket[same]
        sizes = self.sizes[bucket]
        # A bucket may hold many windows with the same ending: compare a bounded number at a time.
        for part in np.split(np.arange(len(stops)), np.flatnonzero(np.diff(np.cumsum(sizes) // WORDS_PER_STEP)) + 1):
            n = sizes[part]
            rank = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            window = self.order[np.repeat(self.starts[bucket[part]], n) + rank]
            stop = np.repeat(stops[part], n)
            good = np.ones(len(stop), bool)
            for back in range(self.length):
                good &= ids[stop - back] == self.windows[window, self.length - 1 - back]
            yield stop[good], window[good]


class Searcher:
    """All windows of a list of benchmark items, by window length."""

    def __init__(self, items: list[tuple[int, bytes]], window_words: int):
        self.vocabulary: dict[bytes, int] = {}
        found: dict[int, dict[tuple, set]] = {}
        for item, text in items:
            words = words_of(text)
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
            length = min(window_words, len(ids))
            for a in range(len(ids) - length + 1 if ids else 0):
                found.setdefault(length, {}).setdefault(tuple(ids[a:a + length]), set()).add(item)
        self.sets = [(WindowSet(np.array(list(w), np.int32)), [sorted(items) for items in w.values()])
                     for w in found.values()]

    def search(self, texts: list[bytes]) -> list[tuple[int, bytes, list[int]]]:
        """Per text: its number of words, which of them are hit (one bit each), and the items found."""
        ids, sizes = [], []
        for text in texts:
            words = words_of(text)
            ids.append(np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int32, len(words)))
            # A word that no window has stands between texts, so no match spans two.
            ids.append(np.zeros(1, np.int32))
            sizes.append(len(words))
        joined = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        first = np.cumsum([0] + [n + 1 for n in sizes])
        edges = np.zeros(len(joined) + 1, np.int32)
        items: dict[int, set] = {}
        for windows, owners in self.sets:
            for stop, window in windows.find(joined):
                np.add.at(edges, stop - windows.length + 1, 1)
                np.add.at(edges, stop + 1, -1)
                doc = np.searchsorted(first, stop, side="right") - 1
                for d, w in np.unique(np.stack([doc, window], 1), axis=0).tolist():
                    items.setdefault(d, set()).update(owners[w])
        hit = np.cumsum(edges[:-1]) > 0
        return [(n, np.packbits(hit[a:a + n]).tobytes() if d in items else b"", sorted(items.get(d, ())))
                for d, (a, n) in enumerate(zip(first, sizes))]


FOUND = "struct<n_words:bigint,n_hit:bigint,hit:binary,items:array<bigint>>"
FOUND_TYPE = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("hit", pa.binary()), ("items", pa.list_(pa.int64()))])


def _with_earlier(found: tuple[int, bytes, list[int]], earlier: dict | None) -> dict:
    """One text's finds, added to those of earlier benchmark blocks."""
    n, hit, items = found
    if earlier and earlier["hit"]:
        bits = np.frombuffer(earlier["hit"], np.uint8)
        hit = (np.frombuffer(hit, np.uint8) | bits).tobytes() if hit else earlier["hit"]
        items = set(items) | set(earlier["items"])
    n_hit = int(np.bitwise_count(np.frombuffer(hit, np.uint8)).sum()) if hit else 0
    return {"n_words": n, "n_hit": n_hit, "hit": hit, "items": sorted(items, key=str)}


def _search_column(searcher, text, earlier):
    """What ``Searcher.search`` finds in a text column; ``searcher`` is a broadcast one.

    ``earlier`` holds the finds of earlier blocks or nulls, and is included. Everything
    happens in one Python step, so that a task never keeps two workers.
    """
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, known in batches:
            rows, some, size = [], [], 0
            for value in texts.cast(pa.binary()):
                some.append(value.as_py() or b"")
                size += len(some[-1])
                if size > 6 * WORDS_PER_STEP:
                    rows += searcher.value.search(some)
                    some, size = [], 0
            rows += searcher.value.search(some)
            yield pa.array([_with_earlier(found, before) for found, before in zip(rows, known.to_pylist())], FOUND_TYPE)

    return F.arrow_udf(run, FOUND)(text, earlier)


def _benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, bytes]]]:
    """The items with an id and a text, in lists of at most ``WORDS_PER_BLOCK`` words (or one item)."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").dropna().distinct().toLocalIterator():
        text = row["text"].encode()
        n = len(words_of(text))
        if block and size + n > WORDS_PER_BLOCK:
            yield block
            block, size = [], 0
        block.append((row["item_id"], text))
        size += n
    yield block


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, name: str, window_words: int = 10) -> DataFrame:
    """``docs`` with a struct column ``name``: n_words, n_hit, n_items, items_sha256, items.

    Words are lower-cased runs of ASCII letters, digits and any other non-ASCII
    characters. A benchmark item's windows are its runs of ``window_words``
    words; a shorter item is one window, and one without words has none. A
    document word is hit when it lies inside any occurrence of a window. items
    are the ids with occurring windows, sorted as text. A null text has no
    words. Benchmark rows without an id or a text are ignored; repeated items
    count once.
    """
    spark = docs.sparkSession
    found, earlier = f"found_{uuid.uuid4().hex}", F.lit(None).cast(FOUND)
    for number, block in enumerate(_benchmark_blocks(benchmark)):
        if number:
            # Write down the earlier finds, so that executors hold one block's tables at a time.
            docs = stage_table(docs, "searched")
        searcher = spark.sparkContext.broadcast(Searcher(block, window_words))
        docs = docs.withColumn(found, _search_column(searcher, F.col("text"), earlier))
        earlier = F.col(found)
    items = F.col(f"{found}.items")
    digest = F.struct(
        F.col(f"{found}.n_words"), F.col(f"{found}.n_hit"), F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items.cast("array<string>"), ","), 256).alias("items_sha256"), items.alias("items"))
    return docs.withColumn(name, digest).drop(found)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated) for every row of ``docs``.

    The rules are those of ``with_benchmark_hits``; other columns are ignored.
    """
    found = with_benchmark_hits(docs.select("doc_id", "text"), benchmark, "found", window_words)
    return found.select("doc_id", "found.n_words", "found.n_hit", "found.n_items", "found.items_sha256",
                        (F.col("found.n_hit") > 0).alias("contaminated"))
