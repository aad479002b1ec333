"""Token ids of a corpus in compact files, in ascending order of document ids.

Ids are cut into blocks and stored as a patched frame of reference: the block's
minimum is subtracted, the rest is packed at the width that most ids need, and
the few larger ones go to an exception list. The starts of the blocks are
indexed, so a reader can begin anywhere. Blocks travel in binary columns of
Parquet files, which any storage that Spark knows can hold.
"""

from __future__ import annotations

import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faxsift.llm.bitcodes import pack_bits, unpack_bits

BLOCK_IDS = 4_096
WIDTH_PERCENTILE = 90
# Ids in one row of a file, at least (whole documents).
SEGMENT_IDS = 1_000_000
# Encoded words that one Python worker remembers, and the longest of them in bytes.
WORDS_REMEMBERED = 1_200_000
LONG_WORD = 12
WORDS_PER_CALL = 5_000
HEADER = struct.Struct("<IIHB")  # ids, minimum, exceptions, width

SEGMENTS = ("part int, first bigint, n_ids bigint, doc_ids array<bigint>, sizes array<bigint>, "
            "blocks binary, block_starts array<bigint>")


def encode_block(ids: np.ndarray) -> bytes:
    """One block of at most 65,535 ids below 2**32."""
    low = int(ids.min())
    rest = ids.astype(np.uint64) - np.uint64(low)
    width = int(np.partition(rest, k := (len(rest) - 1) * WIDTH_PERCENTILE // 100)[k]).bit_length()
    outliers = np.flatnonzero(rest >> np.uint64(width))
    return b"".join((
        HEADER.pack(len(ids), low, len(outliers), width), outliers.astype("<u2").tobytes(),
        (rest[outliers] >> np.uint64(width)).astype("<u4").tobytes(), pack_bits(rest, width),
    ))


def decode_block(data: memoryview) -> np.ndarray:
    """The ids of the block at the beginning of ``data``."""
    count, low, n, width = HEADER.unpack_from(data)
    at = HEADER.size
    outliers = np.frombuffer(data, "<u2", n, at)
    high = np.frombuffer(data, "<u4", n, at + 2 * n)
    at += 6 * n
    rest = unpack_bits(data[at:at + (count * width + 7) // 8], width, count)
    rest[outliers] |= high.astype(np.uint64) << np.uint64(width)
    return (rest + np.uint64(low)).astype("<u4")


class WordEncoder:
    """Encodes texts word by word and remembers the short words, which are most of a text.

    Right for tokenizers whose tokens never contain white space and that treat
    each word, and each letter in it, alike wherever it stands. When the
    tokenizer also splits off punctuation, words of Latin letters go to its model
    directly, which saves most of the library's work for single words.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.known: dict[bytes, bytes] = {}
        # What the model sees of each letter, as the tokenizer itself prepares it.
        self.letters = {ord(c): self._prepared(c) for c in map(chr, range(256)) if c.isalpha()}
        words = ("Some", "Élan", "ñß", "X")  # their case must not matter
        self.plain = self.tokenizer.encode("., ".join(words), add_special_tokens=False).ids == [
            token.id for part in ".,".join(words).replace(".,", "\n.,\n").split("\n")
            for token in self.model.tokenize(part.lower().translate(self.letters))]

    def _prepared(self, letter: str) -> str:
        normal = self.tokenizer.normalizer.normalize_str(letter) if self.tokenizer.normalizer else letter
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal) if self.tokenizer.pre_tokenizer else [(normal, None)]
        return "".join(piece for piece, _ in pieces)

    def _piece(self, piece: str) -> bytes:
        """Ids of a lower-case word or a run of marks."""
        key = piece.encode()
        if (ids := self.known.get(key)) is None:
            ids = array("I", [token.id for token in self.model.tokenize(piece.translate(self.letters))]).tobytes()
            if len(key) <= LONG_WORD:
                self.known[key] = ids
        return ids

    def _encode_words(self, words: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        rest = []
        for word in words:
            text = word.decode()
            core = text.rstrip(".,")
            if self.plain and core.isalpha() and (core.isascii() or max(core) <= "\xff"):
                ids = self._piece(core.lower())
                yield word, ids + self._piece(text[len(core):]) if len(core) < len(text) else ids
            else:
                rest.append(word)
        for a in range(0, len(rest), WORDS_PER_CALL):
            some = rest[a:a + WORDS_PER_CALL]
            found = self.tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
            yield from zip(some, (array("I", e.ids).tobytes() for e in found))

    def encode(self, texts: list[bytes], end: bytes) -> tuple[bytes, list[int]]:
        """The ids of all texts (little-endian, 4 bytes each), ``end`` after each, and how many each has."""
        words = [text.split() for text in texts]
        if len(self.known) > WORDS_REMEMBERED:
            self.known.clear()
        # A small dictionary of these texts' words is much faster to read than the large one.
        here = {word: self.known.get(word) for word in set().union(*words)}
        for word, ids in self._encode_words([word for word, ids in here.items() if ids is None]):
            here[word] = ids
            if len(word) <= LONG_WORD:
                self.known[word] = ids
        joined = [b"".join(map(here.__getitem__, some)) + end for some in words]
        return b"".join(joined), [len(ids) // 4 for ids in joined]


@lru_cache(maxsize=1)
def _worker_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per Python worker, so that its words serve all tasks that run there."""
    return WordEncoder(tokenizer_json)


def _write_segments(tokenizer_json, end_id: int):
    def segment(part: int, first: int, docs: list, sizes: list[int], data: bytes) -> pa.RecordBatch:
        ids = np.frombuffer(data, "<u4")
        blocks = [encode_block(ids[a:a + BLOCK_IDS]) for a in range(0, len(ids), BLOCK_IDS)]
        starts = np.cumsum([0] + [len(b) for b in blocks[:-1]])
        return pa.RecordBatch.from_arrays([
            pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([len(ids)], pa.int64()),
            pa.array([docs], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())),
            pa.array([b"".join(blocks)], pa.binary()), pa.array([starts], pa.list_(pa.int64())),
        ], ["part", "first", "n_ids", "doc_ids", "sizes", "blocks", "block_starts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _worker_encoder(tokenizer_json.value), np.array([end_id], "<u4").tobytes()
        part, first = TaskContext.get().partitionId(), 0
        docs, sizes, held, n_ids = [], [], [], 0
        for batch in batches:
            for a in range(0, batch.num_rows, 200):
                some = batch.slice(a, 200)
                data, counts = encoder.encode([t.as_py() or b"" for t in some.column("text").cast(pa.binary())], end)
                docs += some.column("doc_id").to_pylist()
                sizes += counts
                held.append(data)
                n_ids += len(data) // 4
                if n_ids >= SEGMENT_IDS:
                    yield segment(part, first, docs, sizes, b"".join(held))
                    docs, sizes, held, n_ids, first = [], [], [], 0, first + n_ids
        if docs:
            yield segment(part, first, docs, sizes, b"".join(held))

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Encode every text and write the ids to a new folder ``path``.

    ``end_id`` follows each document; null texts count as empty. Documents are
    in ascending doc_id order across the files (null ids first, rows of one id
    in an order that depends on their texts only).
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    order = ["doc_id", F.xxhash64("text")]
    docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _write_segments(shared, end_id), SEGMENTS
    ).write.parquet(path)


def read_segment_ids(blocks: bytes, starts: list[int]) -> np.ndarray:
    """All ids of one segment."""
    view = memoryview(blocks)
    return np.concatenate([decode_block(view[a:]) for a in starts])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            data = memoryview(read_segment_ids(row["blocks"], row["block_starts"]).tobytes())
            ends = np.cumsum(row["sizes"])
            starts = ends - row["sizes"]
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + starts), pa.array(row["sizes"], pa.int64()),
                pa.array([zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts, ends)], pa.int64()),
            ], ["doc_id", "start", "n_tokens", "ids_crc32"])


def describe_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files.

    start counts the ids of all documents before; ids_crc32 is the checksum of
    the document's ids as little-endian 32-bit integers.
    """
    files = spark.read.schema(SEGMENTS).parquet(path)
    # One number per file, so this stays small: the ids in the files before.
    parts = sorted(files.groupBy("part").agg(F.sum("n_ids").alias("n")).collect(), key=lambda r: r["part"])
    before = np.cumsum([0] + [r["n"] for r in parts])
    bases = spark.createDataFrame([(r["part"], int(b)) for r, b in zip(parts, before)], "part int, base bigint")
    placed = files.join(F.broadcast(bases), "part").withColumn("first", F.col("base") + F.col("first"))
    return placed.select("first", "doc_ids", "sizes", "blocks", "block_starts").mapInArrow(
        _describe, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
