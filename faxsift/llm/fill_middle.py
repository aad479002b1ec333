"""Fill-in-the-middle training texts: the model sees both ends, then writes the middle.

A text is cut at two places into prefix, middle and suffix, and these are
rearranged with a sentinel before each. The work is done on a piece table:
buffers (the text and the sentinels) never change, and a document is a list
of descriptors into them. A cut splits a descriptor, an arrangement permutes
them, the inverse permutation restores the text, and digests are fed piece by
piece. Characters are copied once, when the result is handed to Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = SENTINELS = (b"<P>", b"<S>", b"<M>")
SENTINEL_BUFFER = b"".join(SENTINELS)
# Order of the pieces [<P>, <S>, <M>, prefix, middle, suffix] in each form.
ARRANGEMENTS = {"psm": (0, 3, 1, 5, 2, 4), "spm": (1, 5, 0, 3, 2, 4)}
# Bytes looked at together when units are counted.
STEP = 1 << 20

RESULT = ("n bigint, form string, prefix_chars bigint, middle_chars bigint, output string, output_sha256 string")


class PieceTable:
    """A text as descriptors (buffer, start, end) over buffers that never change."""

    def __init__(self, pieces: list[tuple[bytes, int, int]]):
        self.pieces = pieces

    def cut(self, piece: int, *offsets: int) -> PieceTable:
        """Split one piece at ascending offsets from its start."""
        buffer, start, end = self.pieces[piece]
        edges = [start, *(start + x for x in offsets), end]
        parts = [(buffer, a, b) for a, b in zip(edges, edges[1:])]
        return PieceTable(self.pieces[:piece] + parts + self.pieces[piece + 1:])

    def arranged(self, order: tuple[int, ...]) -> PieceTable:
        return PieceTable([self.pieces[i] for i in order])

    def restored(self, order: tuple[int, ...]) -> PieceTable:
        """Undo ``arranged(order)``."""
        return PieceTable([self.pieces[order.index(i)] for i in range(len(order))])

    def views(self) -> Iterator[memoryview]:
        return (memoryview(buffer)[start:end] for buffer, start, end in self.pieces)

    def text(self) -> bytes:
        return b"".join(self.views())

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for view in self.views():
            digest.update(view)
        return digest.hexdigest()


def _starts(text: bytes, units: bool) -> Iterator[tuple[int, np.ndarray]]:
    """(offset, mask) per step: where a unit (a run of A-Z letters or any other character) or a character starts."""
    data = np.frombuffer(text, np.uint8)
    after_letter = False
    for at in range(0, len(data), STEP):
        part = data[at:at + STEP]
        starts = (part & 0xC0) != 0x80
        if units:
            letter = ((part | 32) - np.uint8(97)) < 26
            starts &= ~(letter & np.r_[after_letter, letter[:-1]])
            after_letter = letter[-1]
        yield at, starts


def count_characters(text: bytes) -> int:
    return sum(int(np.count_nonzero(starts)) for _, starts in _starts(text, units=False))


def count_units(text: bytes) -> int:
    return sum(int(np.count_nonzero(starts)) for _, starts in _starts(text, units=True))


def unit_offset(text: bytes, unit: int) -> int:
    """Byte offset where unit number ``unit`` starts; the text's length for the one after the last."""
    for at, starts in _starts(text, units=True):
        here = int(np.count_nonzero(starts))
        if unit < here:
            return at + int(np.flatnonzero(starts)[unit])
        unit -= here
    return len(text)


def draws(seed: int, doc_id: int | None) -> list[int]:
    """Four pseudo-random 32-bit integers that depend on the seed and the document's id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4)]


def rearrange(text: bytes, doc_id: int | None, seed: int, percent: int, suffix_first_percent: int) -> tuple:
    """One document's values of ``RESULT``, with the output as a piece table."""
    n = count_units(text)
    first, second, whether, which = draws(seed, doc_id)
    whole = PieceTable([(text, 0, len(text))])
    if not text or whether % 100 >= percent or any(s in text for s in SENTINELS):
        return n, "plain", None, None, whole
    form = "spm" if which % 100 < suffix_first_percent else "psm"
    a, b = (unit_offset(text, k) for k in sorted((first % (n + 1), second % (n + 1))))
    marks = PieceTable([(SENTINEL_BUFFER, 0, len(SENTINEL_BUFFER))]).cut(0, 3, 6)
    table = PieceTable(marks.pieces + whole.cut(0, a, b).pieces).arranged(ARRANGEMENTS[form])
    return n, form, count_characters(text[:a]), count_characters(text[a:b]), table


def restore(output: bytes, form: str) -> PieceTable:
    """The original text, from an output and its form alone."""
    whole = PieceTable([(output, 0, len(output))])
    if form == "plain":
        return whole
    order = ARRANGEMENTS[form]
    edges = []
    for mark in (SENTINELS[i] for i in order if i < 3):
        at = output.index(mark, edges[-1] if edges else 0)
        edges += [at, at + len(mark)]
    return PieceTable(whole.cut(0, *edges[1:]).restored(order).pieces[3:])


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output, output_sha256) for every row of ``docs``.

    ``percent`` of the documents are rearranged, ``suffix_first_percent`` of
    those with the suffix first (form 'spm', otherwise 'psm'). Both cuts fall
    between units: runs of the letters A-Z and a-z, or single other characters;
    n counts them. The choice depends on seed and doc_id alone, so repeated
    rows come out alike; a null doc_id counts as an empty one. Empty and null texts and
    texts that hold a sentinel stay as they are (form 'plain', no lengths).
    Other columns are ignored.
    """
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ids, texts in batches:
            rows = []
            for doc_id, text in zip(ids.to_pylist(), texts.cast(pa.binary())):
                *values, table = rearrange(text.as_py() or b"", doc_id, seed, percent, suffix_first_percent)
                rows.append((*values, table.text(), table.sha256()))
            n, form, prefix, middle, output, digest = zip(*rows) if rows else [[]] * 6
            yield pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string()),
                 pa.array(digest, pa.string())],
                ["n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"],
            )

    made = F.arrow_udf(run, RESULT)(F.col("doc_id").cast("bigint"), F.col("text"))
    return docs.select("doc_id", made.alias("made")).select("doc_id", "made.*")


def restored_column(output, form, digest_only: bool = False):
    """The original text of an ``output`` column, or just its SHA-256 to verify stored outputs."""
    def run(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for outputs, forms in batches:
            tables = (restore(o.as_py(), f.as_py()) for o, f in zip(outputs.cast(pa.binary()), forms))
            if digest_only:
                yield pa.array([t.sha256() for t in tables], pa.string())
            else:
                yield pa.array([t.text() for t in tables], pa.binary()).cast(pa.string())

    return F.arrow_udf(run, "string")(output, form)
