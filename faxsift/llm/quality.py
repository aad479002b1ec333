"""Text quality from weak labels: heuristic labellers, an accuracy model, a linear scorer.

1. Nine simple labellers look at every text and vote good, bad or nothing.
2. Expectation-maximisation estimates from their agreements how often each is
   right. It needs only how often every combination of votes occurs, at most
   3**9 rows for a corpus of any size, counted by Spark.
3. The posterior of a text's votes is its weak label. A linear scorer over hashed
   n-grams of character shapes learns these labels, so it also judges texts on
   which the labellers are silent or disagree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faxsift.llm.linear import SparseRows, fit_logistic, sigmoid
from faxsift.llm.ngrams import hashed_ngrams, text_blocks

PROSE_MARKS = b".,;:!?'\"()-"
SYMBOLS = bytes(c for c in range(33, 127) if not chr(c).isalnum() and c not in PROSE_MARKS)
UPPER = bytes(range(65, 91))
DOUBLED = (b"!!", b"??", b"$$", b"**", b"##", b"%%", b"&&", b"||", b"==", b" | ", b" * ")
LETTERS = UPPER + bytes(range(97, 123))


def _vote(value: float, good: float, bad: float) -> int:
    """1 on the good side of ``good``, -1 on the bad side of ``bad``, 0 between them."""
    return (1 if value <= good else -1 if value >= bad else 0) if good < bad else (
        1 if value >= good else -1 if value <= bad else 0)


def measures(text: str) -> list[tuple[float, float, float]]:
    """What each labeller looks at, with its limits for good and for bad (see ``LABELLERS``)."""
    data = text.encode()
    words = data.split()
    n = max(1, len(words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    n_lines = max(1, len(lines))
    without = lambda some: len(data) - len(data.translate(None, some))
    letters = max(1, without(LETTERS))
    return [
        (without(SYMBOLS) / max(1, len(data)), 0.01, 0.05),
        (sum(map(bytes.__eq__, words, words[1:])) / n, 0.02, 0.2),
        (without(UPPER) / letters, 0.1, 0.3),
        (sum(line.rstrip()[-1:] in b".!?:\"'" for line in lines) / n_lines, 0.8, 0.3),
        (n / n_lines, 8.0, 4.0),
        (sum(data.count(mark) for mark in DOUBLED) / n, 0.01, 0.1),
        (1 - len(set(lines)) / n_lines, 0.05, 0.3),
        (float(n), 50.0, 10.0),
        # Distinct words against the square root of all, which changes little with length.
        (len(set(words)) / n ** 0.5, 4.0, 2.5),
    ]


# One name per measure, in their order.
LABELLERS = ("symbols", "repeated_words", "capitals", "line_ends", "line_words", "doubled_marks", "repeated_lines", "length",
             "variety")


def votes_of(text: str | None) -> list[int]:
    """Each labeller's vote: 1 good, -1 bad, 0 none. A text without words is bad for its length only."""
    if not text or not text.strip():
        return [-(name == "length") for name in LABELLERS]
    return [_vote(*m) for m in measures(text)]


# What is assumed of a labeller before seeing its votes: how often it calls a
# bad and a good text bad. It weighs as much as this share of all texts.
ASSUMED_BAD_VOTES = (0.3, 0.005)
ASSUMED_SHARE = 0.05


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that a text with each combination of votes is good.

    Dawid and Skene's model: given the true class, labellers vote independently,
    each with its own accuracy on good and on bad texts. Missing votes say
    nothing. Expectation-maximisation starts from the number of bad votes.
    """
    bad_votes, good_votes = patterns == -1, patterns == 1
    good = 0.9 * 0.3 ** bad_votes.sum(1)
    prior = ASSUMED_SHARE * counts.sum()
    for _ in range(rounds):
        classes = []
        for share, assumed in zip((1 - good, good), ASSUMED_BAD_VOTES):
            bad, fine = (share * counts) @ bad_votes, (share * counts) @ good_votes
            says_bad = (bad + assumed * prior) / (bad + fine + prior)
            classes.append(np.log(share @ counts + 1) + bad_votes @ np.log(says_bad) + good_votes @ np.log(1 - says_bad))
        good = sigmoid(classes[1] - classes[0])
    return good


FEATURE_BITS = 14
SHAPE_ORDERS = (1, 2, 3)
# The scorer learns from about this many texts, chosen by a hash of id and text; repeated rows count once.
TRAINING_TEXTS = 10_000


def _shape_table() -> np.ndarray:
    """The class of each code point: letter case, digit, space, or the character itself in ASCII."""
    def shape(c: str) -> str:
        return ("A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else "\n" if c == "\n"
                else " " if c.isspace() else c if c.isascii() else "~")

    # Later scripts have no case and count as small letters.
    return np.array([ord(shape(chr(i))) for i in range(0x3000)] + [ord("a")], np.uint32)


SHAPES = _shape_table()


def shape_features(texts: list[str]) -> SparseRows:
    """Hashed n-grams of character shapes (square root of their share) and the labellers' measures, in steps."""
    size = 1 << FEATURE_BITS
    features, values, sizes = [], [], []
    at = 0
    for points, starts, n in text_blocks(iter(texts), max(SHAPE_ORDERS) - 1):
        shapes = np.where(points > 0, SHAPES[np.minimum(points, len(SHAPES) - 1)], 0).astype(np.uint32)
        grams = list(hashed_ngrams(shapes, SHAPE_ORDERS, FEATURE_BITS))
        for i, (a, b) in enumerate(zip(starts, np.r_[starts[1:], len(points)])):
            counts = sum(np.bincount(g[a:b], minlength=size) for g in grams)
            used = np.flatnonzero(counts)
            steps = [hash((k, min(20, int(20 * value / max(good, bad))))) % size
                     for k, (value, good, bad) in enumerate(measures(texts[at + i]))]
            features += [used, np.array(steps)]
            values += [np.sqrt(counts[used] / max(1, counts.sum())), np.ones(len(steps))]
            sizes.append(len(used) + len(steps))
        at += n
    none = [np.empty(0, np.int64)]
    return SparseRows(np.concatenate(features or none), np.concatenate(values or none), np.array(sizes, np.int64))


@dataclass
class QualityModel:
    weak_labels: dict[tuple[int, ...], float]
    weights: np.ndarray
    bias: float

    def score(self, texts: list[str]) -> np.ndarray:
        return sigmoid(shape_features(texts).dot(self.weights) + self.bias) if texts else np.zeros(0)


def _votes_column(text):
    def run(column: pa.Array) -> pa.Array:
        return pa.array([votes_of(t.as_py()) for t in column], pa.list_(pa.int32()))

    return F.arrow_udf(run, "array<int>")(text)


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t or "" for t in batch.column("text").to_pylist()]
        rows = shape_features(texts)
        cuts = np.r_[0, np.cumsum(rows.sizes)]
        yield pa.RecordBatch.from_arrays([
            pa.array([votes_of(t) for t in texts], pa.list_(pa.int32())),
            pa.array([rows.features[a:b].astype("<i4").tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
            pa.array([rows.values[a:b].astype("<f4").tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
        ], ["votes", "features", "values"])


def learn_quality(docs: DataFrame) -> QualityModel:
    """The accuracy model over all texts, and the scorer over a sample of about ``TRAINING_TEXTS``."""
    combinations = docs.select(_votes_column(F.col("text")).alias("votes")).groupBy("votes").count().collect()
    if not combinations:
        return QualityModel({}, np.zeros(1 << FEATURE_BITS), 0.0)
    combinations.sort(key=lambda r: r["votes"])
    counts = np.array([r["count"] for r in combinations])
    good = label_model(np.array([r["votes"] for r in combinations]), counts)
    weak = {tuple(r["votes"]): float(p) for r, p in zip(combinations, good)}
    key = F.xxhash64("doc_id", "text")
    part = 1.0
    if counts.sum() > TRAINING_TEXTS:
        part = min(1.0, TRAINING_TEXTS / docs.select(F.approx_count_distinct(key, 0.02)).first()[0])
    sample = docs.filter(F.pmod(key, F.lit(1 << 30)) < int(part * (1 << 30))).select("doc_id", "text").distinct()
    rows = sample.select("text").mapInArrow(_training_rows, "votes array<int>, features binary, values binary").collect()
    rows.sort(key=lambda r: (r["features"], r["values"]))
    if not rows:
        return QualityModel(weak, np.zeros(1 << FEATURE_BITS), 0.0)
    sparse = SparseRows(np.frombuffer(b"".join(r["features"] for r in rows), "<i4"),
                        np.frombuffer(b"".join(r["values"] for r in rows), "<f4"),
                        np.array([len(r["features"]) // 4 for r in rows]))
    target = np.array([weak.get(tuple(r["votes"]), 0.5) for r in rows])
    return QualityModel(weak, *fit_logistic(sparse, target, np.ones(len(rows)), 1 << FEATURE_BITS))


def score_quality(docs: DataFrame) -> DataFrame:
    """(doc_id, votes, weak_label, score, good) for every row of ``docs``.

    votes has one entry per name in ``LABELLERS``; weak_label is the probability
    that the text is good given its votes, and score the linear scorer's, both
    from 0 to 1; good is score >= 0.5. Null and blank texts are scored as empty
    ones. Repeated rows stay; other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(learn_quality(docs))
    kind = pa.struct([("votes", pa.list_(pa.int32())), ("weak_label", pa.float64()), ("score", pa.float64())])

    def run(column: pa.Array) -> pa.Array:
        texts = [t or "" for t in column.to_pylist()]
        votes = [votes_of(t) for t in texts]
        return pa.array([{"votes": v, "weak_label": model.value.weak_labels.get(tuple(v), 0.5), "score": s}
                         for v, s in zip(votes, model.value.score(texts).tolist())], kind)

    found = F.arrow_udf(run, "struct<votes:array<int>,weak_label:double,score:double>")(F.col("text"))
    return docs.select("doc_id", found.alias("found")).select(
        "doc_id", "found.votes", "found.weak_label", "found.score", (F.col("found.score") >= 0.5).alias("good")
    )
