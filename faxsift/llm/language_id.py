"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training is one pass of counting over all labelled texts, summed per language
and bucket. The log-probability matrix (languages x buckets, so its size does
not grow with the corpus) is broadcast, and texts are scored in batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faxsift.llm.ngrams import hashed_ngrams, text_blocks

ORDERS = (1, 2, 3)
BUCKET_BITS = 16
SMOOTHING = 0.5
UNKNOWN = "und"
# Languages whose counts one task holds before it sends them on.
LANGUAGES_HELD = 64
# Log-probabilities looked up at a time while scoring.
WEIGHTS_PER_STEP = 2_000_000


@dataclass
class LanguageModel:
    languages: list[str]
    prior: np.ndarray
    weights: np.ndarray  # buckets x languages


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, bucket, n) of one task's texts; bucket -1 counts the texts."""
    counts: dict[str, np.ndarray] = {}

    def used() -> Iterator[pa.RecordBatch]:
        for lang, total in counts.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at)), pa.array(np.where(at == 1 << BUCKET_BITS, -1, at).astype(np.int32)),
                 pa.array(total[at])], ["lang", "bucket", "n"])
        counts.clear()

    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        texts = batch.column("text")
        for lang in set(langs):
            if len(counts) == LANGUAGES_HELD and lang not in counts:
                yield from used()
            total = counts.setdefault(lang, np.zeros((1 << BUCKET_BITS) + 1, np.int64))
            own = np.flatnonzero(langs == lang)
            total[-1] += len(own)
            for points, _, _ in text_blocks((texts[int(i)].as_py().lower() for i in own), max(ORDERS) - 1):
                for buckets in hashed_ngrams(points, ORDERS, BUCKET_BITS):
                    total[:-1] += np.bincount(buckets[points > 0], minlength=1 << BUCKET_BITS)
    yield from used()


def _packed_weights(table: pa.Table) -> pa.Table:
    """One language's texts, and the log-probabilities of the buckets it uses; bucket -1 stands for all others."""
    buckets, n = table["bucket"].to_numpy(), table["n"].to_numpy()
    texts, grams = int(n[buckets < 0].sum()), np.where(buckets < 0, 0, n)
    weights = np.log((grams + SMOOTHING) / (grams.sum() + SMOOTHING * (1 << BUCKET_BITS))).astype("<f4")
    return pa.table({"lang": table["lang"][:1], "texts": [texts], "buckets": pa.array([buckets.astype("<i4").tobytes()], pa.binary()),
                     "weights": pa.array([weights.tobytes()], pa.binary())})


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from every row of ``labelled`` that has a text and a lang."""
    counted = (
        labelled.select("text", "lang").dropna().mapInArrow(_count_ngrams, "lang string, bucket int, n bigint")
        .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        .groupBy("lang").applyInArrow(_packed_weights, "lang string, texts bigint, buckets binary, weights binary")
    )
    rows = sorted(counted.toLocalIterator(), key=lambda r: r["lang"])
    weights = np.empty((1 << BUCKET_BITS, len(rows)), np.float32)
    for i, row in enumerate(rows):
        buckets, own = np.frombuffer(row["buckets"], "<i4"), np.frombuffer(row["weights"], "<f4")
        weights[:, i] = own[buckets < 0]
        weights[buckets[buckets >= 0], i] = own[buckets >= 0]
    return LanguageModel([r["lang"] for r in rows], np.log([r["texts"] for r in rows]), weights)


def predict_texts(model: LanguageModel, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its posterior probability."""
    best, score = np.full(len(texts), -1), np.zeros(len(texts))
    # isalpha() stops at the first letter, so this looks at few characters.
    known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if model.languages else []
    at, step = 0, max(1, WEIGHTS_PER_STEP // max(1, len(model.languages)))
    for points, starts, n in text_blocks((texts[i].lower() for i in known), max(ORDERS) - 1):
        total = np.tile(model.prior, (n, 1))
        for buckets in hashed_ngrams(points, ORDERS, BUCKET_BITS):
            for a in range(0, len(points), step):
                each = model.weights[buckets[a:a + step]]
                each[points[a:a + step] == 0] = 0
                first, end = np.searchsorted(starts, (a, a + step), side="right")
                total[first - 1:end] += np.add.reduceat(each, np.r_[0, starts[first:end] - a], axis=0, dtype=np.float64)
        own = known[at:at + n]
        best[own] = total.argmax(1)
        score[own] = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        at += n
    return [model.languages[b] if b >= 0 else UNKNOWN for b in best], score


def language_column(spark, text, model: LanguageModel):
    """struct<lang, score> of a text column.

    A text that is null or has no letter gets ``und`` and score 0, as does every
    text when nothing was learned.
    """
    shared = spark.sparkContext.broadcast(model)

    def run(column: pa.Array) -> pa.Array:
        langs, scores = predict_texts(shared.value, column.to_pylist())
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores)], ["lang", "score"])

    return F.arrow_udf(run, "struct<lang:string,score:double>")(text)
