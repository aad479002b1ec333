"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

Each hashed n-gram that a text contains counts once, as the logarithm of how
much more often toxic texts contain it than others. A logistic model over the
n-grams that tell the classes apart best weighs these ratios. N-grams span word
boundaries, so beginnings of words count in languages that build long ones.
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
from faxsift.session import stage_table

ORDERS = (4, 5, 6)
BUCKET_BITS = 20
FEATURES = 4_096
LEAST_TEXTS = 5  # texts that contain an n-gram before it can become a feature
# Labelled texts of each class to learn from, at most; chosen by a hash of their ids.
TEXTS_PER_CLASS = 10_000


@dataclass
class ToxicityModel:
    slots: np.ndarray  # feature of each bucket, or -1
    weights: np.ndarray  # ratio times learned weight of each feature
    bias: float

    def score(self, texts: list[str | None]) -> np.ndarray:
        return sigmoid(contained(texts, self.slots).dot(self.weights) + self.bias) if texts else np.zeros(0)


def _spaced(texts: list[str | None]) -> Iterator[str]:
    return (f" {' '.join((t or '').lower().split())} " for t in texts)


def contained(texts: list[str | None], slots: np.ndarray | None = None) -> SparseRows:
    """The distinct buckets of each text's n-grams, or the features that ``slots`` gives them."""
    features, sizes = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for points, starts, n in text_blocks(_spaced(texts), max(ORDERS) - 1):
        owner = np.repeat(np.arange(n), np.diff(np.r_[starts, len(points)]))
        found = []
        for buckets in hashed_ngrams(points, ORDERS, BUCKET_BITS):
            kept = np.flatnonzero(slots[buckets] >= 0 if slots is not None else points > 0)
            feature = buckets[kept].astype(np.int64) if slots is None else slots[buckets[kept]].astype(np.int64)
            found.append((owner[kept] << BUCKET_BITS) | feature)
        found = np.unique(np.concatenate(found))
        features.append(found & ((1 << BUCKET_BITS) - 1))
        sizes.append(np.bincount(found >> BUCKET_BITS, minlength=n))
    features, sizes = np.concatenate(features), np.concatenate(sizes)
    return SparseRows(features, np.ones(len(features)), sizes)


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(bucket, toxic, clean): in how many of one task's texts each bucket occurs."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in batches:
        labels = batch.column("toxic").to_numpy(zero_copy_only=False)
        texts = batch.column("text").to_pylist()
        for label in (0, 1):
            own = [t for t, one in zip(texts, labels) if one == label]
            counts[label] += np.bincount(contained(own).features, minlength=1 << BUCKET_BITS)
    used = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[1, used]), pa.array(counts[0, used])],
                                     ["bucket", "toxic", "clean"])


def _surprise(found, total, texts: int, others: int):
    """How far a class's share of a bucket's texts is from its share of all texts (one term of the G statistic)."""
    return F.when(found > 0, found * F.log(found / (total * texts / (texts + others)))).otherwise(0.0)


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Learn from the texts of ``docs`` that ``labels`` (doc_id, toxic 0 or 1) covers.

    Rows without id or label are ignored; an id with both labels counts as
    toxic, and one with several texts is learned from the first in text order.
    None when one of the classes has no text.
    """
    known = labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TEXTS_PER_CLASS)
              for label in (0, 1)]
    # At most two times TEXTS_PER_CLASS short rows, so only the texts of the sample are shuffled. An id on many rows gives one text.
    sample = stage_table(
        docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
        .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")), "sample")
    texts = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(texts) < 2:
        return None
    total = F.col("toxic") + F.col("clean")
    best = (
        sample.select("text", "toxic").mapInArrow(_count_texts, "bucket bigint, toxic bigint, clean bigint")
        .groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(total >= LEAST_TEXTS)
        .orderBy(F.desc(_surprise(F.col("toxic"), total, texts[1], texts[0])
                        + _surprise(F.col("clean"), total, texts[0], texts[1])), "bucket")
        .limit(FEATURES).collect()
    )
    slots = np.full(1 << BUCKET_BITS, -1, np.int32)
    slots[[r["bucket"] for r in best]] = np.arange(len(best))
    toxic, clean = (np.array([r[c] for r in best], float) for c in ("toxic", "clean"))
    ratios = np.log((toxic + 1) / (texts[1] + 2)) - np.log((clean + 1) / (texts[0] + 2))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = contained(batch.column("text").to_pylist(), slots)
            cuts = np.r_[0, np.cumsum(found.sizes)]
            yield pa.RecordBatch.from_arrays([
                batch.column("toxic").cast(pa.int32()),
                pa.array([found.features[a:b].astype("<i2").tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
            ], ["toxic", "features"])

    learned = sample.select("text", "toxic").mapInArrow(rows, "toxic int, features binary").collect()
    learned.sort(key=lambda r: (r["toxic"], r["features"]))
    features = np.frombuffer(b"".join(r["features"] for r in learned), "<i2").astype(np.int64)
    target = np.array([r["toxic"] for r in learned], float)
    # Each class weighs as much as it does among all labels.
    weight = np.array([totals[r["toxic"]] / texts[r["toxic"]] for r in learned])
    sparse = SparseRows(features, ratios[features], np.array([len(r["features"]) // 2 for r in learned]))
    weights, bias = fit_logistic(sparse, target, weight, len(best), l2=1e-3)
    return ToxicityModel(slots, weights * ratios, bias)


def toxicity_column(spark, text, model: ToxicityModel | None):
    """Probability from 0 to 1 that a text is toxic; 0 for every text when nothing was learned."""
    if model is None:
        return F.lit(0.0)
    shared = spark.sparkContext.broadcast(model)

    def run(column: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(column.to_pylist()), pa.float64())

    return F.arrow_udf(run, "double")(text)
