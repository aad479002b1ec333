"""Repeated passages against a direct count of all strings."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from faxsift.llm import bwt, repeated_passages


def brute_starts(texts: list[bytes], copies: list[int], length: int) -> list[list[int]]:
    times = Counter()
    for text, n in zip(texts, copies):
        for i in range(len(text) - length + 1):
            times[text[i:i + length]] += n
    return [[i for i in range(len(t) - length + 1) if times[t[i:i + length]] > 1] for t in texts]


def expected(rows: list, length: int) -> list:
    texts = [(t or "").encode() for _, t in rows]
    out = []
    for (doc_id, _), text, starts in zip(rows, texts, brute_starts(texts, [1] * len(texts), length)):
        gone = np.zeros(len(text) + 2, np.int8)
        for i in starts:
            gone[i + 1:i + 1 + length] = 1
        kept = bytes(b for b, g in zip(text, gone[1:]) if not g)
        out.append((doc_id, kept, len(text), len(text) - len(kept), int((np.diff(gone) == 1).sum())))
    return sorted(out, key=repr)


def test_merged_transforms():
    rng = random.Random(5)
    for _ in range(60):
        length = rng.choice([7, 8, 20, 33])
        letters = bytes(rng.sample(range(256), rng.choice([1, 2, 3]))) + b"\0" * rng.randint(0, 1)
        texts = list(dict.fromkeys(bytes(rng.choices(letters, k=length + rng.randint(0, 40))) for _ in range(12)))
        shards = [texts[i::3] for i in range(3) if texts[i::3]]
        flat = [t for shard in shards for t in shard]
        copies = [rng.choice([1, 1, 2]) for _ in flat]
        found = bwt.repeated_starts(shards, np.array(copies), length)
        assert [x.tolist() for x in found] == brute_starts(flat, copies, length)


@pytest.fixture(scope="module")
def passages(texts) -> list:
    """Copies, shared passages in changing surroundings, periodic text and short texts."""
    rng = random.Random(11)
    letters = "abcdefgh ijkl é"
    shared = ["".join(rng.choices(letters, k=n)) for n in (45, 300, 300)]
    rows = [(i, t) for i, t in texts if len(t or "") < 9000]
    rows += [(500 + i, "".join(rng.choices(letters, k=rng.randint(0, 90))) + shared[i % 3] + "".join(rng.choices(letters, k=50)))
             for i in range(60)]
    rows += [(600, "ab" * 400), (601, "x" * 60), (602, "x" * 39), (603, shared[1] * 2), (604, "\0" * 90)]
    return rows


@pytest.mark.parametrize("settings", [{}, {"KEY_BYTES": 300, "BUCKET_BYTES": 2000, "STEP": 500, "RUN_STARTS": 11}])
def test_without_repeats(spark, passages, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(repeated_passages, name, value)
    table = spark.createDataFrame(passages, "doc_id bigint, text string").withColumn("source", F.lit(1)).withColumn("runs", F.lit(2))
    got = repeated_passages.without_repeats(table.repartition(5), length=40).collect()
    assert sorted(((r[0], bytes(r[1]), *r[2:]) for r in got), key=repr) == expected(passages, 40)


def test_no_documents(no_docs):
    assert repeated_passages.without_repeats(no_docs).count() == 0
