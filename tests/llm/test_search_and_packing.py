"""Benchmark passages, sequence packing, token files and token counts against direct versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from faxsift.llm import decontamination, packing, token_counts, token_files
from tests.llm.conftest import words
from tests.llm.test_duplicates import same_rows


def split(text):
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def benchmark_rows(texts):
    """Items cut out of the documents, short ones, ones that never occur, and odd rows."""
    rng = random.Random(1)
    long = [t for _, t in texts if t and len(t.split()) > 100]
    items = []
    for i in range(25):
        found = rng.choice(long).split()
        at = rng.randrange(len(found) - 30)
        items.append((i, "? ".join(w.upper() for w in found[at:at + rng.choice([3, 8, 12, 25])])))
    return items + [(50, words(rng, 30)), (51, "kalo"), (52, ""), (53, None), (None, "kalo mi"), (0, items[0][1]), (54, items[1][1])]


@pytest.mark.parametrize("words_per_block", [2_000_000, 60])
def test_benchmark_overlap(spark, docs, texts, benchmark_rows, monkeypatch, words_per_block):
    monkeypatch.setattr(decontamination, "WORDS_PER_BLOCK", words_per_block)
    windows = defaultdict(set)
    for item, text in benchmark_rows:
        found = split(text) if item is not None else []
        n = min(10, len(found))
        for i in range(len(found) - n + 1 if n else 0):
            windows[tuple(found[i:i + n])].add(item)
    expected = []
    for doc_id, text in texts:
        found, hit, items = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for i in range(len(found) - n + 1):
                if own := windows.get(tuple(found[i:i + n])):
                    hit.update(range(i, i + n))
                    items |= own
        digest = hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest()
        expected.append((doc_id, len(found), len(hit), len(items), digest, bool(hit)))
    got = decontamination.benchmark_overlap(docs.withColumn("found", F.lit(1)),
                                            spark.createDataFrame(benchmark_rows, "item_id bigint, text string"))
    assert same_rows(got, expected)
    assert 5 < sum(r[5] for r in expected) < len(expected)


def test_no_benchmark(spark, docs, no_docs):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.benchmark_overlap(docs, none).filter("contaminated").count() == 0
    assert decontamination.benchmark_overlap(no_docs, none).count() == 0


def test_best_fit_takes_the_tightest_bin_and_shrinks_bins():
    costs = {4: 4.5, 8: 8.2}
    bins, positions, sizes = packing.best_fit([6, 5, 3, 2, 1], costs)
    assert (bins, positions, sizes) == ([0, 1, 1, 0, 2], [0, 0, 5, 6, 0], [8, 8, 4])


def test_packed_sequences_hold_every_token_once(docs, texts):
    rows = packing.pack_documents(docs.withColumn("start", F.lit(1)).withColumn("tokens", F.lit(1))).collect()
    pieces, sequences = defaultdict(int), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]] += r["length"]
        sequences[r["sequence_id"]].append((r["position"], r["length"], r["capacity"], r["used"]))
    lengths = defaultdict(int)
    for i, t in texts:
        lengths[i] += len((t or "").encode()) + 1
    assert pieces == lengths
    for parts in sequences.values():
        parts.sort()
        ends = np.cumsum([n for _, n, _, _ in parts])
        assert [p for p, *_ in parts] == [0, *ends[:-1]]
        capacity, used = parts[0][2:]
        assert used == ends[-1] <= capacity and capacity in packing.CAPACITIES
        assert all(size < used for size in packing.CAPACITIES if size < capacity)


def test_large_groups_are_packed_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 100)
    equal = spark.range(5_000).select(F.lit(None).cast("bigint").alias("doc_id"), F.lit(700).alias("n"))
    got = packing.pack_sequences(equal, F.col("n"), {2048: 2048.0})
    assert got.count() == 5_000
    assert got.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 2048").count() == 0


def test_packing_nothing(no_docs):
    assert packing.pack_documents(no_docs).count() == 0


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_token_files_hold_the_tokenizers_ids(spark, docs, texts, tokenizer_json, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 5_000)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    token_files.write_token_files(docs, str(tmp_path / "ids"), tokenizer_json, end_id=1)
    expected, at = [], 0
    got = sorted((tuple(r) for r in token_files.describe_token_files(spark, str(tmp_path / "ids")).collect()), key=lambda r: r[1])
    assert [r[0] for r in got] == sorted((i for i, _ in texts), key=lambda i: (i is not None, i))
    known = defaultdict(list)
    for i, text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        known[i].append((len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    for doc_id, start, n, crc in got:
        assert start == at and (n, crc) in known[doc_id]
        known[doc_id].remove((n, crc))
        at += n


def test_special_marks_in_a_text_are_encoded_like_the_library_does(tokenizer_json):
    texts = ["a<|endoftext|>b  <|startoftext|>", "it's 3.5% off now ́x", "ΟΔΟΣ ΣΑΣ"]
    data, sizes = token_files.WordEncoder(tokenizer_json).encode([t.encode() for t in texts], b"")
    ids = np.frombuffer(data, "<u4").tolist()
    whole = [Tokenizer.from_str(tokenizer_json).encode(t, add_special_tokens=False).ids for t in texts]
    assert ids == sum(whole, []) and sizes == [len(w) for w in whole]


@pytest.mark.parametrize("ids", [[0], [7] * 300, list(range(4096)), [3, 2**32 - 1, 5, 0] * 9])
def test_blocks_round_trip(ids):
    ids = np.array(ids, "<u4")
    assert np.array_equal(token_files.decode_block(memoryview(token_files.encode_block(ids))), ids)


def test_empty_token_files(spark, no_docs, tokenizer_json, tmp_path):
    token_files.write_token_files(no_docs, str(tmp_path / "none"), tokenizer_json, end_id=1)
    assert token_files.describe_token_files(spark, str(tmp_path / "none")).count() == 0


def unigram(pieces, byte_fallback):
    tokenizer = Tokenizer(models.Unigram(pieces, 0, byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(r"[\x20\x09-\x0D]+"), "removed"), pre_tokenizers.Metaspace("▁", "always", False)])
    return tokenizer


def test_token_counts_equal_the_tokenizers(docs, texts):
    pieces = token_counts.default_pieces()
    tokenizer = unigram(pieces, True)
    expected = [(i, len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in texts]
    assert same_rows(token_counts.count_tokens(docs, pieces), expected)


def test_ties_and_unknown_characters_follow_the_tokenizer():
    # Equal scores give many ties; x and y are in no piece.
    pieces = [("<unk>", 0.0), ("▁", -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("aba", -2.0), ("ba", -1.0), ("bab", -3.0)]
    tokenizer, counter = unigram(pieces, False), token_counts.TokenCounter(pieces)
    rng = random.Random(2)
    for _ in range(500):
        text = "".join(rng.choices("abxy ", weights=[5, 5, 1, 1, 1], k=rng.randint(0, 12)))
        assert counter.count(text.encode()) == len(tokenizer.encode(text).ids), text
