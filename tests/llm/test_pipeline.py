"""The corpus pipeline on documents with known copies, passages and junk."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from tests.llm.conftest import SCHEMA, words


def test_each_stage_drops_what_it_should(spark, tmp_path):
    rng = random.Random(11)
    rows = [(i, words(rng, 80), "en", "s", 1) for i in range(40)]
    leak = words(rng, 15)
    rows += [(100, rows[0][1].replace(" ", "  "), "en", "s", 1), (101, "123 %", "en", "s", 1), (102, None, None, None, None),
             (103, words(rng, 30) + " " + leak + " " + words(rng, 30), "en", "s", 1), rows[3]]
    long = words(rng, 3_000)
    rows += [(200 + i, long + " " + words(rng, 1), "en", "s", 1) for i in range(3)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        left.append(sorted(r["doc_id"] for r in docs.select("doc_id").collect()))
    assert left[0] == sorted([*range(40), 3, 100, 103, 200, 201, 202])
    assert left[1] == sorted([*range(40), 103, 200, 201, 202])
    assert left[2] == sorted([*range(40), 103, 200])
    assert left[3] == sorted([*range(40), 200])
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.collect()} == set(left[3])


def test_unlabelled_and_empty_corpora(spark, tmp_path):
    """Without labels every document with a letter stays; extra columns with clashing names pass through."""
    rng = random.Random(2)
    extra = "doc_id bigint, text string, lang string, found string, score int, benchmark_hits int"
    for name, rows in (("unlabelled", [(i, words(rng, 40), None, "f", 1, 2) for i in range(20)] + [(50, "12 !", None, "f", 1, 2)]), ("empty", [])):
        folder = str(tmp_path / name)
        spark.createDataFrame(rows, extra).write.parquet(os.path.join(folder, "documents.parquet"))
        spark.createDataFrame([], "item_id bigint, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
        docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, folder)
            assert docs.columns == [c.split()[0] for c in extra.split(", ")]
            assert docs.count() == min(20, len(rows))
        assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).select("doc_id").distinct().count() == min(20, len(rows))
