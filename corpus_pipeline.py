"""From raw documents to training sequences, one stage at a time.

Each stage takes the documents that the one before it kept and is written as
Parquet before the next one starts, so a lost executor costs one stage's tasks
at most. ``python corpus_pipeline.py FOLDER OUTPUT`` runs all stages over
``FOLDER/documents.parquet`` and writes the sequences.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faxsift.llm import decontamination, exact_dedup, language_id, packing, queries, simhash
from faxsift.llm.id_sets import rows_with_ids
from faxsift.session import build_session, stage_table, temporary_stages
from faxsift.sources.tables import read_table

# Below this posterior no language is likelier than all others together.
LEAST_LANGUAGE_SCORE = 0.5


def _rows_of(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``kept``, exact copies of a row once.

    Different texts under one doc_id count as one document and stay together.
    """
    ids = stage_table(kept.select("doc_id"), "kept")
    repeated = ids.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if repeated.isEmpty():
        return rows_with_ids(docs, ids)
    once = ids.groupBy("doc_id").count().filter("count = 1").select("doc_id")
    return rows_with_ids(docs, once).unionByName(rows_with_ids(docs, repeated).dropDuplicates(["doc_id", "text"]))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or without a clear language.

    Where no document has a label, no language can be told from another, and
    every document with a letter stays.
    """
    model = queries.learned_languages(spark, sf_dir)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_id.language_column(spark, F.col("text"), model)
    return docs.filter(found["score"] >= LEAST_LANGUAGE_SCORE)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of equal texts."""
    return _rows_of(docs, exact_dedup.exact_duplicates(docs).filter("kept"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    groups = simhash.near_duplicates(docs, shingle_words=4, max_bits=4)
    return _rows_of(docs, groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    name = "benchmark_hits"
    while name in docs.columns:
        name += "_"
    found = decontamination.with_benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"), name, window_words=10)
    return found.filter(F.col(name)["n_hit"] == 0).drop(name)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", distinct_texts),
    ("near deduplication", distinct_documents),
    ("benchmark decontamination", without_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; the result of the last one."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    session = build_session()
    with temporary_stages(session):
        run(session, sys.argv[1]).write.parquet(sys.argv[2])
