"""The corpus operators over a folder of tables, with production settings.

Every function takes (spark, folder) and works on the whole table it names.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faxsift.llm import (
    article_text,
    decontamination,
    exact_dedup,
    fill_middle,
    language_id,
    packing,
    quality,
    repeated_passages,
    simhash,
    token_counts,
    token_files,
    toxicity,
    whitening,
)
from faxsift.session import shared_dir
from faxsift.sources.tables import read_table


def held_out() -> F.Column:
    """Documents that no model learns from: a fixed quarter of the ids (never a null id)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Which training sequence each piece of each document goes to."""
    return packing.pack_documents(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, max_bits=4)


def learned_languages(spark: SparkSession, folder: str) -> language_id.LanguageModel:
    """The language model of the folder's labelled documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    return language_id.train(docs.filter(F.col("doc_id").isNotNull() & ~held_out()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = language_id.language_column(spark, F.col("text"), learned_languages(spark, folder))
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie inside passages of the benchmark."""
    return decontamination.benchmark_overlap(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window_words=10
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return article_text.extract_articles(read_table(spark, folder, "pages"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Weak quality label and learned quality score of every document."""
    return quality.score_quality(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").filter(~held_out())
    score = toxicity.toxicity_column(spark, F.col("text"), toxicity.learn_toxicity(docs, labels))
    return docs.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram token count of every document."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), token_counts.default_pieces())


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents, read the files back, and say where each document lies."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    path = f"{shared_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer_json, end_id=1)
    return token_files.describe_token_files(spark, path)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the eight main directions of all embeddings, each scaled to variance one."""
    return whitening.whitened_components(read_table(spark, folder, "embeddings"), components=8)


def middle_filled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training, with the digest of what comes back."""
    made = fill_middle.fill_in_middle(read_table(spark, folder, "documents"))
    restored = fill_middle.restored_column(F.col("output"), F.col("form"), digest_only=True)
    return made.select("*", restored.alias("restored_sha256")).drop("output")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that stand elsewhere too."""
    kept = repeated_passages.without_repeats(read_table(spark, folder, "documents"), length=200)
    return kept.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
