"""The corpus operators as named queries over the tables of one folder.

Each takes ``(spark, data_dir)`` and returns a DataFrame.  Vocabulary files are read
from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlab.llm import (
    byte_pairs,
    decontamination,
    embedding_dedup,
    language,
    minhash_dedup,
    packing,
    quality,
    sharding,
    substring_dedup,
    token_counts,
    toxicity,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / name


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language and confidence of every document, with the held-out third marked."""
    return language.language_predictions(table(spark, data_dir, "documents"))


def token_counts_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    vocabulary = token_counts.ranked_vocabulary(str(vocabulary_file("piece_bpe_32k.model")))
    return token_counts.count_tokens(table(spark, data_dir, "documents"), vocabulary)


def scored_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of every document under the scored pieces of the table ``pieces``; null for a null text."""
    vocabulary = token_counts.scored_vocabulary(table(spark, data_dir, "pieces"))
    counts = token_counts.count_tokens(table(spark, data_dir, "documents"), vocabulary, missing=None)
    return counts.withColumnsRenamed({"n_words": "words", "n_tokens": "tokens"})


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its 200-byte strings that occur more than once."""
    return substring_dedup.removal_report(table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of all documents in uniform random order, their row counts at most one apart."""
    return sharding.document_shards(table(spark, data_dir, "documents"))


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score, decision and offending spans of every document, with the held-out fifth marked."""
    return toxicity.toxicity_predictions(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the items it holds."""
    return decontamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and groups of all labelled embeddings (cosine of 0.98 or more)."""
    return embedding_dedup.embedding_groups(table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near-duplicate texts of every document (85 % of their word shingles shared)."""
    return minhash_dedup.near_duplicate_groups(table(spark, data_dir, "documents"), similarity_percent=85)


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision of every document, with the held-out quarter marked."""
    return quality.quality_predictions(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document in training sequences of 1024 tokens."""
    return packing.packed_pieces(table(spark, data_dir, "documents"), vocabulary_file("byte_bpe_50k.json").read_text())


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE token count of every document, with digests of its ids and of the text they decode to."""
    ranks = byte_pairs.read_ranks(vocabulary_file("byte_bpe_50k.tiktoken").read_bytes())
    encoded = byte_pairs.with_ids(table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    decoded = byte_pairs.with_bytes(encoded.drop("text"), ranks)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
