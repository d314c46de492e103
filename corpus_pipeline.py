"""From raw documents to packed training sequences, one stage after the other.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; its result is
written as Parquet and read again as the next stage's documents.  All stages but the last
return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightlab.llm import decontamination, minhash_dedup, packing, substring_dedup, toxicity
from flightlab.llm.queries import table, vocabulary_file
from flightlab.llm.text import free_name
from flightlab.plans.storage import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is 0.5 or more."""
    model = toxicity.fit_on_labels(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return toxicity.keep_clean(docs, model)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its word shingles: the one with the smallest doc_id.

    Rows with the same doc_id and text are one document and leave one row.  A row without a doc_id is
    a document like any other, but gives way to a near duplicate that has one.
    """
    # 16 digits that sort like the number; documents without one come last.
    number = F.lpad(F.hex(F.col("doc_id").cast("long").bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")
    name, copy = free_name(docs, "_name"), free_name(docs, "_copy")
    named = docs.withColumn(name, F.concat(F.coalesce(number, F.lit("none")), F.lit("-"), F.hex(F.xxhash64("text"))))
    kept = minhash_dedup.near_duplicate_groups(named, key=name).where("kept").select(name)
    numbered = named.join(kept, name, "left_semi").withColumn(copy, F.row_number().over(Window.partitionBy(name).orderBy(name)))
    return numbered.where(F.col(copy) == 1).select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings of 200 bytes or more that occur more than once out of all texts."""
    return substring_dedup.without_repeats(docs)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.keep_clean(docs, table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of at most 1024."""
    return packing.pack(docs, vocabulary_file("byte_bpe_50k.json").read_text())


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("benchmark items", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"), reliable=True)
    return docs
