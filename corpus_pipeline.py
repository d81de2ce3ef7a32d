"""From raw documents to a plan of training sequences.

Each stage works on what the one before it kept.  Its result is written as Parquet and read again, so that a lost executor never costs
more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepulse.llm import exact_dedup, language_id, near_duplicates, packing, substring_dedup
from carepulse.session import run_dir


def in_a_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text is in a language of the corpus; texts without a letter, and letters without a language, go."""
    return language_id.with_known_language(docs)


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of nearly equal texts."""
    return near_duplicates.without_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, each without the passages that an earlier one has; those left without a word go."""
    cut = substring_dedup.without_repeats(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).filter("n_chars > 0")


def in_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where the tokens of each document stand in the training sequences."""
    return packing.pack_sequences(packing.token_lengths(docs))


STAGES = [
    ("language", in_a_language),
    ("copies", without_copies),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("sequences", in_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = run_dir(spark, f"corpus_{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
