"""Clean a table of documents for training: five stages, each over all that the one before kept.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written as
Parquet and read back as the next stage's ``docs``.  All but the last return the columns of
``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import decontamination, exact_dedup, language_id, near_duplicates, sequence_packing
from pitwall.llm.tables import find_library, read_columns, stored
from pitwall.llm.tokens import vocabulary


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the languages of the labelled ones.  Texts without a letter go, and long texts made
    of runs of letters that none of these languages has."""
    return docs.where(language_id.accepted(language_id.train_on_fold(docs), docs["text"]))


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each text."""
    return exact_dedup.drop_copies(docs)


def distinct_contents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_per_class(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, read_columns(spark, tables_dir, "benchmark", "item_id", "text"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each document goes in sequences of 4096 tokens."""
    return sequence_packing.pack(docs, vocabulary())


STAGES = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("near duplicates", distinct_contents),
    ("benchmark leaks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    find_library(spark)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
