"""Prepare a text corpus for training: from the raw documents to packed sequences.

Each stage takes the documents that the one before kept.  Its result is written as Parquet
to the shared work folder and read again, so a lost executor never costs earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import language_id, personal_data, sequence_packing, simhash_dedup, source_mixing
from shoplens.session import written


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no known language; label those that have no language yet."""
    return language_id.keep_known_languages(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash_dedup.keep_one_per_group(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _recounted(personal_data.redact_personal_data(docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out each source's documents until it meets its share of the mix."""
    return _recounted(source_mixing.mix(docs))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return sequence_packing.pack_documents(docs)


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought up to date with the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", without_near_duplicates),
    ("personal data", without_personal_data),
    ("source mixing", mixed_sources),
    ("sequence packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed pieces of the whole ``documents`` table under ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
