"""Each corpus operator as a function of ``(spark, tables_dir)`` over whole Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    bm25_search,
    embedding_dedup,
    html_extraction,
    language_id,
    pair_index,
    passage_dedup,
    personal_data,
    phrase_mining,
    sequence_packing,
    simhash_dedup,
    source_divergence,
    source_mixing,
    token_files,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every document."""
    return language_id.identify_languages(_table(spark, tables_dir, "documents"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document."""
    return simhash_dedup.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    return personal_data.find_personal_data(_table(spark, tables_dir, "documents"))


def mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: how many words of each document the mix takes."""
    return source_mixing.words_taken(_table(spark, tables_dir, "documents"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return sequence_packing.pack_documents(_table(spark, tables_dir, "documents"))


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``vec_id, n_links, component_id, kept``: near-duplicate groups of all embeddings."""
    return embedding_dedup.link_embeddings(_table(spark, tables_dir, "embeddings"))


def documents_in_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, read back from its token files."""
    return token_files.tokenize_to_files(_table(spark, tables_dir, "documents"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, url, text, n_chars``: the main text of every page."""
    return html_extraction.extract_main_text(_table(spark, tables_dir, "pages"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``query_id, rank, doc_id, score``: the ten best matches for the whole text of every fiftieth document."""
    docs = _table(spark, tables_dir, "documents")
    queries = docs.where(bm25_search.every_fiftieth("doc_id")).select(F.col("doc_id").alias("query_id"), "text")
    return bm25_search.search(docs, queries)


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words and more that documents share, exactly or nearly."""
    return passage_dedup.repeated_passages(_table(spark, tables_dir, "documents"))


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's 2000 most telling phrases of two and three words."""
    return phrase_mining.collocations(_table(spark, tables_dir, "documents"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: every document encoded to tokens and decoded again."""
    return pair_index.encode_and_decode(_table(spark, tables_dir, "documents"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``lang, source, part, item, value, rank``: how the sources of each language differ in their words."""
    return source_divergence.compare_sources(_table(spark, tables_dir, "documents"))
