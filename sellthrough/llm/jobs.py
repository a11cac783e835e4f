"""The corpus operators applied to whole stored tables, with their production parameters.

Each job takes ``(spark, tables_dir)`` and reads one Parquet table of that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sellthrough.llm import (bpe, html_text, lang_id, licenses, merkle, mixing, private_data, sharding, simhash,
                               token_files, vector_search)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents repeated or thinned so that large sources weigh less, in random order."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hash-tree fingerprints of every document, an edited copy and the next document."""
    return merkle.fingerprint_edits(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return sharding.assign_shards(_table(spark, tables_dir, "documents"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and checksum of every document's tokens, and the checksum of the text they decode to."""
    return bpe.encode_documents(_table(spark, tables_dir, "documents"))


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place and checksum of every document's tokens in a stored corpus."""
    return token_files.tokenize_and_reread(_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_pages(_table(spark, tables_dir, "pages"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones."""
    return lang_id.evaluate_identification(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best other vectors for every fiftieth vector, by inner product."""
    return vector_search.search(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def private_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal identifiers in every document, disguised ones included."""
    return private_data.summarise_private_data(private_data.find_private_data(_table(spark, tables_dir, "documents")))
