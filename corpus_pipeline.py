"""Prepare a corpus for training, stage by stage.

Documents in no known language are dropped, one document of each near-duplicate group
is kept, sources are mixed to target weights, and the result is tokenized.  Each stage's result is
stored before the next one reads it, so a lost executor repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sellthrough.llm import bpe, lang_id, mixing, simhash
from sellthrough.llm.common import saved


# A text of some length in a language that was learned reaches at least this score; short texts may not.
MIN_SCORE, SHORT = 0.15, 200


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; ``lang`` is filled in where it is missing.

    Texts without letters go, and so do those of at least SHORT characters that score below MIN_SCORE
    for every language.  Where no document is labelled, no language can be learned and all texts with
    letters stay as they are.
    """
    prototypes = lang_id.train_prototypes(docs)
    if not prototypes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    guessed = lang_id.identify(docs.select(F.struct("*").alias("row"), "text"), prototypes)
    is_known = (F.col("lang_pred") != lang_id.UNDETERMINED) & (
        (F.col("score") >= MIN_SCORE) | (F.length("text") < SHORT))
    row = F.col("row")
    return guessed.where(is_known).select(
        *[(F.coalesce(row[c], "lang_pred") if c == "lang" else row[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned to their source's target weight, in random order."""
    return mixing.mix_sources(docs).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with their number and checksums."""
    return bpe.encode_documents(docs, keep_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a folder and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
