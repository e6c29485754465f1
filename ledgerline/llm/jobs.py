"""Named jobs over the corpus tables of a data folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    chat, embedding_dedup, extraction, forest, lexical, mixing, packing, passages, quality, simhash, token_counts, toxicity)
from ledgerline.llm.labelled import fold
from ledgerline.llm.tables import read_corpus

#: Folds of the labelled documents that scores are judged on and never learned from.
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 5, 0
QUALITY_FOLDS, QUALITY_HELD_OUT = 4, 2


def _judged(scores: DataFrame, folds: int, held_out: int, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id", F.coalesce(fold("doc_id", folds) == held_out, F.lit(False)).alias("held_out"),
        "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a clause grammar learned from labels outside the held-out fold."""
    docs = read_corpus(spark, data_dir, "documents")
    usable = fold("doc_id", TOXICITY_FOLDS) != TOXICITY_HELD_OUT
    scorer = toxicity.fit(docs, read_corpus(spark, data_dir, "labels"), usable)
    return _judged(toxicity.score(docs, scorer), TOXICITY_FOLDS, TOXICITY_HELD_OUT, toxicity.THRESHOLD)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by compression with dictionaries made outside the held-out fold."""
    docs = read_corpus(spark, data_dir, "documents")
    usable = fold("doc_id", QUALITY_FOLDS) != QUALITY_HELD_OUT
    model = quality.fit(docs, read_corpus(spark, data_dir, "labels"), usable)
    return _judged(quality.score(docs, model), QUALITY_FOLDS, QUALITY_HELD_OUT, quality.THRESHOLD)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_corpus(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens packed into training sequences."""
    return packing.pack(read_corpus(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.extract(read_corpus(spark, data_dir, "pages"))


def chat_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation's turns with recovered roles, in canonical form."""
    return chat.format_chats(read_corpus(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling probability and draw of every document, with sources, languages and topics flattened."""
    return mixing.mix(read_corpus(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one, by inner product."""
    return forest.nearest(read_corpus(spark, data_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embedding_dedup.near_duplicates(read_corpus(spark, data_dir, "embeddings"))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of fifty words or more that several documents share, and which document keeps each."""
    return passages.repeated_passages(read_corpus(spark, data_dir, "documents")).drop("doc")


def document_tokens(spark: SparkSession, data_dir: str, limit: int = packing.WINDOW) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens."""
    counts = token_counts.count_tokens(read_corpus(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that share the most telling terms with each benchmark item."""
    return lexical.best_documents(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
