"""Corpus jobs: each applies one operator to whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestats.llm import chat_views, language_id, line_dedup, packing, personal_data, quality_rules, simhash_dedup, source_mix, token_counts, token_files, vector_search
from pricestats.llm.common import table
from pricestats.session import new_run_dir


def near_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every long line of all documents with its class of near-duplicate lines."""
    return line_dedup.near_duplicate_lines(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return packing.pack(table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return token_counts.count_tokens(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    return quality_rules.judge(table(spark, folder, "documents"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the point of view of each of its participants."""
    return chat_views.rotate_perspectives(table(spark, folder, "conversations"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in every document."""
    return personal_data.find_personal_data(table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicates(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents")
    model = language_id.train(docs.where(~language_id.held_out()))
    told = language_id.identify(docs.select("doc_id", "text"), model)
    return told.select("doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = table(spark, folder, "embeddings")
    return vector_search.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def source_mix_order(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix of all sources."""
    return source_mix.mix(table(spark, folder, "documents"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to compressed token files, with their places and checksums as read back."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), path)
    return token_files.document_checksums(token_files.read_token_files(spark, path))
