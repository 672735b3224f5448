"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before it kept, and the folder of the input tables, and returns
documents, the last one packed pieces of token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricestats.llm import language_id, line_dedup, packing, simhash_dedup, source_mix
from pricestats.llm.common import stored, table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages of the labelled ones; others go.

    A text without letters goes, and one whose best language has no more than
    half of the score.
    """
    model = language_id.train(docs)
    columns = [F.col(c).alias(f"in_{c}") for c in docs.columns]  # the input may have columns of the same names
    told = language_id.identify(docs.select(*columns, "text"), model)
    if not model.languages:
        return docs
    return told.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") > 0.5)).select(*[F.col(f"in_{c}").alias(c) for c in docs.columns])


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat an earlier line, nearly or exactly."""
    return line_dedup.drop_repeated_lines(docs)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_dedup.keep_one_per_group(docs)


def in_mixed_order(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their place in an order that interleaves their sources by weight."""
    return source_mix.mixed(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 4096 tokens, in the order of the mix."""
    return packing.pack(docs, order="mix_position")


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", one_of_near_duplicates),
    ("source mix", in_mixed_order),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each is stored before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
