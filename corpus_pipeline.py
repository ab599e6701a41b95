"""Prepares a text corpus for training, stage by stage.

``STAGES`` lists the stages in order.  Each takes the documents that the stage
before it kept and returns documents with the same columns; the last returns
their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from loadledger.llm.bpe import encode_texts
from loadledger.llm.common import bound_text_batches, table, written
from loadledger.llm.line_dedup import drop_repeated_lines
from loadledger.llm.mixing import mixed_documents
from loadledger.llm.near_dedup import drop_near_duplicates
from loadledger.llm.quality import quality_score
from loadledger.llm.queries import QUALITY_THRESHOLD, quality_model


def _sized(docs: DataFrame) -> DataFrame:
    """Brings the character count up to date with the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    bound_text_batches(spark)
    return docs.where(quality_score(spark, quality_model(spark, tables_dir, docs), F.col("text")) >= QUALITY_THRESHOLD)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages that an earlier document has; those of which nothing is left go."""
    bound_text_batches(spark)
    cleaned = drop_repeated_lines(docs)
    left = cleaned.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    return _sized(left.select(*docs.columns))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    bound_text_batches(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often, and as much of them, as the target weights of their sources ask for."""
    bound_text_batches(spark)
    return _sized(mixed_documents(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document: doc_id, ids."""
    bound_text_batches(spark)
    return encode_texts(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("keep good texts", keep_good_texts),
    ("drop repeated passages", drop_repeated_passages),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("encode", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is a written table."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
