"""The corpus jobs: each applies one operator to a whole table of a delivery folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from loadledger.llm.bpe import encoding_digests
from loadledger.llm.common import table
from loadledger.llm.line_dedup import drop_repeated_lines
from loadledger.llm.mixing import words_taken
from loadledger.llm.near_dedup import near_duplicates
from loadledger.llm.packing import pack_documents
from loadledger.llm.passage_dedup import drop_repeated_passages
from loadledger.llm.quality import QualityModel, fit_quality, quality_score
from loadledger.llm.topk_search import quantised, top_k
from loadledger.llm.toxicity import fit_toxicity, toxicity_score
from loadledger.llm.vector_dedup import near_vectors
from loadledger.llm.warc import read_archives, write_archives

#: A document is kept if its quality score reaches this.
QUALITY_THRESHOLD = 0.3
TOXIC_THRESHOLD = 0.5


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the highest quantised inner product for every twentieth vector."""
    vectors = table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), quantised(F.col("embedding")).alias("vector"))
    return top_k(vectors, vectors.where("id % 20 = 0"), k=20)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as training sequences of 2048 token ids."""
    return pack_documents(table(spark, tables_dir, "documents"))


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of embeddings with a cosine of 0.95 or more."""
    return near_vectors(table(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages of 50 words or more that repeat an earlier one."""
    return drop_repeated_lines(table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    folder, manifest = write_archives(table(spark, tables_dir, "pages"))
    return read_archives(folder, manifest, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return encoding_digests(table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a mix of all sources takes from each document."""
    return words_taken(table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, never used to learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_rows(spark: SparkSession, tables_dir: str, docs: DataFrame, label: str) -> DataFrame:
    """Text and label of the labelled documents that aren't held out."""
    labels = table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", F.col(label).alias("label"))
    return docs.select("doc_id", "text").join(labels.where("label is not null"), "doc_id").select("text", "label")


def _predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    return docs.select("doc_id", score.alias("score")).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document."""
    docs = table(spark, tables_dir, "documents")
    model = fit_toxicity(training_rows(spark, tables_dir, docs, "toxic"))
    return _predictions(docs, toxicity_score(spark, model, F.col("text")), TOXIC_THRESHOLD)


def quality_model(spark: SparkSession, tables_dir: str, docs: DataFrame) -> QualityModel:
    return fit_quality(training_rows(spark, tables_dir, docs, "quality"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document."""
    docs = table(spark, tables_dir, "documents")
    return _predictions(docs, quality_score(spark, quality_model(spark, tables_dir, docs), F.col("text")), QUALITY_THRESHOLD)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicates(table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def documents_without_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages of 35 words that occur more than once: word counts and a digest of what is kept."""
    kept = drop_repeated_passages(table(spark, tables_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
