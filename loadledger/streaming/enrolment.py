"""Continuous ingestion of enrolment workbook lines into the clean table.

Lines are read as a stream of Parquet files.  Each micro-batch drops
incomplete rows (a row-wise filter), then drops exact repeats against every
row seen so far, keyed by a digest of the raw row: the state store keeps the
digests, so a workbook delivered again later, even with its old extraction
time, adds nothing, and no row is dropped for arriving late.  The remaining
steps (strip, split, cast) are row-wise.  The file sink records committed
files in its log and the checkpoint records progress, so a stopped query
resumes without losing or doubling lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.operators.cleaning import drop_incomplete_lines, finish_clean_lines, row_digest
from loadledger.schemas import ENROLMENT_LINES
from loadledger.sources.tables import read_written

CLEAN_LINE_COLUMNS = [c.name for c in ENROLMENT_LINES.fields if c.name != "funding_group"] + [
    "funding_nation",
    "funding_type",
]


def stream_raw_lines(spark: SparkSession, source_path: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ENROLMENT_LINES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_path)


def clean_line_stream(raw: DataFrame) -> DataFrame:
    """The clean-lines transformation of a stream of raw lines."""
    complete = drop_incomplete_lines(raw)
    keyed = complete.withColumn("_digest", row_digest(complete))
    distinct = keyed.dropDuplicates(["_digest"])
    return finish_clean_lines(distinct, raw.columns)


def run_enrolment_stream(
    spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str, max_files: int | None = None
) -> DataFrame:
    """Clean the lines available now into ``table_path``, then return the table.

    Rerun with the same checkpoint, the query resumes after the last
    committed batch.
    """
    query = (
        clean_line_stream(stream_raw_lines(spark, source_path, max_files))
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_clean_table(spark, table_path)


def read_clean_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The committed rows of the clean table (the sink's log decides which files count)."""
    table = read_written(spark, table_path)
    if table is not None:
        return table.select(CLEAN_LINE_COLUMNS)
    empty = spark.createDataFrame([], ENROLMENT_LINES)
    return finish_clean_lines(empty, empty.columns).where(F.lit(False))
