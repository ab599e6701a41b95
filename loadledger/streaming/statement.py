"""The current funding statement, kept by upserts of statement lines.

The current table holds one row per (provider, cluster, field): the line with
the latest issued_at, ties broken by the larger statement_id.  Because that
choice is a maximum, merging lines is commutative and idempotent: applying
lines in any order, in any batch split, or twice after a restart gives the
same table.

The table is partitioned into hash buckets of its key.  An upsert reads only
the buckets its lines touch, merges them with the lines, and replaces just
those buckets (dynamic partition overwrite).  The merged buckets are
checkpointed first, so the write never reads the folder it replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.operators.reconcile import RECON_KEY, keyed_statement_lines, latest_per_key
from loadledger.schemas import FUNDING_STATEMENT
from loadledger.session import shared_root
from loadledger.sources.tables import read_written

STATEMENT_BUCKETS = 32
CURRENT_COLUMNS = [*RECON_KEY, "statement_id", "statement_amount", "issued_at"]
CURRENT_SCHEMA = (
    "provider_code string, funding_cluster string, foe_code bigint, statement_id bigint, "
    "statement_amount decimal(14,2), issued_at timestamp"
)


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*RECON_KEY), F.lit(buckets)).cast("int")


def _exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table has been written at ``path``."""
    return read_written(spark, path) is not None


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    if not _exists(spark, table_path):
        return spark.createDataFrame([], CURRENT_SCHEMA)
    return spark.read.parquet(table_path).select(CURRENT_COLUMNS)


def upsert_statement(
    spark: SparkSession,
    lines: DataFrame,
    table_path: str,
    replace: bool = False,
    buckets: int = STATEMENT_BUCKETS,
) -> DataFrame:
    """Merge raw statement lines into the current table at ``table_path``.

    ``replace=True`` rebuilds the table from ``lines`` alone.  Returns the
    current table, read back.
    """
    incoming = latest_per_key(keyed_statement_lines(lines)).withColumn("bucket", _bucket(buckets))
    if replace or not _exists(spark, table_path):
        incoming.write.mode("overwrite").partitionBy("bucket").parquet(table_path)
        return read_current(spark, table_path)

    existing = spark.read.parquet(table_path)
    touched = incoming.select("bucket").distinct()
    affected = existing.join(touched, "bucket", "left_semi").select(CURRENT_COLUMNS)
    merged = latest_per_key(affected.unionByName(incoming.drop("bucket"))).withColumn("bucket", _bucket(buckets))
    shared_root(spark)
    merged = merged.checkpoint(eager=True)
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(table_path)
    )
    return read_current(spark, table_path)


def stream_statement_lines(spark: SparkSession, source_path: str, max_files: int | None = None) -> DataFrame:
    """Statement lines as a stream from a folder (or glob) of Parquet files.

    A micro-batch takes all files that have arrived, or ``max_files`` of them.
    """
    reader = spark.readStream.schema(FUNDING_STATEMENT)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_path)


def run_statement_stream(
    spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str, max_files: int | None = None
) -> DataFrame:
    """Apply statement lines to the current table as they arrive, then return it.

    The query runs until the lines available now are processed
    (``availableNow``); rerun with the same checkpoint it resumes where it
    stopped.  Each micro-batch is merged with :func:`upsert_statement`, whose
    idempotence makes a replayed batch harmless.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_statement(batch.sparkSession, batch, table_path)

    query = (
        stream_statement_lines(spark, source_path, max_files)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_current(spark, table_path)
