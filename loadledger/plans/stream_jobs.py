"""Streaming and incremental jobs over one delivery folder.

Each job keeps its state (stream checkpoints and the tables it maintains)
under the shared folder, in a place derived from the input folder: running
a job again over the same input resumes from its checkpoint and finds
nothing new, so it returns the same table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from loadledger.sources.tables import table_path
from loadledger.session import job_dir
from loadledger.streaming import enrolment, reconciliation, statement


def stream_source(tables_dir: str, name: str) -> str:
    """A glob that the file stream source accepts for a table's file or folder."""
    return table_path(tables_dir, name) + "*"


def _state_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return job_dir(spark, f"{job}/{key}")


def stream_enrolment_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean lines ingested as a stream, resumable after a stop."""
    state = _state_dir(spark, "stream_enrolment_workbooks", tables_dir)
    return enrolment.run_enrolment_stream(
        spark, stream_source(tables_dir, "enrolment_lines"), f"{state}/clean_lines", f"{state}/_checkpoint"
    )


def stream_statement_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current statement kept by upserting statement lines as they stream in."""
    state = _state_dir(spark, "stream_statement_upsert", tables_dir)
    return statement.run_statement_stream(
        spark, stream_source(tables_dir, "funding_statement"), f"{state}/current_statement", f"{state}/_checkpoint"
    )


def stream_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconciliation kept current while lines and statement lines stream in."""
    state = _state_dir(spark, "stream_reconciliation", tables_dir)
    return reconciliation.run_reconciliation_streams(
        spark,
        tables_dir,
        stream_source(tables_dir, "enrolment_lines"),
        stream_source(tables_dir, "funding_statement"),
        state,
    )
