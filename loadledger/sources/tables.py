"""Readers for the landed Parquet tables of one delivery folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from loadledger.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read one landed table, enforcing its declared schema when it has one.

    With ``declared=True`` a file whose column types differ from the declared
    ones fails the read instead of silently changing types.  A column that is
    missing reads as null; see ``require_declared_columns``.
    """
    reader = spark.read
    schema = TABLES.get(name)
    if declared and schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def require_declared_columns(spark: SparkSession, tables_dir: str, name: str) -> None:
    """Fail if the landed table lacks a declared column, which would read as null."""
    present = set(spark.read.parquet(table_path(tables_dir, name)).columns)
    if missing := [c for c in TABLES[name].names if c not in present]:
        raise ValueError(f"{name} lacks the declared columns {', '.join(missing)}")


def read_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there.

    Any other failure is raised: taking it for a missing table would make the
    next upsert replace what is there.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
