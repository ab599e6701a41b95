"""Shared fixtures: one local Spark session and the test table folders.

The folder holding the sf0.001, sf0.01 and sf0.1 deliveries comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from loadledger.session import local_session

TABLES = ["enrolment_lines", "rate_card", "funding_statement", "review_outcomes"]


@pytest.fixture(scope="session")
def spark():
    session = local_session("loadledger-tests", cores="*", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="loadledger-test-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_tables(data_dir) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="loadledger-case-")


def duck_rows(tables_dir: str, sql: str) -> list[tuple]:
    """Run reference SQL with DuckDB over a delivery folder's tables."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.sql(sql).fetchall()


def normalise(rows) -> list[tuple]:
    """Rows as comparable tuples: UTC-naive times, rounded floats, exact decimals."""
    import datetime
    import decimal

    def one(v):
        if isinstance(v, datetime.datetime) and v.tzinfo is not None:
            return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        if isinstance(v, float):
            return round(v, 6)
        if isinstance(v, decimal.Decimal):
            return v.normalize()
        return v

    return sorted((tuple(one(v) for v in r) for r in rows), key=repr)
