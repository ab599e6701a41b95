"""Streams and incremental refreshes end equal to the batch jobs, across stops."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from loadledger.plans.pipeline import FundingPipeline
from loadledger.sources.tables import read_table
from loadledger.streaming import enrolment, statement
from tests.conftest import normalise


def _write_parts(df, folder, key, n_parts):
    """Write ``df`` as ``n_parts`` Parquet files split by ``key`` (test input)."""
    os.makedirs(folder, exist_ok=True)
    keys = sorted(r[0] for r in df.select(key).distinct().collect())
    groups = [keys[i::n_parts] for i in range(n_parts)]
    paths = []
    for i, group in enumerate(groups):
        out = f"{folder}/part_{i:03d}"
        df.where(F.col(key).isin(group)).coalesce(1).write.parquet(out)
        paths.append(next(f"{out}/{n}" for n in sorted(os.listdir(out)) if n.endswith(".parquet")))
    return paths


def test_statement_stream_resumes_and_matches_batch(spark, small_tables, scratch):
    lines = read_table(spark, small_tables, "funding_statement")
    staged = f"{scratch}/staged"
    paths = _write_parts(lines, staged, "statement_id", 4)
    source = f"{scratch}/landing"
    os.makedirs(source)
    for p in paths[:2]:
        os.link(p, f"{source}/{os.path.basename(p)}")
    table, ckpt = f"{scratch}/current", f"{scratch}/ckpt"
    statement.run_statement_stream(spark, source, table, ckpt)
    for p in reversed(paths[2:]):
        os.link(p, f"{source}/{os.path.basename(p)}")
    got = statement.run_statement_stream(spark, source, table, ckpt)
    want = FundingPipeline(spark, small_tables).statement_now
    assert normalise(got.collect()) == normalise(want.collect())


def test_enrolment_stream_drops_late_repeats(spark, small_tables, scratch):
    raw = read_table(spark, small_tables, "enrolment_lines")
    staged = f"{scratch}/staged"
    paths = _write_parts(raw.where(F.col("source_file").isNotNull()), staged, "source_file", 3)
    source = f"{scratch}/landing"
    os.makedirs(source)
    os.link(paths[0], f"{source}/a.parquet")
    table, ckpt = f"{scratch}/clean", f"{scratch}/ckpt"
    enrolment.run_enrolment_stream(spark, source, table, ckpt, max_files=1)
    os.link(paths[1], f"{source}/b.parquet")
    os.link(paths[2], f"{source}/c.parquet")
    # The first workbook file arrives again, late.
    os.link(paths[0], f"{source}/d.parquet")
    got = enrolment.run_enrolment_stream(spark, source, table, ckpt, max_files=1)
    want = FundingPipeline(spark, small_tables).clean_lines
    assert normalise(got.collect()) == normalise(want.collect())
