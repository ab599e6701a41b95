"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from loadledger.plans import jobs, model_jobs
from loadledger.plans.pipeline import FundingPipeline
from loadledger.plans.sql import available, reference_sql
from tests.conftest import duck_rows, normalise

JOB_MODULES = [jobs, model_jobs]


def _job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, small_tables, name):
    got = normalise(tuple(r) for r in _job(name)(spark, small_tables).collect())
    want = normalise(duck_rows(small_tables, reference_sql(name)))
    assert got == want


ODD_STAGES = {
    "reconcile_funding": lambda p: p.reconciliation(),
    "merge_enrolments_rates": lambda p: p.merged,
    "clean_enrolment_lines": lambda p: p.clean_lines,
    "clean_rate_card": lambda p: p.clean_rates,
    "dim_cluster": lambda p: p.dim_cluster,
    "dim_field": lambda p: p.dim_field,
    "dim_course": lambda p: p.dim_course,
    "fact_funding": lambda p: p.fact,
    "current_funding_statement": lambda p: p.statement_now,
}


@pytest.mark.parametrize("name", sorted(ODD_STAGES))
def test_odd_rows_match_reference_sql(spark, data_dir, name):
    """Nulls, repeated rows and repeated keys: a repeated remaining rate code
    multiplies its lines."""
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    pipeline = FundingPipeline(spark, odd)
    got = normalise(tuple(r) for r in ODD_STAGES[name](pipeline).collect())
    want = normalise(duck_rows(odd, reference_sql(name)))
    assert got == want


def test_merge_job_keeps_repeated_remaining_rates(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    got = normalise(tuple(r) for r in jobs.merge_enrolments_rates(spark, odd).collect())
    assert got == normalise(duck_rows(odd, reference_sql("merge_enrolments_rates")))
    assert jobs.repeated_rate_codes(spark, odd).count() > 0
