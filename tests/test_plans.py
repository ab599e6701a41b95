"""Plan shape: the core jobs stay on the JVM, join small sides in place and
shuffle the enrolment lines once."""

from __future__ import annotations

import pytest

from loadledger.operators import cleaning
from loadledger.plans import jobs
from loadledger.plans.pipeline import FundingPipeline


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


CORE_JOBS = ["reconcile_funding", "fact_funding", "eftsl_overview", "csp_payment_overview", "provider_gap_ranking"]


@pytest.mark.parametrize("name", CORE_JOBS)
def test_core_jobs_run_without_python_or_cartesian_products(spark, small_tables, name):
    plan = _plan(getattr(jobs, name)(spark, small_tables))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan


def test_lines_are_joined_to_rates_by_broadcast(spark, small_tables):
    plan = _plan(FundingPipeline(spark, small_tables).merged)
    assert "BroadcastHashJoin" in plan


def test_reconciliation_shuffles_the_lines_once(spark, small_tables):
    plan = _plan(FundingPipeline(spark, small_tables).reconciliation())
    # The one whole-row dedup hashes every raw column, among them source_file.
    dedup_exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "source_file" in line]
    assert len(dedup_exchanges) == 1


def test_lines_are_shuffled_before_they_are_compared(spark, small_tables):
    plan = _plan(FundingPipeline(spark, small_tables).clean_lines)
    above, below = plan.split("Exchange hashpartitioning")
    assert "HashAggregate" in above
    assert "HashAggregate" not in below


def test_equal_clean_lines_are_counted_after_one_shuffle(spark, small_tables):
    plan = _plan(cleaning.counted_clean_lines(FundingPipeline(spark, small_tables).raw_lines))
    assert plan.count("Exchange hashpartitioning") == 1


def test_scans_read_only_needed_columns(spark, small_tables):
    plan = _plan(jobs.profile_numeric(spark, small_tables))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "eftsl" in schema and "foe_code" in schema
    assert "provider_code" not in schema and "unit_foe_broad" not in schema


def test_statement_filters_reach_the_scan(spark, small_tables):
    from pyspark.sql import functions as F

    lines = FundingPipeline(spark, small_tables).raw_statement.where(F.col("provider_code") == "PRV000000")
    plan = _plan(lines)
    assert "PushedFilters: [IsNotNull(provider_code), EqualTo(provider_code,PRV000000)]" in plan
