"""Accounts of the workbooks and of the funding gaps; all rows are made up for the tests."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from loadledger.plans import jobs
from tests.builders import line, lines_df, rate, rates_df, statement_df, statement_line


def test_gap_is_explained_by_repeated_and_variable_lines(spark, scratch):
    lines = [line(), line(unit_foe_detailed="Field A "), line(line_ref=2, foe_code=20202.0, eftsl=0.5)]
    rates = [rate(), rate(foe_code=20202, funding_cluster="Funding Cluster 2", is_funding_cluster_variable="Yes",
                          commonwealth_contrib=Decimal("100.00"))]
    lines_df(spark, lines).write.parquet(f"{scratch}/enrolment_lines.parquet")
    rates_df(spark, rates).write.parquet(f"{scratch}/rate_card.parquet")
    statement_df(spark, [statement_line(statement_amount=Decimal("1000.00"))]).write.parquet(f"{scratch}/funding_statement.parquet")
    got = {r.foe_code: tuple(r)[3:] for r in jobs.explain_funding_gaps(spark, scratch).collect()}
    once = Decimal("1000.13")  # 0.125 of 8001, rounded half up
    assert got == {
        "010101": (2 * once - 1000, once, Decimal(0), once - 1000),
        "020202": (Decimal(0), Decimal(0), Decimal(50), Decimal(50)),
    }


def test_gaps_add_up_to_the_reconciliation(spark, small_tables):
    explained = jobs.explain_funding_gaps(spark, small_tables).agg({"delta": "sum"}).first()[0]
    assert explained == jobs.reconcile_funding(spark, small_tables).agg({"delta": "sum"}).first()[0]
