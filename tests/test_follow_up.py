"""Income by course, gaps over time, exposure and patterns, against plain recomputations and the reconciliation."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from math import floor, isclose, sqrt

import pytest

from loadledger.operators import follow_up
from loadledger.plans import jobs
from loadledger.plans.pipeline import FundingPipeline


@pytest.fixture(scope="module")
def lines(spark, small_tables):
    """Priced rows and the label of each reviewed line."""
    priced = FundingPipeline(spark, small_tables).priced.select("line_ref", "csp_commonwealth_contribution", *follow_up.PATTERN_COLUMNS)
    labels = jobs.latest_review_labels(FundingPipeline(spark, small_tables).raw_reviews)
    return priced.collect(), {row.line_ref: row.label for row in labels.collect()}


def test_shares_add_up_to_the_stated_amount(spark, small_tables):
    p = FundingPipeline(spark, small_tables)
    weights, got = defaultdict(dict), defaultdict(dict)
    for row in p.fact_with_cluster.collect():
        key = (row.provider_code, row.funding_cluster, row.foe_code)
        weights[key][row.course_id] = weights[key].get(row.course_id, 0) + row.csp_commonwealth_contribution
    for row in jobs.allocate_stated_funding(spark, small_tables).collect():
        got[row.provider_code, row.funding_cluster, int(row.foe_code)][row.course_id] = row.allocated
    stated = {(r.provider_code, r.funding_cluster, r.foe_code): r.statement_amount for r in p.statement_now.collect()}
    assert got.keys() == stated.keys()
    for key, amount in stated.items():
        parts = {c: Fraction(w) for c, w in weights[key].items() if w > 0}
        exact = {c: Fraction(amount) * 100 * w / sum(parts.values()) for c, w in parts.items()}
        cents = {c: floor(x) for c, x in exact.items()}
        for c in sorted(cents, key=lambda c: (cents[c] - exact[c], c))[: int(amount * 100) - sum(cents.values())]:
            cents[c] += 1
        assert {c: x * 100 for c, x in got[key].items()} == (cents or {None: amount * 100})


def test_last_month_equals_the_reconciliation(spark, small_tables):
    now = defaultdict(lambda: [0, 0, 0])
    for row in jobs.reconcile_funding(spark, small_tables).collect():
        total = now[row.provider_code]
        total[0], total[1], total[2] = total[0] + row.internal, total[1] + row.external, total[2] + row.flagged
    last = {}
    for row in sorted(jobs.track_funding_gaps(spark, small_tables).collect(), key=lambda row: row.month):
        last[row.provider_code] = [row.internal, row.external, row.flagged_rows]
    assert last == dict(now)


def test_earlier_months_ignore_later_rows(spark, small_tables):
    p = FundingPipeline(spark, small_tables)
    every = follow_up.track_funding_gaps(p.priced, p.raw_statement).collect()
    cut = sorted({row.month for row in every})[-1]
    early = follow_up.track_funding_gaps(p.priced.where(follow_up.utc_month("extracted_at") < cut),
                                         p.raw_statement.where(follow_up.utc_month("issued_at") < cut)).collect()
    assert sorted(map(str, early)) == sorted(str(row) for row in every if row.month < cut)
