"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from loadledger.operators import reports
from loadledger.plans.pipeline import FundingPipeline


def test_distinct_units_within_five_percent(spark, small_tables):
    lines = FundingPipeline(spark, small_tables).clean_lines
    approx = {r.foe_code: r for r in reports.approx_distinct_units(lines).collect()}
    exact = lines.groupBy("foe_code").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("unit_id").alias("u"), F.countDistinct("course_id").alias("c")
    )
    rows = exact.collect()
    misses = 0
    for r in rows:
        a = approx[r.foe_code]
        assert a.n_lines == r.n
        misses += abs(a.units - r.u) > 0.05 * r.u or abs(a.courses - r.c) > 0.05 * r.c
    assert misses <= 0.05 * len(rows)


def test_load_quantiles_are_actual_values_near_their_rank(spark, small_tables):
    lines = FundingPipeline(spark, small_tables).clean_lines
    got = {r.funding_type: r for r in reports.approx_load_quantiles(lines).collect()}
    values: dict = {}
    for r in lines.select("funding_type", F.col("eftsl").cast("double").alias("v")).collect():
        values.setdefault(r.funding_type, []).append(r.v)
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[key]
        assert row.n == n
        for p, q in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75), (0.9, row.q90)):
            assert q in vs
            target = math.ceil(p * n)
            lo = sum(1 for v in vs if v < q) + 1
            hi = sum(1 for v in vs if v <= q)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_overload_counts_only_loads_above_three(spark, small_tables):
    lines = FundingPipeline(spark, small_tables).clean_lines
    out = reports.overload_report(lines).agg(F.sum("n_lines"), F.sum("overloaded")).first()
    assert out[0] == lines.count()
    assert out[1] == lines.where(F.col("eftsl") > 3).count()
