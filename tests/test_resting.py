"""Resting tables: facts find their rows, and the rows are never shuffled."""

from __future__ import annotations

from pyspark.sql import functions as F

from loadledger.sources.resting import rest, with_facts


def test_facts_find_their_rows_without_an_exchange_of_rows(spark):
    rows = spark.range(1000, numPartitions=7).select("id", F.concat(F.lit("text "), "id").alias("text"))
    table = rest(rows, "test")
    facts = table.where("id % 3 = 1 and id < 700").select("row_id", F.array("id", "id").alias("twice"))
    joined = with_facts(table, facts, "twice")
    assert {r.id: r.twice for r in joined.collect()} == {i: [i, i] if i % 3 == 1 and i < 700 else None for i in range(1000)}
    plan = joined._jdf.queryExecution().executedPlan().toString()
    rows_side = [line for line in plan.splitlines() if line.lstrip().startswith(":")]
    assert "text" in "".join(rows_side)
    assert "Exchange" not in "".join(rows_side)


def test_rows_without_any_facts(spark):
    table = rest(spark.range(5), "test")
    none = table.where("id < 0").select("row_id", F.lit(True).alias("gone"))
    assert [r.gone for r in with_facts(table, none, "gone").collect()] == [None] * 5
    empty = rest(spark.range(0), "test")
    assert with_facts(empty, none, "gone").count() == 0
