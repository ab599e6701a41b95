"""Boosted trees on all rows and their attributions, on rows made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadledger.ml import explain, metrics
from loadledger.ml.boosting import fit_boosted

COLUMNS = "line_ref long, label int, weight double, x double, k string"
LEVELS = {"k": [f"level {i:03}" for i in range(200)]}


@pytest.fixture(scope="module")
def rows(spark):
    # The label is 1 where either x is positive or the level is one of the first hundred, not both.
    rng = np.random.default_rng(4)
    made = [(i, int((x > 0) != (i % 200 < 100)), 1.0 + i % 2, float(x), f"level {i % 200:03}") for i, x in enumerate(rng.normal(size=3000).round(1))]
    return spark.createDataFrame([*made, (3000, 1, 1.0, None, None), (3001, 0, 1.0, 0.5, "not seen")], COLUMNS).cache()


def test_trees_do_not_depend_on_how_rows_are_dealt(rows):
    one, several = (fit_boosted(table, ["x"], LEVELS, 4, 3, 0.3, block_rows=n) for table, n in ((rows, 100_000), (rows.repartition(7), 500)))
    for a, b in zip(one.trees.trees, several.trees.trees, strict=True):
        assert all(np.array_equal(getattr(a, part), getattr(b, part)) for part in ("column", "bin", "child", "value", "cover"))


def test_trees_learn_and_attributions_add_up_to_the_log_odds(rows):
    model = fit_boosted(rows, ["x"], LEVELS, 60, 5, 0.3)
    scores = model.score(rows)
    assert metrics.roc_auc(scores).first().roc_auc > 0.75
    slots = [(i, "k", level) for i, level in enumerate(LEVELS["k"])] + [(200, "x", None)]
    trees = explain.trees_of(model, slots)
    parts = explain.attribute_trees(trees, rows, slot_value=explain.slot_expressions(slots), start=model.trees.start)
    total = parts.groupBy("line_ref").agg((F.sum("attribution") + F.first("base_value")).alias("odds"))
    both = total.join(scores, "line_ref").select("odds", F.ln(F.col("probability") / (1 - F.col("probability"))).alias("want")).toPandas()
    assert len(both) == 3002 and np.allclose(both["odds"], both["want"], atol=1e-5)


def test_leaf_tables_of_long_paths_equal_the_sum_over_subsets():
    z = np.random.default_rng(2).random(9)
    table = explain.leaf_table(2.0, z)
    assert table.shape == (512, 9)
    o = np.array([1, 0, 1, 1, 0, 0, 1, 0, 1])

    def with_known(known: int) -> float:
        return 2.0 * np.prod([o[j] if known >> j & 1 else z[j] for j in range(9)])

    got = table[(o << np.arange(9)).sum()]
    for i in (0, 4):
        subsets = [s for s in range(512) if not s >> i & 1]
        want = sum((with_known(s | 1 << i) - with_known(s)) / (9 * math.comb(8, s.bit_count())) for s in subsets)
        assert np.isclose(got[i], want)
