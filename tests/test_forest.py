"""The forest without a depth limit, on rows made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from loadledger.ml import metrics
from loadledger.ml.forest import forest_scores

COLUMNS = "line_ref long, label int, weight double, k string, x double"


def test_trees_tell_more_levels_apart_than_a_shallow_tree_can(spark):
    # Every second of 80 levels has label 1; a split tells one level from the others, so a tree needs about 40 splits in a row.
    rows = spark.createDataFrame([(i, i % 80 % 2, 1.0, f"level {i % 80:02}", 0.0) for i in range(1600)], COLUMNS)
    levels = {"k": [f"level {i:02}" for i in range(80)]}
    got = forest_scores(rows, rows, [], levels, trees=5, seed=1).collect()
    assert len(got) == 1600 and all(r.prediction == r.label for r in got)


@pytest.mark.parametrize("part_rows", [100_000, 300])
def test_forest_learns_in_one_part_and_in_several(spark, part_rows):
    rng = np.random.default_rng(8)
    made = [(i, int((x > 0) != (i % 2 > 0)), 1.0, "ab"[i % 2], float(x)) for i, x in enumerate(rng.normal(size=2400))]
    rows = spark.createDataFrame([*made, (2400, 0, 1.0, None, None), (2401, 1, 1.0, "not seen", 0.5)], COLUMNS)
    known, wanted = rows.where("line_ref < 1800"), rows.where("line_ref >= 1800")
    scores = [forest_scores(t, wanted, ["x"], {"k": ["a", "b"]}, trees=20, seed=3, part_rows=part_rows)
              for t in (known, known.repartition(7))]
    assert scores[0].count() == 602 and metrics.roc_auc(scores[0]).first().roc_auc > 0.9
    assert scores[0].where("probability IS NULL OR probability < 0 OR probability > 1").count() == 0
    assert sorted(map(tuple, scores[0].collect())) == sorted(map(tuple, scores[1].collect()))
