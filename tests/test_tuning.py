"""Random search: seeded draws, setting text, fold scoring and the refit."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from loadledger.ml import prepare, trees, tuning


def test_draws_are_seeded_and_distinct():
    a = tuning.draw_settings(tuning.BOOSTING_GRID)
    assert a == tuning.draw_settings(tuning.BOOSTING_GRID)
    assert len({tuning.setting_text(s) for s in a}) == tuning.N_SETTINGS
    assert len(tuning.grid_settings(tuning.FOREST_GRID)) == 18


def test_setting_text_in_grid_order():
    assert tuning.setting_text({"trees": 100, "depth": None, "min_leaf": 2}) == "trees=100;depth=unlimited;min_leaf=2"


def made_up_rows(n: int = 240) -> list[tuple]:
    """Rows whose label depends on a number and on one level of a text."""
    rng = np.random.default_rng(2)
    rows = []
    for i in range(n):
        x, level = float(rng.normal()), str(rng.choice(["a", "b", "c"]))
        rows.append((i, int(x + (level == "b") + rng.normal() * 0.5 > 0.3), x, float(rng.normal()), level, 1.0))
    return rows


@pytest.mark.parametrize(("name", "grid"), [
    ("gradient_boosting", {"rounds": [20, 30], "depth": [2, 3, 4], "learning_rate": [0.3]}),
    ("random_forest", {"trees": [20, 30], "depth": [3, None], "min_leaf": [1, 2]})])
def test_search_scores_every_setting_and_refits_the_best(spark, name, grid):
    df = spark.createDataFrame(made_up_rows(), "line_ref long, label int, x double, noise double, level string, weight double")
    folds = prepare.stratified_folds(df, tuning.N_FOLDS).cache()
    result = tuning.random_search(name, folds, ["x", "noise"], ["level"], grid=grid)
    assert len(result.mean_auc) == tuning.N_SETTINGS
    assert all(0.8 < a <= 1.0 for a in result.mean_auc)
    assert result.mean_auc[result.best_index] == max(result.mean_auc)
    table = tuning.search_table(spark, [result]).collect()
    assert sum(r.best for r in table) == 1 and len(table) == tuning.N_SETTINGS
    best = result.settings[result.best_index]
    assert len(result.best_model.trees.trees) == best.get("trees", best.get("rounds"))
    scored = result.best_model.score(df).toPandas()
    assert trees.auc(scored["probability"].to_numpy(), scored["label"].to_numpy()) > 0.9
    assert ((scored["probability"] > 0.5) == (scored["prediction"] == 1)).all()


def test_a_split_is_the_best_of_all():
    rng = np.random.default_rng(1)
    bins, ordered = rng.integers(0, 5, (60, 2)), np.array([True, False])
    y, w = rng.integers(0, 2, 60).astype(float), rng.random(60) + 0.5
    tree = trees.grow(bins, ordered, w * y, w, np.ones(60), 1, 3)

    def gini(left: np.ndarray) -> float:
        return sum(2 * w[part].sum() * (p := np.average(y[part], weights=w[part])) * (1 - p) for part in (left, ~left))

    sides = {(c, b): (bins[:, c] <= b if ordered[c] else bins[:, c] == b) for c in (0, 1) for b in range(5)}
    best = min((gini(left), key) for key, left in sides.items() if min(left.sum(), (~left).sum()) >= 3)
    assert np.isclose(best[0], gini(sides[tree.column[0], tree.bin[0]]))
    assert np.allclose(np.unique(tree.predict(bins, ordered)), np.unique([np.average(y[part], weights=w[part]) for part in (sides[best[1]], ~sides[best[1]])]))


def test_depth_has_no_limit_of_its_own():
    """A chain of 60 single rows can only be told apart one by one."""
    bins = np.arange(61)[:, None]
    labels = (np.arange(61) % 2).astype(float)
    tree = trees.grow(bins, np.array([False]), labels, np.ones(61), np.ones(61), None, 1)
    assert np.array_equal(tree.predict(bins, np.array([False])), labels)
    assert len(tree.column) > 60


def test_levels_not_seen_and_nulls_have_a_bin():
    rows = pd.DataFrame({"x": [1.0, 2.0, None], "level": ["a", "b", None]})
    bins = trees.Bins.of(rows, ["x"])
    assert bins.apply(pd.DataFrame({"x": [0.5, 2.0, 9.0], "level": ["b", "z", None]})).tolist() == [[0, 1], [1, 2], [2, 2]]
