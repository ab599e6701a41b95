"""Model jobs fit independent models at the same time."""

from __future__ import annotations

from threading import Barrier

import pytest

from loadledger.ml import models, tuning
from loadledger.plans.model_jobs import ModelWorkbench


@pytest.fixture()
def workbench(spark):
    bench = ModelWorkbench(spark, "unused")
    bench.split = spark.createDataFrame(
        [(i, i % 2, "train") for i in range(8)] + [(9, 1, "validation")], "line_ref long, label int, split string")
    bench.full_encoding, bench.selected_columns = None, ["eftsl"]
    return bench


def test_the_three_classifiers_are_fitted_at_the_same_time(spark, workbench):
    all_started = Barrier(len(models.MODEL_NAMES), timeout=60)

    def scores(name, enc):
        all_started.wait()
        good = name != "random_forest"
        return spark.createDataFrame([(1, 1, 0.9 if good else 0.1), (0, 0, 0.2)], "label int, prediction int, probability double")

    workbench.test_scores = scores
    rows = {r.model: (r["rank"], r.roc_auc) for r in workbench.evaluate().collect()}
    assert rows == {"gradient_boosting": (1, 1.0), "logistic_regression": (2, 1.0), "random_forest": (3, 0.0)}


def test_both_models_are_searched_at_the_same_time(workbench, monkeypatch):
    both_started = Barrier(2, timeout=60)

    def search(name, rows, numeric, categorical):
        both_started.wait()
        return name, rows.first().weight, numeric, categorical

    monkeypatch.setattr(tuning, "random_search", search)
    assert workbench.search == [("random_forest", 1.0, ["eftsl"], []), ("gradient_boosting", 1.0, ["eftsl"], [])]
