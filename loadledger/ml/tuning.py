"""Random search over forest and boosting settings with stratified folds.

Each model tries 5 settings drawn (seed 42) from its 18-setting grid; each
setting is scored by the mean exact ROC AUC over 3 folds that are balanced
within each label, and the best is refitted on all the rows searched.

A search needs many fits of few rows.  The rows, binned once and at most
``SEARCH_ROWS`` of them, are broadcast, and every pair of setting and fold is
one Spark task that grows its own trees.  The number of Spark jobs doesn't
depend on the settings, and a lost task costs one fit.
"""

from __future__ import annotations

import itertools
import pickle
import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from loadledger.ml.trees import Bins, Ensemble, auc, fit_boosting, fit_forest

#: Most rows of a search; beyond, those with the smallest hashes of their key.  This also bounds the size of the tuned models.
SEARCH_ROWS = 20_000
SEARCH_SEED = 42
N_SETTINGS = 5
N_FOLDS = 3
# Forest grid: trees x depth (None is unlimited) x minimum leaf size.
FOREST_GRID = {"trees": [100, 200], "depth": [5, 10, None], "min_leaf": [1, 2, 4]}
# Boosting grid: rounds x depth x learning rate.
BOOSTING_GRID = {"rounds": [100, 200], "depth": [3, 5, 7], "learning_rate": [0.01, 0.05, 0.1]}


@dataclass(frozen=True)
class TunedModel:
    """Trees and the bins of the source columns they split on."""

    bins: Bins
    trees: Ensemble

    def score(self, df: DataFrame, keep: tuple[str, ...] = ("line_ref", "label")) -> DataFrame:
        """Probability of class 1 and the prediction (1 exactly when it is above 0.5)."""
        shared = df.sparkSession.sparkContext.broadcast(self)
        columns = list(self.bins.columns)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            model = shared.value
            for batch in batches:
                p = model.trees.probability(model.bins.apply(batch[columns]))
                yield batch[list(keep)].assign(probability=p, prediction=(p > 0.5).astype(np.int32))

        types = [f"{name} {df.schema[name].dataType.simpleString()}" for name in keep]
        rows = df.select(*dict.fromkeys([*keep, *columns]))
        return rows.mapInPandas(run, ", ".join([*types, "probability double", "prediction int"]))


@dataclass
class SearchResult:
    model_name: str
    settings: list[dict]
    mean_auc: list[float]
    best_index: int
    best_model: TunedModel


def grid_settings(grid: dict) -> list[dict]:
    names = list(grid)
    return [dict(zip(names, values)) for values in itertools.product(*grid.values())]


def draw_settings(grid: dict, n: int = N_SETTINGS, seed: int = SEARCH_SEED) -> list[dict]:
    settings = grid_settings(grid)
    picks = random.Random(seed).sample(range(len(settings)), n)
    return [settings[i] for i in picks]


def setting_text(setting: dict) -> str:
    return ";".join(f"{k}={'unlimited' if v is None else v}" for k, v in setting.items())


def _fit(model_name: str, setting: dict, bins: np.ndarray, ordered: np.ndarray, labels: np.ndarray, weights: np.ndarray, seed: int) -> Ensemble:
    if model_name == "random_forest":
        return fit_forest(bins, ordered, labels, weights, **setting, seed=seed)
    return fit_boosting(bins, ordered, labels, weights, **setting)


def random_search(
    model_name: str, rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str], grid: dict | None = None, seed: int = SEARCH_SEED
) -> SearchResult:
    """Search on ``rows`` (line_ref, label, weight, fold and the feature columns) and refit the best setting.

    A fold with one class only has no AUC; a setting's mean is over the others.
    """
    grids = {"random_forest": FOREST_GRID, "gradient_boosting": BOOSTING_GRID}
    if model_name not in grids:
        raise ValueError(f"no search for {model_name}")
    settings = draw_settings(grid or grids[model_name], seed=seed)
    columns = [*numeric, *categorical]
    chosen = rows.select("line_ref", "label", "weight", "fold", *columns).orderBy(F.xxhash64("line_ref"), "line_ref").limit(SEARCH_ROWS).toPandas()
    features = chosen[columns].astype(dict.fromkeys(numeric, float))
    bins = Bins.of(features, numeric)
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast((bins.apply(features), np.array(bins.ordered()), *(chosen[c].to_numpy(float) for c in ("label", "weight", "fold"))))

    def one_fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, ordered, labels, weights, folds = shared.value
        for batch in batches:
            for task in batch["id"]:
                setting, fold = divmod(int(task), N_FOLDS)
                out = folds == fold
                model = _fit(model_name, settings[setting], table[~out], ordered, labels[~out], weights[~out], seed)
                yield pd.DataFrame({"setting": [setting], "auc": [auc(model.probability(table[out]), labels[out])]})

    def refit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, ordered, labels, weights, _ = shared.value
        for batch in batches:
            for setting in batch["id"]:
                yield pd.DataFrame({"model": [pickle.dumps(_fit(model_name, settings[setting], table, ordered, labels, weights, seed))]})

    tasks = len(settings) * N_FOLDS
    scores = spark.range(0, tasks, 1, tasks).mapInPandas(one_fit, "setting int, auc double").toPandas().groupby("setting")["auc"].mean()
    means = [float(scores[i]) for i in range(len(settings))]
    best = max(range(len(means)), key=lambda i: (np.nan_to_num(means[i], nan=-1.0), -i))
    trees = pickle.loads(spark.range(best, best + 1, 1, 1).mapInPandas(refit, "model binary").first()["model"])
    return SearchResult(model_name, settings, means, best, TunedModel(bins, trees))


def search_table(spark: SparkSession, results: list[SearchResult]) -> DataFrame:
    rows = [
        (r.model_name, setting_text(s), float(auc), i == r.best_index)
        for r in results
        for i, (s, auc) in enumerate(zip(r.settings, r.mean_auc))
    ]
    return spark.createDataFrame(rows, "model string, setting string, mean_auc double, best boolean")
