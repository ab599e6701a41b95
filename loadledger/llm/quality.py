"""Text quality by a support vector machine over naive Bayes features.

The features are indicators of token n-grams, scaled by the log of how much
more often an n-gram occurs in texts of one class than of the other.  A linear
hinge-loss model is fitted to them by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType

from loadledger.llm.common import written
from loadledger.llm.hashing import BY_KIND, Words, mix
from loadledger.llm.labelled import bounded_sample, fit_scale, probability

#: Slots of the hashed feature table.
FEATURES = 1 << 20
MAX_ROWS = 20_000
FOLDS = 3


def ngrams(tokens: np.ndarray, longest: int = 2) -> np.ndarray:
    """The distinct features of a text: runs of up to ``longest`` tokens, and whether tokens repeat at once."""
    found, run = [mix(tokens)], tokens
    for n in range(2, longest + 1):
        run = mix(run[:-1] ^ tokens[n - 1 :]) if len(run) > 1 else run[:0]
        found.append(run)
    again = tokens[1:] == tokens[:-1]
    found.append(np.flatnonzero([again.any(), len(again) and again.mean() > 0.2, not len(tokens)]).astype(np.uint64))
    return np.unique((np.concatenate(found) % np.uint64(FEATURES)).astype(np.uint32))


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    scale: tuple[float, float]

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum() / np.sqrt(max(1, len(features))))

    def score(self, features: np.ndarray) -> float:
        return probability(self.margin(features), self.scale)


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    counts = [np.full(FEATURES, smoothing), np.full(FEATURES, smoothing)]
    for features, label in zip(rows, labels, strict=True):
        counts[int(label > 0)][features] += 1
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float = 1.0, passes: int = 10, seed: int = 0) -> np.ndarray:
    """Weights of the indicators that minimise |w|^2 / 2 + cost * hinge loss, by dual coordinate descent.

    The model's own weights w belong to indicators scaled by their ratio; what
    is kept and returned is w times ratio, so no scaled row is ever stored.
    The rarer class costs more, in proportion, so that both weigh the same.
    """
    sign = np.where(labels > 0, 1.0, -1.0)
    bound = cost * len(labels) / (2 * np.where(labels > 0, max(1, (labels > 0).sum()), max(1, (labels <= 0).sum())))
    power, length = ratios**2, np.array([max(1, len(f)) for f in rows])
    squares = np.maximum([power[f].sum() for f in rows] / length, 1e-12)
    length = np.sqrt(length)
    weights, dual, rng = np.zeros(FEATURES), np.zeros(len(rows)), np.random.default_rng(seed)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            gradient = sign[i] * weights[rows[i]].sum() / length[i] - 1
            new = min(max(dual[i] - gradient / squares[i], 0.0), bound[i])
            if new != dual[i]:
                weights[rows[i]] += (new - dual[i]) * sign[i] / length[i] * power[rows[i]]
                dual[i] = new
    return weights


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words = Words(BY_KIND)
    for batch in batches:
        data = [ngrams(words(text.as_py() or "")).tobytes() for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([pa.array(data, pa.binary()), batch.column("label")], names=["features", "label"])


def fit_quality(labelled: DataFrame, max_rows: int = MAX_ROWS) -> QualityModel:
    """Fit the model to ``labelled`` (text, label 0 or 1).

    At most about ``max_rows`` rows, chosen by a hash of their texts, are
    used.  Rows with a null label are left out.  Margins become probabilities by
    a scale fitted to rows that the model had not seen, fold by fold.
    """
    sample = bounded_sample(labelled.where("label is not null").select("text", F.col("label").cast("int").alias("label")), max_rows)
    found = written(sample.mapInArrow(_features, "features binary, label int"), "quality-features")
    # The driver fetches one partition at a time, so that it never holds the features twice.
    rows, labels = [], []
    for row in found.orderBy("features", "label").toLocalIterator():
        rows.append(np.frombuffer(bytes(row.features), np.uint32)), labels.append(row.label)
    labels = np.array(labels, int)
    if len(set(labels)) < 2:
        return QualityModel(np.zeros(FEATURES, np.float32), fit_scale(np.zeros(len(labels)), labels))

    def fitted(use: np.ndarray) -> QualityModel:
        chosen = [rows[i] for i in np.flatnonzero(use)]
        ratios = log_count_ratios(chosen, labels[use])
        return QualityModel(fit_hinge(chosen, labels[use], ratios).astype(np.float32), (1.0, 0.0))

    fold, margins = np.arange(len(rows)) % FOLDS, np.zeros(len(rows))
    for k in range(FOLDS):
        part = fitted(fold != k)
        margins[fold == k] = [part.margin(rows[i]) for i in np.flatnonzero(fold == k)]
    return QualityModel(fitted(fold >= 0).weights, fit_scale(margins, labels))


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """The probability that each whole text has label 1.

    A null text counts as empty, and an empty text has a feature and a score
    of its own.
    """
    shared = spark.sparkContext.broadcast(model)

    # Only one text of a batch at a time becomes a Python string.
    @F.arrow_udf(DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = Words(BY_KIND)
        for texts in batches:
            yield pa.array([shared.value.score(ngrams(words(text.as_py() or ""))) for text in texts], pa.float64())

    return score(text.cast("string"))
