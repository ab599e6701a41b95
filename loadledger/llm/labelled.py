"""What the text classifiers share: a bounded sample of labelled rows, and scores that are probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F


def bounded_sample(rows: DataFrame, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows, or all if there are fewer; which ones depends on their texts alone."""
    share = max_rows / max(1, rows.count())
    return rows if share >= 1 else rows.where(F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 20)) < int(share * (1 << 20)))


def fit_scale(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (Platt scaling by Newton's method).

    The targets are drawn in by a count of one, so that separable classes keep
    finite scores.  With one class only, every score is its smoothed share.
    """
    positive, n = labels.sum(), len(labels)
    if positive in (0, n):
        return 0.0, float(np.log((positive + 1) / (n - positive + 1)))
    target = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (n - positive + 2))
    x = np.stack([margins, np.ones(n)], axis=1)
    fit = np.zeros(2)

    def loss(fit: np.ndarray) -> float:
        z = x @ fit
        return float((np.logaddexp(0, z) - target * z).sum())

    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -500, 500)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (p - target))
        while np.abs(step).max() > 1e-8 and loss(fit - step) > loss(fit):
            step /= 2
        fit = fit - step
        if np.abs(step).max() <= 1e-8:
            break
    return float(fit[0]), float(fit[1])


def probability(margin: float, scale: tuple[float, float]) -> float:
    return float(1 / (1 + np.exp(-np.clip(scale[0] * margin + scale[1], -500, 500))))
