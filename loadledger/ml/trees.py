"""Decision trees on binned columns: what one task of a model search grows.

A column is binned once, for every tree of a search.  All nodes of a tree's
level are split together, from sums per node and bin.  With g = w * y and
h = w the best split is that of the Gini impurity (forests); with the gradient
and curvature of the log loss it is a Newton step (boosting).  Depth has no
limit unless one is set.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

MAX_BINS = 64
#: Cells of nodes and bins for each row up to which a text column is summed into a full table.
DENSE_CELLS = 16


@dataclass(frozen=True)
class Bins:
    """How columns become small whole numbers: ordered ranges of numbers, or one bin for each level of a text."""

    columns: dict[str, np.ndarray]

    @classmethod
    def of(cls, rows: pd.DataFrame, numeric: Sequence[str]) -> Bins:
        edges = {}
        for name in rows:
            values = np.unique(rows[name].dropna())
            if name in numeric and len(values) > MAX_BINS:
                values = np.unique(np.quantile(rows[name].dropna(), np.linspace(0, 1, MAX_BINS)))
            edges[name] = values
        return cls(edges)

    def ordered(self) -> list[bool]:
        return [np.issubdtype(values.dtype, np.number) for values in self.columns.values()]

    def apply(self, rows: pd.DataFrame) -> np.ndarray:
        """The bins of each row.  A level not seen before, or a null, has a bin of its own."""
        out = np.empty((len(rows), len(self.columns)), np.int64)
        for i, (name, values) in enumerate(self.columns.items()):
            if np.issubdtype(values.dtype, np.number):
                out[:, i] = np.searchsorted(values, rows[name].to_numpy(float))
            else:
                out[:, i] = pd.Categorical(rows[name], categories=values).codes % (len(values) + 1)
        return out


@dataclass(frozen=True)
class Tree:
    """Nodes in order of growth; a node without a split has column -1, the left child is at ``child``, the right one next.

    ``cover`` is the training weight that reached each node, where it was kept.
    """

    column: np.ndarray
    bin: np.ndarray
    child: np.ndarray
    value: np.ndarray
    cover: np.ndarray | None = None

    def predict(self, bins: np.ndarray, ordered: np.ndarray) -> np.ndarray:
        return self.value[self.leaf(bins, ordered)]

    def leaf(self, bins: np.ndarray, ordered: np.ndarray) -> np.ndarray:
        """The node at which each row ends."""
        node, rows = np.zeros(len(bins), np.int64), np.arange(len(bins))
        while len(rows := rows[self.column[node[rows]] >= 0]):
            at = node[rows]
            node[rows] = self.child[at] + ~_goes_left(bins[rows, self.column[at]], self.bin[at], ordered[self.column[at]])
        return node


def _goes_left(bins: np.ndarray, split: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    return np.where(ordered, bins <= split, bins == split)


def split_gain(left: list[np.ndarray], total: list[np.ndarray], min_leaf: int, may: np.ndarray) -> np.ndarray:
    """What each split adds to the sum of G^2 / H; minus infinity where it isn't allowed."""
    right = [t - x for t, x in zip(total, left, strict=True)]
    fits = may & (left[2] >= min_leaf) & (right[2] >= min_leaf) & (left[1] > 1e-12) & (right[1] > 1e-12)
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left[0] ** 2 / left[1] + right[0] ** 2 / right[1] - total[0] ** 2 / total[1]
    return np.where(fits, gain, -np.inf)


def _best_of_found(cell: np.ndarray, size: int, sums: list[np.ndarray], total: list[np.ndarray], min_leaf: int,
                   may: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node's best gain and level, from the levels that occur in it: with many nodes and levels, most don't."""
    cells, cell = np.unique(cell, return_inverse=True)
    node = cells // size
    starts = np.searchsorted(node, np.arange(len(may)))
    left = [np.bincount(cell, x, len(cells)) for x in sums]
    gain = split_gain(left, [t[node] for t in total], min_leaf, may[node])
    best = np.maximum.reduceat(gain, starts)
    first = np.flatnonzero(gain == best[node])
    return best, cells[first[np.searchsorted(node[first], np.arange(len(may)))]] % size


def grow(bins: np.ndarray, ordered: np.ndarray, g: np.ndarray, h: np.ndarray, count: np.ndarray, depth: int | None, min_leaf: int,
         columns_per_node: int | None = None, rng: np.random.Generator | None = None, stop: float = 0) -> Tree:
    """A tree whose splits maximise the sum of G^2 / H over its leaves; a leaf's value is G / H.

    Nodes with a count of at most ``stop`` aren't split.
    """
    sizes = bins.max(axis=0, initial=0) + 1
    rows, node, level, first = np.flatnonzero(count), np.zeros(int((count > 0).sum()), np.int64), 0, 0
    parts: list[list[np.ndarray]] = []
    n = 1
    while n:
        total = [np.bincount(node, x[rows], n) for x in (g, h, count)]
        best, column, at = np.full(n, 1e-9), np.full(n, -1), np.zeros(n, np.int64)
        allowed = None if columns_per_node is None else rng.random((n, len(sizes))).argsort(axis=1).argsort(axis=1) < columns_per_node
        for c, size in enumerate(sizes) if depth is None or level < depth else ():
            cell = node * size + bins[rows, c]
            may = total[2] > stop if allowed is None else (total[2] > stop) & allowed[:, c]
            if not ordered[c] and n * size > DENSE_CELLS * len(rows):
                gain, choice = _best_of_found(cell, size, [x[rows] for x in (g, h, count)], total, min_leaf, may)
            else:
                left = [np.bincount(cell, x[rows], n * size).reshape(n, size) for x in (g, h, count)]
                if ordered[c]:
                    left = [x.cumsum(axis=1) for x in left]
                gain = split_gain(left, [t[:, None] for t in total], min_leaf, may[:, None])
                choice = gain.argmax(axis=1)
                gain = gain[np.arange(n), choice]
            better = gain > best
            best[better], column[better], at[better] = gain[better], c, choice[better]
        split = column >= 0
        child = np.where(split, first + n + 2 * (np.cumsum(split) - 1), -1)
        parts.append([column, at, child, total[0] / np.maximum(total[1], 1e-12)])
        on = split[node]
        rows, node = rows[on], node[on]
        left_side = _goes_left(bins[rows, column[node]], at[node], ordered[column[node]])
        first, level = first + n, level + 1
        node = child[node] - first + ~left_side
        n = 2 * int(split.sum())
    kinds = (np.int16, np.int32, np.int32, np.float32)
    return Tree(*(np.concatenate(p).astype(kind) for p, kind in zip(zip(*parts, strict=True), kinds, strict=True)))


@dataclass(frozen=True)
class Ensemble:
    """Fitted trees of a forest (mean of shares) or of boosting (sum of log-odds)."""

    trees: list[Tree]
    ordered: np.ndarray
    start: float | None
    rate: float

    def probability(self, bins: np.ndarray) -> np.ndarray:
        total = sum(tree.predict(bins, self.ordered) for tree in self.trees)
        return total / len(self.trees) if self.start is None else 1 / (1 + np.exp(-self.start - self.rate * total))


def fit_forest(bins: np.ndarray, ordered: np.ndarray, labels: np.ndarray, weights: np.ndarray, trees: int, depth: int | None, min_leaf: int,
               seed: int | list[int], copies: np.ndarray | None = None) -> Ensemble:
    """Trees on bootstrap samples; each node chooses among the square root of the columns.

    With ``copies``, each row stands for so many equal ones, and each of these is drawn a Poisson number of times.
    """
    rng, grown = np.random.default_rng(seed), []
    for _ in range(trees):
        if copies is None:
            count = np.bincount(rng.integers(0, len(bins), len(bins)), minlength=len(bins)).astype(float)
        else:
            count = rng.poisson(copies).astype(float)
            if not count.any():
                count = copies
        w = count * weights
        grown.append(grow(bins, ordered, w * labels, w, count, depth, min_leaf, round(np.sqrt(bins.shape[1])), rng))
    return Ensemble(grown, ordered, None, 1.0)


def fit_boosting(bins: np.ndarray, ordered: np.ndarray, labels: np.ndarray, weights: np.ndarray, rounds: int, depth: int, learning_rate: float) -> Ensemble:
    """Trees that each take a Newton step of the weighted log loss."""
    share = np.clip(np.average(labels, weights=weights), 1e-6, 1 - 1e-6)
    start, grown, one = float(np.log(share / (1 - share))), [], np.ones(len(bins))
    margin = np.full(len(bins), start)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-margin))
        grown.append(grow(bins, ordered, weights * (labels - p), weights * np.maximum(p * (1 - p), 1e-9), one, depth, 1))
        margin += learning_rate * grown[-1].predict(bins, ordered)
    return Ensemble(grown, ordered, start, learning_rate)


def auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """The area under the ROC curve, ties counting half; NaN with one class only."""
    positive, negative = scores[labels > 0], np.sort(scores[labels <= 0])
    if not len(positive) or not len(negative):
        return float("nan")
    below = np.searchsorted(negative, positive) + np.searchsorted(negative, positive, side="right")
    return float(below.sum() / (2 * len(positive) * len(negative)))
