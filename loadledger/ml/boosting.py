"""Boosted trees grown on all rows of a table, one level at a time.

Training rows that fall into the same bins and have the same label count as
one row with their summed weight.  These rows stay on the executors as blocks
of numbers.  For every level of a tree each block sums the gradient and the
curvature of the log loss per node and bin, and the sums, which are as small as
the model, give the next splits.  A text column is one column of bins, however
many levels it has, so the work grows with the rows and not with the levels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, functions as F

from loadledger.ml.forest import column_bins
from loadledger.ml.trees import Bins, Ensemble, Tree, split_gain
from loadledger.ml.tuning import TunedModel

#: Distinct rows of a block.
BLOCK_ROWS = 100_000
#: A block: bins, labels, weights and log-odds so far of its rows.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _blocks(train: DataFrame, bins: Bins, block_rows: int) -> RDD:
    """The distinct binned rows of ``train`` in blocks, rows with the same levels side by side."""
    names = list(bins.columns)
    binned = [f"bin_{i}" for i in range(len(names))]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(bins.apply(batch[names]), columns=binned).assign(label=batch["label"], weight=batch["weight"])

    def pack(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if tables := list(rows):
            table = pd.concat(tables)
            yield pd.DataFrame({"bins": [table[binned].to_numpy(np.int32).tobytes()], "label": [table["label"].to_numpy(float).tobytes()],
                                "weight": [table["weight"].to_numpy(float).tobytes()]})

    def unpack(row) -> Block:
        label, weight = (np.frombuffer(x, float) for x in (row.label, row.weight))
        return np.frombuffer(row.bins, np.int32).reshape(len(label), len(names)), label, weight, np.zeros(len(label))

    types = ", ".join([*(f"{c} int" for c in binned), "label int", "weight double"])
    cells = train.select(*names, "label", "weight").mapInPandas(place, types).groupBy(*binned, "label", "weight").agg(F.count(F.lit(1)).alias("n"))
    cells = cells.withColumn("weight", F.col("weight") * F.col("n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        widest = sorted(binned, key=lambda c: -len(bins.columns[names[binned.index(c)]]))
        dealt = cells.repartitionByRange(-(-cells.count() // block_rows) or 1, *widest)
        blocks = dealt.mapInPandas(pack, "bins binary, label binary, weight binary").rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)
        blocks.count()
    finally:
        cells.unpersist()
    return blocks


def _sums(block: Block, tree: Tree, first: int, n: int, ordered: np.ndarray, step: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each column the cells (node and bin) that occur and their sums, over the ``n`` nodes from ``first`` on.

    Terms are multiples of ``step``, so their sums are exact and don't depend on how rows are dealt.
    """
    bins, label, weight, margin = block
    node = tree.leaf(bins, ordered) - first
    on = node >= 0
    bins, node, label, weight = bins[on], node[on], label[on], weight[on]
    p = 1 / (1 + np.exp(-margin[on]))
    terms = [np.rint(x / step) * step for x in (weight * (label - p), weight * np.maximum(p * (1 - p), 1e-9), weight)]
    out = []
    for column in bins.T:
        sums = np.stack([np.bincount(column * np.int64(n) + node, x) for x in terms])
        found = np.flatnonzero(sums[2])
        out.append((found, sums[:, found]))
    return out


class _Here:
    """One block, in the process that holds it."""

    def __init__(self, block: Block):
        self.block = block

    def each(self, function: Callable[[Block], list]) -> list:
        return [function(self.block)]

    def raise_by(self, add: Callable[[np.ndarray], np.ndarray | float]) -> None:
        self.block = (*self.block[:3], self.block[3] + add(self.block[0]))


class _Spread:
    """Blocks on the executors."""

    def __init__(self, blocks: RDD):
        self.blocks, self.last = blocks, blocks

    def each(self, function: Callable[[Block], list]) -> list:
        out = self.blocks.map(function).collect()
        if self.last is not self.blocks:
            self.last.unpersist()
            self.last = self.blocks
        return out

    def raise_by(self, add: Callable[[np.ndarray], np.ndarray | float]) -> None:
        self.last = self.blocks
        self.blocks = self.last.map(lambda block: (*block[:3], block[3] + add(block[0]))).persist(StorageLevel.MEMORY_AND_DISK)


def _grow(blocks: _Here | _Spread, bins: Bins, ordered: np.ndarray, depth: int, step: float) -> Tree:
    """The tree whose splits maximise the sum of G^2 / H; its values are Newton steps."""
    tree = Tree(np.array([-1]), np.zeros(1, int), np.array([-1]), np.zeros(1), np.ones(1))
    first, n = 0, 1
    for _ in range(depth):
        parts = blocks.each(partial(_sums, tree=tree, first=first, n=n, ordered=ordered, step=step))
        best, column, at, sums = np.full(n, 1e-9), np.full(n, -1), np.zeros(n, int), np.zeros((2, 3, n))
        for c, values in enumerate(bins.columns.values()):
            size = len(values) + 1
            table = np.zeros((3, size * n))
            for part in parts:
                table[:, part[c][0]] += part[c][1]
            table = table.reshape(3, size, n)
            total = table.sum(axis=1)
            # The last bin holds nulls and levels that have no slot of their own: no split singles it out.
            left = (table.cumsum(axis=1) if ordered[c] else table)[:, :-1]
            if not left.size:
                continue
            gain = split_gain(list(left), [t[None] for t in total], 0, np.ones((1, n), bool))
            choice = gain.argmax(axis=0)
            gain = gain[choice, np.arange(n)]
            better = gain > best
            best[better], column[better], at[better] = gain[better], c, choice[better]
            chosen = left[:, choice, np.arange(n)]
            sums[:, :, better] = np.stack([chosen, total - chosen])[:, :, better]
        split = column >= 0
        if not split.any():
            break
        new = sums[:, :, split].transpose(1, 2, 0).reshape(3, -1)
        child = np.where(split, first + n + 2 * (np.cumsum(split) - 1), -1)
        if first == 0:
            tree.cover[0] = sums[:, 2, 0].sum()
        tree = Tree(*(np.concatenate([old[:first], now, more]) for old, now, more in (
            (tree.column, column, np.full(new.shape[1], -1)), (tree.bin, at, np.zeros(new.shape[1], int)),
            (tree.child, child, np.full(new.shape[1], -1)), (tree.value, tree.value[first:], new[0] / new[1]), (tree.cover, tree.cover[first:], new[2]))))
        first, n = first + n, new.shape[1]
    return tree


def _boost(blocks: _Here | _Spread, bins: Bins, start: float, step: float, rounds: int, depth: int, learning_rate: float) -> Ensemble:
    ordered, grown = np.array(bins.ordered()), []
    blocks.raise_by(lambda x: start)
    for _ in range(rounds):
        grown.append(_grow(blocks, bins, ordered, depth, step))
        blocks.raise_by(lambda x, tree=grown[-1]: learning_rate * tree.predict(x, ordered))
    return Ensemble(grown, ordered, start, learning_rate)


def fit_boosted(train: DataFrame, numeric: Sequence[str], levels: dict[str, list[str]], rounds: int, depth: int, learning_rate: float,
                block_rows: int = BLOCK_ROWS) -> TunedModel:
    """Boosted trees under the weighted log loss on all of ``train`` (label, weight and the columns).

    ``levels`` names the levels of each text column; a split on such a column
    tells one level from the others.  The same rows give the same trees,
    however they are dealt; those of a single block are grown in one task.
    """
    bins = column_bins(train, numeric, levels)
    blocks = _blocks(train, bins, block_rows)
    totals = blocks.map(lambda b: (float(b[2] @ b[1]), float(b[2].sum()))).collect()
    positive, total = np.sum([(0.0, 0.0), *totals], axis=0)
    share = np.clip(positive / total if total else 0.5, 1e-6, 1 - 1e-6)
    settings = (bins, float(np.log(share / (1 - share))), 2.0 ** (np.ceil(np.log2(max(total, 1.0))) - 51), rounds, depth, learning_rate)
    if len(totals) == 1:
        trees = blocks.map(lambda block: _boost(_Here(block), *settings)).first()
    else:
        spread = _Spread(blocks)
        trees = _boost(spread, *settings)
        spread.blocks.unpersist()
        spread.last.unpersist()
    blocks.unpersist()
    return TunedModel(bins, trees)
