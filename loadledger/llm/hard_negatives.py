"""Hard negatives for contrastive training, from an exact multiway metric tree.

For each anchor the closest rows of its own label are positives.  Its hard
negatives are the best rows of other labels whose score lies in a window below
a positive's score.  Scores are inner products of whole numbers.

The tree deals rows to the nearest of several split points, on two levels.
Each split point stores the range of its distances to the rows of every
sibling subtree.  The scores a query asks for are an annulus of distances
around it; a subtree whose range misses what the annulus allows is left out.
The leaves that remain are compared exactly.

With one more coordinate that brings all rows to the length of the longest, a
row's distance to a query depends on their inner product alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from loadledger.llm.common import written

#: Rows to choose split points from; every row is indexed.
SAMPLE_ROWS = 4096
#: Least and most split points of a node.  Between, a leaf holds about LEAF_ROWS rows; larger leaves are held in parts.
FANOUT, MAX_FANOUT, LEAF_ROWS = 8, 32, 16_384
QUERY_ROWS = 1024
LOWEST, HIGHEST = -(1 << 62), 1 << 62


def spread_points(points: np.ndarray, n: int) -> np.ndarray:
    """``n`` of the points that lie far apart: each next one is farthest from those chosen."""
    chosen, apart = [0], np.full(len(points), np.inf)
    for _ in range(n - 1):
        apart = np.minimum(apart, ((points - points[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(apart.argmax()))
    return points[chosen]


@dataclass
class SplitTree:
    """Split points of the root and of its subtrees, and their distance ranges to subtrees and leaves."""

    root: np.ndarray
    children: np.ndarray
    square: float
    #: (point, subtree, 2) at the root; (subtree, point, leaf, 2) below.  An empty leaf has the range (inf, -inf).
    root_ranges: np.ndarray | None = None
    child_ranges: np.ndarray | None = None

    @classmethod
    def grow(cls, sample: np.ndarray, square: float, fanout: int) -> SplitTree:
        points = lifted(sample, square)
        root = spread_points(points, fanout)
        nearest = distances(points, root).argmin(axis=1)
        children = [spread_points(points[nearest == i] if (nearest == i).any() else root[i : i + 1], fanout) for i in range(fanout)]
        return cls(root, np.stack(children), square)

    def leaves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The leaf of each lifted row, and its distances to the split points on its way."""
        above = distances(rows, self.root)
        subtree, below = above.argmin(axis=1), np.empty_like(above)
        for i in np.unique(subtree):
            below[subtree == i] = distances(rows[subtree == i], self.children[i])
        return subtree * len(self.root) + below.argmin(axis=1), np.concatenate([above, below], axis=1)

    def with_ranges(self, rows: pd.DataFrame) -> SplitTree:
        """The tree with the ranges found for each leaf: leaf, point, low, high."""
        n = len(self.root)
        ranges = np.empty((n * n, 2 * n, 2))
        ranges[...] = np.inf, -np.inf
        ranges[rows["leaf"], rows["point"]] = rows[["low", "high"]]
        ranges = ranges.reshape(n, n, 2 * n, 2)
        top = np.stack([ranges[:, :, :n, 0].min(axis=1), ranges[:, :, :n, 1].max(axis=1)], axis=-1)
        return SplitTree(self.root, self.children, self.square, top.swapaxes(0, 1), ranges[:, :, n:].swapaxes(1, 2))

    def reached(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which leaves (columns) may hold rows whose score with a query lies from ``low`` to ``high``."""
        n, square = len(self.root), (queries**2).sum(axis=1) + self.square
        near, far = np.sqrt(np.maximum(square - 2 * high, 0)), np.sqrt(np.maximum(square - 2 * low, 0))
        lifted_queries = np.concatenate([queries, np.zeros((len(queries), 1))], axis=1)

        def meets(points: np.ndarray, ranges: np.ndarray, rows: np.ndarray) -> np.ndarray:
            apart = distances(lifted_queries[rows], points)
            slack = 1e-6 * (1 + apart)
            least = np.maximum(apart - far[rows, None], near[rows, None] - apart) - slack
            most = apart + far[rows, None] + slack
            return ((ranges[None, ..., 1] >= least[..., None]) & (ranges[None, ..., 0] <= most[..., None])).all(axis=1)

        subtrees = meets(self.root, self.root_ranges, np.arange(len(queries)))
        out = np.zeros((len(queries), n, n), bool)
        for i in range(n):
            rows = np.flatnonzero(subtrees[:, i])
            out[rows, i] = meets(self.children[i], self.child_ranges[i], rows)
        return out.reshape(len(queries), n * n) & (low <= high)[:, None]


def lifted(rows: np.ndarray, square: float) -> np.ndarray:
    """Rows with one more coordinate, so that each has the squared length ``square``."""
    return np.concatenate([rows, np.sqrt(np.maximum(square - (rows**2).sum(axis=1, keepdims=True), 0))], axis=1)


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    squares = (rows**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * rows @ points.T
    return np.sqrt(np.maximum(squares, 0))


def _matrix(data, dtype: str) -> np.ndarray:
    """The rows' vectors, stored as bytes of the smallest integers that hold them all."""
    return np.frombuffer(b"".join(data), dtype).reshape(len(data), -1).astype(np.float64)


def _indexed(tree: SplitTree, dtype: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            leaf, _ = tree.leaves(lifted(rows.astype(np.float64), tree.square))
            data = pa.array([row.tobytes() for row in rows.astype(dtype)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(leaf.astype(np.int32)), batch.column("id"), batch.column("label"), data],
                                             names=["leaf", "id", "label", "data"])

    return run


def _ranges(tree: SplitTree, dtype: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                # The row's own leaf decides which split points it is measured from.
                leaf, apart = tree.leaves(lifted(_matrix(batch["data"], dtype), tree.square))
                grouped = pd.DataFrame(apart).groupby(leaf)
                low, high = grouped.min().stack(), grouped.max().stack()
                yield pd.DataFrame({"leaf": low.index.get_level_values(0), "point": low.index.get_level_values(1), "low": low.values, "high": high.values})

    return run


def _routed(tree: SplitTree, dtype: str):
    """Each query with the leaves that its windows reach, except its home leaf."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            lows, highs = np.stack(batch["lows"]), np.stack(batch["highs"])
            some = lows <= highs
            low, high = np.where(some, lows, HIGHEST).min(axis=1), np.where(some, highs, LOWEST).max(axis=1)
            hit = tree.reached(_matrix(batch["data"], dtype), low.astype(np.float64), high.astype(np.float64))
            hit[np.arange(len(batch)), batch["leaf"]] = False
            row, leaf = np.nonzero(hit)
            yield batch.iloc[row].assign(leaf=leaf.astype(np.int32))

    return run


def _compared(k: int, same_label: bool, dtype: str):
    """The best ``k`` rows of a part of a leaf for each window of each query."""
    def run(key: tuple, rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query": [], "slot": [], "id": [], "score": []}, dtype=np.int64)]
        if len(rows) and len(queries):
            rows = rows.sort_values("id")
            ids, labels, n = rows["id"].to_numpy(), rows["label"].to_numpy(), len(rows)
            scores = np.rint(_matrix(queries["data"], dtype) @ _matrix(rows["data"], dtype).T).astype(np.int64)
            able = (queries["label"].to_numpy()[:, None] == labels) == same_label
            able &= queries["query"].to_numpy()[:, None] != ids
            # One number orders rows by score and then by id, so that equal scores can't add up.
            order = scores * n + np.arange(n - 1, -1, -1)
            for slot, (low, high) in enumerate(zip(np.stack(queries["lows"]).T, np.stack(queries["highs"]).T, strict=True)):
                fits = np.where(able & (scores >= low[:, None]) & (scores <= high[:, None]), order, LOWEST)
                best = np.argpartition(-fits, min(k, n) - 1, axis=1)[:, :k]
                query, place = np.nonzero(np.take_along_axis(fits, best, axis=1) > LOWEST)
                row = best[query, place]
                out.append(pd.DataFrame({"query": queries["query"].to_numpy()[query], "slot": slot, "id": ids[row], "score": scores[query, row]}))
        return pd.concat(out)

    return run


def _visited(index: DataFrame, sizes: DataFrame, queries: DataFrame, compare) -> DataFrame:
    """Compares queries with the rows of their leaf; large leaves and crowds of queries are split."""
    asked = queries.groupBy("leaf").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("crowds"))
    split = sizes.join(asked, "leaf")
    rows = index.join(split, "leaf").select("leaf", F.pmod(F.xxhash64("id"), "parts").cast("int").alias("part"), F.explode(
        F.sequence(F.lit(0), F.col("crowds") - 1)).alias("crowd"), "id", "label", "data")
    asks = queries.join(split, "leaf").select("leaf", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.pmod(
        F.xxhash64("query"), "crowds").cast("int").alias("crowd"), "query", "label", "data", "lows", "highs")
    group = ["leaf", "part", "crowd"]
    return rows.groupBy(*group).cogroup(asks.groupBy(*group)).applyInPandas(compare, "query long, slot int, id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


class VectorIndex:
    """Labelled vectors (id, label, vector of whole numbers) in the leaves of a split tree."""

    def __init__(self, vectors: DataFrame) -> None:
        self.empty = (facts := vectors.agg(
            F.count("*"), F.max(F.array_max(F.transform("vector", F.abs))), F.max(_square(F.col("vector")))).first())[0] == 0
        if self.empty:
            return
        n, largest, square = facts
        self.dtype = np.min_scalar_type(-int(largest) - 1).str
        sample = vectors.select("vector").orderBy(F.xxhash64("id", F.lit("split")), "id").limit(SAMPLE_ROWS).toPandas()
        fanout = int(min(MAX_FANOUT, max(FANOUT, np.sqrt(n / LEAF_ROWS))))
        tree = SplitTree.grow(np.stack(sample["vector"]).astype(np.float64), float(square), fanout)
        self.rows = written(vectors.select("id", "label", "vector").mapInArrow(
            _indexed(tree, self.dtype), "leaf int, id long, label long, data binary"), "negative-index")
        ranges = self.rows.select("data").mapInPandas(_ranges(tree, self.dtype), "leaf int, point int, low double, high double")
        self.tree = tree.with_ranges(ranges.groupBy("leaf", "point").agg(F.min("low").alias("low"), F.max("high").alias("high")).toPandas())
        self.sizes = written(self.rows.groupBy("leaf").agg(F.ceil(F.count("*") / LEAF_ROWS).cast("int").alias("parts")), "negative-leaves")

    def best(self, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
        """The ``k`` best rows in each window of each query: query, slot, id, score, rank.

        ``queries`` has query, label, data, leaf, and the windows as arrays
        lows and highs.  The home leaf is searched first; what it gives narrows
        the windows for the rest of the tree.
        """
        compare = _compared(k, same_label, self.dtype)
        first = written(_best(_visited(self.rows, self.sizes, queries, compare), k), "negative-home")
        full = first.where(F.col("rank") == k).groupBy("query").agg(F.map_from_entries(F.collect_list(F.struct("slot", "score"))).alias("kth"))
        narrowed = queries.join(full, "query", "left").withColumn("lows", F.transform("lows", lambda low, i: F.coalesce(
            F.greatest(low, F.col("kth")[i.cast("int")]), low))).drop("kth")
        routed = written(narrowed.mapInPandas(_routed(self.tree, self.dtype), narrowed.schema), "negative-routes")
        rest = _visited(self.rows, self.sizes, routed, compare)
        return written(_best(first.drop("rank").unionByName(rest), k), "negative-best")


def _square(vector: Column) -> Column:
    return F.aggregate(vector, F.lit(0).cast("long"), lambda total, x: total + x * x)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)) -> DataFrame:
    """Hard negatives of each anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``vectors`` has id, label and vector (an array of whole numbers, all of one
    length); ``anchors`` says which rows are anchors.  An anchor's positives are
    the ``positives`` other rows of its label with the highest scores.  The
    negatives of a positive are the ``negatives`` best rows of other labels
    that score from ``window[0]`` to ``window[1]`` percent of it.  Ties go to
    the smaller id; ids are unique.  Rows with a null id, label or vector, or
    an empty vector, take no part.  An anchor without positives, or a positive
    without rows in its window, gives no row.
    """
    rows = vectors.where("id is not null and label is not null and size(vector) > 0").select(
        F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "vector", anchors.alias("asks"))
    index = VectorIndex(rows)
    if index.empty:
        return vectors.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    asked = written(index.rows.join(rows.where("asks").select("id"), "id").withColumnRenamed("id", "query"), "negative-anchors")
    everything = asked.withColumn("lows", F.array(F.lit(LOWEST))).withColumn("highs", F.array(F.lit(HIGHEST)))
    close = index.best(everything, positives, same_label=True)

    low, high = (F.lit(percent).cast("long") * F.col("score") for percent in window)
    # A positive's place among the windows is its rank; a missing one has a window that nothing fits.
    windows = close.groupBy("query").agg(F.map_from_entries(F.collect_list(F.struct(
        F.col("rank"), F.struct(F.ceil(low / 100).alias("low"), F.floor(high / 100).alias("high"))))).alias("windows"))
    places = F.sequence(F.lit(1), F.lit(positives))
    queries = written(asked.join(windows, "query").select(
        *asked.columns, F.transform(places, lambda i: F.coalesce(F.col("windows")[i]["low"], F.lit(HIGHEST))).alias("lows"),
        F.transform(places, lambda i: F.coalesce(F.col("windows")[i]["high"], F.lit(LOWEST))).alias("highs")), "negative-queries")
    hard = index.best(queries, negatives, same_label=False)
    close = close.select("query", (F.col("rank") - 1).alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(close, ["query", "slot"]).select(
        F.col("query").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
