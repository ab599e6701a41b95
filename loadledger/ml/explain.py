"""Exact tree Shapley attributions of a boosted model, as a distributed job.

MLlib has no Shapley values, so the trees of its models are read from the saved
node table (split feature, threshold, children, leaf value and the training
weight reaching each node); :func:`trees_of` takes those of ``ml.boosting``.  Path-dependent Tree SHAP (Lundberg,
Erion and Lee, 2018) gives, for a leaf reached through the unique features
P = (f_1..f_d) of its path, the contribution of feature i in P as

    v * sum_{S subset of P - {i}} |S|! (d-|S|-1)! / d!
          * prod_{j in S} o_j * prod_{j not in S, j != i} z_j * (o_i - z_i)

where z_j is the share of training weight that follows the path at the
nodes splitting on j, and o_j is 1 when the row follows the path at all of
them.  The contribution depends on the row only through the bit pattern o,
so it is tabulated once per leaf and pattern (2^d patterns); rows then need
only a vectorised walk of the path and a table lookup.  The trees are small
and shipped with the task; rows are attributed batch by batch in
``mapInPandas``, in parallel across the partitions of the rows.

MLlib's boosted classifier predicts probability 1 / (1 + exp(-2 m)) from its
margin m = sum_t w_t tree_t(x), so the class-1 log-odds are 2 m and every
attribution is doubled accordingly.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadledger.ml.tuning import TunedModel

#: Rows whose attributions to all used slots are held at once.
ROWS_AT_ONCE = 1000


@dataclass
class Leaf:
    features: np.ndarray  # unique feature indices on the path, shape (d,)
    tests: list  # per split on the path: (feature, slot in features, left categories or None, threshold, goes left)
    table: np.ndarray  # (2^d, d) contributions per pattern


@dataclass
class Tree:
    weight: float
    base: float
    leaves: list[Leaf]


def _shapley_weights(d: int) -> np.ndarray:
    return np.array([math.factorial(s) * math.factorial(d - s - 1) / math.factorial(d) for s in range(d)])


def leaf_table(value: float, z: np.ndarray) -> np.ndarray:
    """Contributions of each path feature for every pattern o in {0,1}^d.

    The sum over the subsets S of the other features is read from the
    coefficients of prod_j (z_j + o_j t): that of t^s sums the subsets of size s.
    """
    d = len(z)
    o = (np.arange(1 << d)[:, None] >> np.arange(d) & 1).astype(float)
    table = np.zeros((1 << d, d))
    for i in range(d):
        sizes = np.zeros((1 << d, d))
        sizes[:, 0] = 1.0
        for j in range(d):
            if j != i:
                sizes[:, 1:] = sizes[:, 1:] * z[j] + sizes[:, :-1] * o[:, j, None]
                sizes[:, 0] *= z[j]
        table[:, i] = value * (sizes @ _shapley_weights(d)) * (o[:, i] - z[i])
    return table


def _goes_left(split: dict):
    """(categories, threshold) of a split: categorical splits send the listed
    categories left, continuous ones send x <= threshold left."""
    values = split["leftCategoriesOrThreshold"]
    if split["numCategories"] >= 0:
        return np.array(values, dtype=float), None
    return None, float(values[0])


def build_tree(nodes: dict[int, dict], weight: float) -> Tree:
    """Tabulate every leaf of one tree from its node table."""
    leaves: list[Leaf] = []
    base = 0.0
    stack = [(0, [], 1.0)]
    while stack:
        node_id, path, reach = stack.pop()
        node = nodes[node_id]
        if node["leftChild"] < 0:
            feats: list[int] = []
            for step in path:
                if step[0] not in feats:
                    feats.append(step[0])
            z = np.ones(len(feats))
            for f, _, _, _, ratio in path:
                z[feats.index(f)] *= ratio
            base += node["prediction"] * reach
            tests = [(f, feats.index(f), cats, thr, left) for f, cats, thr, left, _ in path]
            leaves.append(Leaf(np.array(feats, dtype=int), tests, leaf_table(node["prediction"], z)))
            continue
        cats, threshold = _goes_left(node["split"])
        feature = node["split"]["featureIndex"]
        cover = node["cover"]
        for child, left in ((node["leftChild"], True), (node["rightChild"], False)):
            ratio = nodes[child]["cover"] / cover if cover > 0 else 0.0
            stack.append((child, path + [(feature, cats, threshold, left, ratio)], reach * ratio))
    return Tree(weight=weight, base=base, leaves=leaves)


def load_trees(spark: SparkSession, model, path: str) -> list[Tree]:
    """Save ``model`` under ``path`` and rebuild its trees with leaf tables."""
    model.write().overwrite().save(path)
    # The node table is the model itself (trees x nodes), not data.
    rows = spark.read.parquet(f"{path}/data").select("treeID", "nodeData").collect()
    per_tree: dict[int, dict[int, dict]] = {}
    for r in rows:
        n = r["nodeData"].asDict(recursive=True)
        stats = n.get("impurityStats") or []
        n["cover"] = float(stats[0]) if stats else float(n["rawCount"])
        per_tree.setdefault(r["treeID"], {})[n["id"]] = n
    weights = list(model.treeWeights)
    return [build_tree(per_tree[t], weights[t]) for t in sorted(per_tree)]


def trees_of(model: TunedModel, slots: list[tuple[int, str, str | None]]) -> list[Tree]:
    """The trees of a boosted model with leaf tables; its splits are on source columns, those returned on slots."""
    names = list(model.bins.columns)
    slot_of = {(column, level): slot for slot, column, level in slots}
    out = []
    for tree in model.trees.trees:
        nodes = {}
        for i, (column, at, child) in enumerate(zip(tree.column.tolist(), tree.bin.tolist(), tree.child.tolist())):
            nodes[i] = {"leftChild": child, "rightChild": child + 1, "prediction": float(tree.value[i]), "cover": float(tree.cover[i])}
            if column >= 0:
                edge = model.bins.columns[names[column]][at]
                number = bool(model.trees.ordered[column])
                nodes[i]["split"] = {
                    "featureIndex": slot_of[names[column], None if number else edge],
                    "numCategories": -1 if number else 2,
                    "leftCategoriesOrThreshold": [edge if number else 1.0],
                }
        out.append(build_tree(nodes, model.trees.rate))
    return out


def attribute_batch(trees: list[Tree], x: np.ndarray, scale: float = 2.0) -> tuple[np.ndarray, float]:
    """Attributions (rows x features) of ``scale`` times the weighted tree sum."""
    phi = np.zeros_like(x, dtype=float)
    base = 0.0
    # Trees share many splits, so each is tested once.
    sides: dict[tuple, np.ndarray] = {}
    for tree in trees:
        base += tree.weight * tree.base
        for leaf in tree.leaves:
            d = len(leaf.features)
            if d == 0:
                continue
            follows = np.ones((x.shape[0], d), dtype=bool)
            for f, slot, cats, thr, left in leaf.tests:
                split = (f, thr) if cats is None else (f, *cats.tolist(), None)
                if split not in sides:
                    sides[split] = np.isin(x[:, f], cats) if cats is not None else x[:, f] <= thr
                to_left = sides[split]
                follows[:, slot] &= to_left if left else ~to_left
            pattern = (follows.astype(np.int64) << np.arange(d)).sum(axis=1)
            phi[:, leaf.features] += tree.weight * leaf.table[pattern]
    return scale * phi, scale * base


def used_slots(trees: list[Tree]) -> list[int]:
    """Feature slots that some split uses; every other slot's attribution is 0."""
    return sorted({int(f) for tree in trees for leaf in tree.leaves for f in leaf.features})


def _remap(trees: list[Tree], position: dict[int, int]) -> list[Tree]:
    out = []
    for tree in trees:
        leaves = [
            Leaf(
                np.array([position[int(f)] for f in leaf.features], dtype=int),
                [(position[int(f)], slot, cats, thr, left) for f, slot, cats, thr, left in leaf.tests],
                leaf.table,
            )
            for leaf in tree.leaves
        ]
        out.append(Tree(tree.weight, tree.base, leaves))
    return out


def attribute_rows(
    spark: SparkSession,
    model,
    rows: DataFrame,
    model_path: str,
    key: str = "line_ref",
    scale: float = 2.0,
    slot_value: Callable[[int], F.Column] | None = None,
) -> DataFrame:
    """Long table (key, slot, attribution, base_value) over all of ``rows``.

    Only slots that the trees split on are emitted: the others are exactly 0
    (they never change a prediction), and leaving them out keeps the output
    proportional to rows times used features, not rows times all slots (a
    one-hot column with a level per provider would otherwise make it grow
    with the square of the data).  ``slot_value(slot)`` gives the column
    expression of one encoded slot; by default it is read from an assembled
    ``features`` vector.  The sum of a row's attributions plus
    ``base_value`` is its class-1 log-odds.
    """
    return attribute_trees(load_trees(spark, model, model_path), rows, key, scale, slot_value)


def attribute_trees(
    trees: list[Tree],
    rows: DataFrame,
    key: str = "line_ref",
    scale: float = 1.0,
    slot_value: Callable[[int], F.Column] | None = None,
    start: float = 0.0,
) -> DataFrame:
    """As :func:`attribute_rows`, for trees with leaf tables; ``start`` is the log-odds before the first tree."""
    used = used_slots(trees)
    trees = _remap(trees, {s: i for i, s in enumerate(used)})
    if slot_value is None:

        def slot_value(slot: int) -> F.Column:
            return vector_to_array("features")[slot]

    if not used:
        return rows.limit(0).select(key, F.lit(0).alias("slot"), F.lit(0.0).alias("attribution"), F.lit(0.0).alias("base_value"))
    values = F.array(*[slot_value(s).cast("double") for s in used])
    base = start + scale * sum(tree.weight * tree.base for tree in trees)

    def explain(batches):
        for pdf in batches:
            x = np.vstack(pdf["x"].to_numpy()).astype(float) if len(pdf) else np.empty((0, len(used)))
            yield pd.DataFrame({"key": pdf["key"], "phi": list(attribute_batch(trees, x, scale)[0])})

    # One array per row leaves the Python workers; Spark makes a row of each value.
    out = rows.select(F.col(key).alias("key"), values.alias("x")).mapInPandas(explain, "key long, phi array<double>")
    slots = F.array(*[F.lit(s) for s in used])
    return out.select("key", F.posexplode("phi").alias("at", "attribution")).select(
        F.col("key").alias(key), slots[F.col("at")].alias("slot"), "attribution", F.lit(float(base)).alias("base_value")
    )


def slot_expressions(slots: list[tuple[int, str, str | None]]) -> Callable[[int], F.Column]:
    """Encoded slot values computed from the source columns (JVM-side).

    A categorical slot is 1 when its column equals the level (an unseen or
    missing value gives 0 everywhere, as the one-hot encoder does); a numeric
    slot is the column itself.
    """
    by_slot = {slot: (col, level) for slot, col, level in slots}

    def value(slot: int) -> F.Column:
        col, level = by_slot[slot]
        if level is None:
            return F.col(col).cast("double")
        return F.coalesce((F.col(col) == F.lit(level)).cast("double"), F.lit(0.0))

    return value


def slot_values(rows: pd.DataFrame, slots: list[tuple[str, str | None]]) -> np.ndarray:
    """As :func:`slot_expressions`, for rows in Python: a column for each slot (source column and level)."""
    out = np.zeros((len(rows), len(slots)))
    for name in dict.fromkeys(column for column, _ in slots):
        at = {level: i for i, (column, level) in enumerate(slots) if column == name}
        if None in at:
            out[:, at[None]] = rows[name].to_numpy(float)
        else:
            place = rows[name].map(at).to_numpy(float)
            known = np.flatnonzero(~np.isnan(place))
            out[known, place[known].astype(int)] = 1.0
    return out


def mean_attributions(trees: list[Tree], rows: DataFrame, slots: list[tuple[int, str, str | None]], scale: float = 1.0) -> DataFrame:
    """The mean absolute attribution over all of ``rows`` of each slot that the trees use: (slot, attribution).

    A table of rows times used slots grows faster than the rows where new rows
    bring new levels.  Here every row is attributed too, but each task returns
    only one sum per slot.
    """
    used = used_slots(trees)
    trees = _remap(trees, {s: i for i, s in enumerate(used)})
    source = {slot: (column, level) for slot, column, level in slots}
    features = [source[s] for s in used]
    if not used:
        return rows.sparkSession.createDataFrame([], "slot int, attribution double")

    def add_up(batches):
        total, n = np.zeros(len(used)), 0
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = slot_values(batch.iloc[start : start + ROWS_AT_ONCE], features)
                total += np.abs(attribute_batch(trees, part, scale)[0]).sum(axis=0)
                n += len(part)
        if n:
            yield pd.DataFrame({"slot": used, "total": total, "n": n})

    # Attributions take much time for few bytes, so the rows are dealt to all cores whatever their size.
    dealt = rows.select(*dict.fromkeys(column for column, _ in features)).repartition(2 * rows.sparkSession.sparkContext.defaultParallelism)
    return dealt.mapInPandas(add_up, "slot int, total double, n long").groupBy("slot").agg(
        (F.sum("total") / F.sum("n")).alias("attribution"))


def feature_importance(attributions: DataFrame, lineage: DataFrame) -> DataFrame:
    """Mean absolute attribution per slot (0 for unused slots), ranked."""
    mean_abs = attributions.groupBy("slot").agg(F.avg(F.abs("attribution")).alias("importance"))
    joined = lineage.join(mean_abs, "slot", "left").withColumn(
        "importance", F.coalesce(F.col("importance"), F.lit(0.0))
    )
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("slot")))
    return joined.select("slot", "source_column", "level", "importance", rank.cast("int").alias("rank"))


def select_features(importance: DataFrame, cut: float = 0.01) -> DataFrame:
    """Source columns with any slot strictly above ``cut``, by their best rank."""
    passing = importance.where(F.col("importance") > F.lit(cut))
    per_col = passing.groupBy("source_column").agg(
        F.min("rank").alias("_best_rank"), F.max("importance").alias("best_importance")
    )
    pos = F.row_number().over(Window.orderBy("_best_rank"))
    return per_col.select(pos.cast("int").alias("position"), "source_column", "best_importance")
