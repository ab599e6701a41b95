"""Scores of a random forest whose trees have no depth limit, grown on all rows.

Such trees are as large as the rows they are grown on, so the forest is never
gathered in one place.  Training rows that are equal in every column count as
one row with their number.  If many remain, the first splits, which all trees
share, cut them into parts of about ``PART_ROWS``.  These splits are chosen as
any others, but on a sample, as the borders of a range partitioning are.  Every
part is a group of its own: it grows its piece of each tree on all of its rows
and scores the rows that fall into it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from loadledger.ml.trees import MAX_BINS, Bins, Tree, fit_forest, grow
from loadledger.session import shared_root

PART_ROWS = 100_000
#: Rows on which the shared first splits are chosen.
BORDER_ROWS = 20_000
#: Groups that a forest is dealt to at least; with fewer parts, each group of a part grows some of the trees.
GROUPS = 50


def column_bins(train: DataFrame, numeric: Sequence[str], levels: dict[str, list[str]]) -> Bins:
    """At most ``MAX_BINS`` ranges of each number, and a bin for each level of a text column."""
    columns = {}
    for name in numeric:
        value = F.col(name).cast("double").alias("value")
        found = [r.value for r in train.select(value).where("value IS NOT NULL").distinct().limit(MAX_BINS + 1).collect()]
        if len(found) > MAX_BINS:
            found = train.agg(F.percentile_approx(value, list(np.linspace(0, 1, MAX_BINS).tolist()), 10_000)).first()[0]
        columns[name] = np.unique(np.array(found, float))
    return Bins(columns | {name: np.array(values, object) for name, values in levels.items()})


def _first_splits(cells: DataFrame, bins: Bins, ordered: np.ndarray, part_rows: int) -> Tree | None:
    """The splits that cut ``cells`` into parts, or None if they are few enough for one."""
    n = cells.count()
    if n <= part_rows:
        return None
    names = list(bins.columns)
    sample = cells.orderBy(F.xxhash64(*names, "label"), *names, "label").limit(BORDER_ROWS).toPandas()
    part = part_rows * len(sample) / n
    w = (sample["weight"] * sample["n"]).to_numpy(float)
    one = np.ones(len(sample))
    return grow(bins.apply(sample[names]), ordered, w * sample["label"].to_numpy(float), w, one, None, max(1, int(part / 4)), stop=part)


def forest_scores(train: DataFrame, rows: DataFrame, numeric: Sequence[str], levels: dict[str, list[str]], trees: int, seed: int,
                  keep: Sequence[str] = ("line_ref", "label"), part_rows: int = PART_ROWS) -> DataFrame:
    """``keep``, the probability of class 1 and the prediction (1 exactly when it is above 0.5) of each of ``rows``.

    ``train`` has label, weight and the columns; ``levels`` names the levels of each
    text column.  Each node chooses among the square root of the columns, and
    a split on a text column tells one level from the others.  ``keep`` tells the rows apart.
    """
    spark = train.sparkSession
    bins = column_bins(train, numeric, levels)
    names, ordered = list(bins.columns), np.array(bins.ordered())
    cells = train.groupBy(*names, "label", "weight").agg(F.count(F.lit(1)).alias("n"))
    first = _first_splits(cells, bins, ordered, part_rows)
    parts = 1 if first is None else int((first.column < 0).sum())
    shares = min(trees, -(-GROUPS // parts))
    binned = [f"bin_{i}" for i in range(len(names))]

    def placed(table: DataFrame, kept: Sequence[str]) -> DataFrame:
        def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                x = bins.apply(batch[names])
                part = np.zeros(len(x), np.int64) if first is None else first.leaf(x, ordered)
                yield pd.concat([batch[list(kept)].reset_index(drop=True), pd.DataFrame(x, columns=binned).assign(part=part)], axis=1)

        types = [f"{c} {table.schema[c].dataType.simpleString()}" for c in kept] + [f"{c} int" for c in [*binned, "part"]]
        out = table.select(*dict.fromkeys([*kept, *names])).mapInPandas(place, ", ".join(types))
        return out.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))

    def score(key: tuple, known: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        part, share = map(int, key)
        if known.empty or wanted.empty:
            return wanted[list(keep)].assign(total=0.0, grown=0)
        known = known.sort_values([*binned, "label", "weight"])
        number = len(range(share, trees, shares))
        model = fit_forest(known[binned].to_numpy(np.int64), ordered, known["label"].to_numpy(float), known["weight"].to_numpy(float),
                           number, None, 1, [seed, part, share], copies=known["n"].to_numpy(float))
        return wanted[list(keep)].assign(total=model.probability(wanted[binned].to_numpy(np.int64)) * number, grown=number)

    kinds = ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in keep)
    groups = [placed(t, k).groupBy("part", "share") for t, k in ((cells, ["label", "weight", "n"]), (rows, keep))]
    scored = groups[0].cogroup(groups[1]).applyInPandas(score, f"{kinds}, total double, grown int")
    # Sums of decimals don't depend on the order of the groups.
    p = (F.sum(F.col("total").cast("decimal(20,12)")).cast("double") / F.sum("grown")).alias("probability")
    shared_root(spark)
    return scored.groupBy(*keep).agg(p).withColumn("prediction", F.when(F.col("probability") > 0.5, 1).otherwise(0)).checkpoint(eager=True)
