"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadledger.llm.hard_negatives import SplitTree, hard_negatives, lifted


def brute_force(rows: list[tuple], is_anchor, positives: int, negatives: int, window: tuple[int, int]) -> set[tuple]:
    rows = [r for r in rows if r[1] is not None and r[2]]
    out = set()
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other, strict=True)), i, other_label) for i, other_label, other in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and window[0] * -p <= 100 * -s[0] <= window[1] * -p]
            out |= {(anchor, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fits[:negatives], 1)}
    return out


def made_up_vectors(clusters: int, spread: int) -> list[tuple]:
    rng = random.Random(clusters)
    centres = [[rng.randint(-100, 100) for _ in range(6)] for _ in range(clusters)]
    rows = [(i, rng.randrange(3), [x + rng.randint(-spread, spread) for x in rng.choice(centres)]) for i in range(500)]
    rows += [(i, 1, rows[7][2]) for i in range(500, 560)] + [(600, None, rows[0][2]), (601, 1, None), (602, 2, [0] * 6), (603, 9, rows[1][2])]
    return rows


@pytest.mark.parametrize(("clusters", "spread"), [(12, 8), (1, 100)])
def test_hard_negatives_equal_a_comparison_of_all_pairs(spark, monkeypatch, clusters, spread):
    for name, value in (("LEAF_ROWS", 40), ("QUERY_ROWS", 8), ("SAMPLE_ROWS", 100), ("FANOUT", 3)):
        monkeypatch.setattr(f"loadledger.llm.hard_negatives.{name}", value)
    rows = made_up_vectors(clusters, spread)
    vectors = spark.createDataFrame(rows, "id long, label int, vector array<long>")
    found = hard_negatives(vectors, F.col("id") % 9 == 0, 4, 6, (30, 90)).collect()
    assert len(found) == len({tuple(r) for r in found}) > 500
    assert {tuple(r) for r in found} == brute_force(rows, lambda i: i % 9 == 0, 4, 6, (30, 90))


def test_a_tree_leaves_out_subtrees_but_none_that_holds_an_answer():
    rows = np.array([v for _, label, v in made_up_vectors(12, 8) if label is not None and v], float)
    square = (rows**2).sum(axis=1).max()
    tree = SplitTree.grow(rows[:100], square, 5)
    leaf, apart = tree.leaves(lifted(rows, square))
    import pandas as pd

    cells = pd.DataFrame([(at, i, d, d) for at, row in zip(leaf, apart, strict=True) for i, d in enumerate(row)], columns=["leaf", "point", "low", "high"])
    tree = tree.with_ranges(cells.groupby(["leaf", "point"], as_index=False).agg({"low": "min", "high": "max"}))
    scores = rows @ rows.T
    best = np.sort(scores, axis=1)
    low, high = best[:, -10], best[:, -1]
    reached = tree.reached(rows, low, high)
    query, row = np.nonzero((scores >= low[:, None]) & (scores <= high[:, None]))
    assert reached[query, leaf[row]].all()
    assert reached[:, np.unique(leaf)].mean() < 0.6


def test_hard_negatives_of_an_empty_table(spark):
    vectors = spark.createDataFrame([(1, None, [1]), (2, 1, None)], "id long, label int, vector array<long>")
    assert hard_negatives(vectors, F.lit(True)).collect() == []
