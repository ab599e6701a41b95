"""Modelling: labels, split quotas, weights, encoding, metrics, fits, attributions."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from loadledger.ml import explain, metrics, models, prepare


def test_latest_review_wins(spark):
    import datetime

    t1, t2 = datetime.datetime(2025, 1, 1), datetime.datetime(2025, 2, 1)
    reviews = spark.createDataFrame(
        [(1, 7, t1, 1, None), (2, 7, t2, 0, "made up note"), (3, 8, t1, 1, None), (4, 8, t1, 0, None)],
        "review_id long, line_ref long, reviewed_at timestamp, discrepancy int, review_note string",
    )
    out = {r.line_ref: r for r in prepare.latest_review_labels(reviews).collect()}
    assert (out[7].label, out[7].review_id, out[7].n_reviews) == (0, 2, 2)
    assert (out[8].label, out[8].review_id) == (0, 4)


def test_split_quotas_are_exact_disjoint_and_complete(spark):
    rows = [(i, 1 if i % 7 == 0 else 0) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "line_ref long, label int")
    split = prepare.stratified_split(df).cache()
    assert split.count() == 2000 and split.select("line_ref").distinct().count() == 2000
    counts = {(r.label, r.split): r["count"] for r in split.groupBy("label", "split").count().collect()}
    for label in (0, 1):
        n = sum(1 for _, y in rows if y == label)
        held = math.ceil(0.3 * n)
        test = math.ceil(held / 2)
        assert counts[(label, "test")] == test
        assert counts[(label, "validation")] == held - test
        assert counts[(label, "train")] == n - held
    again = prepare.stratified_split(df.repartition(7)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, split.collect()))


def test_folds_balanced_within_labels(spark):
    df = spark.createDataFrame([(i, i % 2) for i in range(60)], "line_ref long, label int")
    folds = prepare.stratified_folds(df, 3).groupBy("label", "fold").count().collect()
    assert sorted(r["count"] for r in folds) == [10] * 6


def test_class_weights(spark):
    train = spark.createDataFrame([(0,)] * 8 + [(1,)] * 2, "label int")
    w = {r.label: r for r in prepare.class_weights(train).collect()}
    assert (w[0].balanced_weight, w[1].balanced_weight, w[0].positive_ratio) == (0.625, 2.5, 4.0)


def test_unseen_level_encodes_as_zeros(spark):
    train = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 3.0)], "k string, x double")
    enc = models.fit_encoding(train, ["k"], ["x"])
    assert [s[1:] for s in enc.slots] == [("k", "a"), ("k", "b"), ("k", "c"), ("x", None)]
    scored = enc.transform(spark.createDataFrame([("z", 5.0)], "k string, x double")).first()
    assert list(scored.features.toArray()) == [0.0, 0.0, 0.0, 5.0]


def test_underscored_columns_keep_lineage(spark):
    train = spark.createDataFrame([("x_y", "p_q", 1.0)], "course_type_broad string, funding_type string, eftsl double")
    enc = models.fit_encoding(train, ["course_type_broad", "funding_type"], ["eftsl"])
    assert [s[1] for s in enc.slots] == ["course_type_broad", "funding_type", "eftsl"]


def test_metrics_of_positive_class(spark):
    df = spark.createDataFrame([(1, 1), (1, 0), (0, 1), (0, 0), (0, 0)], "label int, prediction int")
    m = metrics.classification_metrics(df).first()
    assert (m.n, m.accuracy, m.precision, m.recall, m.f1) == (5, 0.6, 0.5, 0.5, 0.5)
    none = metrics.classification_metrics(spark.createDataFrame([(0, 0)], "label int, prediction int")).first()
    assert (none.precision, none.recall, none.f1) == (0.0, 0.0, 0.0)


def test_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "label int, probability double")
    row = metrics.roc_auc(df).first()
    assert (row.n_pos, row.n_neg, row.roc_auc) == (2, 2, 0.875)
    one_class = metrics.roc_auc(spark.createDataFrame([(1, 0.3)], "label int, probability double")).first()
    assert one_class.roc_auc is None


def test_auc_matches_brute_force_over_many_ranges(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 3000)
    scores = np.round(rng.random(3000) + labels * 0.3, 2)
    df = spark.createDataFrame([(int(y), float(s)) for y, s in zip(labels, scores)], "label int, probability double")
    pos, neg = scores[labels == 1], scores[labels == 0]
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert metrics.roc_auc(df, ranges=16).first().roc_auc == pytest.approx(brute, abs=1e-12)


def test_logistic_learns_planted_signal(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(600):
        level = ["a", "b", "c"][i % 3]
        x = float(rng.normal())
        y = int((x + (1.5 if level == "a" else 0.0) + rng.normal() * 0.3) > 0.5)
        rows.append((i, y, level, x, 1.0))
    df = spark.createDataFrame(rows, "line_ref long, label int, k string, x double, weight double")
    enc = models.fit_encoding(df, ["k"], ["x"])
    model = models.fit_logistic(enc.transform(df))
    scored = models.score(model, enc.transform(df))
    assert metrics.roc_auc(scored).first().roc_auc > 0.9


@pytest.mark.parametrize("make", [lambda: models.forest(trees=8, depth=5), lambda: models.boosted(rounds=4)], ids=["forest", "boosted"])
def test_trees_learn_what_no_single_column_shows(spark, make):
    # The label is 1 where exactly one of two columns is positive, so a linear model can't find it.
    rng = np.random.default_rng(8)
    rows = [(i, int((x > 0) != (y > 0)), float(x), float(y), 1.0) for i, (x, y) in enumerate(rng.normal(size=(800, 2)))]
    df = spark.createDataFrame(rows, "line_ref long, label int, x double, y double, weight double")
    data = models.fit_encoding(df, [], ["x", "y"]).transform(df)
    model = make().fit(data.where("line_ref < 600"))
    scored = models.score(model, data.where("line_ref >= 600"))
    assert scored.count() == 200 and metrics.roc_auc(scored).first().roc_auc > 0.85


def _brute_shapley(nodes_by_tree, weights, x, m):
    def value(nodes, s):
        def rec(nid):
            n = nodes[nid]
            if n["leftChild"] < 0:
                return n["prediction"]
            split = n["split"]
            f = split["featureIndex"]
            if split["numCategories"] >= 0:
                left = x[f] in split["leftCategoriesOrThreshold"]
            else:
                left = x[f] <= split["leftCategoriesOrThreshold"][0]
            if f in s:
                return rec(n["leftChild"] if left else n["rightChild"])
            lc, rc = nodes[n["leftChild"]]["cover"], nodes[n["rightChild"]]["cover"]
            return (lc * rec(n["leftChild"]) + rc * rec(n["rightChild"])) / n["cover"]

        return rec(0)

    phi = np.zeros(m)
    for nodes, w in zip(nodes_by_tree, weights):
        for i in range(m):
            others = [j for j in range(m) if j != i]
            for size in range(m):
                for s in itertools.combinations(others, size):
                    c = math.factorial(size) * math.factorial(m - size - 1) / math.factorial(m)
                    phi[i] += 2 * w * c * (value(nodes, set(s) | {i}) - value(nodes, set(s)))
    return phi


def test_tree_attributions_are_exact_and_additive(spark, scratch):
    rng = np.random.default_rng(1)
    x = rng.integers(0, 2, size=(300, 4)).astype(float)
    x[:, 3] = rng.random(300)
    y = ((x[:, 0] + x[:, 1] * x[:, 2] + x[:, 3]) > 1.2).astype(float)
    df = spark.createDataFrame(
        [(i, float(y[i]), Vectors.dense(x[i])) for i in range(300)], ["line_ref", "label", "features"]
    )
    model = GBTClassifier(maxIter=5, maxDepth=3, seed=42).fit(df)
    attributions = explain.attribute_rows(spark, model, df.limit(20), f"{scratch}/model").collect()
    margins = {r.line_ref: 2 * r.rawPrediction[1] for r in model.transform(df.limit(20)).collect()}
    per_row: dict[int, float] = {}
    for r in attributions:
        per_row[r.line_ref] = per_row.get(r.line_ref, r.base_value) + r.attribution
    assert all(abs(per_row[k] - margins[k]) < 1e-9 for k in margins)

    rows = spark.read.parquet(f"{scratch}/model/data").collect()
    nodes: dict[int, dict] = {}
    for r in rows:
        n = r["nodeData"].asDict(recursive=True)
        n["cover"] = n["impurityStats"][0]
        nodes.setdefault(r["treeID"], {})[n["id"]] = n
    trees = [nodes[t] for t in sorted(nodes)]
    got = {(r.line_ref, r.slot): r.attribution for r in attributions}
    for k in range(5):
        brute = _brute_shapley(trees, model.treeWeights, x[k], 4)
        assert np.allclose([got[(k, s)] for s in range(4)], brute, atol=1e-9)


def test_importance_and_selection(spark):
    attributions = spark.createDataFrame(
        [(1, 0, 0.02), (2, 0, -0.02), (1, 1, 0.0), (1, 2, 0.005), (2, 2, 0.01)],
        "line_ref long, slot int, attribution double",
    )
    lineage = spark.createDataFrame(
        [(0, "course_type_broad", "x_y"), (1, "course_type_broad", "z"), (2, "unit_id", None), (3, "eftsl", None)],
        "slot int, source_column string, level string",
    )
    imp = {r.slot: r for r in explain.feature_importance(attributions, lineage).collect()}
    assert imp[0].importance == pytest.approx(0.02) and imp[0].rank == 1
    assert imp[3].importance == 0.0
    chosen = [r.source_column for r in explain.select_features(explain.feature_importance(attributions, lineage)).collect()]
    assert chosen == ["course_type_broad"]


def test_mean_attributions_need_no_table_of_rows_times_slots(spark):
    def inner(feature, at, left, cover):
        split = {"featureIndex": feature, "numCategories": 2 if at == 1.0 else -1, "leftCategoriesOrThreshold": [at]}
        return {"leftChild": left, "rightChild": left + 1, "prediction": 0.0, "cover": cover, "split": split}

    def leaf(value, cover):
        return {"leftChild": -1, "rightChild": -1, "prediction": value, "cover": cover}

    slots = [(0, "course_type_broad", "x"), (1, "course_type_broad", "y"), (2, "unit_id", "u"), (3, "eftsl", None)]
    trees = [explain.build_tree({0: inner(1, 1.0, 1, 6.0), 1: leaf(0.7, 2.0), 2: inner(3, 0.5, 3, 4.0), 3: leaf(-0.4, 1.0), 4: leaf(0.3, 3.0)}, 0.5)]
    rows = spark.createDataFrame(
        [(1, "x", "u", 0.2), (2, "y", "u", 0.9), (3, "y", None, 0.9), (4, "unseen", "u", 0.5), (5, None, "u", None)],
        "line_ref long, course_type_broad string, unit_id string, eftsl double").repartition(3)
    lineage = spark.createDataFrame(slots, "slot int, source_column string, level string")
    by_row = explain.attribute_trees(trees, rows, slot_value=explain.slot_expressions(slots))
    means = explain.mean_attributions(trees, rows, slots)
    assert sorted(r.slot for r in means.collect()) == [1, 3]
    want, got = ({r.slot: (r.importance, r["rank"]) for r in explain.feature_importance(a, lineage).collect()} for a in (by_row, means))
    assert got.keys() == want.keys() and all(got[s] == pytest.approx(want[s]) for s in want)
    assert explain.mean_attributions(trees, rows.limit(0), slots).count() == 0


def test_training_set_has_one_row_per_reviewed_line(spark, small_tables):
    from loadledger.plans.model_jobs import ModelWorkbench

    wb = ModelWorkbench(spark, small_tables)
    ts = wb.training_set
    assert ts.count() == ts.select("line_ref").distinct().count()
    assert "label" in ts.columns and ts.where(F.col("label").isNull()).count() == 0


def test_attributions_from_source_columns_match_encoded_vectors(spark, small_tables, scratch):
    from loadledger.plans.model_jobs import ModelWorkbench

    wb = ModelWorkbench(spark, small_tables)
    model = models.boosted(rounds=5).fit(wb.encoded(wb.full_encoding, "train", "positive"))
    rows = wb.part("validation")
    by_columns = explain.attribute_rows(
        spark, model, rows, f"{scratch}/a", slot_value=explain.slot_expressions(wb.full_encoding.slots)
    ).collect()
    by_vector = explain.attribute_rows(spark, model, wb.encoded(wb.full_encoding, "validation"), f"{scratch}/b").collect()
    def pairs(rows):
        return sorted(((r.line_ref, r.slot), round(r.attribution, 12)) for r in rows)

    assert pairs(by_columns) == pairs(by_vector)
    margins = {r.line_ref: 2 * r.rawPrediction[1] for r in model.transform(wb.encoded(wb.full_encoding, "validation")).collect()}
    totals: dict[int, float] = {}
    for r in by_columns:
        totals[r.line_ref] = totals.get(r.line_ref, r.base_value) + r.attribution
    assert all(abs(totals[k] - margins[k]) < 1e-9 for k in totals)


def test_review_queue_ranks_unreviewed_lines(spark, small_tables):
    from loadledger.plans.model_jobs import ModelWorkbench, review_queue

    rows = review_queue(spark, small_tables, size=20).orderBy("rank").collect()
    reviewed = {r.line_ref for r in ModelWorkbench(spark, small_tables).labels.select("line_ref").collect()}
    assert [r["rank"] for r in rows] == list(range(1, 21))
    assert [(-r.probability, r.line_ref) for r in rows] == sorted((-r.probability, r.line_ref) for r in rows)
    assert not reviewed & {r.line_ref for r in rows}
