"""Training data for discrepancy classifiers: labels, features, splits, weights.

The exact stratified split ranks rows within their label by a seeded hash.
A window over a whole label would put that label in one task, so rows are
first spread over hash-prefix buckets: the bucket of a row is the top bits
of its hash, so ordering by (bucket, hash) is ordering by hash.  Per-bucket
counts (a bounded table of labels x buckets) give each bucket's offset, and
rows are ranked only inside their bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPLIT_SEED = 42
HASH_BUCKET_BITS = 12
CATEGORICAL_FEATURES = ["course_type_broad", "funding_nation", "funding_type", "funding_cluster", "provider_code"]
NUMERIC_FEATURES = ["eftsl", "overload", "unit_level_code"]
FEATURES = CATEGORICAL_FEATURES + NUMERIC_FEATURES
TRAINING_COLUMNS = [
    "line_ref",
    "label",
    "eftsl",
    "overload",
    "unit_level_code",
    "course_type_broad",
    "funding_nation",
    "funding_type",
    "funding_cluster",
    "provider_code",
]


def latest_review_labels(reviews: DataFrame) -> DataFrame:
    """One label per reviewed line: its latest review (ties: larger review_id)."""
    latest = reviews.groupBy("line_ref").agg(
        F.max(F.struct("reviewed_at", "review_id", "discrepancy")).alias("_r"),
        F.count(F.lit(1)).alias("n_reviews"),
    )
    return latest.select(
        "line_ref",
        F.col("_r.review_id").alias("review_id"),
        F.col("_r.reviewed_at").alias("reviewed_at"),
        F.col("_r.discrepancy").cast("int").alias("label"),
        F.col("n_reviews").cast("bigint"),
    )


def line_features(priced: DataFrame) -> DataFrame:
    """One feature row per priced line (line_ref not 0).

    Rows of one line are equal in every feature after cleaning (padding
    variants differ only in text that is stripped), so the smallest feature
    tuple stands for the line.
    """
    lines = priced.where(F.col("line_ref") != 0).select(
        "line_ref",
        F.struct(
            F.col("eftsl").cast("double").alias("eftsl"),
            F.col("overload").cast("int").alias("overload"),
            F.col("unit_level_code").cast("bigint").alias("unit_level_code"),
            "course_type_broad",
            "funding_nation",
            "funding_type",
            "funding_cluster",
            "provider_code",
        ).alias("_f"),
    )
    return lines.groupBy("line_ref").agg(F.min("_f").alias("_f")).select("line_ref", "_f.*")


def discrepancy_training_set(priced: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per reviewed priced line: features and its latest label (never a feature)."""
    joined = line_features(priced).join(labels.select("line_ref", "label"), "line_ref", "inner")
    return joined.withColumn("label", F.col("label").cast("int")).select(TRAINING_COLUMNS)


def rank_within(df: DataFrame, label: str, key: str, seed: int, bits: int = HASH_BUCKET_BITS) -> DataFrame:
    """Add ``_rank`` (1-based, exact) and ``_n`` (rows of the label) per label.

    The order is a seeded hash of ``key``; it depends only on the key, the
    label and the seed, so reruns and repartitions give the same ranks.
    """
    h = F.xxhash64(F.lit(seed), F.col(key))
    hashed = df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), 64 - bits))
    counts = hashed.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_c"))
    by_label = Window.partitionBy(label)
    offsets = counts.select(
        label,
        "_b",
        (F.sum("_c").over(by_label.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
        F.sum("_c").over(by_label).alias("_n"),
    ).fillna(0, subset=["_off"])
    # At most 2**bits rows per label: a bounded table, broadcast to the rows.
    placed = hashed.join(F.broadcast(offsets), [label, "_b"])
    in_bucket = F.row_number().over(Window.partitionBy(label, "_b").orderBy("_h", key))
    return placed.withColumn("_rank", F.col("_off") + in_bucket).drop("_h", "_b", "_off")


def split_quotas(n: F.Column) -> tuple[F.Column, F.Column]:
    """(test, validation) row counts of a label with ``n`` rows: 30% held, halved."""
    held = F.ceil(n * F.lit(0.3))
    test = F.ceil(held / F.lit(2))
    return test, held - test


def stratified_split(df: DataFrame, label: str = "label", key: str = "line_ref", seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split`` in {'train', 'validation', 'test'}: exact 70/15/15 per label."""
    ranked = rank_within(df, label, key, seed)
    test_n, val_n = split_quotas(F.col("_n"))
    split = (
        F.when(F.col("_rank") <= test_n, F.lit("test"))
        .when(F.col("_rank") <= test_n + val_n, F.lit("validation"))
        .otherwise(F.lit("train"))
    )
    return ranked.withColumn("split", split).drop("_rank", "_n")


def stratified_folds(df: DataFrame, k: int = 3, label: str = "label", key: str = "line_ref", seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``fold`` in 0..k-1, balanced within each label."""
    ranked = rank_within(df, label, key, seed + 1)
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")).drop("_rank", "_n")


def class_weights(train: DataFrame, label: str = "label") -> DataFrame:
    """Per label: n, balanced weight n_total / (2 n) and the ratio n0 / n1."""
    counts = train.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    n0 = F.sum(F.when(F.col(label) == 0, F.col("n"))).over(everything)
    n1 = F.sum(F.when(F.col(label) == 1, F.col("n"))).over(everything)
    total = F.sum("n").over(everything)
    return counts.select(
        F.col(label).cast("int").alias(label),
        F.col("n").cast("bigint"),
        (total / (F.lit(2.0) * F.col("n"))).alias("balanced_weight"),
        (n0 / n1).cast("double").alias("positive_ratio"),
    )


def with_weights(train: DataFrame, weights: DataFrame, mode: str, label: str = "label") -> DataFrame:
    """Add ``weight``: 'balanced' weights, or 'positive' (positives n0/n1, negatives 1)."""
    w = weights.select(label, "balanced_weight", "positive_ratio")
    joined = train.join(F.broadcast(w), label, "left")
    if mode == "balanced":
        weight = F.col("balanced_weight")
    else:
        weight = F.when(F.col(label) == 1, F.col("positive_ratio")).otherwise(F.lit(1.0))
    return joined.withColumn("weight", weight.cast("double")).drop("balanced_weight", "positive_ratio")
