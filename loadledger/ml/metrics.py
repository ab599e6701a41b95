"""Classification metrics of the positive class and the exact ROC AUC.

The AUC counts, over all (positive, negative) pairs, those in which the
positive scores higher, ties counting one half.  Rows are first collapsed to
one row per distinct score with its positive and negative counts, so a score
shared by many rows costs one row.  The distinct scores are then cut into
value ranges at approximate quantiles: pairs in different ranges are counted
from the ranges' totals (a small table), and only pairs inside one range
need the running count, computed by a window over that range alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadledger.session import shared_root

AUC_RANGES = 1024


def classification_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n, accuracy, and precision, recall and F1 of class 1 (0 when undefined)."""
    y = F.col(label) == 1
    p = F.col(prediction) == 1
    counts = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"),
        F.count_if(~y & ~p).alias("tn"),
    )

    def ratio(num, den):
        return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))

    precision = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    out = counts.select(
        F.col("n").cast("bigint"),
        ratio(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
    )
    f1 = F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0)).otherwise(
        F.lit(2.0) * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
    )
    return out.withColumn("f1", f1)


def roc_auc(scored: DataFrame, label: str = "label", score: str = "probability", ranges: int = AUC_RANGES) -> DataFrame:
    """One row: n_pos, n_neg and the exact AUC (null when a class is absent)."""
    y = F.col(label) == 1
    per_score = scored.groupBy(F.col(score).cast("double").alias("s")).agg(
        F.count_if(y).alias("pos"), F.count_if(~y).alias("neg")
    )
    # The distinct-score table feeds three branches; writing it once keeps
    # the scoring plan from running three times.
    shared_root(scored.sparkSession)
    per_score = per_score.checkpoint(eager=True)
    fractions = [i / ranges for i in range(1, ranges)]
    bounds = per_score.agg(F.percentile_approx("s", fractions, 10 * ranges)).scalar()
    ranged = per_score.withColumn("_b", bounds).select(
        "s", "pos", "neg", F.size(F.filter("_b", lambda x: x < F.col("s"))).alias("r")
    )
    # Pairs inside one range: running negatives below each score in the range.
    in_range = Window.partitionBy("r").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("neg_below", F.coalesce(F.sum("neg").over(in_range), F.lit(0))).agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * F.lit(0.5))).alias("w")
    )
    # Pairs across ranges: each range's positives beat all negatives of lower ranges.
    totals = ranged.groupBy("r").agg(F.sum("pos").alias("p"), F.sum("neg").alias("q"))
    lower = Window.orderBy("r").rowsBetween(Window.unboundedPreceding, -1)
    across = totals.withColumn("q_below", F.coalesce(F.sum("q").over(lower), F.lit(0))).agg(
        F.sum(F.col("p") * F.col("q_below")).alias("a"), F.sum("p").alias("n_pos"), F.sum("q").alias("n_neg")
    )
    both = across.withColumn("w", within.scalar())
    auc = F.when((F.col("n_pos") == 0) | (F.col("n_neg") == 0), F.lit(None).cast("double")).otherwise(
        (F.col("a") + F.col("w")).cast("double") / (F.col("n_pos").cast("double") * F.col("n_neg").cast("double"))
    )
    return both.select(
        F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
        F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
        auc.alias("roc_auc"),
    )
