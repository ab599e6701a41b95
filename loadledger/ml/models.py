"""Feature encoding and the three discrepancy classifiers, on MLlib.

Categorical features are one-hot encoded with every training level kept;
a level not seen in training encodes as all zeros.  Numeric features pass
through unscaled.  The slot lineage (slot -> source column, level) is read
from the fitted indexers, never parsed from names, so column names with
underscores cannot be confused.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadledger.ml.prepare import CATEGORICAL_FEATURES, NUMERIC_FEATURES

MODEL_NAMES = ["logistic_regression", "random_forest", "gradient_boosting"]
SEED = 42
# Spark's deepest tree; "unlimited" depth maps to it.
MAX_TREE_DEPTH = 30
FOREST_TREES = 100
BOOSTING_ROUNDS = 50
BOOSTING_DEPTH = 5
BOOSTING_STEP = 0.1


def fitting_input(df: DataFrame) -> DataFrame:
    """``df`` in partitions of the advised size, kept in memory (spilling to disk).

    Iterative fits scan their input many times, and each scan pays a cost per
    task; adaptive execution packs small inputs into few partitions.
    """
    return df.hint("rebalance").persist(StorageLevel.MEMORY_AND_DISK)


@dataclass
class Encoding:
    """A fitted encoder and the lineage of its output slots."""

    model: PipelineModel
    categorical: list[str]
    numeric: list[str]
    slots: list[tuple[int, str, str | None]]

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df)

    @property
    def levels(self) -> dict[str, list[str]]:
        """The levels of each categorical column."""
        return {c: [level for _, column, level in self.slots if column == c] for c in self.categorical}

    def lineage(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.slots, "slot int, source_column string, level string")


def fit_encoding(
    train: DataFrame, categorical: list[str] = CATEGORICAL_FEATURES, numeric: list[str] = NUMERIC_FEATURES
) -> Encoding:
    """Fit indexers (levels in ascending order), one-hot encoders and the assembler."""
    stages = []
    one_hot = []
    if categorical:
        idx = [f"_{c}_idx" for c in categorical]
        one_hot = [f"_{c}_oh" for c in categorical]
        stages.append(
            StringIndexer(inputCols=categorical, outputCols=idx, stringOrderType="alphabetAsc", handleInvalid="keep")
        )
        # The indexer keeps one extra index for unseen levels; dropping the last
        # one-hot slot drops exactly that one, so an unseen level encodes as zeros.
        stages.append(OneHotEncoder(inputCols=idx, outputCols=one_hot, dropLast=True))
    stages.append(VectorAssembler(inputCols=one_hot + list(numeric), outputCol="features", handleInvalid="keep"))
    model = Pipeline(stages=stages).fit(train)
    slots: list[tuple[int, str, str | None]] = []
    if categorical:
        for col, labels in zip(categorical, model.stages[0].labelsArray):
            for level in labels:
                slots.append((len(slots), col, level))
    for col in numeric:
        slots.append((len(slots), col, None))
    return Encoding(model, list(categorical), list(numeric), slots)


def logistic(weight_col: str = "weight", reg: float = 1.0) -> LogisticRegression:
    """L2 logistic regression: weighted log loss plus 0.5 ||w||^2 / C, with C = 1.

    MLlib minimises (1/sum w) * sum w_i loss_i + regParam/2 ||w||^2, so the
    same optimum needs regParam = 1 / (C * sum w); the caller sets it once
    the weight total is known (see :func:`fit_logistic`).  The intercept is
    not penalised and features are not standardised.
    """
    return LogisticRegression(
        featuresCol="features",
        labelCol="label",
        weightCol=weight_col,
        maxIter=1000,
        regParam=reg,
        elasticNetParam=0.0,
        standardization=False,
        tol=1e-6,
    )


def fit_logistic(train: DataFrame):
    total_weight = train.agg(F.sum("weight")).first()[0]
    return logistic(reg=1.0 / float(total_weight)).fit(train)


def forest(
    trees: int = FOREST_TREES, depth: int | None = None, min_leaf: int = 1, weight_col: str = "weight"
) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol=weight_col,
        numTrees=trees,
        maxDepth=MAX_TREE_DEPTH if depth is None else depth,
        minInstancesPerNode=min_leaf,
        featureSubsetStrategy="sqrt",
        seed=SEED,
        maxMemoryInMB=1024,
    )


def boosted(
    rounds: int = BOOSTING_ROUNDS, depth: int = BOOSTING_DEPTH, step: float = BOOSTING_STEP, weight_col: str = "weight"
) -> GBTClassifier:
    return GBTClassifier(
        featuresCol="features",
        labelCol="label",
        weightCol=weight_col,
        maxIter=rounds,
        maxDepth=depth,
        stepSize=step,
        lossType="logistic",
        seed=SEED,
    )


def score(model, df: DataFrame, keep: tuple[str, ...] = ("line_ref", "label")) -> DataFrame:
    """Probability of class 1 and the prediction (1 exactly when it is above 0.5)."""
    scored = model.transform(df)
    p = vector_to_array("probability")[1]
    return scored.select(
        *keep,
        p.alias("probability"),
        F.when(p > F.lit(0.5), F.lit(1)).otherwise(F.lit(0)).alias("prediction"),
    )
