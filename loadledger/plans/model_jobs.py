"""Named discrepancy-modelling jobs, each a function of (spark, tables_dir).

``ModelWorkbench`` prepares the shared inputs once per job: the training
set (reviewed priced lines with their latest label), its exact stratified
split, class weights and the fitted encoding.  The split is checkpointed to
the shared folder, which cuts the long cleaning-and-pricing lineage before
the iterative fits read it many times.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from loadledger.ml import boosting, explain, forest, metrics, models, prepare, store, tuning
from loadledger.plans.pipeline import FundingPipeline
from loadledger.session import shared_root

# The fixed reference score of the metric jobs: a quarter of the line's load,
# predicted positive above one half.
REFERENCE_SCORE_DIVISOR = 4.0
REFERENCE_SCORE_CUT = 0.5
IMPORTANCE_CUT = 0.01
#: What the models are fitted with, besides their rows.
MODEL_SETTINGS = (models.SEED, models.BOOSTING_ROUNDS, models.BOOSTING_DEPTH, models.BOOSTING_STEP)
#: Models that are fitted and scored at the same time; each leaves much of a cluster idle between its jobs.
FITS_AT_ONCE = 8
METRIC_COLUMNS = ["accuracy", "precision", "recall", "f1", "roc_auc"]


class ModelWorkbench:
    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.pipeline = FundingPipeline(spark, tables_dir)
        self._fitted: dict = {}

    @cached_property
    def labels(self) -> DataFrame:
        return prepare.latest_review_labels(self.pipeline.raw_reviews)

    @cached_property
    def training_set(self) -> DataFrame:
        # Only reviewed lines are cleaned and priced.
        raw = self.pipeline.raw_lines
        reviewed = raw.join(self.labels.select("line_ref"), "line_ref", "left_semi").select(raw.columns)
        priced = FundingPipeline(self.spark, self.pipeline.tables_dir, raw_lines=reviewed).priced
        return prepare.discrepancy_training_set(priced, self.labels)

    @cached_property
    def split(self) -> DataFrame:
        shared_root(self.spark)
        return prepare.stratified_split(self.training_set).checkpoint(eager=True)

    def part(self, name: str) -> DataFrame:
        return self.split.where(F.col("split") == name)

    @cached_property
    def weights(self) -> DataFrame:
        """One row per label, kept as a local table because every fit joins it."""
        weights = prepare.class_weights(self.part("train"))
        return self.spark.createDataFrame(weights.collect(), weights.schema)

    def encoding(self, columns: list[str] | None = None) -> models.Encoding:
        cats = [c for c in prepare.CATEGORICAL_FEATURES if columns is None or c in columns]
        nums = [c for c in prepare.NUMERIC_FEATURES if columns is None or c in columns]
        return models.fit_encoding(self.part("train"), cats, nums)

    @cached_property
    def full_encoding(self) -> models.Encoding:
        return self.encoding()

    def encoded(self, enc: models.Encoding, part: str, weight_mode: str | None = None) -> DataFrame:
        rows = self.part(part)
        if weight_mode is not None:
            rows = prepare.with_weights(rows, self.weights, weight_mode)
        out = enc.transform(rows)
        cols = ["line_ref", "label", "features"] + (["weight"] if weight_mode is not None else [])
        return out.select(cols)

    def fit(self, name: str, enc: models.Encoding):
        """A classifier on the training split; a model fitted before comes from the store."""
        key = (name, tuple(s[1:] for s in enc.slots))
        if key in self._fitted:
            return self._fitted[key]
        if name == "gradient_boosting":
            train = prepare.with_weights(self.part("train"), self.weights, "positive").select("label", "weight", *enc.numeric, *enc.categorical)
            model = store.stored_trees(train, f"{name} {MODEL_SETTINGS}", lambda rows: boosting.fit_boosted(
                rows, enc.numeric, enc.levels, models.BOOSTING_ROUNDS, models.BOOSTING_DEPTH, models.BOOSTING_STEP))
        else:
            rows = models.fitting_input(self.encoded(enc, "train", "balanced"))
            try:
                model = store.stored_model(rows, f"{name} {MODEL_SETTINGS}", models.fit_logistic)
            finally:
                rows.unpersist()
        self._fitted[key] = model
        return model

    @cached_property
    def boosted_model(self):
        return self.fit("gradient_boosting", self.full_encoding)

    def test_scores(self, name: str, enc: models.Encoding) -> DataFrame:
        """Scores of the test split by one of the three classifiers."""
        if name == "logistic_regression":
            return models.score(self.fit(name, enc), self.encoded(enc, "test"))
        if name == "gradient_boosting":
            return self.fit(name, enc).score(self.part("test"))
        train = prepare.with_weights(self.part("train"), self.weights, "balanced")
        return forest.forest_scores(train, self.part("test"), enc.numeric, enc.levels, models.FOREST_TREES, models.SEED)

    def metrics_row(self, name: str, scored: DataFrame) -> DataFrame:
        """The five metrics of a model's scores as a local table of one row."""
        m = metrics.classification_metrics(scored)
        auc = metrics.roc_auc(scored).select("roc_auc")
        row = m.withColumn("roc_auc", auc.scalar()).select(F.lit(name).alias("model"), *METRIC_COLUMNS)
        return self.spark.createDataFrame(row.collect(), row.schema)

    def start(self, pool: ThreadPoolExecutor, name: str, scores: Callable[[], DataFrame]) -> Future[DataFrame]:
        """Fit, score and measure one model in a thread of ``pool``."""
        return pool.submit(inheritable_thread_target(self.spark)(lambda: self.metrics_row(name, scores())))

    def start_evaluation(self, pool: ThreadPoolExecutor, columns: list[str] | None = None) -> list[Future[DataFrame]]:
        """The test metrics of the three classifiers, which are fitted at the same time."""
        enc = self.full_encoding if columns is None else self.encoding(columns)
        self.weights  # all fits share the split and the weights
        return [self.start(pool, n, lambda n=n: self.test_scores(n, enc)) for n in models.MODEL_NAMES]

    def evaluate(self, columns: list[str] | None = None) -> DataFrame:
        with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
            return rank_by_auc(stacked(self.start_evaluation(pool, columns)))

    @cached_property
    def attributions(self) -> DataFrame:
        """Attributions of the boosted model over the validation rows.

        Slot values are computed from the source columns, only for the slots
        the trees use, so no dense vector of every slot is built per row.
        """
        rows = self.part("validation")
        slots, model = self.full_encoding.slots, self.boosted_model
        return explain.attribute_trees(explain.trees_of(model, slots), rows, slot_value=explain.slot_expressions(slots), start=model.trees.start)

    @cached_property
    def importance(self) -> DataFrame:
        slots = self.full_encoding.slots
        means = explain.mean_attributions(explain.trees_of(self.boosted_model, slots), self.part("validation"), slots)
        return explain.feature_importance(means, self.full_encoding.lineage(self.spark))

    @cached_property
    def selected_columns(self) -> list[str]:
        chosen = explain.select_features(self.importance, IMPORTANCE_CUT).orderBy("position")
        # At most one row per source feature column.
        return [r["source_column"] for r in chosen.collect()]

    @cached_property
    def search(self) -> list[tuning.SearchResult]:
        """Both tuned models, searched on the validation rows and the selected columns."""
        numeric, categorical = ([c for c in names if c in self.selected_columns] for names in (prepare.NUMERIC_FEATURES, prepare.CATEGORICAL_FEATURES))
        rows = prepare.stratified_folds(self.part("validation"), tuning.N_FOLDS)
        modes = {"random_forest": "balanced", "gradient_boosting": "positive"}
        weighted = {name: prepare.with_weights(rows, self.weights, mode) for name, mode in modes.items()}
        with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
            return list(pool.map(inheritable_thread_target(self.spark)(
                lambda name: tuning.random_search(name, weighted[name], numeric, categorical)), weighted))


def stacked(rows: list[Future[DataFrame]]) -> DataFrame:
    return reduce(DataFrame.unionByName, [row.result() for row in rows])


def rank_by_auc(results: DataFrame) -> DataFrame:
    """rank 1 for the highest roc_auc, ties by model name (three rows)."""
    rank = F.row_number().over(Window.orderBy(F.col("roc_auc").desc_nulls_last(), F.col("model")))
    return results.select("model", rank.cast("int").alias("rank"), *METRIC_COLUMNS)


def reference_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows scored by the fixed reference score (a quarter of the load)."""
    ts = ModelWorkbench(spark, tables_dir).training_set
    s = F.col("eftsl") / F.lit(REFERENCE_SCORE_DIVISOR)
    return ts.select(
        "line_ref", "label", s.alias("probability"), F.when(s > REFERENCE_SCORE_CUT, 1).otherwise(0).alias("prediction")
    )


# -- jobs ----------------------------------------------------------------------
def latest_review_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One label per reviewed line, from its latest review."""
    return ModelWorkbench(spark, tables_dir).labels


def discrepancy_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features and latest label of every reviewed priced line."""
    return ModelWorkbench(spark, tables_dir).training_set


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, validation or test for each training row, 70/15/15 within each label."""
    return ModelWorkbench(spark, tables_dir).split.select("line_ref", "label", "split")


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced weights and the positive-class ratio of the training split."""
    return ModelWorkbench(spark, tables_dir).weights


def encode_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slot lineage of the encoding fitted on the training split."""
    return ModelWorkbench(spark, tables_dir).full_encoding.lineage(spark)


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the fixed reference score."""
    return metrics.classification_metrics(reference_scored(spark, tables_dir))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of the fixed reference score, ties counting half."""
    return metrics.roc_auc(reference_scored(spark, tables_dir))


def fit_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients of the class-balanced L2 logistic regression, intercept as slot -1."""
    wb = ModelWorkbench(spark, tables_dir)
    enc = wb.full_encoding
    model = wb.fit("logistic_regression", enc)
    coef = [(s, c, lvl, float(v)) for (s, c, lvl), v in zip(enc.slots, model.coefficients.toArray())]
    coef.append((-1, None, None, float(model.intercept)))
    return spark.createDataFrame(coef, "slot int, source_column string, level string, coefficient double")


def fit_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-split scores of the class-balanced random forest."""
    wb = ModelWorkbench(spark, tables_dir)
    return wb.test_scores("random_forest", wb.full_encoding)


def fit_boosted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-split scores of the boosted trees with a positive-class weight."""
    wb = ModelWorkbench(spark, tables_dir)
    return wb.test_scores("gradient_boosting", wb.full_encoding)


def score_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-split scores of the logistic regression."""
    wb = ModelWorkbench(spark, tables_dir)
    model = wb.fit("logistic_regression", wb.full_encoding)
    return models.score(model, wb.encoded(wb.full_encoding, "test"))


def evaluate_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test metrics of the three classifiers, ranked by ROC AUC."""
    return ModelWorkbench(spark, tables_dir).evaluate()


def attribute_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shapley attributions of the boosted model's log-odds per validation line and used slot."""
    wb = ModelWorkbench(spark, tables_dir)
    lineage = wb.full_encoding.lineage(spark)
    return wb.attributions.join(lineage, "slot").select(
        "line_ref", "slot", "source_column", "level", "attribution", "base_value"
    )


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute attribution per encoded slot, ranked."""
    return ModelWorkbench(spark, tables_dir).importance


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source columns with a slot whose importance is above 0.01."""
    return explain.select_features(ModelWorkbench(spark, tables_dir).importance, IMPORTANCE_CUT)


def evaluate_selected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test metrics of the three classifiers refitted on the selected columns."""
    wb = ModelWorkbench(spark, tables_dir)
    return wb.evaluate(wb.selected_columns)


REVIEW_QUEUE_SIZE = 100


def review_queue(spark: SparkSession, tables_dir: str, size: int = REVIEW_QUEUE_SIZE) -> DataFrame:
    """The unreviewed lines most likely to hold a discrepancy, for the next reviews.

    Every priced line without a review is scored by the logistic model fitted
    on the training split; the ``size`` highest probabilities are returned in
    order (a top-k report: each task keeps its own top rows, then they merge).
    """
    wb = ModelWorkbench(spark, tables_dir)
    enc = wb.full_encoding
    model = wb.fit("logistic_regression", enc)
    features = prepare.line_features(wb.pipeline.priced)
    unreviewed = features.join(wb.labels.select("line_ref"), "line_ref", "left_anti").withColumn("label", F.lit(0))
    scored = models.score(model, enc.transform(unreviewed), keep=("line_ref", "provider_code", "eftsl"))
    top = scored.orderBy(F.col("probability").desc(), F.col("line_ref")).limit(size)
    rank = F.row_number().over(Window.orderBy(F.col("probability").desc(), F.col("line_ref")))
    return top.select(rank.cast("int").alias("rank"), "line_ref", "provider_code", "eftsl", "probability")


def random_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random search of forest and boosting settings by 3-fold stratified ROC AUC."""
    return tuning.search_table(spark, ModelWorkbench(spark, tables_dir).search)


def compare_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Baseline, selected-feature and tuned models in one leaderboard.

    The winner is picked on test data, so its score is optimistic.
    """
    wb = ModelWorkbench(spark, tables_dir)
    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        wb.boosted_model  # chooses the columns, so the other models wait for it alone
        stages = {"baseline": wb.start_evaluation(pool)}
        stages["selected"] = wb.start_evaluation(pool, wb.selected_columns)
        stages["tuned"] = [wb.start(pool, r.model_name, lambda r=r: r.best_model.score(wb.part("test"))) for r in wb.search]
        board = reduce(DataFrame.unionByName, [
            stacked(rows).select(F.lit(stage).alias("stage"), "model", *METRIC_COLUMNS) for stage, rows in stages.items()])
    order = Window.orderBy(F.col("roc_auc").desc_nulls_last(), F.col("stage"), F.col("model"))
    return board.withColumn("winner", F.row_number().over(order) == 1)
