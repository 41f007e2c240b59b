"""Repurchase model: feature matrix, stratified split, class weights, scaling,
random-forest training, scoring and the propensity reports.

The label is ``is_active``.  Several features derive from the label
(recency, its score, ``target``), so the hold-out scores are optimistic by
construction; ``exclude`` removes them when an honest estimate is wanted.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ..functions import format_phone_br
from ..operators import evaluation as ev
from ..operators import models as mdl
from ..operators.preparation import (
    attach_weights,
    balanced_weights,
    feature_columns,
    feature_matrix,
    scaling_stats,
    standard_scale,
    stratified_split,
)
from ..operators.ranking import rank_average
from ..session import reliable_checkpoint
from . import customers as cust

LABEL = "is_active"
KEY = "customer_id"
EXCLUDE = ["customer_id", "is_active", "is_inactive", "loyalty_segment", "top_channel"]
MODEL_NAME = "repurchase"


def repurchase_feature_matrix(features: DataFrame, exclude: list[str] = EXCLUDE) -> DataFrame:
    return feature_matrix(features, LABEL, KEY, [c for c in exclude if c not in (KEY, LABEL)])


def split_features(features: DataFrame, test_fraction: float = 0.25, seed: int = 42) -> DataFrame:
    """The feature table with ``split``: a quarter of each ``is_active`` class to test."""
    return stratified_split(features, LABEL, KEY, test_fraction, seed)


def split_matrix(matrix: DataFrame, test_fraction: float = 0.25, seed: int = 42) -> DataFrame:
    return stratified_split(matrix, "label", KEY, test_fraction, seed)


def scaled_features(matrix_split: DataFrame) -> DataFrame:
    """Standardise the feature arrays with the training rows' means and population deviations."""
    size = len(matrix_split.select("feature_names").first()[0]) if matrix_split.head(1) else 0
    stats = scaling_stats(matrix_split.where(F.col("split") == "train"), "features", size)
    return standard_scale(matrix_split, stats, "features", "scaled")


def train_repurchase(features: DataFrame, model_path: str, num_trees: int = 300, max_depth: int = 8,
                     seed: int = 42, test_fraction: float = 0.25, exclude: list[str] = EXCLUDE) -> DataFrame:
    """Train the weighted random forest on the training part, save it, and return hold-out metrics.

    Metrics: auc, accuracy, precision, recall, f1 (class 1), top_decile_rate,
    train_rows, test_rows.
    """
    if LABEL not in features.columns:
        raise ValueError(f"label column {LABEL!r} is missing")
    cols = feature_columns(features, exclude)
    data = features.withColumn("label", F.col(LABEL).cast("double"))
    data = reliable_checkpoint(split_features(data, test_fraction, seed))
    train = mdl.spread_for_trees(data.where(F.col("split") == "train"), num_trees)
    test = data.where(F.col("split") == "test")
    weights = balanced_weights(train, "label")
    train_w = attach_weights(train, weights, "label", "weight")
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="label", weightCol="weight", numTrees=num_trees, maxDepth=max_depth,
        featureSubsetStrategy="sqrt", seed=seed, maxMemoryInMB=1024, cacheNodeIds=True,
    )
    model = mdl.scaled_forest_pipeline(train, cols, forest).fit(train_w)
    mdl.save_model(model, model_path)
    return evaluate_repurchase(mdl.load_model(model_path), test, train.count())


def score(model, features: DataFrame) -> DataFrame:
    """Apply the saved pipeline: predicted class and class-1 probability as ``propensity``."""
    out = model.transform(features)
    return out.select(
        *features.columns,
        F.col("prediction").cast("int").alias("prediction"),
        mdl.positive_probability().alias("propensity"),
    )


def evaluate_repurchase(model, test: DataFrame, train_rows: int) -> DataFrame:
    scored = reliable_checkpoint(score(model, test).select(KEY, "label", "prediction", "propensity"))
    bm = ev.binary_metrics(scored, "label", "prediction")
    auc = ev.roc_auc(scored, "label", "propensity")
    top = ev.top_decile_rate(scored, "label", "propensity", KEY)
    rows = scored.agg(F.count(F.lit(1)).alias("test_rows")).withColumn("train_rows", F.lit(train_rows))
    one = ev.combine_rows(bm, auc, top, rows)
    return ev.metrics_long(one, ["auc", "accuracy", "precision", "recall", "f1", "top_decile_rate", "train_rows", "test_rows"])


def classification_report_repurchase(model, test: DataFrame) -> DataFrame:
    scored = score(model, test)
    return ev.classification_report(ev.confusion_matrix(scored, "label", "prediction"))


def score_propensity(model, features: DataFrame) -> DataFrame:
    """Every feature row with prediction, propensity and the descending average rank of propensity."""
    scored = score(model, features).select(KEY, "prediction", "propensity")
    return rank_average(scored, "propensity", descending=True, out="rank")


def top_customers(scored: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-propensity rows (ties to the smaller id) with order count, name, phone and e-mail.

    ``scored`` is the feature table with ``propensity``.  The top-k runs as a
    per-task top-n followed by a merge of at most n rows per task.
    """
    if n < 1:
        raise ValueError("n must be positive")
    order = [F.col("propensity").desc(), F.col(KEY).asc()]
    head = scored.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.select(
        F.row_number().over(w).cast("int").alias("position"), KEY, "propensity", "total_orders", "name",
        format_phone_br("phone").alias("phone"), "email",
    )


def high_propensity_decile(scored: DataFrame, fraction: float = 0.10) -> DataFrame:
    return ev.top_fraction(scored, "propensity", KEY, fraction).select(KEY, "propensity", "rank")


# ---------------------------------------------------------------- jobs on landed tables

def trained_model_path(spark: SparkSession, folder: str, num_trees: int = 300) -> str:
    """Path of the repurchase model for ``folder``, training it first if it is not saved yet."""
    path = mdl.model_path(spark, MODEL_NAME, f"{folder}|{num_trees}")
    if not mdl.model_exists(spark, path):
        train_repurchase(cust.load_features(spark, folder), path, num_trees=num_trees).collect()
    return path


def run_repurchase_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return repurchase_feature_matrix(cust.load_features(spark, folder))


def run_stratified_split_customers(spark: SparkSession, folder: str) -> DataFrame:
    return split_matrix(repurchase_feature_matrix(cust.load_features(spark, folder))).select(KEY, "label", "split")


def run_balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    s = split_matrix(repurchase_feature_matrix(cust.load_features(spark, folder)))
    return balanced_weights(s.where(F.col("split") == "train"), "label")


def run_standard_scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    s = reliable_checkpoint(split_matrix(repurchase_feature_matrix(cust.load_features(spark, folder))))
    return scaled_features(s).select(KEY, "split", "scaled")


def run_train_repurchase_model(spark: SparkSession, folder: str) -> DataFrame:
    path = mdl.model_path(spark, MODEL_NAME, f"{folder}|300")
    return train_repurchase(cust.load_features(spark, folder), path)


def _scored(spark: SparkSession, folder: str):
    model = mdl.load_model(trained_model_path(spark, folder))
    return score_propensity(model, cust.load_features(spark, folder))


def run_score_customer_propensity(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder)


def run_high_propensity_decile(spark: SparkSession, folder: str) -> DataFrame:
    return high_propensity_decile(reliable_checkpoint(_scored(spark, folder)))


def run_top_customers_by_propensity(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    model = mdl.load_model(trained_model_path(spark, folder))
    return top_customers(score(model, cust.load_features(spark, folder)), n)


def run_repurchase_classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the saved repurchase model on the hold-out."""
    model = mdl.load_model(trained_model_path(spark, folder))
    data = split_features(cust.load_features(spark, folder).withColumn("label", F.col(LABEL).cast("double")))
    return classification_report_repurchase(model, data.where(F.col("split") == "test"))
