"""Fit models with fixed hyperparameters to inspect their weights or test set predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rostrum.functions.splits import Split
from rostrum.models.classifier import Classifier
from rostrum.models.families import ModelFamily, Forest, LinearSvm, Logistic
from rostrum.operators.features import FeatureLayout
from rostrum.operators.reshaping import create_small_dataframe
from rostrum.plans.entries import read_complete_entries
from rostrum.plans.modelling.experiment import Experiment
from rostrum.sources.tables import Source

INTERCEPT = "(intercept)"


def _fit_on_all(
    spark: SparkSession,
    source: Source,
    family: ModelFamily,
    scale: bool = True,
    **params: float,
) -> Classifier:
    entries_df, roles = read_complete_entries(spark, source)
    layout = FeatureLayout.fit(entries_df, roles, scale=scale)
    return Classifier.train(entries_df, roles, layout, family, **params)


def _build_coefficient_table(spark: SparkSession, classifier: Classifier) -> DataFrame:
    intercept_rows = [(INTERCEPT, classifier.model.intercept, None)]
    intercept_df = create_small_dataframe(
        spark, intercept_rows, "slot_name string, coefficient double, place int"
    )
    return intercept_df.union(
        classifier.ranked_weights().select("slot_name", "weight", "place")
    )


def logistic_coefficients(
    spark: SparkSession, source: Source, penalty: float = 0.01, l1_share: float = 0.5
) -> DataFrame:
    """Fit an elastic-net logistic regression on all entries and rank its signed coefficients."""
    classifier = _fit_on_all(
        spark, source, Logistic(), penalty=penalty, l1_share=l1_share
    )
    return _build_coefficient_table(spark, classifier)


def svm_coefficients(
    spark: SparkSession,
    source: Source,
    penalty: float = 0.01,
    max_iterations: int = 300,
) -> DataFrame:
    """Fit a linear support vector classifier on all entries and rank its signed weights."""
    classifier = _fit_on_all(
        spark, source, LinearSvm(), penalty=penalty, max_iterations=max_iterations
    )
    return _build_coefficient_table(spark, classifier)


def forest_importances(
    spark: SparkSession, source: Source, max_depth: int = 10, trees: int = 50
) -> DataFrame:
    """Fit a random forest on all entries and rank its feature importances, with per-column totals."""
    # Scaling makes coefficients comparable, but tree splits are scale-invariant.
    classifier = _fit_on_all(
        spark, source, Forest(), scale=False, max_depth=max_depth, trees=trees
    )
    return classifier.ranked_weights().select(
        "slot_name",
        "column_name",
        col("weight").alias("importance"),
        F.sum("weight")
        .over(Window.partitionBy("column_name"))
        .alias("column_importance"),
        "place",
    )


def _predict_held_out(
    experiment: Experiment, family: ModelFamily, **params: float
) -> DataFrame:
    # Keep the baseline category so unseen values are not encoded the same as the rarest known one.
    train_df = experiment.training
    roles = experiment.roles
    layout = FeatureLayout.fit(train_df, roles, scale=False, drop_baseline=False)
    return experiment.predictions(
        Classifier.train(train_df, roles, layout, family, **params)
    )


def logistic_predictions(
    spark: SparkSession, source: Source, penalty: float = 0.01, split: Split = Split()
) -> DataFrame:
    """Train a logistic regression and predict each test entry's podium probability and class."""
    experiment = Experiment.on_archive(spark, source, split)
    return _predict_held_out(experiment, Logistic(), penalty=penalty)


def forest_predictions(
    spark: SparkSession,
    source: Source,
    max_depth: int = 10,
    trees: int = 50,
    split: Split = Split(),
) -> DataFrame:
    """Train a random forest and predict each test entry's class and mean probability across trees."""
    experiment = Experiment.on_archive(spark, source, split)
    return _predict_held_out(experiment, Forest(), max_depth=max_depth, trees=trees)


def svm_predictions(
    spark: SparkSession, source: Source, penalty: float = 0.01, split: Split = Split()
) -> DataFrame:
    """Train a linear support vector classifier and predict each test entry's margin and class."""
    experiment = Experiment.on_archive(spark, source, split)
    return _predict_held_out(experiment, LinearSvm(), penalty=penalty)
