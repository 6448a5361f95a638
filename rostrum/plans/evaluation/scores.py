"""Evaluate how well model scores rank the entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count_if, greatest, row_number, try_divide

from rostrum.functions.numbers import finite_or_null, is_finite
from rostrum.operators import roc
from rostrum.operators.lookups import lookup_join
from rostrum.operators.metrics import quality_metrics
from rostrum.operators.versions import get_latest_records
from rostrum.plans.entries import KEY_COLUMN, PODIUM_PLACES
from rostrum.plans.evaluation.log import (
    MODEL_COLUMN,
    RECENCY_COLUMNS,
    has_classes,
    has_score,
    read_log,
)
from rostrum.sources.tables import Source, read_table


def roc_auc_exact(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each model's exact ROC AUC, giving tied scores half credit."""
    return roc.exact_area(read_log(spark, source).filter(has_score()), [MODEL_COLUMN])


def roc_auc_binned(spark: SparkSession, source: Source, bins: int = 1000) -> DataFrame:
    """Approximate each model's ROC AUC from a binned curve, without shuffling its scores."""
    return roc.binned_area(
        read_log(spark, source).filter(has_score()), [MODEL_COLUMN], bins
    )


def roc_curve(spark: SparkSession, source: Source) -> DataFrame:
    """List every point of each model's ROC curve, one per distinct score."""
    return roc.roc_points(
        read_log(spark, source).filter(has_score()), [MODEL_COLUMN]
    ).select(
        MODEL_COLUMN,
        "point",
        "threshold",
        "true_positives",
        "false_positives",
        try_divide("true_positives", "true_positives_total").alias(
            "true_positive_rate"
        ),
        try_divide("false_positives", "false_positives_total").alias(
            "false_positive_rate"
        ),
    )


def best_threshold(spark: SparkSession, source: Source) -> DataFrame:
    """Find each model's most accurate threshold and compare it with the majority-class baseline."""
    row_count = col("positives") + col("negatives")
    return roc.best_thresholds(
        read_log(spark, source).filter(has_score()), [MODEL_COLUMN]
    ).select(
        MODEL_COLUMN,
        row_count.alias("predictions"),
        "threshold",
        "correct_rows",
        (col("correct_rows") / row_count).alias("accuracy"),
        (greatest("positives", "negatives") / row_count).alias("majority_accuracy"),
    )


def metrics_by_constructor_nationality(
    spark: SparkSession, source: Source
) -> DataFrame:
    """Compute each model's accuracy and ROC AUC by constructor nationality.

    Predictions whose constructor or nationality is unknown form one null group.
    """
    group_columns = [MODEL_COLUMN, "constructor_nationality"]
    predictions_df = read_log(spark, source).filter(has_classes() & has_score())
    predictions_df = predictions_df.select(
        MODEL_COLUMN, "constructor_id", "label", "prediction", "score"
    )
    constructors_df = read_table(spark, source, "constructors").select(
        "constructor_id", group_columns[1]
    )
    metrics_df = quality_metrics(
        lookup_join(predictions_df, constructors_df, ["constructor_id"], "left"),
        group_columns,
    )
    podium_count = col("positives").alias("podiums")
    return metrics_df.select(
        *group_columns, "predictions", podium_count, "accuracy", "roc_auc"
    )


def race_podium_picks(spark: SparkSession, source: Source) -> DataFrame:
    """Select each model's top three entrants by score in every race, and count the correct picks.

    Spark also applies the limit on `place` before the shuffle, so a very large race causes no skew.
    """
    scored_df = read_table(spark, source, "prediction_log").filter(is_finite("score"))
    race_window = Window.partitionBy(MODEL_COLUMN, "race_id")
    score_rank = row_number().over(
        race_window.orderBy(finite_or_null("score").desc(), KEY_COLUMN)
    )
    hit_count = count_if(col("true_label") == 1).over(race_window).cast("int")
    return (
        get_latest_records(
            scored_df, [MODEL_COLUMN, "race_id", KEY_COLUMN], RECENCY_COLUMNS
        )
        .withColumn("place", score_rank)
        .filter(col("place") <= PODIUM_PLACES)
        .select(
            MODEL_COLUMN,
            "race_id",
            "place",
            KEY_COLUMN,
            "score",
            "true_label",
            hit_count.alias("race_hits"),
        )
    )
