"""Evaluate models on their predicted class labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rostrum.operators.metrics import (
    class_weighted_metrics,
    compare_model_pairs,
    per_class_metrics,
)
from rostrum.operators.versions import get_latest_records
from rostrum.plans.entries import KEY_COLUMN
from rostrum.plans.evaluation.log import (
    MODEL_COLUMN,
    RECENCY_COLUMNS,
    has_classes,
    read_log,
)
from rostrum.sources.tables import Source


def classification_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each model's accuracy and its support-weighted precision, recall and F1."""
    return class_weighted_metrics(
        read_log(spark, source).filter(has_classes()), [MODEL_COLUMN]
    )


def class_report(spark: SparkSession, source: Source) -> DataFrame:
    """Compute per-class precision, recall and F1 to show performance on the rare podium class."""
    return per_class_metrics(
        read_log(spark, source).filter(has_classes()), [MODEL_COLUMN]
    )


def model_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Compare models pairwise on their latest predictions for the entries that both scored."""
    latest_df = get_latest_records(
        read_log(spark, source).filter(has_classes()),
        [MODEL_COLUMN, KEY_COLUMN],
        RECENCY_COLUMNS,
    )
    return compare_model_pairs(latest_df, MODEL_COLUMN, KEY_COLUMN)
