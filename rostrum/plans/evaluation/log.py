"""Read the prediction log and identify the rows that are valid for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from rostrum.functions.confusion import CLASSES
from rostrum.functions.numbers import is_finite
from rostrum.sources.tables import Source, read_table

MODEL_COLUMN = "model_name"

# Ordering columns that select the latest row when a model has scored an entry more than once.
RECENCY_COLUMNS = ("scored_at", "prediction_id")


def rename_for_metrics(log_df: DataFrame) -> DataFrame:
    """Rename the class columns to `label` and `prediction`, as the metric operators expect."""
    return log_df.withColumnsRenamed(
        {"true_label": "label", "predicted_label": "prediction"}
    )


def read_log(spark: SparkSession, source: Source) -> DataFrame:
    return rename_for_metrics(read_table(spark, source, "prediction_log"))


def has_classes() -> Column:
    """Check that both the label and the prediction are valid classes."""
    return col("label").isin(*CLASSES) & col("prediction").isin(*CLASSES)


def has_score() -> Column:
    """Check that the label is a valid class and the score is finite."""
    return col("label").isin(*CLASSES) & is_finite("score")
