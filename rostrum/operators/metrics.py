"""Classification metrics for groups of rows with binary (0/1) `label` and `prediction` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from rostrum.functions.confusion import (
    CLASSES,
    ClassCounts,
    confusion_counts,
    weighted_metrics,
)
from rostrum.operators.roc import exact_area

CLASS_METRICS = ("accuracy", "weighted_precision", "weighted_recall", "weighted_f1")
QUALITY_METRICS = (*CLASS_METRICS, "roc_auc")


def confusion_matrix(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the true and false positives and negatives in each group."""
    counts = [count.alias(name) for name, count in confusion_counts().items()]
    return predictions.groupBy(*group_cols).agg(*counts)


def class_weighted_metrics(
    predictions: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each group's `predictions` count, `accuracy`, and weighted precision, recall and F1."""
    return (
        confusion_matrix(predictions, group_cols)
        .withColumns(weighted_metrics())
        .drop(*confusion_counts())
    )


def per_class_metrics(predictions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return one row of metrics per group and class, even if the class never occurs."""

    def build_class_report(label: int) -> Column:
        counts = ClassCounts.of(label)
        return struct(
            lit(label).alias("class_label"),
            counts.true.alias("true_rows"),
            counts.predicted.alias("predicted_rows"),
            counts.correct.alias("correct_rows"),
            counts.precision.alias("class_precision"),
            counts.recall.alias("class_recall"),
            counts.f1.alias("class_f1"),
        )

    return confusion_matrix(predictions, group_cols).select(
        *group_cols, inline(array(*map(build_class_report, CLASSES)))
    )


def quality_metrics(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute row counts and all `QUALITY_METRICS` per group. Requires a `score` column."""
    counts = confusion_counts()
    return (
        exact_area(scored_df, group_cols, counts)
        .withColumns(weighted_metrics())
        .drop(*counts)
    )


def compare_model_pairs(predictions: DataFrame, model: str, item_col: str) -> DataFrame:
    """Compare each pair of models on the items that both made predictions for.

    `predictions` has one row per model and item. Items with identical outcomes across models are
    aggregated first, so pairs are generated once per distinct pattern instead of once per item.
    """
    is_correct = col("label") == col("prediction")
    outcome = struct(col(model).alias("model"), "prediction", is_correct.alias("right"))
    patterns = (
        predictions.groupBy(item_col)
        .agg(sort_array(collect_list(outcome)).alias("verdicts"))
        .groupBy("verdicts")
        .agg(F.count("*").alias("items"))
    )
    remaining_outcomes = F.slice("verdicts", col("position") + 2, size("verdicts"))
    pairs = patterns.select("*", posexplode("verdicts").alias("position", "a")).select(
        "items", "a", explode(remaining_outcomes).alias("b")
    )

    def count_items(condition: Column) -> Column:
        return F.sum(when(condition, col("items")).otherwise(0))

    a, b = col("a"), col("b")
    shared_count = F.sum("items")
    only_a_correct = count_items(a.right & ~b.right)
    only_b_correct = count_items(~a.right & b.right)
    return pairs.groupBy(a.model.alias("model_a"), b.model.alias("model_b")).agg(
        shared_count.alias("shared_entries"),
        count_items(a.right & b.right).alias("both_right"),
        only_a_correct.alias("only_a_right"),
        only_b_correct.alias("only_b_right"),
        count_items(~a.right & ~b.right).alias("both_wrong"),
        (count_items(a.prediction == b.prediction) / shared_count).alias("agreement"),
        ((only_a_correct - only_b_correct) / shared_count).alias("accuracy_gap"),
    )
