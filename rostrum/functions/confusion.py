"""Classification metrics, as expressions over the four counts of a binary confusion matrix.

The counts are additive across any partitioning of the rows, so a single aggregation supports every
metric in both batch and streaming jobs. Rows have a `label` and a `prediction`, each 0 or 1.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, count_if, try_divide

from rostrum.functions.numbers import ratio_or_zero

CLASSES = (0, 1)


def _confusion_column_name(label: int, prediction: int) -> str:
    prefix = "true" if label == prediction else "false"
    return f"{prefix}_{'positives' if prediction else 'negatives'}"


def confusion_counts() -> dict[str, Column]:
    """Return the confusion matrix aggregates used by the metrics below, keyed by column name."""
    return {
        _confusion_column_name(label, prediction): count_if(
            (col("label") == label) & (col("prediction") == prediction)
        )
        for label in CLASSES
        for prediction in CLASSES
    }


@dataclass(frozen=True)
class ClassCounts:
    """Actual, predicted and correctly predicted row counts for one class.

    Metrics with a zero denominator evaluate to 0.
    """

    true: Column
    predicted: Column
    correct: Column

    @classmethod
    def of(cls, label: int) -> ClassCounts:
        tp = col(_confusion_column_name(label, label))
        fn = col(_confusion_column_name(label, 1 - label))
        fp = col(_confusion_column_name(1 - label, label))
        return cls(tp + fn, tp + fp, tp)

    @property
    def precision(self) -> Column:
        return ratio_or_zero(self.correct, self.predicted)

    @property
    def recall(self) -> Column:
        return ratio_or_zero(self.correct, self.true)

    @property
    def f1(self) -> Column:
        return ratio_or_zero(2 * self.correct, self.true + self.predicted)


def weighted_metrics() -> dict[str, Column]:
    """Return the `predictions` count, accuracy, and support-weighted precision, recall and F1."""
    neg, pos = (ClassCounts.of(label) for label in CLASSES)
    total = neg.true + pos.true
    accuracy = try_divide(neg.correct + pos.correct, total)
    return {
        "predictions": total,
        "accuracy": accuracy,
        "weighted_precision": try_divide(
            neg.true * neg.precision + pos.true * pos.precision, total
        ),
        # Weighting recall by class support cancels its denominator, so it equals accuracy.
        "weighted_recall": accuracy,
        "weighted_f1": try_divide(neg.true * neg.f1 + pos.true * pos.f1, total),
    }
