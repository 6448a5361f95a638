"""Frequency counts for categorical columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if

from rostrum.operators.reshaping import unpivot_categories


def count_labels_by_category(
    df: DataFrame, columns: Sequence[str], is_positive: Column
) -> DataFrame:
    """Count `entries` and `positives` per `column_name` and `category`; null is its own category.

    All columns are counted in one scan, and map-side aggregation reduces a frequent value to one
    row per task.
    """
    labelled_df = df.select(*columns, is_positive.alias("_is_positive"))
    return (
        unpivot_categories(labelled_df, columns, keep=["_is_positive"])
        .groupBy("column_name", "category")
        .agg(count("*").alias("entries"), count_if("_is_positive").alias("positives"))
    )
