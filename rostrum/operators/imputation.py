"""Impute missing numeric values with column medians."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from rostrum.functions.numbers import finite_or_null
from rostrum.operators.quantiles import (
    OrderStatistics,
    exact_quantiles,
    sketch_quantiles,
)

Medians = Mapping[str, float | None]


def column_medians(
    df: DataFrame,
    columns: Sequence[str],
    rank_error: float = 0.0,
    required: bool = False,
) -> Medians:
    """Return the median of each column's finite values, or None if it has none.

    Medians are exact by default; a non-zero `rank_error` approximates them and saves a scan. With
    `required`, raise `ValueError` if a column has missing values but no finite ones to impute from.
    """
    if rank_error == 0:
        stats = exact_quantiles(df, columns, [0.5])
    else:
        sketches = sketch_quantiles(df, columns, [0.5], rank_error).collect()
        stats = {
            name: OrderStatistics(count, missing, values or [])
            for name, count, missing, values in sketches
        }
    empty_columns = [
        name for name in columns if stats[name].missing and not stats[name].count
    ]
    if required and empty_columns:
        raise ValueError(
            f"no usable value to take a median from in column {', '.join(empty_columns)}"
        )
    return {
        name: stats[name].values[0] if stats[name].count else None for name in columns
    }


def fill_missing(df: DataFrame, medians: Medians) -> DataFrame:
    """Cast the given columns to double and replace null and non-finite values with the median."""
    return df.withColumns(
        {
            name: coalesce(finite_or_null(name), lit(median))
            for name, median in medians.items()
        }
    )
