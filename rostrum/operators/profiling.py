"""Per-column statistics. Each is computed in a single scan, regardless of the column count."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    isnotnull,
    lit,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from rostrum.functions.parsing import is_missing_marker
from rostrum.operators.quantiles import MAX_SKETCHES
from rostrum.operators.reshaping import stack_columns, summarise_columns

# A column with more than this fraction of missing-value markers is too sparse to impute.
MAX_MISSING_MARKER_FRACTION = Fraction(3, 10)


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def count_missing_values(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count missing-value markers and nulls per group, for each non-grouping column.

    The result includes `total_rows`, `markers`, `null_values` and `marker_share`.
    """
    string_columns = set(text_columns(df))
    row_count = count("*")
    always_false = lit(False)
    total_rows = row_count.alias("total_rows")
    aggregations = {
        name: [
            total_rows,
            count_if(
                is_missing_marker(name) if name in string_columns else always_false
            ).alias("markers"),
            (row_count - count(name)).alias("null_values"),
        ]
        for name in df.columns
        if name not in by
    }
    counts_df = summarise_columns(df, aggregations, by)
    return counts_df.withColumn("marker_share", try_divide("markers", "total_rows"))


def is_too_sparse(max_fraction: Fraction = MAX_MISSING_MARKER_FRACTION) -> Column:
    """Check whether a `count_missing_values` row exceeds `max_fraction`, using integer arithmetic."""
    return (
        col("markers") * max_fraction.denominator
        > col("total_rows") * max_fraction.numerator
    )


def plan_column_pruning(
    df: DataFrame,
    candidates: Collection[str],
    max_fraction: Fraction = MAX_MISSING_MARKER_FRACTION,
) -> dict[str, str]:
    """Classify each column, in schema order, as `unwanted` (not a candidate), `sparse` or `kept`."""
    counts_df = count_missing_values(
        df.select(*[name for name in df.columns if name in candidates])
    )
    sparse_columns = {
        row.column_name
        for row in counts_df.filter(is_too_sparse(max_fraction)).collect()
    }
    return {
        name: (
            "unwanted"
            if name not in candidates
            else "sparse" if name in sparse_columns else "kept"
        )
        for name in df.columns
    }


def count_distinct_values(df: DataFrame) -> DataFrame:
    """Return exact counts of `null_values` and non-null `distinct_values` for each column.

    Values are deduplicated map-side before the shuffle, so skew is not a concern.
    """
    aggregations = {
        name: [
            (count("*") - count(name)).alias("null_values"),
            count_distinct(name).alias("distinct_values"),
        ]
        for name in df.columns
    }
    return summarise_columns(df, aggregations)


def estimate_distinct(
    df: DataFrame, columns: Sequence[str], lg_config_k: int = 14
) -> DataFrame:
    """Estimate each column's cardinality with HyperLogLog.

    Returns the exact non-null count (`filled_rows`) and a `distinct_estimate` with about 1% error.
    """

    def estimate_cardinality(name: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        sketch = hll_sketch_agg(when(isnotnull(name), xxhash64(name)), lg_config_k)
        # Union the sketch with itself to make the estimate independent of row order.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    aggregations = {
        name: [
            count(name).alias("filled_rows"),
            estimate_cardinality(name).alias("distinct_estimate"),
        ]
        for name in columns
    }
    return summarise_columns(df.select(*columns).coalesce(MAX_SKETCHES), aggregations)


def find_failed_conversions(
    df: DataFrame, parsers: Mapping[str, Callable[[str], Column]], key: str
) -> DataFrame:
    """Find values that parse to null but are neither null nor a missing-value marker.

    Returns one row per `column_name` and `raw_value`, with its count (`entries`) and minimum key.
    """
    failures = {
        name: [
            when(~is_missing_marker(name) & parse(name).isNull(), col(name)).alias(
                "raw_value"
            )
        ]
        for name, parse in parsers.items()
    }
    return (
        df.select(key, stack_columns(failures))
        .filter(col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("entries"), F.min(key).alias(f"first_{key}"))
    )
