"""Deduplicate redelivered and updated records, keeping the latest version of each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, xxhash64


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record per key: the one with the highest `order_by` values.

    Spark plans the filter as a partial `WindowGroupLimit`, so each map task emits one row per
    key and a hot key cannot overload a task. Unlike `max_by` over a struct, this approach also
    allows unused columns to be pruned at the scan.
    """
    window = Window.partitionBy(*keys).orderBy(*[desc(name) for name in order_by])
    ranked_df = df.withColumn("_age", row_number().over(window))
    return ranked_df.filter(col("_age") == 1).drop("_age")


def deduplicate_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    hot_key_hashes: Sequence[int],
) -> DataFrame:
    """Keep the latest record for each hot key, passing other rows through without a shuffle.

    If the input is already partitioned by key, `get_latest_records` adds no shuffle, but it does no
    map-side deduplication either. Call this before repartitioning by key to replace that step.
    """
    is_hot_key = xxhash64(*keys).isin(*hot_key_hashes)
    return df.filter(~is_hot_key).union(
        get_latest_records(df.filter(is_hot_key), keys, order_by)
    )
