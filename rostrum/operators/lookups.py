"""Join strategies that handle large lookup tables and skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from rostrum.operators.sizing import (
    fits_broadcast,
    would_auto_broadcast,
    get_shuffle_partitions,
)

# A key is hot when it covers this fraction of the rows, so at most 100 keys are treated as hot.
# Milder skew is left to adaptive query execution (AQE).
HOT_KEY_FRACTION = 0.01
# The minimum support that `freqItems` accepts.
MIN_KEY_FRACTION = 1e-4
SALT = "_salt"
OTHER_SALT = "_other_salt"
TASK = "_task"


def _salt_rows(df: DataFrame, salt_col: str, num_salts: Column) -> DataFrame:
    """Assign each row one of its key's `num_salts` salt values.

    Hashing in the partition ID spreads even exact duplicates, yet is stable across task retries.
    """
    row_hash = xxhash64(spark_partition_id(), *df.columns)
    return df.withColumn(
        salt_col,
        when(num_salts > 1, pmod(row_hash, num_salts)).otherwise(0).cast("int"),
    )


def _replicate_across_salts(
    df: DataFrame, salt_col: str, num_salts: Column
) -> DataFrame:
    """Replicate each row per salt value, so it joins each matching `_salt_rows` row once."""
    return df.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))


class SkewAwarePartitioner:
    """Share one shuffle across joins and windows on `keys` or on their leading column alone.

    Rows are partitioned by `lead_col`. Leading values that are heavy in `profile` are partitioned
    by the full key instead, and heavy full keys by row hash. The partition ID is stored in the
    `TASK` column, and Spark does not reshuffle as long as it is among the join or grouping keys.
    """

    def __init__(self, profile: DataFrame, lead_col: str, keys: Sequence[str]) -> None:
        self.lead, self.keys = lead_col, keys
        # A task sorts the inputs of up to two joins at once, so halve the rows per partition.
        self.tasks = 2 * get_shuffle_partitions(profile.sparkSession)
        self.heavy_leads = heavy_keys(profile, [lead_col])
        self.heavy_keys = heavy_keys(profile, keys) if self.heavy_leads else []

    def columns(self, on: Sequence[str]) -> list[str]:
        """Return `on` plus `TASK`, ordered so the full key and leading column share one sort."""
        return list(dict.fromkeys([self.lead, TASK, *on]))

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition `df`, assigning each row to exactly one partition."""
        row_hash = xxhash64(spark_partition_id(), *df.columns)
        return self._send(
            df, coalesce(self._only_task(self.keys), pmod(row_hash, self.tasks))
        )

    def copy(self, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Replicate each row to every partition where `deal` may put a row with its `on` values."""
        partition_id = self._only_task(on)
        first = coalesce(partition_id, lit(0))
        last = coalesce(partition_id, lit(self.tasks - 1))
        return self._send(lookup_df, explode(sequence(first, last)))

    def _only_task(self, on: Sequence[str]) -> Column:
        """Return the partition ID for a row's `on` values, or null if they can span partitions."""
        lead_hash = xxhash64(self.lead)
        key_hash = xxhash64(*self.keys)
        partition_hash = when(~lead_hash.isin(self.heavy_leads), lead_hash)
        if set(self.keys) <= set(on):
            partition_hash = partition_hash.when(
                ~key_hash.isin(self.heavy_keys), key_hash
            )
        return pmod(partition_hash, self.tasks)

    def _send(self, df: DataFrame, partition_id: Column) -> DataFrame:
        assigned_df = df.withColumn(TASK, partition_id).withColumn(
            TASK, col(TASK).cast("int")
        )
        return assigned_df.repartitionById(self.tasks, TASK)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    profile: DataFrame | None = None,
    placement: SkewAwarePartitioner | None = None,
) -> DataFrame:
    """Join `df` to a lookup table that has one row, or at most a few, per join key.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled, with the
    hot keys of `df` salted across all partitions. Hot keys are detected in one scan of the key
    columns of `profile`, which should be cheap to read and have a similar key distribution; it
    defaults to `df`. The salt hashes every column, so drop unused columns first.

    If `df` was partitioned by `placement.deal`, pass `placement` to shuffle only the lookup table.
    `on` must then include the partitioner's leading column.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is an inner or a left join, not {how!r}")
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    if would_auto_broadcast(lookup_df):
        lookup_df = lookup_df.hint("merge")
    if placement is not None:
        return df.join(placement.copy(lookup_df, on), placement.columns(on), how)
    is_hot = xxhash64(*on).isin(find_hot_keys(df if profile is None else profile, on))
    num_salts = when(is_hot, get_shuffle_partitions(df.sparkSession)).otherwise(1)
    salted_df = _salt_rows(df, SALT, num_salts)
    return salted_df.join(
        _replicate_across_salts(lookup_df, SALT, num_salts), [*on, SALT], how
    ).drop(SALT)


def skew_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Inner join two DataFrames, salting keys that are hot on either or both sides.

    The side where a key is hot is salted across all partitions and the other is replicated. A key
    that is hot on both sides uses a square grid of salts, with one salt pair per partition. Both
    inputs are read twice.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    is_hot_left, is_hot_right = (
        xxhash64(*on).isin(find_hot_keys(side, on)) for side in (left, right)
    )
    left_salts, right_salts = (
        when(is_hot_left & is_hot_right, math.ceil(math.sqrt(num_partitions)))
        .when(is_hot, num_partitions)
        .otherwise(1)
        for is_hot in (is_hot_left, is_hot_right)
    )
    left = _replicate_across_salts(
        _salt_rows(left, SALT, left_salts), OTHER_SALT, right_salts
    )
    right = _replicate_across_salts(
        _salt_rows(right, OTHER_SALT, right_salts), SALT, left_salts
    )
    return left.join(right, [*on, SALT, OTHER_SALT]).drop(SALT, OTHER_SALT)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `df` to the rows matching `keys_df` with a broadcast semi join, avoiding a shuffle.

    This only optimises a later join: if `keys_df` is too large to broadcast, `df` is left as is.
    """
    return (
        df.join(broadcast(keys_df), keys_df.columns, "left_semi")
        if fits_broadcast(keys_df)
        else df
    )


def find_hot_keys(
    df: DataFrame, on: Sequence[str], min_fraction: float = HOT_KEY_FRACTION
) -> list[int]:
    """Return the hashes of all keys, including nulls, that cover `min_fraction` of the rows.

    The result may include a few harmless false positives.
    """
    hashes = df.select(xxhash64(*on).alias("key"))
    return sorted(hashes.freqItems(["key"], min_fraction).first()[0])


def heavy_keys(df: DataFrame, on: Sequence[str]) -> list[int]:
    """Return the hashes of exactly the keys that are hot or would fill a shuffle partition alone.

    Use this for shuffles that AQE cannot split. A second scan of the key columns removes the false
    positives of `find_hot_keys`, so evenly distributed data incurs no skew-handling overhead.
    """
    min_fraction = max(
        MIN_KEY_FRACTION,
        min(HOT_KEY_FRACTION, 1 / get_shuffle_partitions(df.sparkSession)),
    )
    hash_expr = xxhash64(*on)
    candidate = when(
        hash_expr.isin(find_hot_keys(df, on, min_fraction)), hash_expr
    ).alias("key")
    counts = dict(df.groupBy(candidate).count().collect())
    min_count = min_fraction * sum(counts.values())
    return sorted(
        key for key, count in counts.items() if key is not None and count >= min_count
    )
