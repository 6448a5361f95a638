"""Split records into balanced shards by sampled range partitioning, using only the DataFrame API.

A record's key is a seeded hash of its group followed by a hash of its id, so sorting by key gives a
pseudorandom order that keeps groups together. Quantiles of a size-weighted sample split the keys
into many more ranges than there are shards. Range sizes are computed exactly, oversized ranges are
split again, and runs of consecutive ranges form the shards. Rows are numbered per range, so no
task has to process a whole shard.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    lit,
    row_number,
    shiftleft,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from rostrum.functions.search import constant_array, find_range_index
from rostrum.llm.columns import uniform, temp_column_name, with_struct_fields
from rostrum.operators.ranking import running_totals
from rostrum.sources.scratch import scratch_scope, stage

ID_BITS = 23
RANGES_PER_SHARD = 128
RANGE_SIZE = 2**27
# One row per range is collected to the driver. The range count stays within a few times this value.
MAX_RANGES = 2**17
SAMPLES_PER_RANGE = 16
# A range is oversized when it exceeds this multiple of the target size.
RANGE_SKEW_FACTOR = 2


def _collect_range_stats(keys_df: DataFrame, split_points: Sequence[int]) -> list[Row]:
    """Collect the index, size, row count and min and max key of each non-empty range, in order."""
    ranges_df = keys_df.groupBy(
        find_range_index(col("key"), split_points).alias("number")
    ).agg(
        F.sum("size").alias("size"),
        F.sum("rows").alias("rows"),
        F.min("key").alias("low"),
        F.max("key").alias("high"),
    )
    return sorted(ranges_df.collect())


def _sample_quantiles(
    keys_df: DataFrame,
    split_points: Sequence[int],
    oversized: Sequence[Row],
    target_size: float,
) -> list[int]:
    """Return keys that split the oversized ranges into parts of about `target_size`."""
    sample_interval = target_size / SAMPLES_PER_RANGE
    oversized_ids = {r.number for r in oversized}
    is_oversized = constant_array(
        [int(range_id in oversized_ids) for range_id in range(len(split_points) + 1)]
    )
    # Sample proportionally to size, then weight by the larger of the size and `sample_interval`.
    sample_df = (
        keys_df.filter(
            uniform("key", lit(len(split_points))) * sample_interval < col("size")
        )
        .withColumn("number", find_range_index(col("key"), split_points))
        .filter(is_oversized[col("number")] == 1)
        .withColumn("weight", greatest("size", lit(sample_interval)))
    )
    running_weight = F.sum("weight").over(Window.partitionBy("number").orderBy("key"))
    crosses_boundary = floor(running_weight / target_size) > floor(
        (running_weight - col("weight")) / target_size
    )
    quantiles_df = (
        sample_df.withColumn("crosses", crosses_boundary)
        .filter("crosses")
        .select("key")
    )
    return [key for (key,) in quantiles_df.collect()]


def _align_split_points(quantiles: Sequence[int], oversized: Sequence[Row]) -> set[int]:
    """Align each quantile to the start of its group.

    If the group also contains another quantile or the start of an oversized range, isolate it in
    its own ranges and split it at the quantile.
    """
    points_per_group = Counter(
        key >> ID_BITS for key in (*quantiles, *(r.low for r in oversized))
    )
    split_points = set()
    for key in quantiles:
        group = key >> ID_BITS
        split_points.add(group << ID_BITS)
        if points_per_group[group] > 1:
            split_points |= {key, (group + 1) << ID_BITS}
    return split_points


def _compute_key_ranges(
    keys_df: DataFrame, num_shards: int
) -> tuple[list[int], list[Row], float]:
    """Split until no divisible range is oversized. Return the split points, ranges and size limit."""
    split_points: list[int] = []
    ranges = _collect_range_stats(keys_df, split_points)
    total_size = sum(r.size for r in ranges)
    target_size = total_size / min(
        MAX_RANGES, max(num_shards * RANGES_PER_SHARD, total_size / RANGE_SIZE)
    )
    size_limit = RANGE_SKEW_FACTOR * target_size
    while oversized := [r for r in ranges if r.size > size_limit and r.low < r.high]:
        quantiles = sorted(
            _sample_quantiles(keys_df, split_points, oversized, target_size)
        )
        # Split off the last key of any range the sample missed, so every pass makes progress.
        quantiles += [
            r.high
            for r in oversized
            if bisect_right(quantiles, r.low) == bisect_right(quantiles, r.high)
        ]
        split_points = sorted(
            _align_split_points(quantiles, oversized).union(split_points)
        )
        ranges = _collect_range_stats(keys_df, split_points)
    return split_points, ranges, size_limit


def _assign_ranges_to_shards(
    ranges: Sequence[Row], num_shards: int, size_limit: float
) -> dict[int, int]:
    """Map each range to a shard.

    Large groups are assigned whole to the least loaded shard where possible. The other ranges fill
    the remaining capacity in key order.
    """

    def sum_sizes(run: Sequence[Row]) -> int:
        return sum(r.size for r in run)

    capacities = [sum_sizes(ranges) / num_shards] * num_shards
    shard_by_range: dict[int, int] = {}
    runs = [list(run) for _, run in groupby(ranges, lambda r: r.low >> ID_BITS)]
    for run in sorted(
        (run for run in runs if sum_sizes(run) > size_limit),
        key=sum_sizes,
        reverse=True,
    ):
        least_loaded = capacities.index(max(capacities))
        if sum_sizes(run) <= capacities[least_loaded] or len(run) == 1:
            capacities[least_loaded] -= sum_sizes(run)
            shard_by_range |= {r.number: least_loaded for r in run}
    unassigned = [r for r in ranges if r.number not in shard_by_range]
    shard_bounds = list(accumulate(max(0.0, capacity) for capacity in capacities))
    scale = shard_bounds[-1] / max(1, sum_sizes(unassigned))
    for r, running_size in zip(unassigned, accumulate(r.size for r in unassigned)):
        shard_by_range[r.number] = bisect_right(
            shard_bounds, (running_size - r.size / 2) * scale, hi=num_shards - 1
        )
    return shard_by_range


def _shard_with_tiebreak(
    packed_df: DataFrame, tied_keys: Sequence[int], num_shards: int, seed: int
) -> DataFrame:
    """Shard each packed `row`, using a sequence number as a tiebreaker for rows in `tied_keys`."""
    is_tied = col("key").isin(list(tied_keys))
    tied_df = stage(
        packed_df.filter(is_tied).withColumn("task", spark_partition_id()), "ties"
    )
    numbered_df = running_totals(
        tied_df, {"copy": lit(1)}, [col("size")], ["key"], "task"
    )
    untied_df = packed_df.filter(~is_tied).withColumn("copy", lit(0))
    combined_df = untied_df.union(
        stage(numbered_df.select(*untied_df.columns), "numbered-ties")
    )
    sharded_df = assign_shards(
        combined_df,
        num_shards,
        combined_df.size,
        combined_df.group,
        struct("id", "copy"),
        seed,
    )
    assignment_col = temp_column_name()
    unpacked_df = sharded_df.select(
        "row.*", struct("shard", "slot").alias(assignment_col)
    )
    return with_struct_fields(unpacked_df, col(assignment_col)).drop(assignment_col)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    group: Column,
    record_id: Column,
    seed: int = 1,
) -> DataFrame:
    """Add a zero-based `shard` and a `slot`, the contiguous zero-based row index within the shard.

    Total `size` per shard is balanced to within about 2%, or one record if that is larger. Rows
    with the same `group` share a shard, unless no shard has capacity for them all. The result is
    deterministic regardless of input partitioning. `df` is scanned twice and shuffled once.

    A null group or id is treated as a regular value, and a size that is null or below 1 counts as 1.
    Rows with the same group and id get adjacent slots in arbitrary order. If they would make a range
    oversized, they are first numbered in arbitrary order and sharded as if their ids were distinct,
    which costs two more scans. Empty input gives empty output. Other columns are preserved, unless
    an output column has the same name.
    """
    if not 1 <= num_shards <= MAX_RANGES:
        raise ValueError(f"shards must be between 1 and {MAX_RANGES}, not {num_shards}")
    group_hash = shiftrightunsigned(xxhash64(lit(seed), group), ID_BITS + 2)
    id_hash = shiftrightunsigned(xxhash64(lit(seed), record_id), 64 - ID_BITS)
    key = shiftleft(group_hash, ID_BITS) + id_hash
    with scratch_scope(df.sparkSession):
        key_sizes_df = df.groupBy(key.alias("key")).agg(
            F.sum(greatest(size.cast("long"), lit(1))).alias("size"),
            count("*").alias("rows"),
        )
        split_points, ranges, size_limit = _compute_key_ranges(
            stage(key_sizes_df, "shard-keys"), num_shards
        )
    if tied_keys := [r.low for r in ranges if r.size > size_limit and r.rows > 1]:
        columns = {
            "row": struct("*"),
            "key": key,
            "size": size,
            "group": group,
            "id": record_id,
        }
        return _shard_with_tiebreak(
            df.select(*columns.values()).toDF(*columns), tied_keys, num_shards, seed
        )

    shard_by_range = _assign_ranges_to_shards(ranges, num_shards, size_limit)
    slot_offsets, rows_per_shard = {}, Counter()
    for r in ranges:
        slot_offsets[r.number] = rows_per_shard[shard_by_range[r.number]]
        rows_per_shard[shard_by_range[r.number]] += r.rows

    key_col, tiebreak_col, range_col = (temp_column_name() for _ in range(3))

    def lookup_by_range(mapping: dict[int, int]) -> Column:
        values = [mapping.get(range_id, 0) for range_id in range(len(split_points) + 1)]
        return constant_array(values)[col(range_col)]

    # The truncated id hash in the key can collide in large groups, so break ties on a full hash.
    row_index = (
        row_number().over(Window.partitionBy(range_col).orderBy(key_col, tiebreak_col))
        - 1
    )
    return (
        df.withColumns({key_col: key, tiebreak_col: xxhash64(record_id, group)})
        .withColumn(range_col, find_range_index(col(key_col), split_points))
        .withColumn("shard", lookup_by_range(shard_by_range).cast("int"))
        .withColumn("slot", lookup_by_range(slot_offsets) + row_index)
        .drop(key_col, tiebreak_col, range_col)
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write `assign_shards` output to a new directory, partitioned by `shard` and sorted by `slot`."""
    file_index = floor(col("slot") / rows_per_file)
    sorted_df = sharded_df.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
        path, partitionBy="shard"
    )
