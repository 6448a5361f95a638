"""Row numbers and running totals that avoid processing a large group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct, zeroifnull

from rostrum.operators.sizing import estimated_bytes
from rostrum.sources.scratch import stage

# Maximum on-disk size of a table that may be sorted in a single task.
SINGLE_TASK_BYTES = 16 * 2**20


def with_row_number(
    frame: DataFrame,
    name: str,
    order: Sequence[Column],
    within: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add a row number per `within` group, sorted by `order` and beginning at `start`.

    The input is staged to determine its size. A small table uses a plain window function; a
    large one is range-partitioned and its partitions are numbered in parallel.
    """
    staged_df = stage(frame, "ranking")
    if estimated_bytes(staged_df) <= SINGLE_TASK_BYTES:
        row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
        return staged_df.withColumn(name, row_number + (start - 1))
    # Range boundaries are randomly sampled, so materialise the partitions before reading them twice.
    partitioned_df = staged_df.repartitionByRange(*within, *order).withColumn(
        "_range", spark_partition_id()
    )
    numbered_df = running_totals(
        stage(partitioned_df, "ranges"), {name: lit(1)}, order, within, "_range"
    )
    return numbered_df.select(
        *staged_df.columns, (col(name) + (start - 1)).cast("int").alias(name)
    )


def running_totals(
    frame: DataFrame,
    measures: Mapping[str, Column],
    order: Sequence[Column],
    within: Sequence[str],
    band_column: str,
) -> DataFrame:
    """Add each measure's running sum, sorted by `order`, and its group total as `<name>_total`.

    `band_column` must split each group into contiguous ranges (bands) that ascend with `order`.
    Each band is summed independently, then offset by the total of the preceding bands, so the
    group-wide window only processes one row per band.
    """
    # A struct join key keeps the join null-safe when a grouping column is null.
    keyed_df = frame.withColumn("_piece", struct(*within, band_column))
    group_window = Window.partitionBy(*[col("_piece")[name] for name in within])
    preceding_window = group_window.orderBy(col("_piece")[band_column]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        keyed_df.groupBy("_piece")
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .select(
            "_piece",
            *[
                zeroifnull(F.sum(name).over(preceding_window)).alias(f"_{name}")
                for name in measures
            ],
            *[
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ],
        )
    )
    running_window = (
        Window.partitionBy("_piece")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        keyed_df.withColumns(
            {
                name: F.sum(measure).over(running_window)
                for name, measure in measures.items()
            }
        )
        .join(offsets_df, "_piece")
        .withColumns({name: col(name) + col(f"_{name}") for name in measures})
        .drop("_piece", *[f"_{name}" for name in measures])
    )
