"""Encode, partition and cache training data for repeated passes during fitting and tuning."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from rostrum.concurrency import run_concurrently
from rostrum.operators.features import FeatureLayout, nominal_metadata
from rostrum.operators.roles import ColumnRoles
from rostrum.sources.scratch import checkpointed

MIN_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 500_000
MAX_CONCURRENT_FITS = 16
MIN_MERGED_TASKS = 4
CACHE_BYTES_PER_CORE = 512 * 2**20
SOLVER_TASKS_PER_CORE = 2
MAX_BYTES_PER_SOLVER_TASK = CACHE_BYTES_PER_CORE // SOLVER_TASKS_PER_CORE


@dataclass(frozen=True)
class TrainingData:
    """Cached rows with `features`, a 0/1 `label` and a `part` split ID (such as a fold)."""

    frame: DataFrame
    layout: FeatureLayout
    part_rows: Mapping[int, int]
    partitions: int

    @property
    def rows(self) -> int:
        return sum(self.part_rows.values())

    def in_fewer_tasks(self) -> TrainingData:
        """Coalesce into larger partitions for passes dominated by task startup overhead."""
        return self._merged(math.ceil(self.rows / MAX_ROWS_PER_TASK))

    def for_solvers(self, num_fits: int, row_bytes: int) -> TrainingData:
        """Coalesce to the fewest partitions that keep the cluster busy during concurrent fits.

        Solvers run thousands of short iterations, each incurring overhead for every task. Because
        concurrent fits share the cores, partitions can grow up to a limit on their cached size.
        """
        concurrency = min(num_fits, self._room_for_fits(row_bytes))
        tasks_by_cores = math.ceil(SOLVER_TASKS_PER_CORE * self._cores / concurrency)
        tasks_by_rows = math.ceil(self.rows / MAX_ROWS_PER_TASK)
        tasks_by_bytes = math.ceil(self.rows * row_bytes / MAX_BYTES_PER_SOLVER_TASK)
        return self._merged(max(min(tasks_by_cores, tasks_by_rows), tasks_by_bytes))

    def run_fits(
        self, fit_fns: Sequence[Callable[[], Any]], row_bytes: int = 0
    ) -> list[Any]:
        """Run fits with enough concurrency to keep the cluster busy.

        Each running fit caches its own copy of the data, so large datasets run only two at a time.
        If `row_bytes` (the cached size per row) is given, cache capacity also limits concurrency.
        """
        target_concurrency = max(2, 8 * self._cores // self.partitions)
        concurrency = min(target_concurrency, self._room_for_fits(row_bytes))
        return run_concurrently(self.frame.sparkSession, fit_fns, at_most=concurrency)

    def _merged(self, num_partitions: int) -> TrainingData:
        num_partitions = max(MIN_MERGED_TASKS, num_partitions)
        if num_partitions >= self.partitions:
            return self
        return replace(
            self, frame=self.frame.coalesce(num_partitions), partitions=num_partitions
        )

    @property
    def _cores(self) -> int:
        return self.frame.sparkSession.sparkContext.defaultParallelism

    def _room_for_fits(self, row_bytes: int) -> int:
        """Return how many concurrent fits the cache allows, or 1 if a single fit exceeds it."""
        if not row_bytes:
            return MAX_CONCURRENT_FITS
        max_copies = self._cores * CACHE_BYTES_PER_CORE // (self.rows * row_bytes)
        return min(max(2, max_copies), MAX_CONCURRENT_FITS) if max_copies else 1


def choose_partition_count(num_rows: int) -> int:
    """Return the training partition count, scaling both count and size up to `MAX_ROWS_PER_TASK`.

    Cluster size is ignored because random forest bootstrap samples depend on the partitioning.
    """
    return math.ceil(
        max(math.sqrt(num_rows / MIN_ROWS_PER_TASK), num_rows / MAX_ROWS_PER_TASK)
    )


@contextmanager
def training_examples(
    frame: DataFrame,
    roles: ColumnRoles,
    layout: FeatureLayout,
    part: Column | None = None,
) -> Iterator[TrainingData]:
    """Encode `frame` and cache it for the duration of the `with` block.

    Rows are partitioned and sorted by a content hash, so a seeded fit is independent of the input's
    partitioning and order. Checkpointing then truncates the lineage serialized for each solver
    iteration and lets rows be reloaded rather than re-encoded after an executor failure.
    """
    frame = frame.withColumn("_part", lit(0) if part is None else part)
    num_rows = frame.count()
    if not num_rows:
        raise ValueError("there are no usable rows to train on")
    num_partitions = choose_partition_count(num_rows)
    # The key alone is not unique in tables that retain corrections.
    hash_cols = [roles.key, roles.label, *roles.numerics, *roles.categories]
    label = (
        roles.is_positive().cast("double").alias("label", metadata=nominal_metadata(2))
    )
    encoded_df = (
        layout.with_vectors(frame)
        .select(
            "features",
            label,
            col("_part").alias("part"),
            xxhash64(*hash_cols).alias("row"),
        )
        .repartition(num_partitions, "row")
        .sortWithinPartitions("part", "row")
        .drop("row")
    )
    with checkpointed(encoded_df) as checkpointed_df:
        try:
            # Counting here avoids recomputing splits and warms the cache before fits race to do so.
            split_counts = dict(
                sorted(checkpointed_df.persist().groupBy("part").count().collect())
            )
            yield TrainingData(checkpointed_df, layout, split_counts, num_partitions)
        finally:
            checkpointed_df.unpersist()
