"""Idempotent streaming sinks that skip micro-batches they have already committed."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from rostrum.operators.lookups import prefilter_by_keys
from rostrum.operators.reshaping import create_small_dataframe
from rostrum.sources.scratch import stage
from rostrum.sources.snapshots import (
    Snapshot,
    iter_complete_snapshots,
    get_current_snapshot,
    new_snapshot,
)
from rostrum.sources.tables import publish, read_parquet, read_snapshot, write_snapshot

WEEK_MICROS = 7 * 24 * 3600 * 10**6
MAX_WEEK_RANGES = 32


def epoch_week(timestamp_col: str) -> Column:
    """Return the number of whole weeks from the Unix epoch to a timestamp."""
    micros = unix_micros(timestamp_col)
    return F.round((micros - pmod(micros, lit(WEEK_MICROS))) / WEEK_MICROS).cast("int")


def _compute_week_ranges(weeks: Collection[int]) -> list[tuple[int, int]]:
    """Cover `weeks` with at most `MAX_WEEK_RANGES` inclusive ranges, split at the largest gaps."""
    if not weeks:
        return []
    gaps = [
        (prev_week, next_week)
        for prev_week, next_week in pairwise(sorted(weeks))
        if next_week > prev_week + 1
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_WEEK_RANGES - 1]
    bounds = sorted(
        [min(weeks), *(week for gap in largest_gaps for week in gap), max(weeks)]
    )
    return list(zip(bounds[::2], bounds[1::2]))


class AppendTable:
    """An append-only Parquet table with one snapshot per batch."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: str | StructType
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.batches = {
            snapshot.notes["batch"]: snapshot
            for snapshot in iter_complete_snapshots(spark, folder)
        }

    def read(self) -> DataFrame:
        return self._read(self.batches.values())

    def read_batch(self, batch_id: int) -> DataFrame:
        return self._read([self.batches[batch_id]])

    def append(self, df: DataFrame, batch_id: int, **metadata: object) -> None:
        if batch_id not in self.batches:
            with new_snapshot(
                self.spark, self.folder, batch=batch_id, appends=True
            ) as snapshot:
                write_snapshot(df, snapshot)
                snapshot.notes.update(metadata)
            self.batches[batch_id] = snapshot

    def _read(self, snapshots: Collection[Snapshot]) -> DataFrame:
        return read_parquet(
            self.spark, [snapshot.path for snapshot in snapshots], self.schema
        )


class HistoryTable(AppendTable):
    """An `AppendTable` deduplicated on `key` and `timestamp_col`.

    A duplicate has the same timestamp as its original, however late it arrives. Each snapshot
    records the weeks it covers, so a batch is compared only with stored rows from the same weeks.
    The stored rows are not shuffled unless the batch is too large to broadcast.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str | StructType,
        key: str,
        timestamp_col: str,
    ) -> None:
        super().__init__(spark, folder, schema)
        self.key, self.instant = key, timestamp_col

    def add(
        self,
        df: DataFrame,
        batch_id: int,
        derive: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Apply `derive` to unseen rows and append the result. Duplicates must be exact copies."""
        if batch_id in self.batches:
            return
        keys_df = stage(df.select(self.key, self.instant), "batch-keys")
        weeks = sorted(
            week
            for (week,) in keys_df.select(epoch_week(self.instant)).distinct().collect()
        )
        existing_df = prefilter_by_keys(
            self.read_weeks(weeks, before=batch_id), keys_df
        )
        new_df = df.distinct().join(existing_df, keys_df.columns, "left_anti")
        # Sort by timestamp so readers can skip other weeks using Parquet row group statistics.
        self.append(
            derive(new_df).sortWithinPartitions(self.instant), batch_id, weeks=weeks
        )

    def weeks(self, batch_id: int) -> list[int]:
        return self.batches[batch_id].notes["weeks"]

    def read_weeks(self, weeks: Collection[int], before: int) -> DataFrame:
        """Read all rows in `weeks` from batches with IDs below `before`. May include other weeks."""
        requested_weeks = set(weeks)
        overlapping_snapshots = [
            snapshot
            for batch_id, snapshot in self.batches.items()
            if batch_id < before
            and not requested_weeks.isdisjoint(self.weeks(batch_id))
        ]
        range_filters = [
            col(self.instant).between(
                *(
                    timestamp_micros(lit(week * WEEK_MICROS))
                    for week in (first_week, last_week + 1)
                )
            )
            for first_week, last_week in _compute_week_ranges(requested_weeks)
        ]
        return self._read(overlapping_snapshots).filter(
            reduce(or_, range_filters, lit(False))
        )


@dataclass(frozen=True)
class RunningTotals:
    """A published table of counts grouped by `keys`, updated incrementally by each batch."""

    spark: SparkSession
    folder: str
    schema: str | StructType
    keys: Sequence[str]

    def read(self) -> DataFrame:
        return read_current(self.spark, self.folder, self.schema)

    def add(self, deltas: Sequence[DataFrame], batch_id: int) -> None:
        """Apply signed deltas with the table's schema, dropping keys with no positive count left."""
        snapshot = get_current_snapshot(self.spark, self.folder)
        if snapshot and snapshot.notes["batch"] >= batch_id:
            return
        combined_df = reduce(DataFrame.unionByName, deltas, self.read())
        count_cols = [name for name in combined_df.columns if name not in self.keys]
        totals_df = combined_df.groupBy(*self.keys).agg(
            *[F.sum(name).alias(name) for name in count_cols]
        )
        publish(
            totals_df.filter(array_max(array(*count_cols)) > 0),
            self.folder,
            batch=batch_id,
        )


def read_current(
    spark: SparkSession, folder: str, schema: str | StructType
) -> DataFrame:
    """Read the latest table published to `folder`, or an empty DataFrame before the first batch."""
    snapshot = get_current_snapshot(spark, folder)
    return (
        read_snapshot(spark, snapshot)
        if snapshot
        else create_small_dataframe(spark, [], schema)
    )
