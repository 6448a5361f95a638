"""A Parquet table that supports upserts and stores the latest version of each key."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Collection
from dataclasses import dataclass
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    desc,
    first,
    isnull,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from rostrum.functions.search import find_range_index
from rostrum.operators.lookups import heavy_keys
from rostrum.operators.sizing import get_shuffle_partitions
from rostrum.operators.versions import get_latest_records, deduplicate_hot_keys
from rostrum.sources.scratch import kept_on_disk, stage
from rostrum.sources.snapshots import get_current_snapshot, new_snapshot
from rostrum.sources.tables import read_parquet

_PARTITION = "part"
_TOMBSTONE = "_tombstone"

# Updating a row rewrites its whole file, so this limits write amplification.
MAX_FILE_ROWS = 1_000_000
# Files below this row count are compacted once they have accumulated from this many batches.
SMALL_FILE_ROWS = 100_000
DELIVERIES_PER_MERGE = 16
# Above this ratio, shuffling all versions once can cost more than shuffling the latest twice.
LOW_VERSIONS_PER_KEY_THRESHOLD = 1.5


class FileStats(NamedTuple):
    """A file's minimum key, maximum key and row count."""

    low: int
    high: int
    rows: int


@dataclass(frozen=True)
class ChangeSet:
    """The rows that a batch inserts or updates, and the existing rows they replace.

    If `in_ranges` is set, `added` is the entire table and is already range-partitioned for writing.
    """

    added: DataFrame
    replaced: DataFrame
    stale_files: list[str]
    is_empty: bool = False
    in_ranges: bool = False


@dataclass(frozen=True)
class KeyedTable:
    """A copy-on-write table in `folder` for batches of new, updated, duplicate and late rows.

    Each batch (a delivery) writes one snapshot containing its new rows and rewrites of the files
    it updates. The snapshot metadata lists the table's current files and their integer key ranges,
    so a batch becomes visible to readers atomically. With `partition_by`, each file belongs to a
    single partition, so unchanged partitions are not rewritten.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: str
    version: str
    partition_by: str | None = None

    def exists(self) -> bool:
        return get_current_snapshot(self.spark, self.folder) is not None

    def files(self) -> dict[str, FileStats]:
        """Return current file stats by path relative to `folder`. Unlisted files may be expired."""
        manifest = self._note("files")
        if isinstance(manifest, list):
            return self._describe(self._read(manifest)) if manifest else {}
        return {name: FileStats(*stats) for name, stats in manifest.items()}

    def deliveries(self) -> list[str]:
        """Return the names of the batches applied so far."""
        return self._note("deliveries")

    def read(self) -> DataFrame:
        return self._read(self.files())

    def upsert(self, df: DataFrame, delivery: str | None = None) -> None:
        """Insert new keys and update existing keys that have a newer version.

        This is idempotent. If `delivery` names an already applied batch, `df` is not read.
        """
        if delivery in self.deliveries():
            return
        if self.files():
            self.apply(self.changes(df), delivery)
        else:
            with kept_on_disk(df.select(self.schema.names)) as initial_df:
                self.apply(self.changes(initial_df, in_ranges=True), delivery)

    def load(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, whose keys must already be unique."""
        self._commit(
            self._in_ranges(df.select(self.schema.names)), kept={}, delivery=None
        )

    def changes(self, df: DataFrame, in_ranges: bool = False) -> ChangeSet:
        """Compare a batch with the stored keys and versions, without modifying the table.

        Files are pruned by key range, and stored rows are not shuffled if the batch is small enough
        to broadcast. Keys are unique on both sides, so the joins have no hot keys. For an empty
        table, `in_ranges` avoids the shuffle in `apply` but reads `df` multiple times.
        """
        key, version = self.key, self.version
        df = df.select(self.schema.names)
        incoming_df = get_latest_records(df, [key], [version])
        files = self.files()
        if not files:
            added_df = self._latest_in_ranges(df) if in_ranges else incoming_df
            return ChangeSet(added_df, self._read([]), [], in_ranges=in_ranges)
        incoming_df = stage(incoming_df, "delivery")
        candidate_files = self._files_hit(incoming_df, files)
        if not candidate_files:
            return ChangeSet(incoming_df, self._read([]), [], incoming_df.isEmpty())
        existing_df = self._read(candidate_files).select(
            key, col(version).alias("_stored"), "_metadata.file_path"
        )
        stale_file = when(col(version) > col("_stored"), col("file_path")).alias(
            "_stale"
        )
        matched_df = stage(
            existing_df.join(incoming_df, key).select(key, stale_file), "known-keys"
        )
        rows_per_file = dict(matched_df.groupBy("_stale").count().collect())
        skipped_count = rows_per_file.pop(None, 0)
        stale_files = [self._relative(uri) for uri in rows_per_file]
        return ChangeSet(
            added=incoming_df.join(
                matched_df.filter(isnull("_stale")), key, "left_anti"
            ),
            replaced=self._read(stale_files).join(
                matched_df.dropna(), key, "left_semi"
            ),
            stale_files=stale_files,
            is_empty=skipped_count == incoming_df.count(),
        )

    def apply(self, changes: ChangeSet, delivery: str | None = None) -> None:
        """Commit `changes`, which must have been computed against the current snapshot."""
        if changes.is_empty:
            return
        if changes.in_ranges:
            self._commit(changes.added, {}, delivery)
            return
        files = self.files()
        files_to_rewrite = {
            *changes.stale_files,
            *self._small_files(files, changes.stale_files),
        }
        unchanged_df = self._read(files_to_rewrite).join(
            changes.added, self.key, "left_anti"
        )
        retained_files = {
            name: stats for name, stats in files.items() if name not in files_to_rewrite
        }
        self._commit(
            self._in_ranges(changes.added.unionByName(unchanged_df)),
            retained_files,
            delivery,
        )

    @property
    def _layout(self) -> list[str]:
        return (
            [self.key] if self.partition_by is None else [self.partition_by, self.key]
        )

    def _in_ranges(self, df: DataFrame) -> DataFrame:
        # Range partitioning by key clusters updates from the same period into a few files and
        # splits up large table partitions.
        return df.repartitionByRange(*self._layout)

    def _latest_in_ranges(self, incoming_df: DataFrame) -> DataFrame:
        """Return the latest row per key, reusing the write's range shuffle and sort when cheaper."""
        key, version = self.key, self.version
        versions_df = deduplicate_hot_keys(
            incoming_df, [key], [version], heavy_keys(incoming_df, [key])
        )
        row_count, key_count = versions_df.agg(
            count("*"), approx_count_distinct(key)
        ).first()
        if row_count > LOW_VERSIONS_PER_KEY_THRESHOLD * key_count:
            return self._in_ranges(get_latest_records(incoming_df, [key], [version]))
        if self.partition_by is None:
            return get_latest_records(self._in_ranges(versions_df), [key], [version])
        with_tombstones_df = versions_df.unionByName(
            self._tombstones(versions_df), allowMissingColumns=True
        )
        latest_df = get_latest_records(
            self._in_ranges(with_tombstones_df), self._layout, [_TOMBSTONE, version]
        )
        return latest_df.filter(isnull(_TOMBSTONE)).drop(_TOMBSTONE)

    def _tombstones(self, versions_df: DataFrame) -> DataFrame:
        """Build tombstones that supersede a key in every partition except that of its latest version.

        The range shuffle does not co-locate versions from different partitions, so they are
        compared here in a shuffle of only three columns.
        """
        key_window = Window.partitionBy(self.key).orderBy(desc(self.version))
        in_latest_partition = (
            first(self.partition_by).over(key_window).eqNullSafe(col(self.partition_by))
        )
        # These rows compress so well that AQE would coalesce too many of them into one task.
        num_partitions = get_shuffle_partitions(self.spark)
        repartitioned_df = versions_df.select(*self._layout, self.version).repartition(
            num_partitions, self.key
        )
        flagged_df = repartitioned_df.select(
            *self._layout, (~in_latest_partition).alias(_TOMBSTONE)
        )
        return stage(flagged_df.filter(_TOMBSTONE), "tombstones")

    def _files_hit(
        self, incoming_df: DataFrame, files: dict[str, FileStats]
    ) -> list[str]:
        """Return files whose key range contains an incoming key. Collects up to two rows per file."""
        bounds = sorted(
            {bound for stats in files.values() for bound in (stats.low, stats.high + 1)}
        )
        range_indexes = (
            incoming_df.select(find_range_index(col(self.key), bounds))
            .distinct()
            .collect()
        )
        matched_bounds = sorted(
            bounds[index - 1] for (index,) in range_indexes if index
        )
        return [
            name
            for name, stats in files.items()
            if bisect_left(matched_bounds, stats.low)
            < bisect_left(matched_bounds, stats.high + 1)
        ]

    def _small_files(
        self, files: dict[str, FileStats], stale_files: list[str]
    ) -> list[str]:
        """Return small files to compact in the partitions being rewritten, once enough accumulate."""

        def get_partition(name: str) -> tuple[str, ...]:
            return tuple(name.split("/")[1:-1])

        affected_partitions = {(), *map(get_partition, stale_files)}
        small_files = [
            name
            for name, stats in files.items()
            if stats.rows < SMALL_FILE_ROWS
            and get_partition(name) in affected_partitions
        ]
        snapshots = {name.partition("/")[0] for name in small_files}
        return small_files if len(snapshots) >= DELIVERIES_PER_MERGE else []

    def _commit(
        self, df: DataFrame, kept: dict[str, FileStats], delivery: str | None
    ) -> None:
        deliveries = self.deliveries() + ([delivery] if delivery else [])
        with new_snapshot(self.spark, self.folder, deliveries=deliveries) as snapshot:
            files = kept | self._write(df, snapshot.path)
            snapshot.notes.update(files=files, schema=self.schema.jsonValue())

    def _note(self, name: str) -> Any:
        snapshot = get_current_snapshot(self.spark, self.folder)
        return snapshot.notes[name] if snapshot else []

    def _read(self, files: Collection[str]) -> DataFrame:
        return read_parquet(
            self.spark, [f"{self.folder}/{name}" for name in files], self.schema
        )

    def _write(self, df: DataFrame, path: str) -> dict[str, FileStats]:
        """Write an already range-partitioned DataFrame and return stats for the new files."""
        partition_columns = [] if self.partition_by is None else [_PARTITION]
        df = df.withColumns(
            {name: col(self.partition_by) for name in partition_columns}
        )
        sorted_df = df.sortWithinPartitions(*partition_columns, self.key)
        writer = sorted_df.write.option("maxRecordsPerFile", MAX_FILE_ROWS)
        writer.parquet(path, partitionBy=partition_columns)
        return self._describe(read_parquet(self.spark, [path], self.schema))

    def _describe(self, df: DataFrame) -> dict[str, FileStats]:
        key_bounds = [zeroifnull(agg_fn(self.key)) for agg_fn in (F.min, F.max)]
        stats_rows = (
            df.groupBy("_metadata.file_path").agg(*key_bounds, count("*")).collect()
        )
        return {
            self._relative(uri): FileStats(*stats) for uri, *stats in sorted(stats_rows)
        }

    def _relative(self, uri: str) -> str:
        depth = 2 if self.partition_by is None else 3
        return unquote("/".join(uri.split("/")[-depth:]))
