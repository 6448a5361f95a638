"""Incrementally refresh the stored cleaned table without reprocessing its history."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from rostrum.operators.imputation import Medians, column_medians, fill_missing
from rostrum.plans.entries import (
    IMPUTED_COLUMNS,
    KEY_COLUMN,
    VERSION_COLUMN,
    get_latest_entries,
    parse_entries,
)
from rostrum.sources.keyed_table import KeyedTable
from rostrum.sources.schemas import CLEANED_ENTRIES, RAW_ENTRIES
from rostrum.sources.scratch import new_scratch_path, stage
from rostrum.sources.snapshots import get_current_snapshot, write_metadata_snapshot
from rostrum.sources.tables import Source, get_file_signatures, read_table

FIRST_LOAD_END = "2020-07-01T00:00:00Z"


class CleanedStore:
    """Storage for the latest cleaned row per entry and the medians used for imputation.

    The medians are computed once, so imputation is consistent regardless of when an entry arrives.
    The table is partitioned by season, and only files containing an updated entry are rewritten.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        schema = StructType([*CLEANED_ENTRIES, RAW_ENTRIES[VERSION_COLUMN]])
        table_path = f"{output}/current_entries"
        self.table = KeyedTable(
            spark,
            table_path,
            schema,
            KEY_COLUMN,
            VERSION_COLUMN,
            partition_by="race_year",
        )
        self._medians_folder = f"{output}/medians"

    def medians(self) -> Medians | None:
        """Return the stored medians, or None if they have not been computed yet."""
        snapshot = get_current_snapshot(self.table.spark, self._medians_folder)
        return snapshot and snapshot.notes

    def fix_medians(self, entries_df: DataFrame) -> None:
        """Compute and store the exact medians of `entries_df`, which must have the cleaned schema."""
        write_metadata_snapshot(
            self.table.spark,
            self._medians_folder,
            column_medians(entries_df, IMPUTED_COLUMNS),
        )

    def add(self, parsed_df: DataFrame) -> None:
        """Impute missing values in the parsed entries, then upsert them into the table."""
        self.table.upsert(fill_missing(parsed_df, self.medians()))


def refresh_cleaned_entries(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    first_load_end: str = FIRST_LOAD_END,
) -> DataFrame:
    """Upsert new and updated entries into the cleaned table, using the initial load's medians.

    A new store is initialised with the rows published before `first_load_end`, which determine the
    medians, and is then refreshed with the rest. The cut-off and processed files are checkpointed,
    so later runs clean only new or changed files, including any late-arriving rows in them.
    """
    output = output or new_scratch_path(spark, "refresh")
    store = CleanedStore(spark, output)
    checkpoint_path = f"{output}/refresh_progress"

    def read_entries(skip_files: Collection[str] = ()) -> DataFrame:
        return parse_entries(
            read_table(spark, source, "raw_entries", skip_files), keep=[VERSION_COLUMN]
        )

    def is_published_before(cut_off: str) -> Column:
        return col(VERSION_COLUMN) < lit(cut_off).cast("timestamp")

    # Progress is checkpointed after the table write. A failure in between only repeats idempotent work.
    checkpoint = get_current_snapshot(spark, checkpoint_path)
    progress = (
        checkpoint.notes
        if checkpoint
        else {"cut_off": first_load_end, "begun": [], "taken": []}
    )
    incoming_df = read_entries(skip_files=progress["taken"])
    input_files = get_file_signatures(incoming_df)
    if not store.table.exists():
        initial_df = stage(
            get_latest_entries(incoming_df.filter(is_published_before(first_load_end))),
            "first-load",
        )
        store.fix_medians(initial_df)
        store.table.load(fill_missing(initial_df, store.medians()))
        progress["begun"] = sorted(input_files)
        write_metadata_snapshot(spark, checkpoint_path, progress)
    if not input_files.issubset(progress["taken"]):
        if progress["begun"]:
            new_files_df = read_entries(
                skip_files=[*progress["taken"], *progress["begun"]]
            )
            is_before_cut_off = is_published_before(progress["cut_off"]).eqNullSafe(
                True
            )
            incoming_df = incoming_df.filter(~is_before_cut_off).union(
                new_files_df.filter(is_before_cut_off)
            )
        store.add(incoming_df)
        processed_files = sorted(input_files.union(progress["taken"]))
        write_metadata_snapshot(
            spark, checkpoint_path, progress | {"begun": [], "taken": processed_files}
        )
    return store.table.read().drop("race_month")
