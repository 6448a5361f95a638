"""Upsert delivered race results into a stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from rostrum.plans.entries import KEY_COLUMN, VERSION_COLUMN
from rostrum.sources.keyed_table import KeyedTable
from rostrum.sources.schemas import RACE_RESULTS
from rostrum.sources.scratch import new_scratch_path
from rostrum.sources.tables import Source, fingerprint_tables, read_table


def get_results_store(spark: SparkSession, output: str) -> KeyedTable:
    """Return the results table under `output`. Each call to its `upsert` applies one delivery."""
    return KeyedTable(
        spark, f"{output}/current_results", RACE_RESULTS, KEY_COLUMN, VERSION_COLUMN
    )


def upsert_race_results(
    spark: SparkSession, source: Source, output: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Upsert delivered results into the stored table: insert new rows and replace corrected ones.

    Rows are batched into `deliveries` equal intervals of publication time, each committed before
    the next begins. A restart on the same input skips completed batches. Duplicates and stale
    versions are no-ops, so the table holds each result's latest row regardless of arrival order.
    """
    store = get_results_store(spark, output or new_scratch_path(spark, "upsert"))
    results_df = read_table(spark, source, "race_results")
    published_micros = unix_micros(VERSION_COLUMN)
    min_micros, max_micros = results_df.agg(
        F.min(published_micros), F.max(published_micros)
    ).first()
    if min_micros is None:
        return store.read()
    interval_micros = (max_micros - min_micros) // deliveries + 1
    fingerprint = fingerprint_tables(spark, source, ["race_results"])
    for start in range(min_micros, max_micros + 1, interval_micros):
        bounds = [
            timestamp_micros(lit(bound))
            for bound in (start, start + interval_micros - 1)
        ]
        store.upsert(
            results_df.filter(col(VERSION_COLUMN).between(*bounds)),
            f"{fingerprint}:{start}+{interval_micros}",
        )
    return store.read()
