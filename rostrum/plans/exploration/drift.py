"""Detect feature drift between new entries and a model's training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rostrum.operators.drift import compute_stability_indexes
from rostrum.plans.entries import (
    VERSION_COLUMN,
    get_latest_entries,
    parse_entries,
    read_archive,
)
from rostrum.sources.tables import Source, read_table


def feature_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how far each feature's distribution in new entries has drifted from the archive.

    New entries are deduplicated to their latest version. A `stability_index` above about 0.25 is
    a common signal to retrain.
    """
    archive_df, roles = read_archive(spark, source)
    parsed_df = parse_entries(
        read_table(spark, source, "raw_entries"), [VERSION_COLUMN, *roles.features]
    )
    return compute_stability_indexes(archive_df, get_latest_entries(parsed_df), roles)
