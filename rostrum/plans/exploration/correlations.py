"""Correlations between feature slots and with the podium label, using complete entries only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc

from rostrum.operators.correlation import (
    SlotCorrelations,
    correlations_with_label,
    abs_correlation,
)
from rostrum.operators.features import FeatureLayout
from rostrum.operators.inflation import variance_inflation_factors
from rostrum.operators.ranking import with_row_number
from rostrum.plans.entries import read_complete_entries
from rostrum.sources.tables import Source, publish_report


def _compute_slot_correlations(spark: SparkSession, source: Source) -> SlotCorrelations:
    entries_df, roles = read_complete_entries(spark, source)
    return SlotCorrelations.of(entries_df, FeatureLayout.fit(entries_df, roles))


def correlation_screen(
    spark: SparkSession, source: Source, output: str | None = None, pairs: int = 10
) -> DataFrame:
    """Report the most strongly correlated feature slot pairs to screen for multicollinearity."""
    top_pairs_df = _compute_slot_correlations(spark, source).strongest(pairs)
    return publish_report(top_pairs_df, output, "correlation_screen")


def correlation_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Pearson matrix of all named feature slots; `r` is null for a constant slot."""
    return _compute_slot_correlations(spark, source).matrix()


def correlation_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """List each pair of distinct feature slots once, ranked by absolute correlation."""
    sort_order = [abs_correlation().desc_nulls_last(), asc("index_a"), asc("index_b")]
    ranked_df = with_row_number(
        _compute_slot_correlations(spark, source).pairs(), "place", sort_order
    )
    return ranked_df.select("place", "slot_a", "slot_b", "r")


def label_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Rank numeric features and category values by absolute correlation with the podium label."""
    entries_df, roles = read_complete_entries(spark, source)
    sort_order = [abs_correlation().desc_nulls_last(), asc("slot_name")]
    return with_row_number(
        correlations_with_label(entries_df, roles), "place", sort_order
    )


def variance_inflation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each slot's variance inflation factor to detect multicollinearity beyond pairs."""
    entries_df, roles = read_complete_entries(spark, source)
    return variance_inflation_factors(entries_df, FeatureLayout.fit(entries_df, roles))
