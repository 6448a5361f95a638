"""Measure distribution drift with the population stability index (PSI)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, log, when

from rostrum.functions.numbers import finite_or_null
from rostrum.operators.lookups import lookup_join
from rostrum.operators.quantiles import order_statistics
from rostrum.operators.reshaping import unpivot_categories, create_small_dataframe
from rostrum.operators.roles import ColumnRoles
from rostrum.sources.scratch import stage

SIDES = ("archive", "new")


def _decile_positions(count: int, _missing: int) -> list[int]:
    return [-(-decile * count // 10) for decile in range(1, 10)]


def _decile_bin(value: Column, deciles: Sequence[float]) -> Column:
    """Return the number of ascending `deciles` below `value` as a string, preserving nulls."""
    bin_expr = when(value.isNull(), None)
    for bin_index, decile in enumerate(deciles):
        bin_expr = bin_expr.when(value <= decile, str(bin_index))
    return bin_expr.otherwise(str(len(deciles)))


def _count_bins(
    archive_df: DataFrame, new_df: DataFrame, roles: ColumnRoles
) -> DataFrame:
    """Count each dataset's rows per `column_name` and bin; missing values get a null `category`."""
    deciles = order_statistics(archive_df, roles.numerics, _decile_positions)
    # Check finiteness once per value. Repeating the check in every comparison makes Spark's
    # generated code too large for the JVM to compile.
    finite_values = [finite_or_null(name).alias(name) for name in roles.numerics]
    bins = {
        name: _decile_bin(col(name), deciles[name].values) for name in roles.numerics
    }
    archive_bins, new_bins = (
        df.select(
            lit(side).alias("_side"), *roles.categories, *finite_values
        ).withColumns(bins)
        for side, df in zip(SIDES, (archive_df, new_df))
    )
    unpivoted_df = unpivot_categories(
        archive_bins.union(new_bins), roles.features, keep=["_side"]
    )
    count_exprs = [count_if(col("_side") == side).alias(side) for side in SIDES]
    return unpivoted_df.groupBy("column_name", "category").agg(*count_exprs)


def compute_stability_indexes(
    archive_df: DataFrame, new_df: DataFrame, roles: ColumnRoles
) -> DataFrame:
    """Return each feature's missing count per dataset, non-empty `bins` and `stability_index`.

    Categorical features are binned by value and numeric features by the archive's deciles. Missing
    values get their own bin. Counts are smoothed by 0.5, so the PSI term stays finite when a bin is
    empty in one dataset.
    """
    counts = stage(_count_bins(archive_df, new_df, roles), "bin-counts")
    totals = counts.groupBy("column_name").agg(
        *[(F.sum(side) + F.count("*") / 2).alias(f"{side}_total") for side in SIDES]
    )
    expected, actual = ((col(side) + 0.5) / col(f"{side}_total") for side in SIDES)
    is_missing = isnull("category")
    psi_df = (
        lookup_join(counts, stage(totals, "bin-totals"), ["column_name"])
        .groupBy("column_name")
        .agg(
            *[
                F.sum(when(is_missing, col(side))).alias(f"{side}_missing")
                for side in SIDES
            ],
            F.count("*").alias("bins"),
            F.sum((expected - actual) * log(expected / actual)).alias(
                "stability_index"
            ),
        )
    )
    features = create_small_dataframe(
        new_df.sparkSession, zip(roles.features), "column_name string"
    )
    return features.join(psi_df, "column_name", "left").fillna(0)
