"""Exact and approximate quantiles of many numeric columns at once.

Quantiles use the nearest-rank method, without interpolation: quantile p of n values is the value
at ascending rank ceil(p * n). Null, NaN and infinite values are excluded per column.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    floor,
    lit,
    log2,
    percentile_approx,
    posexplode,
    when,
)

from rostrum.functions.numbers import finite_or_null
from rostrum.operators.reshaping import summarise_columns

# Bins per power of two in the initial histogram, and total bins in each refined histogram.
BINS_PER_OCTAVE = 64
BINS_PER_REFINEMENT = 4096

# A single task merges the sketches from all scan tasks, so cap their number.
MAX_SKETCHES = 16_384


@dataclass(frozen=True, order=True)
class _Bin:
    """A histogram bin: the minimum, maximum and count of the values it contains."""

    low: float
    high: float
    count: int


@dataclass(frozen=True)
class OrderStatistics:
    """A column's finite and missing value counts, and its values at the requested ranks."""

    count: int
    missing: int
    values: list[float]


def quantile_position(probability: float, count: int) -> int:
    return max(1, math.ceil(probability * count))


def exact_quantiles(
    frame: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, OrderStatistics]:
    """Compute each column's exact quantiles in `probabilities` order; empty if it has no values."""
    return order_statistics(
        frame,
        columns,
        lambda count, _: [quantile_position(p, count) for p in probabilities],
    )


def order_statistics(
    frame: DataFrame,
    columns: Sequence[str],
    get_ranks: Callable[[int, int], Sequence[int]],
) -> dict[str, OrderStatistics]:
    """Return each column's values at the 1-based ascending ranks from `get_ranks(count, missing)`.

    Spark's exact percentile collects all distinct values in one task. This builds a histogram
    instead, then refines the bins containing the target ranks until each has one distinct value.
    The data is never sorted, only bin counts are shuffled, and all columns share each scan.
    Integers up to a few hundred thousand need at most two scans, and doubles at most five.
    """
    if not columns:
        return {}
    numeric_df = frame.select(*[finite_or_null(name).alias(name) for name in columns])
    histograms = _histograms(
        _unpivot_values(numeric_df, columns), _magnitude_bin(col("value")), len(columns)
    )
    counts, targets = {}, {}
    for name, (bins, missing) in zip(columns, histograms):
        count = sum(bin_.count for bin_ in bins)
        counts[name] = (count, missing)
        targets[name] = [
            _find_bin(bins, rank) for rank in get_ranks(count, missing) if count
        ]

    while unresolved_bins := sorted(
        {
            (name, bin_)
            for name in columns
            for bin_, _ in targets[name]
            if bin_.low < bin_.high
        }
    ):
        refined_bins = dict(
            zip(unresolved_bins, _refine_bins(numeric_df, unresolved_bins))
        )
        targets = {
            name: [
                _find_bin(refined_bins.get((name, bin_), [bin_]), rank)
                for bin_, rank in column_targets
            ]
            for name, column_targets in targets.items()
        }
    return {
        name: OrderStatistics(*counts[name], [bin_.low for bin_, _ in targets[name]])
        for name in columns
    }


def _magnitude_bin(value: Column) -> Column:
    """Return a log-scale bin index, which needs no prior knowledge of the value range."""
    # No positive double is below 2 ** -1075, so the offset keeps positive and negative bins apart.
    bin_index = floor((log2(F.abs(value)) + 1076) * BINS_PER_OCTAVE)
    return when(value == 0, 0).when(value > 0, bin_index).otherwise(-bin_index)


def _unpivot_values(numeric_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot `columns` to one row per `value`, with the column's index as `histogram`."""
    return numeric_df.select(posexplode(array(*columns)).alias("histogram", "value"))


def _refine_bins(
    numeric_df: DataFrame, unresolved_bins: Sequence[tuple[str, _Bin]]
) -> list[list[_Bin]]:
    """Split each of the given bins into equal-width sub-bins."""
    value = col("value")
    histogram_id = col("histogram")
    low = lit([bin_.low for _, bin_ in unresolved_bins])[histogram_id]
    high = lit([bin_.high for _, bin_ in unresolved_bins])[histogram_id]
    values_df = _unpivot_values(
        numeric_df, [name for name, _ in unresolved_bins]
    ).filter(value.between(low, high))
    bin_index = floor((value - low) / (high - low) * BINS_PER_REFINEMENT)
    return [bins for bins, _ in _histograms(values_df, bin_index, len(unresolved_bins))]


def _histograms(
    cells: DataFrame, bin_of: Column, number: int
) -> list[tuple[list[_Bin], int]]:
    """Compute `number` histograms, returning the sorted bins and null count of each."""
    bin_stats_df = cells.groupBy("histogram", bin_of).agg(
        F.min("value"), F.max("value"), F.count("*")
    )
    bins = defaultdict(list)
    null_counts = defaultdict(int)
    for histogram_id, bin_index, low, high, count in bin_stats_df.collect():
        if bin_index is None:
            null_counts[histogram_id] = count
        else:
            bins[histogram_id].append(_Bin(low, high, count))
    return [(sorted(bins[index]), null_counts[index]) for index in range(number)]


def _find_bin(bins: Iterable[_Bin], rank: int) -> tuple[_Bin, int]:
    """Return the bin containing `rank`, and the relative rank within that bin."""
    for bin_ in bins:
        if rank <= bin_.count:
            return bin_, rank
        rank -= bin_.count
    raise RuntimeError("the input changed between two scans of a quantile search")


def sketch_quantiles(
    frame: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> DataFrame:
    """Approximate quantiles in one scan; each is an input value within `rank_error` of its target rank.

    Returns one row per column: `column_name`, the exact `value_count` and `missing_count`, and
    `quantiles` in `probabilities` order (null if the column has no values).
    """
    # Use half the error tolerance to allow for rounding ranks to integers.
    accuracy = math.ceil(2 / rank_error)
    aggregations = {
        name: [
            F.count(name).alias("value_count"),
            count_if(col(name).isNull()).alias("missing_count"),
            percentile_approx(name, list(probabilities), accuracy).alias("quantiles"),
        ]
        for name in columns
    }
    numeric_df = frame.select(*[finite_or_null(name).alias(name) for name in columns])
    return summarise_columns(numeric_df.coalesce(MAX_SKETCHES), aggregations)
