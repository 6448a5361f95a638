"""Robust scaling: divide each value by its column's interquartile range (IQR), without centring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, when

from rostrum.functions.numbers import finite_or_null
from rostrum.operators.quantiles import order_statistics, quantile_position

QUARTILES = (0.25, 0.75)


@dataclass(frozen=True)
class RobustScaling:
    """The fitted median and IQR of each column; both are None if it had no finite values."""

    medians: Mapping[str, float | None]
    ranges: Mapping[str, float | None]
    fills_gaps: bool = False

    @classmethod
    def fit(
        cls, frame: DataFrame, columns: Sequence[str], fill_gaps: bool = False
    ) -> RobustScaling:
        """Compute each column's exact median and IQR.

        With `fill_gaps`, null and non-finite values are imputed with the median, and the IQR is
        that of the imputed column. Imputation only inserts a run of equal values into the sorted
        order, so those quartiles are found in the same scans as the median.
        """

        def get_ranks(count: int, missing: int) -> list[int]:
            median_rank = quantile_position(0.5, count)
            num_imputed = missing if fill_gaps else 0
            quartile_ranks = [
                quantile_position(p, count + num_imputed) for p in QUARTILES
            ]
            return [median_rank] + [
                r if r < median_rank else max(median_rank, r - num_imputed)
                for r in quartile_ranks
            ]

        medians = dict.fromkeys(columns)
        iqrs = dict.fromkeys(columns)
        for name, stats in order_statistics(frame, columns, get_ranks).items():
            if stats.count:
                medians[name], lower, upper = stats.values
                iqrs[name] = upper - lower
        return cls(medians, iqrs, fill_gaps)

    @classmethod
    def unscaled(cls, columns: Sequence[str]) -> RobustScaling:
        """Return an identity scaler, for scale-invariant models."""
        return cls(dict.fromkeys(columns), dict.fromkeys(columns, 1.0))

    @property
    def columns(self) -> list[str]:
        return list(self.ranges)

    def scaled(self, column: str) -> Column:
        """Return the scaled value: 0 if the IQR is 0, and null if missing and not imputed."""
        value = finite_or_null(column)
        iqr = self.ranges[column]
        if self.fills_gaps:
            value = coalesce(value, lit(self.medians[column]))
        return when(value.isNotNull(), 0.0) if iqr == 0 else value / lit(iqr)

    def transform(self, frame: DataFrame) -> DataFrame:
        """Replace each fitted column with `<name>_scaled`, placed after the passthrough columns."""
        passthrough_columns = [
            name for name in frame.columns if name not in self.ranges
        ]
        scaled_columns = [
            self.scaled(name).alias(f"{name}_scaled") for name in self.columns
        ]
        return frame.select(*passthrough_columns, *scaled_columns)
