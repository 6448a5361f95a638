"""Pearson correlations between feature slots, computed by sparse aggregation.

Each row has at most one non-zero indicator per categorical column, so a single aggregation sums the
non-zero products instead of multiplying dense vectors, and the matrix remains a distributed table.
The cost of the scan does not depend on the number of slots.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    explode,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from rostrum.operators.features import FeatureLayout
from rostrum.operators.frequencies import count_labels_by_category
from rostrum.operators.reshaping import summarise_columns
from rostrum.operators.roles import ColumnRoles
from rostrum.operators.sizing import get_shuffle_partitions
from rostrum.operators.vocabulary import indicator_name
from rostrum.sources.scratch import stage

# Round correlations to this precision for ranking, so floating-point error cannot break a tie.
COMPARISON_DECIMALS = 9

# A virtual slot that is 1 in every row. Summing its product with a real slot gives that slot's sum.
_INTERCEPT_INDEX = -1


def abs_correlation(column: str = "r") -> Column:
    return F.round(F.abs(column), COMPARISON_DECIMALS)


def _pearson(covariance: Column, variance_a: Column, variance_b: Column) -> Column:
    """Return the correlation clamped to [-1, 1], or null if either variable is constant."""
    r = covariance / (sqrt(variance_a) * sqrt(variance_b))
    both_vary = (variance_a > 0) & (variance_b > 0)
    return when(both_vary, r / greatest(F.abs(r), lit(1.0)))


def _compute_scale_factors(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return a power-of-two divisor per column, which losslessly keeps squares from overflowing."""
    max_abs_exprs = [F.max(F.abs(col(name).cast("double"))) for name in columns]
    maxima = df.agg(*max_abs_exprs).first() if columns else []
    return {
        name: 2.0 ** (math.frexp(max_abs or 1.0)[1] - 1)
        for name, max_abs in zip(columns, maxima)
    }


@dataclass(frozen=True)
class SlotCorrelations:
    """Sufficient statistics for the correlations between a table's feature slots.

    `products` has the mean product of each slot pair `index_a <= index_b` that co-occurs in at
    least one row. `slots` has each slot's name, mean and variance.
    """

    products: DataFrame
    slots: DataFrame
    width: int

    @classmethod
    def of(cls, df: DataFrame, layout: FeatureLayout) -> SlotCorrelations:
        sums = stage(_sum_pairwise_products(df, layout), "slot-products")
        row_count = (
            sums.filter(col("index_b") == _INTERCEPT_INDEX).select("total").scalar()
        )
        means = sums.select(
            "index_a", "index_b", (col("total") / row_count).alias("product")
        )
        mean = F.max(when(col("index_a") == _INTERCEPT_INDEX, col("product")))
        mean_square = F.max(when(col("index_a") == col("index_b"), col("product")))
        moments = means.groupBy(col("index_b").alias("slot")).agg(
            mean.alias("mean"), (mean_square - mean * mean).alias("variance")
        )
        slots = layout.slots().drop("column_name").join(moments, "slot", "left")
        return cls(
            means.filter(col("index_a") != _INTERCEPT_INDEX),
            stage(slots, "slots"),
            layout.width,
        )

    def pairs(self) -> DataFrame:
        """Return the upper triangle of the matrix: `index_a < index_b`, `slot_a`, `slot_b`, `r`."""
        return self._correlate(self._partners(self.slots).filter("index_a < index_b"))

    def matrix(self) -> DataFrame:
        """Return the full matrix, including the diagonal, with the same schema as `pairs`."""
        return self._correlate(self._partners(self.slots))

    def strongest(self, top_n: int) -> DataFrame:
        """Return the `top_n` pairs by absolute `r`, with their rank in `place`.

        The result is exact without enumerating all pairs. Two slots that never co-occur have
        |r| = sqrt(odds_a * odds_b), where a slot's odds are mean^2 / variance. To exceed the lowest
        |r| among the top co-occurring pairs, one of the two needs odds at least that high, which
        holds only for a column's few most frequent values.
        """
        cooccurring = self.products.filter("index_a < index_b").select(
            "index_a", "index_b"
        )
        top_cooccurring = self._leaders(cooccurring, top_n).collect()
        cutoff = abs(top_cooccurring[-1].r) if len(top_cooccurring) == top_n else 0.0
        odds = try_divide(col("mean") ** 2, "variance")
        frequent_slots = self.slots.filter(
            odds >= cutoff - 2 * 10**-COMPARISON_DECIMALS
        )
        candidates = self._partners(frequent_slots).filter("index_a != index_b")
        candidates = candidates.select(
            least("index_a", "index_b"), greatest("index_a", "index_b")
        )
        top_pairs = self._leaders(cooccurring.union(candidates).distinct(), top_n)
        rank = row_number().over(
            Window.orderBy(abs_correlation().desc(), "slot_a", "slot_b")
        )
        return top_pairs.select(rank.alias("place"), "*")

    def _partners(self, slots: DataFrame) -> DataFrame:
        """Pair each given slot with every slot, repartitioning first to parallelise the explode."""
        repartitioned = slots.repartition(
            get_shuffle_partitions(slots.sparkSession), "slot"
        )
        all_indexes = explode(sequence(lit(0), lit(self.width - 1)))
        return repartitioned.select(
            col("slot").alias("index_a"), all_indexes.alias("index_b")
        )

    def _correlate(self, pairs: DataFrame) -> DataFrame:
        for side in "ab":
            names = [f"{name}_{side}" for name in ("index", "slot", "mean", "variance")]
            pairs = pairs.join(self.slots.toDF(*names), f"index_{side}")
        join_keys = {
            "low": least("index_a", "index_b"),
            "high": greatest("index_a", "index_b"),
        }
        products = self.products.toDF("low", "high", "product")
        pairs = pairs.withColumns(join_keys).join(products, ["low", "high"], "left")
        covariance = zeroifnull("product") - col("mean_a") * col("mean_b")
        r = _pearson(covariance, col("variance_a"), col("variance_b"))
        r = when(col("low") == col("high"), signum(r)).otherwise(r)
        return pairs.select("index_a", "index_b", "slot_a", "slot_b", r.alias("r"))

    def _leaders(self, pairs: DataFrame, top_n: int) -> DataFrame:
        correlations = self._correlate(pairs).select(
            least("slot_a", "slot_b").alias("slot_a"),
            greatest("slot_a", "slot_b").alias("slot_b"),
            "r",
        )
        return (
            correlations.dropna()
            .orderBy(abs_correlation().desc(), "slot_a", "slot_b")
            .limit(top_n)
        )


def _sum_pairwise_products(df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Sum the products of each co-occurring slot pair `index_a <= index_b` into `total`."""
    vocabulary = layout.vocabulary
    numeric_slots = layout.numeric_slots
    scale_factors = _compute_scale_factors(df, list(numeric_slots))

    def scale_and_centre(name: str) -> Column:
        if not layout.scaling.ranges[name]:
            return lit(0.0)
        # Correlation is scale- and shift-invariant, and centring avoids catastrophic cancellation.
        centre = (layout.scaling.medians[name] or 0.0) / scale_factors[name]
        return col(name) / scale_factors[name] - centre

    encoded_df = vocabulary.with_indexes(df).select(
        *[vocabulary.slot(name).alias(name) for name in vocabulary.columns],
        *[scale_and_centre(name).alias(name) for name in numeric_slots],
    )
    one = lit(1.0)
    factors = [(lit(_INTERCEPT_INDEX), one)] + [
        (col(name), one) for name in vocabulary.columns
    ]
    factors += [(lit(slot), col(name)) for name, slot in numeric_slots.items()]
    terms = [
        struct(
            a.alias("index_a"),
            b.alias("index_b"),
            F.sum(value_a * value_b).alias("total"),
        )
        for (a, value_a), (b, value_b) in combinations_with_replacement(factors, 2)
    ]
    # Rows with the same categories use the same slots, so pre-aggregate before exploding the terms.
    return (
        encoded_df.groupBy(*vocabulary.columns)
        .agg(array(*terms).alias("terms"))
        .select(inline("terms"))
        .dropna()
        .groupBy("index_a", "index_b")
        .agg(F.sum("total").alias("total"))
    )


def correlations_with_label(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Correlate each numeric column and category value with the label, as `slot_name` and `r`.

    The input must have no missing values.
    """
    label = roles.is_positive().cast("double")
    row_count, positive_rate = df.agg(count("*"), zeroifnull(avg(label))).first()
    label_variance = lit(positive_rate * (1 - positive_rate))

    frequency = col("entries") / row_count
    covariance = col("positives") / row_count - frequency * positive_rate
    indicators = count_labels_by_category(
        df, roles.categories, roles.is_positive()
    ).select(
        indicator_name().alias("slot_name"),
        _pearson(covariance, frequency * (1 - frequency), label_variance).alias("r"),
    )
    if not roles.numerics:
        return indicators
    agg_exprs = {}
    for name, scale_factor in _compute_scale_factors(df, roles.numerics).items():
        value = col(name) / scale_factor
        variance = when(F.min(value) < F.max(value), var_pop(value))
        agg_exprs[name] = [
            _pearson(covar_pop(value, label), variance, label_variance).alias("r")
        ]
    return indicators.union(summarise_columns(df, agg_exprs))
