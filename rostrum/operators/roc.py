"""Per-group ROC curves and AUC for rows with a `label` (0 or 1) and a finite `score`.

A curve is a running total in score order, and group sizes may be heavily skewed. Rows are therefore
aggregated by score first, and a sample of the scores splits the score range into bands that are
summed in parallel. No task has to process more than one band of a group at a time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc,
    get,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from rostrum.functions.numbers import finite_or_null
from rostrum.functions.search import constant_array
from rostrum.operators.lookups import lookup_join
from rostrum.operators.quantiles import MAX_SKETCHES
from rostrum.operators.ranking import running_totals
from rostrum.operators.sizing import get_shuffle_partitions
from rostrum.sources.scratch import stage

# Use several bands per shuffle partition so that hash partitioning balances the load.
BANDS_PER_PARTITION = 8
MAX_BANDS = 2**15
SAMPLES_PER_BAND = 32


def roc_points(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one ROC point per group and distinct score (`threshold`).

    `point` numbers the thresholds in descending order. `true_positives` and `false_positives` count
    the rows scored at or above the threshold; their `_total` columns hold the group's class counts.
    """
    measures = {
        "point": lit(1),
        "true_positives": col("positives"),
        "false_positives": col("negatives"),
    }
    points = running_totals(
        _count_by_score(scored, by, {}), measures, [desc("score")], by, "_band"
    )
    return points.withColumnRenamed("score", "threshold").drop(
        "_band", "positives", "negatives"
    )


def best_thresholds(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's class counts and the highest `threshold` that maximises `correct_rows`."""
    gain = col("true_positives") - col("false_positives")
    best_point = F.max(struct(gain.alias("gain"), "threshold"))
    return (
        roc_points(scored, by)
        .groupBy(*by)
        .agg(
            F.max("true_positives").alias("positives"),
            F.max("false_positives").alias("negatives"),
            best_point["threshold"].alias("threshold"),
            (best_point["gain"] + F.max("false_positives")).alias("correct_rows"),
        )
    )


def exact_area(
    scored: DataFrame, by: Sequence[str], counts: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute `positives`, `negatives` and exact `roc_auc` (null if a class is absent) per group.

    AUC is the fraction of positive-negative pairs that are concordant (ranked correctly), with ties
    counting as half. Any extra additive `counts` are computed in the same pass.
    """
    counts = counts or {}
    points = _count_by_score(scored, by, counts).withColumn(
        "_wins", _tied_pair_credit()
    )
    bands_df = _merge_score_ranges(points, [*by, "_band"], desc("score"), list(counts))
    return _with_roc_auc(_merge_score_ranges(bands_df, by, asc("_band"), list(counts)))


def binned_area(scored: DataFrame, by: Sequence[str], bins: int = 1000) -> DataFrame:
    """Approximate `exact_area` from a curve of about `bins` points, shuffling only bin counts.

    Half the bins are a group's quantiles and the other half are the intervals between them. A
    heavily tied score therefore gets its own bin, and the AUC error is at most 3 / `bins`.
    """
    # A struct join key keeps the join null-safe when a grouping column is null.
    keyed_df = scored.select(
        struct(*by).alias("_group"), "label", finite_or_null("score").alias("score")
    )
    cut_points_df = stage(
        _compute_cut_points(keyed_df, ["_group"], bins // 2), "score-cuts"
    )
    banded_df = _with_band(
        lookup_join(keyed_df, cut_points_df, ["_group"]), col("_cuts"), bins // 2
    )
    bands_df = banded_df.groupBy("_group", "_band").agg(*_class_counts())
    totals_df = _merge_score_ranges(
        bands_df.withColumn("_wins", _tied_pair_credit()), ["_group"], asc("_band"), []
    )
    return _with_roc_auc(totals_df).select(
        "_group.*", "positives", "negatives", "roc_auc"
    )


def _class_counts() -> list[Column]:
    return [
        count_if(col("label") == 1).alias("positives"),
        count_if(col("label") == 0).alias("negatives"),
    ]


def _count_by_score(
    scored: DataFrame, by: Sequence[str], counts: Mapping[str, Column]
) -> DataFrame:
    """Aggregate counts by group and score, and assign each row to a `_band` of bounded size."""
    extra_counts = [count.alias(name) for name, count in counts.items()]
    points = scored.groupBy(*by, finite_or_null("score").alias("score")).agg(
        *_class_counts(), *extra_counts
    )
    points = stage(points, "score-counts")
    # Embed the cut points in the plan as literals so that retried tasks assign the same bands.
    cut_points = _sample_scores(points, by)[::SAMPLES_PER_BAND] or [0.0]
    return _with_band(points, constant_array(cut_points, "double"), len(cut_points))


def _sample_scores(points: DataFrame, by: Sequence[str]) -> list[float]:
    """Collect a sorted sample of scores, bounded in size regardless of the row or task count."""
    num_bands = min(
        BANDS_PER_PARTITION * get_shuffle_partitions(points.sparkSession), MAX_BANDS
    )
    sample_modulus = points.count() // (num_bands * SAMPLES_PER_BAND) + 1
    sample_df = points.filter(xxhash64(*by, "score") % sample_modulus == 0).select(
        "score"
    )
    return sorted(sample_df.toArrow()["score"].to_pylist())


def _compute_cut_points(
    df: DataFrame, by: Sequence[str], num_cut_points: int
) -> DataFrame:
    """Compute `_cuts` per group: evenly spaced approximate score quantiles, in ascending order."""
    probabilities = constant_array(
        [i / num_cut_points for i in range(num_cut_points)], "double"
    )
    cut_points = percentile_approx("score", probabilities, 4 * num_cut_points)
    return df.coalesce(MAX_SKETCHES).groupBy(*by).agg(cut_points.alias("_cuts"))


def _with_band(df: DataFrame, cut_points: Column, num_cut_points: int) -> DataFrame:
    """Add `_band`, which increases as the score decreases. Each cut point gets its own band."""
    # Binary search for the number of cut points below the score, unrolled to allow codegen.
    num_below, score = col("_band"), col("score")
    df = df.withColumn("_band", lit(0))
    for bit in reversed(range(num_cut_points.bit_length())):
        step = 1 << bit
        next_index = when(
            get(cut_points, num_below + (step - 1)) < score, num_below + step
        )
        df = df.withColumn("_band", next_index.otherwise(num_below))
    return df.withColumn(
        "_band",
        -2 * num_below - get(cut_points, num_below).eqNullSafe(score).cast("int"),
    )


def _tied_pair_credit() -> Column:
    """Count each tied positive-negative pair as half a concordant pair."""
    return col("positives").cast("double") * col("negatives") / 2


def _merge_score_ranges(
    ranges_df: DataFrame, by: Sequence[str], order: Column, counts: list[str]
) -> DataFrame:
    """Merge adjacent score ranges, which `order` must sort by descending score.

    The merged concordant pair count (`_wins`) sums the counts within each range, plus the pairs
    formed by each range's negatives and the positives of all higher-scoring ranges.
    """
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cross_range_pairs = zeroifnull(F.sum("positives").over(preceding_window)).cast(
        "double"
    ) * col("negatives")
    sum_columns = ["positives", "negatives", "_wins", *counts]
    return (
        ranges_df.withColumn("_wins", col("_wins") + cross_range_pairs)
        .groupBy(*by)
        .agg(*[F.sum(name).alias(name) for name in sum_columns])
    )


def _with_roc_auc(totals_df: DataFrame) -> DataFrame:
    total_pairs = col("positives").cast("double") * col("negatives")
    return totals_df.withColumn("roc_auc", try_divide("_wins", total_pairs)).drop(
        "_wins"
    )
