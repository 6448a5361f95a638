"""Mix sources to target weights by weighted sampling without replacement.

Each source first contributes as many full epochs as fit its target. For the remainder, each
document gets an exponential sampling key divided by its quality weight (Efraimidis and Spirakis,
2006), and documents are selected in key order until their total size fills the remaining budget.
Keys are sorted without the texts, producing one cutoff key per source. If a very long document at
the cutoff leaves a source far from its target, short documents get a separate cutoff to compensate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from rostrum.llm.columns import SYMBOLS, uniform, word_count
from rostrum.operators.lookups import lookup_join
from rostrum.operators.ranking import with_row_number, running_totals
from rostrum.sources.scratch import stage

MIN_QUALITY, MAX_QUALITY = 1e-9, 1e9
# The density of log(key) is at most 1/e regardless of the weights, so a bucket of this width
# holds at most about 2% of its source.
KEY_BUCKET_WIDTH = 1 / 16
BAND_ROWS = 100_000
# A source that misses its target by more than this fraction is adjusted using short documents.
TOLERANCE = 0.005


@dataclass(frozen=True)
class MixRecipe:
    """Configuration for how much each source contributes to a mix.

    `weights` is either a mapping from source to weight (0 if omitted) or a list cycled over the
    sources in code point order, nulls last. The mix size is `volume` times the corpus size. Each
    source is capped at `max_epochs` epochs, and any shortfall is redistributed by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 3
    seed: int = 1

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.volume < 0 or self.max_epochs < 1:
            raise ValueError(
                "a recipe needs weights and a volume from 0, and an epoch or more"
            )


def symbol_penalty(text: Column | str = "text") -> Column:
    """Return a quality weight that is 1 for plain prose and 0.5 when 1% of the bytes are markup."""
    symbol_ratio = try_divide(
        regexp_count(text, lit(f"[{SYMBOLS}]")), octet_length(text)
    )
    return 1 / (1 + 100 * symbol_ratio)


def _sampling_columns(
    recipe: MixRecipe, size: Column | None, quality: Column | None
) -> list[Column]:
    """Return the source, size and sampling key. The source is a struct for null-safe joins."""
    size = word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    quality = (
        symbol_penalty() if quality is None else nanvl(quality.cast("double"), lit(0.0))
    )
    quality = least(greatest(quality, lit(MIN_QUALITY)), lit(MAX_QUALITY))
    key = -log(uniform(lit(recipe.seed), "doc_id", "text")) / quality
    return [struct("source").alias("origin"), size.alias("size"), key.alias("key")]


def _assign_source_weights(sampling_keys: DataFrame, recipe: MixRecipe) -> DataFrame:
    sources = sampling_keys.groupBy("origin").agg(F.sum("size").alias("source_size"))
    source = col("origin.source")
    if isinstance(recipe.weights, Mapping):
        weight_cases = [
            when(source.eqNullSafe(name), weight)
            for name, weight in recipe.weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    weight_array = lit([float(weight) for weight in recipe.weights])
    ranked = with_row_number(sources, "place", [source.asc_nulls_last()], start=0)
    return ranked.withColumn("weight", weight_array[col("place") % len(recipe.weights)])


def _target_size(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Allocate `budget` by weighted water-filling, so that uncapped sources absorb the excess."""
    capacity = col("source_size") * max_epochs
    weight = col("weight")
    size_per_weight, prev_capped_count = 0.0, -1
    while True:
        is_capped = weight * size_per_weight >= capacity
        capped_count, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return least(weight * size_per_weight, capacity)
        size_per_weight = max(size_per_weight, (budget - capped_size) / uncapped_weight)
        prev_capped_count = capped_count


def _sum_size_if(condition: Column) -> Column:
    return F.sum(when(condition, col("size")).otherwise(0))


def _find_cutoff_buckets(bucketed: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the key bucket in which each source's cumulative size reaches its `missing` budget.

    Returns the bucket's row count (`rows`), the budget left for it (`wanted`) and the preceding key.
    """
    bucket_stats = bucketed.groupBy("origin", "stretch").agg(
        F.sum("size").alias("size"), count("*").alias("rows"), F.max("key").alias("top")
    )
    window = Window.partitionBy("origin").orderBy("stretch")
    return (
        bucket_stats.join(budgets, "origin")
        .withColumn(
            "wanted", col("missing") - (F.sum("size").over(window) - col("size"))
        )
        .withColumn("key_before", lag("top").over(window))
        .filter("0 < wanted AND wanted <= size")
        .select("origin", "stretch", "rows", "wanted", "key_before")
    )


def _find_cutoff_keys(sampling_keys: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find each source's cutoff (`last_key`), where cumulative size in key order reaches `missing`.

    Keys are first bucketed, and the bucket totals are accumulated in order. Only the bucket where
    the budget runs out needs sorting. It is split into bands that are sorted and summed in
    parallel, so no task holds much of a large source. `shortfall` is the budget left unfilled, and
    is negative if the selection overshoots.
    """
    bucket_position = log("key") / KEY_BUCKET_WIDTH
    bucketed = sampling_keys.select(
        "origin", "key", "size", floor(bucket_position).alias("stretch")
    )
    cutoff_buckets = stage(_find_cutoff_buckets(bucketed, budgets), "last-stretches")
    key_sizes = (
        lookup_join(bucketed, cutoff_buckets, ["origin", "stretch"])
        .withColumn("band", floor(bucket_position * ceil(col("rows") / BAND_ROWS)))
        .groupBy("origin", "band", "key", "wanted", "key_before")
        .agg(F.sum("size").alias("size"))
    )
    cumulative_sizes = running_totals(
        key_sizes, {"reached": col("size")}, [col("key")], ["origin"], "band"
    )
    is_selected = col("reached") - col("size") / 2 < col("wanted")
    cutoff_key = F.max(when(is_selected, col("key")).otherwise(col("key_before")))
    shortfall = F.max("wanted") - _sum_size_if(is_selected)
    return cumulative_sizes.groupBy("origin").agg(
        cutoff_key.alias("last_key"), shortfall.alias("shortfall")
    )


def _refine_cutoffs(sampling_keys: DataFrame, plan: DataFrame) -> DataFrame:
    """Add `short_size` and `last_short_key` for sources that miss their target beyond `TOLERANCE`.

    Documents no larger than the absolute error use `last_short_key` as their cutoff instead. It can
    fall before or after the main cutoff in the same key order.
    """
    abs_error = F.abs("shortfall")
    plan = plan.withColumn(
        "short_size", when(abs_error > TOLERANCE * col("target"), abs_error)
    )
    off_target_sources = plan.filter("short_size IS NOT NULL")
    if off_target_sources.isEmpty():
        # Use null literals so that `mix_documents` does not recompute every document's size.
        return plan.withColumns(
            dict.fromkeys(["short_size", "last_short_key"], lit(None))
        )
    with_plan = lookup_join(
        sampling_keys.select("origin", "size", "key"), off_target_sources, ["origin"]
    )
    short_docs = with_plan.filter("size <= short_size")
    short_budget = _sum_size_if(col("key") <= col("last_key")) + F.max("shortfall")
    budgets = short_docs.groupBy("origin").agg(
        least(short_budget, F.sum("size")).alias("missing")
    )
    short_cutoffs = _find_cutoff_keys(short_docs, budgets).select(
        "origin", col("last_key").alias("last_short_key")
    )
    return stage(plan.join(short_cutoffs, "origin", "left"), "mix-plan")


def _build_mix_plan(sampling_keys: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Compute each source's size, target, full epoch count and cutoffs for the partial epoch."""
    sources = stage(_assign_source_weights(sampling_keys, recipe), "sources")
    (corpus_size,) = sources.agg(zeroifnull(F.sum("source_size"))).first()
    target = _target_size(sources, recipe.volume * corpus_size, recipe.max_epochs)
    plan = sources.select("origin", "source_size", target.alias("target")).withColumn(
        "epochs", zeroifnull(floor(try_divide("target", "source_size")))
    )
    remaining_budget = col("target") - col("epochs") * col("source_size")
    cutoffs = _find_cutoff_keys(
        sampling_keys, plan.select("origin", remaining_budget.alias("missing"))
    )
    return _refine_cutoffs(
        sampling_keys, stage(plan.join(cutoffs, "origin", "left"), "mix-plan")
    )


def _copy_count() -> Column:
    is_short = col("size") <= col("short_size")
    cutoff_key = when(is_short, col("last_short_key")).otherwise(col("last_key"))
    return col("epochs") + when(col("key") <= cutoff_key, 1).otherwise(0)


def build_mix_report(
    documents: DataFrame,
    recipe: MixRecipe,
    size: Column | None = None,
    quality: Column | None = None,
) -> DataFrame:
    """Report how many times each (`doc_id`, `text`, `source`) row appears in the mix.

    Returns `doc_id`, `size`, the source's `source_size` and `target`, the total size `taken` across
    all `copies`, and `source`. `size` defaults to the word count and `quality` to `symbol_penalty`.
    Documents are never split, so a source misses its target by at most half a document. Errors
    beyond `TOLERANCE` are corrected using shorter documents, to the extent the source has them.
    Results are deterministic regardless of partitioning.

    A null source forms its own group. A null or empty text, or a null or negative size, has size 0.
    Rows with a null, NaN or non-positive quality are selected last. Rows with the same id
    (including null) and text share a sampling key and are selected or skipped together. The output
    has one row per input row, so empty input yields empty output. Other columns are ignored.
    """
    sampling_keys = stage(
        documents.select("doc_id", *_sampling_columns(recipe, size, quality)), "draws"
    )
    with_plan = lookup_join(
        sampling_keys, _build_mix_plan(sampling_keys, recipe), ["origin"]
    )
    sampled_size = (_copy_count() * col("size")).alias("taken")
    return with_plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_size,
        _copy_count().alias("copies"),
        "origin.source",
    )


def mix_documents(
    documents: DataFrame,
    recipe: MixRecipe,
    size: Column | None = None,
    quality: Column | None = None,
) -> DataFrame:
    """Repeat each row by its `build_mix_report` copy count, with all columns unchanged."""
    sampling_cols = _sampling_columns(recipe, size, quality)
    sampling_keys = stage(documents.select(*sampling_cols), "draws")
    keyed = documents.select(struct("*").alias("row"), *sampling_cols)
    with_plan = lookup_join(
        keyed, _build_mix_plan(sampling_keys, recipe), ["origin"], profile=sampling_keys
    )
    repeats = explode(array_repeat(lit(0), _copy_count().cast("int")))
    return with_plan.select("row", repeats).select("row.*")
