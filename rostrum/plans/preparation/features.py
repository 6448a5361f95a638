"""Scale numeric columns, encode categorical columns, and assemble feature vectors."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, count_if, get, lit

from rostrum.concurrency import run_concurrently
from rostrum.functions.splits import Split
from rostrum.operators.features import FeatureLayout, explode_non_zero_slots
from rostrum.operators.lookups import lookup_join
from rostrum.operators.quantiles import sketch_quantiles
from rostrum.operators.reshaping import lookup_by_column_name
from rostrum.operators.scaling import QUARTILES, RobustScaling
from rostrum.operators.vocabulary import Vocabulary
from rostrum.plans.entries import KEY_COLUMN, LABEL_COLUMN, read_archive
from rostrum.sources.scratch import new_scratch_path
from rostrum.sources.snapshots import new_snapshot
from rostrum.sources.tables import Source, publish

log = logging.getLogger(__name__)


def prepare_feature_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Robust-scale numeric columns, one-hot encode string columns, and name each vector slot.

    Entries with a null or non-finite numeric value are excluded before fitting; those with a null
    category are dropped column by column. Writes `feature_vectors` (one MLlib vector per entry),
    `feature_slots` (one name per slot) and `feature_row_counts` under `output`. Returns each
    entry's non-zero slots.
    """
    output = output or new_scratch_path(spark, "features")
    archive_df, roles = read_archive(spark, source)
    valid_numerics_df = archive_df.filter(roles.has_numerics())
    layout = FeatureLayout.fit(valid_numerics_df, roles, in_turn=True)
    encoded_df = layout.with_vectors(valid_numerics_df.filter(roles.has_categories()))
    # Drop MLlib's slot names: they are only numbers and would be repeated in every file footer.
    encoded_df = encoded_df.withMetadata(
        "features", {"ml_attr": {"num_attrs": layout.width}}
    )
    row_counts_df = archive_df.agg(
        count_if(~roles.has_numerics()).alias("set_aside"),
        count_if(roles.has_numerics() & ~roles.has_categories()).alias("dropped"),
        count_if(roles.is_complete()).alias("kept"),
    )
    vectors_df, slots_df, counts = run_concurrently(
        spark,
        [
            lambda: publish(
                encoded_df.select(KEY_COLUMN, "features", LABEL_COLUMN),
                f"{output}/feature_vectors",
            ),
            lambda: publish(layout.slots(), f"{output}/feature_slots"),
            lambda: publish(row_counts_df, f"{output}/feature_row_counts").first(),
        ],
    )
    log.info(
        "%d entries set aside for a number, %d dropped for a category, %d kept", *counts
    )
    named_slots_df = lookup_join(explode_non_zero_slots(vectors_df), slots_df, ["slot"])
    return named_slots_df.select(
        KEY_COLUMN, "slot", "slot_name", "slot_value", LABEL_COLUMN
    )


def robust_scale(spark: SparkSession, source: Source) -> DataFrame:
    """Divide each numeric feature by its exact interquartile range; other columns are unchanged."""
    archive_df, roles = read_archive(spark, source)
    return RobustScaling.fit(archive_df, roles.numerics).transform(archive_df)


def approx_quartiles(
    spark: SparkSession, source: Source, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each numeric feature's quartiles and interquartile range in one scan."""
    archive_df, roles = read_archive(spark, source)
    lower = get("quantiles", 0)
    upper = get("quantiles", 1)
    return sketch_quantiles(archive_df, roles.numerics, QUARTILES, rank_error).select(
        "column_name",
        "value_count",
        lower.alias("lower_quartile"),
        upper.alias("upper_quartile"),
        (upper - lower).alias("quartile_range"),
    )


def category_vocabulary(spark: SparkSession, source: Source) -> DataFrame:
    """Index each categorical column's values by descending frequency, as used for encoding."""
    archive_df, roles = read_archive(spark, source)
    vocabulary = Vocabulary.fit(archive_df, roles.categories, in_turn=True)
    is_baseline = col("category_index") == lookup_by_column_name(vocabulary.widths)
    return vocabulary.table.select(
        "column_name",
        "category",
        "category_index",
        "entries",
        is_baseline.alias("is_baseline"),
    )


def one_hot_encode(spark: SparkSession, source: Source) -> DataFrame:
    """Encode each entry's categories as the active slots of one sparse indicator vector.

    Each column's rarest value is the all-zero baseline. Entries with a null category are dropped.
    """
    archive_df, roles = read_archive(spark, source)
    vocabulary = Vocabulary.fit(archive_df, roles.categories, in_turn=True)
    active_slots = array_compact(array(*map(vocabulary.slot, roles.categories)))
    categories_df = archive_df.filter(roles.has_categories()).select(
        KEY_COLUMN, *roles.categories
    )
    return vocabulary.with_indexes(categories_df).select(
        KEY_COLUMN,
        active_slots.alias("active_slots"),
        lit(vocabulary.width).alias("width"),
    )


def train_fitted_features(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    split: Split = Split(),
) -> DataFrame:
    """Fit medians, scaling ranges and vocabularies on the training set, then transform all rows.

    The fitted layout is saved to `<output>/feature_layout` and reloaded before it is applied.
    Null and unseen categories get a null index.
    """
    output = output or new_scratch_path(spark, "fitted-features")
    archive_df, roles = read_archive(spark, source)
    fitted_layout = FeatureLayout.fit(
        archive_df.filter(split.is_training(KEY_COLUMN)), roles, fill_gaps=True
    )
    with new_snapshot(spark, f"{output}/feature_layout") as snapshot:
        fitted_layout.save(snapshot.path)
    layout = FeatureLayout.load(spark, snapshot.path)
    return layout.vocabulary.with_indexes(archive_df).select(
        KEY_COLUMN,
        split.is_training(KEY_COLUMN).alias("is_training"),
        *[f"{name}_index" for name in roles.categories],
        *[
            layout.scaling.scaled(name).alias(f"{name}_scaled")
            for name in roles.numerics
        ],
    )
