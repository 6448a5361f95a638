"""Data validation and profiling checks to run before feature preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    inline,
    isnotnull,
    lit,
    size,
    when,
)

from rostrum.concurrency import run_concurrently
from rostrum.operators.profiling import count_distinct_values
from rostrum.operators.reshaping import unpivot_categories, lookup_by_column_name
from rostrum.plans.entries import (
    CATEGORICAL_COLUMNS,
    KEY_COLUMN,
    NO_PODIUM,
    PODIUM,
    get_latest_entries,
    infer_column_roles,
    read_archive,
)
from rostrum.sources.schemas import validate_schema
from rostrum.sources.scratch import new_scratch_path, stage
from rostrum.sources.tables import Source, publish, read_table


def validate_model_input(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Find the cleaned entries that feature preparation would skip or fail on, with the reasons.

    Raises if a column is missing or has the wrong type. Valid entries are written to
    `<output>/sound_entries` and invalid entries to `<output>/unsound_entries`. Returns one row per
    validation failure.
    """
    output = output or new_scratch_path(spark, "validation")
    table = "archived_entries"
    archive_df = validate_schema(
        read_table(spark, source, table), table, require_all=True
    )
    roles = infer_column_roles(archive_df)
    labels = (PODIUM, NO_PODIUM)
    is_valid = roles.is_complete() & col(roles.label).isin(*labels).eqNullSafe(True)
    invalid_df = archive_df.filter(~is_valid).withColumn(
        "problems", roles.problems(labels)
    )
    _, published_invalid_df = run_concurrently(
        spark,
        [
            lambda: publish(archive_df.filter(is_valid), f"{output}/sound_entries"),
            lambda: publish(invalid_df, f"{output}/unsound_entries"),
        ],
    )
    return published_invalid_df.select(
        KEY_COLUMN, inline("problems"), size("problems").alias("row_problems")
    )


def column_roles(spark: SparkSession, source: Source) -> DataFrame:
    """Return each column's role, null count, exact distinct count and feature vector slots."""
    archive_df, roles = read_archive(spark, source)
    role = lookup_by_column_name(
        {name: roles.role_of(name) for name in archive_df.columns}
    )
    one_hot_width = greatest(col("distinct_values") - 1, lit(0))
    num_slots = (
        when(role == "category", one_hot_width).when(role == "numeric", 1).otherwise(0)
    )
    features = (*roles.categories, *roles.numerics)
    # An unpartitioned window is safe here because there is only one row per column.
    cumulative_window = Window.orderBy(
        lookup_by_column_name({name: i for i, name in enumerate(features)})
    )
    return count_distinct_values(archive_df).select(
        "column_name",
        role.alias("column_role"),
        "null_values",
        "distinct_values",
        num_slots.alias("slots"),
        when(num_slots > 0, F.sum(num_slots).over(cumulative_window) - num_slots).alias(
            "first_slot"
        ),
    )


def unseen_categories(spark: SparkSession, source: Source) -> DataFrame:
    """List the category values in new entries that do not appear in the training table."""
    incoming_df = get_latest_entries(read_table(spark, source, "raw_entries"))
    join_keys = ["column_name", "category"]
    counts_df = (
        unpivot_categories(incoming_df, CATEGORICAL_COLUMNS)
        .groupBy(*join_keys)
        .agg(count("*").alias("entries"))
    )
    counts_df = stage(counts_df, "new-categories")
    # Every entry is counted once per column, including nulls.
    total_entries = counts_df.agg(F.sum("entries") / len(CATEGORICAL_COLUMNS)).scalar()
    known_df = unpivot_categories(
        read_table(spark, source, "archived_entries"), CATEGORICAL_COLUMNS
    ).distinct()
    unseen_df = counts_df.filter(isnotnull("category")).join(
        known_df, join_keys, "left_anti"
    )
    return unseen_df.withColumn("share", col("entries") / total_entries)
