"""Profile the wide table for missing values, parse failures and high-cardinality columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rostrum.functions.parsing import lap_millis, month_field, whole_number
from rostrum.operators import profiling
from rostrum.operators.reshaping import create_small_dataframe
from rostrum.plans.entries import KEY_COLUMN
from rostrum.sources.scratch import new_scratch_path
from rostrum.sources.tables import Source, publish, read_table

# The key, the finishing position and the candidate features. The remaining columns are IDs, names,
# URLs and race outcomes.
CANDIDATE_COLUMNS = (
    "result_id",
    "race_year",
    "race_date",
    "fp1_time",
    "fp2_time",
    "fp3_time",
    "quali_time",
    "sprint_time",
    "country",
    "alt",
    "grid",
    "race_position_order",
    "driver_number",
    "driver_nationality",
    "constructor_nationality",
    "q1",
    "q2",
    "q3",
)


def missing_marker_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the missing-value markers and the nulls in every column of the wide table."""
    return profiling.count_missing_values(read_table(spark, source, "raw_entries"))


def drop_sparse_columns(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Drop the wide table's non-candidate columns, then those with over 30% missing-value markers.

    The pruned table is written to `<output>/pruned_entries`. Returns a report with the `decision`
    for each column and each retained column's position in the pruned table.
    """
    output = output or new_scratch_path(spark, "prune")
    raw_df = read_table(spark, source, "raw_entries")
    decisions = profiling.plan_column_pruning(raw_df, CANDIDATE_COLUMNS)
    retained_columns = [
        name for name, decision in decisions.items() if decision == "kept"
    ]
    publish(raw_df.select(*retained_columns), f"{output}/pruned_entries")
    positions = {name: position for position, name in enumerate(retained_columns, 1)}
    report_rows = [
        (name, decision, positions.get(name)) for name, decision in decisions.items()
    ]
    return create_small_dataframe(
        spark, report_rows, "column_name string, decision string, kept_position int"
    )


def conversion_failures(spark: SparkSession, source: Source) -> DataFrame:
    """List the altitudes, lap times and dates that cleaning would silently treat as missing."""
    parsers = {"alt": whole_number, "q1": lap_millis, "race_date": month_field}
    return profiling.find_failed_conversions(
        read_table(spark, source, "raw_entries"), parsers, KEY_COLUMN
    )


def approx_category_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each string column's cardinality to identify those unsuitable for one-hot encoding."""
    raw_df = read_table(spark, source, "raw_entries")
    return profiling.estimate_distinct(raw_df, profiling.text_columns(raw_df))
