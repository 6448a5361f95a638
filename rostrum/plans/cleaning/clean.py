"""Parse the wide table's string columns into numbers and impute missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnull

from rostrum.functions.parsing import lap_millis
from rostrum.operators.imputation import column_medians, fill_missing
from rostrum.operators.quantiles import sketch_quantiles
from rostrum.plans.entries import (
    IMPUTED_COLUMNS,
    KEY_COLUMN,
    VERSION_COLUMN,
    parse_entries,
)
from rostrum.sources.scratch import new_scratch_path
from rostrum.sources.tables import Source, publish, read_table

QUALIFYING_SESSIONS = ("q1", "q2", "q3")


def cleaned(
    raw_df: DataFrame, rank_error: float = 0.0, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert the wide table to the cleaned schema, imputing altitude and lap time with medians.

    Raises an error naming the column if either has rows but no parseable values.
    """
    parsed_df = parse_entries(raw_df, keep)
    return fill_missing(
        parsed_df, column_medians(parsed_df, IMPUTED_COLUMNS, rank_error, required=True)
    )


def clean_entries(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    file_format: str = "csv",
    rank_error: float = 0.001,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Transform the wide table into the cleaned table used for exploration and modelling.

    IDs, names, URLs, outcomes and sparse columns are dropped, except for extra features listed
    in `keep`. Altitude and lap time are parsed and imputed with medians (exact when `rank_error`
    is 0). The date is converted to a month and the finishing position to a podium label. No rows
    are dropped. The table is written to `<output>/archived_entries`.
    """
    output = output or new_scratch_path(spark, "clean")
    cleaned_df = cleaned(read_table(spark, source, "raw_entries"), rank_error, keep)
    return publish(cleaned_df, f"{output}/archived_entries", file_format)


def parse_lap_times(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the three qualifying sessions' lap times to milliseconds; malformed values become null."""
    lap_times = [
        lap_millis(name).alias(f"{name}_millsec") for name in QUALIFYING_SESSIONS
    ]
    return read_table(spark, source, "qualifying").select(
        "qualify_id", VERSION_COLUMN, *lap_times
    )


def impute_exact_medians(spark: SparkSession, source: Source) -> DataFrame:
    """Impute missing altitudes and lap times with exact medians, and flag the imputed values."""
    parsed_df = parse_entries(
        read_table(spark, source, "raw_entries"), keep=[VERSION_COLUMN]
    )
    missing_flags = [
        isnull("alt").alias("alt_missing"),
        isnull("q1_millsec").alias("q1_missing"),
    ]
    medians = column_medians(parsed_df, IMPUTED_COLUMNS, required=True)
    return fill_missing(
        parsed_df.select(KEY_COLUMN, VERSION_COLUMN, *IMPUTED_COLUMNS, *missing_flags),
        medians,
    )


def approx_medians(
    spark: SparkSession, source: Source, rank_error: float = 0.1
) -> DataFrame:
    """Estimate the median altitude and lap time in one scan, using a small quantile sketch."""
    parsed_df = parse_entries(read_table(spark, source, "raw_entries"))
    return sketch_quantiles(parsed_df, IMPUTED_COLUMNS, [0.5], rank_error).select(
        "column_name",
        col("value_count").alias("parsed_rows"),
        col("missing_count").alias("missing_rows"),
        get("quantiles", 0).alias("median_value"),
    )
