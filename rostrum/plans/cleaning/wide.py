"""Clean an export with a column denylist, so that unrecognised columns become features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType, StructField

from rostrum.functions.numbers import is_finite
from rostrum.functions.parsing import (
    decimal_number,
    lap_millis,
    month_field,
    whole_number,
)
from rostrum.operators.imputation import column_medians, fill_missing
from rostrum.operators.profiling import plan_column_pruning
from rostrum.operators.reshaping import stack_columns
from rostrum.plans.entries import KEY_COLUMN, LABEL_COLUMN, VERSION_COLUMN, podium_label
from rostrum.sources.scratch import new_scratch_path
from rostrum.sources.tables import Source, publish, read_table

# IDs, URLs, names, and values that are only known after the race.
DROPPED_COLUMN_PATTERNS = (
    "*_id",
    "*_url",
    "*_ref",
    "*name",
    "dob",
    "points",
    "status_text",
    VERSION_COLUMN,
)

PARSERS = {"lap_time": lap_millis, "whole": whole_number, "decimal": decimal_number}
PARSER_BY_COLUMN_PATTERN = {
    "q[123]": "lap_time",
    "fastest_lap_time": "lap_time",
    "fastest_lap*": "decimal",
    "driver_number": "decimal",
    "alt": "whole",
}


def _clean_column(
    name: str, field: StructField, parse: Mapping[str, str]
) -> tuple[str, Column]:
    """Return the output name and expression for source column `name`, stored in `field`."""
    if name == "race_position_order":
        return LABEL_COLUMN, podium_label(field.name)
    if name == "race_date":
        return "race_month", month_field(field.name)
    if isinstance(field.dataType, NumericType):
        return name, col(field.name)
    parser = next(
        (parser for pattern, parser in parse.items() if fnmatchcase(name, pattern)),
        None,
    )
    if parser is None:
        return name, col(field.name).cast("string")
    return f"{name}_millsec" if parser == "lap_time" else name, PARSERS[parser](
        field.name
    )


def clean_wide_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    drop: Sequence[str] = DROPPED_COLUMN_PATTERNS,
    parse: Mapping[str, str] = PARSER_BY_COLUMN_PATTERN,
    rank_error: float = 0.001,
) -> DataFrame:
    """Drop denylisted and sparse columns, keep the rest, and parse and impute numeric columns.

    `drop` lists glob patterns for column names, and `parse` maps such patterns to `lap_time`,
    `whole` or `decimal`; the first match applies. Missing numeric values are imputed with the
    column median. The table is written as CSV to `<output>/cleaned_export`. The result has one row
    per cell, with the version of its source entry and whether the value was imputed.
    """
    if not PARSERS.keys() >= set(parse.values()):
        raise ValueError(f"a column is parsed as one of {list(PARSERS)}")
    output = output or new_scratch_path(spark, "clean-export")
    raw_df = read_table(spark, source, "raw_entries")
    # Use positional aliases from here on, so that arbitrary source column names are safe.
    source_names = {
        f"c{position}": name for position, name in enumerate(raw_df.columns)
    }
    wide_df = raw_df.toDF(*source_names)
    candidate_columns = [
        alias
        for alias, name in source_names.items()
        if not any(fnmatchcase(name, pattern) for pattern in drop)
    ]
    output_columns = {
        alias: _clean_column(source_names[alias], wide_df.schema[alias], parse)
        for alias, decision in plan_column_pruning(wide_df, candidate_columns).items()
        if decision == "kept"
    }
    id_columns = {
        name: col(alias)
        for alias, name in source_names.items()
        if name in (KEY_COLUMN, VERSION_COLUMN)
    }
    parsed_df = wide_df.withColumns(
        id_columns | {alias: expr for alias, (_, expr) in output_columns.items()}
    )
    numeric_columns = [
        alias
        for alias in output_columns
        if isinstance(parsed_df.schema[alias].dataType, NumericType)
    ]
    flagged_df = parsed_df.withColumns(
        {f"{alias}_missing": ~is_finite(alias) for alias in numeric_columns}
    )
    imputed_df = fill_missing(
        flagged_df, column_medians(parsed_df, numeric_columns, rank_error)
    )
    cleaned_df = imputed_df.select(
        *[col(alias).alias(name) for alias, (name, _) in output_columns.items()]
    )
    publish(cleaned_df, f"{output}/cleaned_export", "csv")

    def build_cell_fields(alias: str) -> list[Column]:
        number_value = lit(None)
        text_value = col(alias)
        was_missing = lit(False)
        if alias in numeric_columns:
            number_value = col(alias)
            text_value = lit(None)
            was_missing = col(f"{alias}_missing")
        return [
            number_value.cast("double").alias("number_value"),
            text_value.cast("string").alias("text_value"),
            was_missing.alias("was_missing"),
        ]

    return imputed_df.select(
        *id_columns,
        stack_columns(
            {
                name: build_cell_fields(alias)
                for alias, (name, _) in output_columns.items()
            }
        ),
    )
