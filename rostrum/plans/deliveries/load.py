"""Load delivered CSV lines into a typed table."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, when

from rostrum.concurrency import run_concurrently
from rostrum.functions import csv_fields
from rostrum.functions.parsing import MISSING_MARKER
from rostrum.plans.deliveries import layout
from rostrum.sources.schemas import DELIVERED_ENTRY
from rostrum.sources.scratch import new_scratch_path
from rostrum.sources.tables import Source, publish, read_table

_OR_MISSING = f"|{re.escape(MISSING_MARKER)}|"
_SMALL_NUMBER = "-?[0-9]{1,9}"

# Validation patterns for the typed fields. Other fields remain strings and are not validated.
FIELD_PATTERNS = {
    "result_id": "[0-9]{1,18}",
    "race_year": _SMALL_NUMBER + _OR_MISSING,
    "grid": _SMALL_NUMBER + _OR_MISSING,
    "points": _SMALL_NUMBER + r"(?:\.[0-9]++)?" + _OR_MISSING,
    "race_position_order": _SMALL_NUMBER + _OR_MISSING,
}


def validate_lines(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid lines as typed rows, and the rejected lines with a `reason`.

    Blank and header lines are excluded from both. A single regex validates each whole line, so only
    valid lines are cast and only rejected lines are checked field by field.
    """
    patterns = [FIELD_PATTERNS.get(name) for name in layout.FIELDS]
    is_valid = csv_fields.matches_field_patterns(col("line_text"), patterns)
    data_lines_df = lines_df.filter(~layout.is_blank() & ~layout.is_header())

    typed_columns = [
        when(~col(field.name).isin("", MISSING_MARKER), col(field.name))
        .cast(field.dataType)
        .alias(field.name)
        for field in DELIVERED_ENTRY
    ]
    valid_df = layout.with_fields(data_lines_df.filter(is_valid)).select(
        "line_id", *typed_columns
    )

    field_errors = [
        when(~col(name).rlike(rf"\A(?:{pattern})\z"), f"bad_{name}")
        for name, pattern in FIELD_PATTERNS.items()
    ]
    reason = coalesce(layout.malformed_reason(), *field_errors).alias("reason")
    rejected_df = layout.with_fields(data_lines_df.filter(~is_valid)).select(
        *lines_df.columns, reason
    )
    return valid_df, rejected_df


def csv_load_entries(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load delivered CSV lines with the declared schema, quarantining invalid lines.

    Valid rows go to `<output>/delivered_entries`, with empty fields and missing-value markers as
    null. Rejected lines go to `<output>/rejected_lines` with their file, line number, text and
    reason. Blank and header lines are skipped. The job fails unless the valid, rejected and skipped
    counts add up to the input count.
    """
    output = output or new_scratch_path(spark, "csv-load")
    lines_df = read_table(spark, source, "entry_lines")
    valid_df, rejected_df = validate_lines(lines_df)
    loaded_df, quarantined_df, (total_count, skipped_count) = run_concurrently(
        spark,
        [
            lambda: publish(valid_df, f"{output}/delivered_entries"),
            lambda: publish(rejected_df, f"{output}/rejected_lines"),
            lines_df.agg(
                count("*"), count_if(layout.is_blank() | layout.is_header())
            ).first,
        ],
    )
    written_count = loaded_df.select().union(quarantined_df.select()).count()
    if written_count + skipped_count != total_count:
        raise RuntimeError(
            f"of {total_count} lines, {written_count} were written and {skipped_count} skipped"
        )
    return loaded_df
