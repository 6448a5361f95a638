"""CSV layout and line-level checks for delivered entry files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, when

from rostrum.functions import csv_fields
from rostrum.sources.schemas import DELIVERED_ENTRY

FIELDS = tuple(DELIVERED_ENTRY.names)
HEADER = ",".join(FIELDS)


def is_blank() -> Column:
    return csv_fields.is_blank(col("line_text"))


def is_header() -> Column:
    return col("line_text").eqNullSafe(HEADER)


def is_well_formed() -> Column:
    """Check that a line is parsable and has the header's field count, ignoring field values."""
    return csv_fields.matches_field_patterns(col("line_text"), [None] * len(FIELDS))


def malformed_reason() -> Column:
    """Return the reason a non-blank line is malformed, or null if it is well formed."""
    is_parsable = csv_fields.is_parsable(col("line_text"))
    return when(~is_parsable, "bad_quoting").when(~is_well_formed(), "field_count")


def with_fields(lines_df: DataFrame) -> DataFrame:
    """Add each of the header's fields as an unquoted string column."""
    split_df = lines_df.withColumn(
        "_fields", csv_fields.split_raw_fields(col("line_text"))
    )
    fields = {
        name: csv_fields.unquote(get("_fields", index))
        for index, name in enumerate(FIELDS)
    }
    return split_df.withColumns(fields).drop("_fields")
