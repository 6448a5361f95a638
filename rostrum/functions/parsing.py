"""Parse exported strings as numbers, ignoring surrounding spaces. Malformed values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, substring_index, when

# Sentinel for missing values in the exports.
MISSING_MARKER = "\\N"

_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
_LAP_TIME_PATTERN = r"\A *[0-9]{1,4}:[0-9]{1,4}\.[0-9]{1,4} *\z"
_NUMERIC_SECOND_FIELD_PATTERN = r"\A[^-]*+-[0-9]{1,9}(?:-| *\z)"


def _split_part(text: Column, separator: str, position: int) -> Column:
    return substring_index(substring_index(text, separator, position), separator, -1)


def is_missing_marker(column: str) -> Column:
    return col(column).eqNullSafe(MISSING_MARKER)


def whole_number(column: str) -> Column:
    """Parse a signed decimal as a 32-bit integer, truncating toward zero: `-3.9` becomes -3."""
    text = col(column)
    return when(text.rlike(_DECIMAL_PATTERN), _split_part(text, ".", 1).try_cast("int"))


def decimal_number(column: str) -> Column:
    """Parse a signed decimal as a double. Exponents, units and words like `NaN` are malformed."""
    text = col(column)
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def lap_millis(column: str) -> Column:
    """Convert a lap time in `m:s.f` format to milliseconds.

    `f` is a count of milliseconds, not a decimal fraction: `1:26.572` is 86572, `1:26.5` is 86005.
    """
    text = col(column)
    minutes = _split_part(text, ":", 1).try_cast("bigint")
    seconds = _split_part(_split_part(text, ".", 1), ":", 2).try_cast("bigint")
    millis = _split_part(text, ".", 2).try_cast("bigint")
    return when(
        text.rlike(_LAP_TIME_PATTERN), minutes * 60_000 + seconds * 1_000 + millis
    )


def month_field(column: str) -> Column:
    """Extract a date's second dash-separated field as an integer, without validating the date."""
    text = col(column)
    return when(
        text.rlike(_NUMERIC_SECOND_FIELD_PATTERN),
        _split_part(text, "-", 2).try_cast("int"),
    )
