"""Strict validation of individual CSV lines.

Spark's CSV reader silently repairs malformed quoting, which ingestion checks need to report. Here a
line is parsable only if each field either contains no commas or double quotes, or is fully
double-quoted with inner quotes doubled. Every unbounded quantifier in the patterns is possessive,
so matching takes linear time and constant stack space regardless of line length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    getbit,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    when,
)

_FIELD_PATTERN = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^,"]*+)'

# Candidate types for schema inference, narrowest first. The fallback is string.
INFERRED_TYPES = ("int", "bigint", "double", "date")


def is_blank(line: Column) -> Column:
    return line.isNull() | (line == "")


def is_parsable(line: Column) -> Column:
    return line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def matches_field_patterns(line: Column, patterns: Sequence[str | None]) -> Column:
    """Check that the line has exactly one matching field per pattern, quoted or unquoted.

    `None` matches any field. A pattern must not match commas or double quotes.
    """
    parts = [
        _FIELD_PATTERN if pattern is None else f'(?:"(?:{pattern})"|{pattern})'
        for pattern in patterns
    ]
    return line.rlike(rf"\A{','.join(parts)}\z")


def split_raw_fields(line: Column) -> Column:
    """Split a parsable line into fields, preserving their quotes."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(line.contains('"'), raw_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def field_count(line: Column) -> Column:
    """Return the number of fields, or null for a blank or malformed line."""
    return when(~is_blank(line) & is_parsable(line), size(split_raw_fields(line)))


def compatible_type_mask(value: Column) -> Column:
    """Return a bitmask of the `INFERRED_TYPES` compatible with the value.

    An empty string is compatible with every type. Aggregating with `bit_and` gives the types
    compatible with all values in a column.
    """

    def type_mask(*type_names: str) -> Column:
        return lit(sum(1 << INFERRED_TYPES.index(name) for name in type_names))

    def can_cast_to(type_name: str) -> Column:
        return value.try_cast(type_name).isNotNull()

    # Range-check as bigint to avoid a slow, failing int cast for every large identifier.
    fits_int = value.try_cast("bigint").between(-(2**31), 2**31 - 1)
    integer_mask = (
        when(fits_int, type_mask("int", "bigint", "double"))
        .when(can_cast_to("bigint"), type_mask("bigint", "double"))
        .otherwise(type_mask("double"))
    )
    return (
        when(value == "", type_mask(*INFERRED_TYPES))
        .when(value.rlike(r"\A-?[0-9]++\z"), integer_mask)
        .when(value.rlike(r"\A-?[0-9]++\.[0-9]++\z"), type_mask("double"))
        .when(
            value.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & can_cast_to("date"),
            type_mask("date"),
        )
        .otherwise(type_mask())
    )


def narrowest_type(mask: Column) -> Column:
    """Return the name of the narrowest type in a `compatible_type_mask`, or `string` if none."""
    candidates = [
        when(getbit(mask, lit(bit)) == 1, name)
        for bit, name in enumerate(INFERRED_TYPES)
    ]
    return coalesce(*candidates, lit("string"))
