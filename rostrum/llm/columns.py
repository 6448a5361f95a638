"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    shiftrightunsigned,
    translate,
    xxhash64,
    zeroifnull,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Characters that are common in markup and spam but rare in prose.
SYMBOLS = "#*$%&|<>"


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so results do not depend on the Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: Column | str) -> Column:
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("long")


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in (0, 1) that is deterministic across task retries."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2.0**52


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_name = temp_column_name()
    struct_df = df.withColumn(temp_name, struct_col)
    fields = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns(
        {field: col(temp_name)[field] for field in fields}
    ).drop(temp_name)
