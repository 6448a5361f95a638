"""Numeric expressions that safely handle nulls, NaN, infinities and division by zero."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when


def is_finite(column: str) -> Column:
    """Check that the value is not null, NaN or infinite. The result is never null."""
    value = col(column)
    # Spark orders NaN above infinity, so one comparison rules out both.
    return value.isNotNull() & (F.abs(value.cast("double")) < math.inf)


def finite_or_null(column: str) -> Column:
    """Return the value as a double, or null if it is not finite. Normalizes -0.0 to 0.0."""
    return when(is_finite(column), col(column).cast("double") + 0.0)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
