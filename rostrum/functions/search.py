"""Look up values in constant arrays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_remove, get, lit, split, when


def constant_array(values: Sequence[float], element_type: str = "long") -> Column:
    """Build a constant numeric array, avoiding the per-element JVM calls that `lit` would make."""
    elements = split(lit(",".join(map(repr, values))), ",")
    return array_remove(elements, "").cast(f"array<{element_type}>")


def find_range_index(key: Column, boundaries: Sequence[int]) -> Column:
    """Count the sorted integer `boundaries` less than or equal to `key`, using binary search."""
    boundary_array = constant_array(boundaries)
    strides = [2**power for power in range(len(boundaries).bit_length(), -1, -1)]

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(boundary_array, index + stride - 1) <= key, index + stride
        ).otherwise(index)

    return aggregate(lit(strides), lit(0), advance)
