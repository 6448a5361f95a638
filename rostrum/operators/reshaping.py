"""Reshape DataFrames between wide and long formats."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def stack_columns(fields: Mapping[str, Sequence[Column]]) -> Column:
    """Generate one row per item in `fields`: its key as `column_name`, then its aliased fields."""
    return inline(
        array(
            *[
                struct(lit(name).alias("column_name"), *exprs)
                for name, exprs in fields.items()
            ]
        )
    )


def summarise_columns(
    df: DataFrame,
    aggregations: Mapping[str, Sequence[Column]],
    group_by: Sequence[str | Column] = (),
) -> DataFrame:
    """Compute the same aliased aggregates for many columns in one scan; one row per column.

    Unpivoting happens after aggregation, which avoids exploding every input row by the column count.
    """
    structs = [
        struct(lit(name).alias("column_name"), *exprs)
        for name, exprs in aggregations.items()
    ]
    summary_df = df.groupBy(*group_by).agg(array(*structs).alias("_columns"))
    return summary_df.select("*", inline("_columns")).drop("_columns")


def unpivot_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the given string columns into `(column_name, category)` rows."""
    if not columns:
        null_string = lit(None).cast("string")
        return df.select(
            *keep, null_string.alias("column_name"), null_string.alias("category")
        ).limit(0)
    return df.unpivot(list(keep), list(columns), "column_name", "category")


def lookup_by_column_name(values: Mapping[str, Any]) -> Column:
    """Map each row's `column_name` to the corresponding constant in `values`."""
    cases = [when(col("column_name") == name, value) for name, value in values.items()]
    return coalesce(*cases, lit(None))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
