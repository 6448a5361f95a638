"""Type inference and casting for columns that were read as strings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bool_and, count, count_if, floor, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    TimestampType,
)

from rostrum.functions.parsing import MISSING_MARKER
from rostrum.operators.reshaping import column_named
from rostrum.sources.schemas import SchemaError

# The regex that values of each inferable type must match, narrowest type first.
TYPE_PATTERNS = {
    IntegerType(): r"[+-]?\d+",
    LongType(): r"[+-]?\d+",
    DoubleType(): r"[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:inf|infinity))|NaN",
    BooleanType(): r"(?i:true|false)",
    DateType(): r"\d{4}-\d\d-\d\d",
    TimestampType(): r"\d{4}-\d\d-\d\d(?:[ T].+)?",
}
# A sample of this size usually confirms that every column can be cast, avoiding a full scan.
SAMPLE_ROWS = 1000


def try_cast_text(column: Column, data_type: DataType) -> Column:
    """Cast a string column, returning null on failure. Integer types accept `3.0` and `1e3`."""
    if not isinstance(data_type, IntegralType):
        return column.try_cast(data_type)
    as_decimal = column.try_cast("decimal(38, 18)")
    as_integer = when(as_decimal == floor(as_decimal), as_decimal.try_cast(data_type))
    return when(column.rlike("[.eE]"), as_integer).otherwise(column.try_cast(data_type))


def cast_columns(raw_df: DataFrame, types: Mapping[str, DataType]) -> DataFrame:
    casts = [
        try_cast_text(column_named(name), types[name]).alias(name)
        for name in raw_df.columns
    ]
    return raw_df.select(*casts)


def infer_types(
    raw_df: DataFrame,
    columns: Sequence[str],
    candidates: Sequence[DataType] = tuple(TYPE_PATTERNS),
) -> dict[str, DataType]:
    """Infer each column's type: the first candidate matching all non-empty values, else string."""
    if not columns:
        return {}

    def all_values_match(name: str, data_type: DataType) -> Column:
        value = column_named(name)
        is_match = (
            value.rlike(rf"\A(?:{TYPE_PATTERNS[data_type]})\z")
            & try_cast_text(value, data_type).isNotNull()
        )
        return bool_and(when(value != "", is_match))

    checks = [
        array(*[all_values_match(name, data_type) for data_type in candidates])
        for name in columns
    ]
    results = raw_df.agg(*checks).first()
    return {
        name: next(
            (data_type for data_type, is_match in zip(candidates, matches) if is_match),
            StringType(),
        )
        for name, matches in zip(columns, results)
    }


def validate_casts(raw_df: DataFrame, types: Mapping[str, DataType]) -> None:
    """Raise `SchemaError` if casting would turn every value of a non-empty column into null."""

    def find_uncastable_columns(
        df: DataFrame, columns: Sequence[str]
    ) -> dict[str, int]:
        """Map each column with no castable value to its count of non-missing values."""
        count_exprs = [
            array(
                count(try_cast_text(column_named(name), types[name])),
                count_if(~column_named(name).isin("", MISSING_MARKER)),
            )
            for name in columns
        ]
        counts = df.agg(*count_exprs).first() if columns else []
        return {
            name: value_count
            for name, (valid_count, value_count) in zip(columns, counts)
            if not valid_count
        }

    typed_columns = [name for name in raw_df.columns if types[name] != StringType()]
    columns_to_recheck = list(
        find_uncastable_columns(raw_df.coalesce(1).limit(SAMPLE_ROWS), typed_columns)
    )
    errors = [
        f"none of the {value_count} values of column {name} is {types[name].simpleString()}"
        for name, value_count in find_uncastable_columns(
            raw_df, columns_to_recheck
        ).items()
        if value_count
    ]
    if errors:
        raise SchemaError("; ".join(errors))
