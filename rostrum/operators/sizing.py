"""Estimate DataFrame sizes without scanning large tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    lit,
    map_keys,
    map_values,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

# Fixed in-memory size of each field or array element, excluding variable-length data.
VALUE_BYTES = 8


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, which is the total file size of a stored or staged table."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's in-memory size, including nested data."""
    payload_bytes = zero = lit(0).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            zero,
        )
    elif isinstance(data_type, MapType):
        key_bytes = _estimate_value_bytes(map_keys(value), ArrayType(data_type.keyType))
        payload_bytes = key_bytes + _estimate_value_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        payload_bytes = VALUE_BYTES * array_size(value).cast("long")
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            zero,
            lambda acc, element: acc
            + _estimate_value_bytes(element, data_type.elementType),
        )
    return VALUE_BYTES + coalesce(payload_bytes, zero)


def _measure_bytes(df: DataFrame) -> int:
    struct_df = df.select(struct("*").alias("row"))
    ((total_bytes,),) = struct_df.agg(
        F.sum(_estimate_value_bytes(col("row"), df.schema))
    ).collect()
    return total_bytes or 0


def would_auto_broadcast(df: DataFrame) -> bool:
    """Return whether the planner would broadcast `df` without a hint."""
    return estimated_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether `frame` is within the session's `spark.sql.autoBroadcastJoinThreshold`.

    Values that are much alike take far more memory than their files suggest, so a table that
    `looks_small` is also read and measured.
    """
    return would_auto_broadcast(df) and _measure_bytes(df) <= _get_broadcast_threshold(
        df.sparkSession
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
