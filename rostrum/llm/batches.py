"""Apply Python functions to Arrow batches in chunks of bounded size."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

# Text uses tens of times more memory once converted to Python objects or index arrays.
CHUNK_BYTES = 2**20
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_TYPES = (pa.string(), pa.binary(), pa.large_string(), pa.large_binary())


def _set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few chunks, unless the session already configures a batch size.

    The JVM and Python buffers are off-heap and stay as large as the largest batch.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, 4 * CHUNK_BYTES)


def iter_chunks(columns: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    """Yield column slices with about `CHUNK_BYTES` of text each. Oversized rows are not split."""
    row_sizes = np.ones(len(columns[0]), np.int64)
    for column in columns:
        if column.type in TEXT_TYPES:
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff(np.cumsum(row_sizes) // CHUNK_BYTES, prepend=-1))
    for start, stop in pairwise([*starts, len(row_sizes)]):
        yield [column[start:stop] for column in columns]


def make_batch_udf(
    batch_fn_factory: Callable[[], Callable], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF with the DDL type `return_type`.

    Each task calls `batch_fn_factory` once. The function it returns takes one Arrow array per
    argument and returns an array or list with one value per row.
    """
    _set_default_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = batch_fn_factory()
        for batch in batches:
            for chunk in iter_chunks(batch if isinstance(batch, tuple) else [batch]):
                yield pa.array(batch_fn(*chunk), arrow_type)

    # Mark as nondeterministic so predicate pushdown on the result does not evaluate the UDF twice.
    return arrow_udf(process_batches, spark_type).asNondeterministic()


def make_row_udf(row_fn: Callable, return_type: str) -> Callable[..., Column]:
    """Create a UDF with `make_batch_udf` that applies `row_fn` to each row's Python values."""

    def apply_to_rows(*columns: pa.Array) -> list:
        return list(map(row_fn, *(column.to_pylist() for column in columns)))

    return make_batch_udf(lambda: apply_to_rows, return_type)


def map_rows(
    df: DataFrame,
    partition_fn: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each partition's rows through a generator whose output matches the DDL `schema`."""
    _set_default_batch_size(df.sparkSession)
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for chunk in iter_chunks(batch.columns):
                yield from zip(*(column.to_pylist() for column in chunk))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in partition_fn(iter_rows(batches)):
            buffer.append(row)
            buffer_bytes += sum(map(sys.getsizeof, row))
            if buffer_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(process_batches, schema)
