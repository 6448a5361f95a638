"""Read and write CSV files with a header, using a lossless dialect.

Quoting follows RFC 4180: embedded quotes are doubled and backslashes are literal. Null is an empty
field and the empty string is `""`, so `\\N` is an ordinary value.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    col,
    concat,
    expr,
    format_string,
    lead,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    row_number,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from rostrum.functions.csv_fields import is_parsable
from rostrum.operators.conversion import validate_casts, infer_types, cast_columns
from rostrum.operators.reshaping import column_named

CSV_DIALECT_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # Defaults to the NUL character, which would then be stripped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
}
LINE_END = "\n"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Multiline CSV files are not splittable, so each is read by a single task.
MAX_ROWS_PER_FILE = 2_000_000

QUOTING_ERROR_HINT = (
    "repair it, or say with csv_multi_line whether fields may hold line breaks"
)


def read_options(multi_line: bool = True) -> dict[str, object]:
    # Spark reads both an empty field and any field equal to nullValue as null. Using a sentinel
    # that appears in no file preserves quoted empty fields as empty strings.
    null_sentinel = uuid.uuid4().hex
    return {
        **CSV_DIALECT_OPTIONS,
        "multiLine": multi_line,
        "nullValue": null_sentinel,
        "enforceSchema": False,
    }


def _create_reader(spark: SparkSession, multi_line: bool = True) -> DataFrameReader:
    return spark.read.options(**read_options(multi_line))


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new folder of CSV files, each with a header and no index column."""
    df.write.options(
        **CSV_DIALECT_OPTIONS,
        lineSep=LINE_END,
        nullValue="",
        emptyValue='""',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat=TIMESTAMP_FORMAT,
        maxRecordsPerFile=MAX_ROWS_PER_FILE,
    ).csv(path)


def read_written_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`, failing if a header or value does not match `schema`."""
    return (
        _create_reader(spark)
        .options(lineSep=LINE_END, mode="FAILFAST")
        .schema(schema)
        .csv(path)
    )


def _find_multiline_files(lines_df: DataFrame, num_columns: int) -> list[str]:
    """Return the paths of files with multiline quoted fields, as opposed to just unmatched quotes.

    Both produce lines with an odd number of quotes. For multiline fields these lines come in pairs:
    the first lacks only a closing quote and the second only an opening quote. Two unmatched quotes
    can resemble such a pair, but each line then has enough commas to be a complete row.
    """
    line, quote = col("value"), lit('"')
    unbalanced_df = lines_df.filter(regexp_count(line, quote) % 2 == 1).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("order"),
        is_parsable(concat(line, quote)).alias("opens"),
        is_parsable(concat(quote, line)).alias("closes"),
        (regexp_count(line, lit(",")) >= max(1, num_columns - 1)).alias("is_row"),
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start", "order")
    has_unmatched_quotes = expr(
        "2 * count_if(pairs AND n % 2 = 1 AND NOT are_rows) < count(*)"
    )
    multiline_files = (
        unbalanced_df.withColumn(
            "pairs", col("opens") & lead("closes").over(file_window)
        )
        .withColumn("are_rows", col("is_row") & lead("is_row").over(file_window))
        .withColumn("n", row_number().over(file_window))
        .groupBy("file_path")
        .agg(
            bool_or("pairs").alias("has_pairs"),
            has_unmatched_quotes.alias("has_strays"),
        )
        .filter("has_pairs")
        .collect()
    )
    if ambiguous_paths := [
        file.file_path for file in multiline_files if file.has_strays
    ]:
        raise ValueError(
            f"{ambiguous_paths[0]} has stray quotes that may swallow rows; {QUOTING_ERROR_HINT}"
        )
    return [file.file_path for file in multiline_files]


def read_csv_text(
    spark: SparkSession,
    path: str,
    multi_line: bool | None = None,
    file_filter: Column | None = None,
) -> DataFrame:
    """Read external CSV files with all columns as strings, applying `file_filter` to `_metadata`.

    Spark can split a large file across tasks only if no field contains a line break. If
    `multi_line` is None, a plain text scan detects this per file. An unmatched quote corrupts at
    most its own line; files where that cannot be determined raise an error.
    """
    file_filter = lit(True) if file_filter is None else file_filter
    raw_df = _create_reader(spark, bool(multi_line)).csv(path).filter(file_filter)
    if multi_line is not None:
        return raw_df
    multiline_paths = _find_multiline_files(
        spark.read.text(path).filter(file_filter), len(raw_df.columns)
    )
    if not multiline_paths:
        return raw_df
    is_multiline = col("_metadata.file_path").isin(multiline_paths)
    return raw_df.filter(~is_multiline).union(
        _create_reader(spark).schema(raw_df.schema).csv(path).filter(is_multiline)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    declared_types: Mapping[str, DataType] | None = None,
    multi_line: bool | None = None,
    file_filter: Column | None = None,
) -> DataFrame:
    """Read files with `read_csv_text` and cast columns to `declared_types` by header name.

    Values that cannot be cast become null, and an error is raised if no value in a column can be
    cast. Types are inferred only for undeclared columns, which costs an extra scan.
    """
    raw_df, declared_types = (
        read_csv_text(spark, path, multi_line, file_filter),
        declared_types or {},
    )
    undeclared_columns = [name for name in raw_df.columns if name not in declared_types]
    types = {**declared_types, **infer_types(raw_df, undeclared_columns)}
    validate_casts(raw_df, types)
    return cast_columns(raw_df, types)


def stream_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    multi_line: bool | None,
    **options: object,
) -> DataFrame:
    """Stream external CSV files whose headers match the columns of `schema`.

    Future files cannot be scanned in advance, so multiline fields are allowed unless `multi_line`
    is False. If it is None, the stream fails when an unclosed quote consumes subsequent rows.
    """
    options |= read_options(multi_line is not False)
    if multi_line is None:
        options["unescapedQuoteHandling"] = "RAISE_ERROR"
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    raw_df = spark.readStream.schema(string_schema).options(**options).csv(path)
    if multi_line is None:
        row_pattern = rf"[\r\n](?:[^\r\n,]*+,){{{len(schema) - 1}}}"
        embedded_row_flags = array(
            *[column_named(name).rlike(row_pattern) for name in schema.names]
        )
        error_template = f"%s has an unclosed quote; {QUOTING_ERROR_HINT}"
        error_message = format_string(error_template, "_metadata.file_path")
        raw_df = raw_df.filter(
            when(array_max(embedded_row_flags), raise_error(error_message)).otherwise(
                True
            )
        )
    return cast_columns(raw_df, {field.name: field.dataType for field in schema})
