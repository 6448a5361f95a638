"""Report data quality issues in delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    col,
    count,
    count_if,
    lit,
    min_by,
    posexplode,
    sha2,
    unhex,
    when,
    zeroifnull,
)

from rostrum.concurrency import run_concurrently
from rostrum.functions import csv_fields
from rostrum.functions.parsing import is_missing_marker
from rostrum.operators.lookups import lookup_join
from rostrum.plans.deliveries import layout
from rostrum.sources.scratch import stage
from rostrum.sources.tables import Source, read_table


def csv_delivery_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List delivered lines that do not conform to their file's header or duplicate an earlier line.

    A file's header is its first line. A later line gets the first `problem` that applies: `blank`,
    `repeated_header`, `bad_quoting`, `field_count` or `repeated_line`.

    Each line is read once and reduced to its field count and a 128-bit digest, so no text is
    shuffled. One bulk file can hold much of the input, so partitioning by file alone would cause
    skew. Instead, headers and duplicates are found by aggregation and joined back.
    """
    line_text = col("line_text")
    digest = col("digest")
    field_count = col("field_count")
    line_hash = unhex(sha2(line_text, 256).substr(1, 32))
    summaries_df = read_table(spark, source, "entry_lines").select(
        "file_name",
        "line_no",
        when(~csv_fields.is_blank(line_text), line_hash).alias("digest"),
        csv_fields.field_count(line_text).alias("field_count"),
    )
    lines_df = stage(summaries_df, "line-summaries")
    headers_df = lines_df.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"),
        min_by(digest, "line_no").alias("header"),
        zeroifnull(min_by(field_count, "line_no")).alias("header_fields"),
    )
    duplicates_df = (
        lines_df.groupBy("file_name", "digest")
        .agg(F.min("line_no").alias("first_no"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    staged_headers_df, staged_duplicates_df = run_concurrently(
        spark,
        [
            lambda: stage(headers_df, "headers"),
            lambda: stage(duplicates_df, "repeated-lines"),
        ],
    )

    body_df = lookup_join(lines_df, staged_headers_df, ["file_name"]).filter(
        "line_no > header_no"
    )
    body_df = lookup_join(
        body_df, staged_duplicates_df, ["file_name", "digest"], "left", profile=lines_df
    )
    problem = (
        when(digest.isNull(), "blank")
        .when(digest == col("header"), "repeated_header")
        .when(field_count.isNull(), "bad_quoting")
        .when(field_count != col("header_fields"), "field_count")
        .when(col("line_no") > col("first_no"), "repeated_line")
    )
    return body_df.filter(problem.isNotNull()).select(
        "file_name", "line_no", problem.alias("problem"), field_count
    )


def csv_infer_types(spark: SparkSession, source: Source) -> DataFrame:
    """Infer the column types of each delivered file from its well-formed lines.

    The inferred type is the narrowest one compatible with all non-empty fields. The missing-value
    marker is treated as text, so `markers` shows where it alone forces a numeric column to string.
    """
    lines_df = read_table(spark, source, "entry_lines")
    exploded_fields = posexplode(csv_fields.split_raw_fields(col("line_text"))).alias(
        "position", "value"
    )
    values_df = (
        lines_df.filter(~layout.is_header() & layout.is_well_formed())
        .select("file_name", exploded_fields)
        .withColumn("value", csv_fields.unquote(col("value")))
    )
    column_stats_df = values_df.groupBy("file_name", "position").agg(
        bit_and(csv_fields.compatible_type_mask(col("value"))).alias("fitting"),
        count_if(col("value") != "").alias("filled"),
        count_if(is_missing_marker("value")).alias("markers"),
    )
    type_mask = when(col("filled") > 0, col("fitting"))
    return column_stats_df.select(
        "file_name",
        lit(list(layout.FIELDS))[col("position")].alias("column_name"),
        csv_fields.narrowest_type(type_mask).alias("inferred_type"),
        "filled",
        "markers",
    )
