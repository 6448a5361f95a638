"""Entry and podium frequencies by nationality and host country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    concat,
    create_map,
    desc,
    explode,
    isnotnull,
    lit,
    try_divide,
    when,
)

from rostrum.operators.frequencies import count_labels_by_category
from rostrum.operators.ranking import with_row_number
from rostrum.plans.entries import CATEGORICAL_COLUMNS, read_archive
from rostrum.sources.tables import Source, publish_report

PODIUM_REPORTS = ("constructor_nationality", "driver_nationality")


def frequency_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rank nationalities and host countries by entry count, and nationalities by podium count.

    Driver and constructor nationalities are ranked separately. A single scan produces the data for
    five bar charts, identified by the `report` column.
    """
    archive_df, roles = read_archive(spark, source)
    column_name = col("column_name")
    podium_count = when(column_name.isin(*PODIUM_REPORTS), col("positives"))
    counts_by_report = create_map(
        column_name, col("entries"), concat(lit("podium_"), column_name), podium_count
    )
    counts_df = (
        count_labels_by_category(archive_df, CATEGORICAL_COLUMNS, roles.is_positive())
        .select("category", explode(counts_by_report).alias("report", "entries"))
        .filter(col("entries") > 0)
    )
    sort_order = [desc("entries"), asc_nulls_last("category")]
    ranked_df = with_row_number(counts_df, "place", sort_order, within=["report"])
    report_df = ranked_df.select("report", "place", "category", "entries")
    return publish_report(report_df, output, "frequency_report")


def podium_rate_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the podium rate per category value; `lift` is its ratio to the overall rate."""
    archive_df, roles = read_archive(spark, source)
    overall_rate = archive_df.agg(avg(roles.is_positive().cast("int"))).scalar()
    podium_rate = col("positives") / col("entries")
    counts_df = count_labels_by_category(
        archive_df, CATEGORICAL_COLUMNS, roles.is_positive()
    )
    return counts_df.filter(isnotnull("category")).select(
        "column_name",
        "category",
        "entries",
        col("positives").alias("podiums"),
        podium_rate.alias("podium_rate"),
        try_divide(podium_rate, overall_rate).alias("lift"),
    )
