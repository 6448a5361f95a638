"""Streaming ingestion of CSV deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from rostrum.concurrency import run_concurrently
from rostrum.plans.deliveries import layout
from rostrum.sources.tables import Source
from rostrum.streaming.runner import TriggerConfig, StreamJob
from rostrum.streaming.sinks import AppendTable

LINE_KINDS = ("blank", "header", "accepted", "rejected")
LINEAGE_COLUMNS = ("line_id", "file_name", "line_no")


def stream_csv_ingest(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest well-formed CSV lines, quarantine malformed ones, and return line counts per file.

    Only line structure is validated, not field values. Under `output`, lines are appended to
    `accepted_lines` and `quarantined_lines`, and each batch's per-file counts to `line_tallies`,
    so the cost of a batch does not grow with the number of files already processed.
    """
    job = StreamJob(spark, "csv-ingest", output, pace)
    lines_df = job.read(source, "entry_lines").withColumn("kind", _classify_line())
    accepted_table = AppendTable(
        spark, f"{job.output}/accepted_lines", _select_accepted_lines(lines_df).schema
    )
    quarantine_table = AppendTable(
        spark,
        f"{job.output}/quarantined_lines",
        _select_rejected_lines(lines_df).schema,
    )
    counts_table = AppendTable(
        spark, f"{job.output}/line_tallies", _count_lines_by_file(lines_df).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        writes = [
            lambda: accepted_table.append(_select_accepted_lines(batch_df), batch_id),
            lambda: quarantine_table.append(_select_rejected_lines(batch_df), batch_id),
            lambda: counts_table.append(_count_lines_by_file(batch_df), batch_id),
        ]
        batch_df.persist()
        try:
            run_concurrently(spark, writes)
        finally:
            batch_df.unpersist()

    job.run(lines_df, process_batch)
    sum_exprs = [F.sum(f"{kind}_lines").alias(f"{kind}_lines") for kind in LINE_KINDS]
    return counts_table.read().groupBy("file_name").agg(*sum_exprs)


def _classify_line() -> Column:
    return (
        when(layout.is_blank(), "blank")
        .when(layout.is_header(), "header")
        .when(layout.is_well_formed(), "accepted")
        .otherwise("rejected")
    )


def _select_accepted_lines(lines_df: DataFrame) -> DataFrame:
    return layout.with_fields(lines_df.filter("kind = 'accepted'")).select(
        *LINEAGE_COLUMNS, *layout.FIELDS
    )


def _select_rejected_lines(lines_df: DataFrame) -> DataFrame:
    reason = layout.malformed_reason().alias("reason")
    return lines_df.filter("kind = 'rejected'").select(
        *LINEAGE_COLUMNS, "line_text", reason
    )


def _count_lines_by_file(lines_df: DataFrame) -> DataFrame:
    count_exprs = [
        count_if(col("kind") == kind).alias(f"{kind}_lines") for kind in LINE_KINDS
    ]
    return lines_df.groupBy("file_name").agg(*count_exprs)
