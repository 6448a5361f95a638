"""Monitor data quality and model quality. Both results grow with time span, not row count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_from_unix_date, floor, unix_seconds, window

from rostrum.functions.confusion import weighted_metrics
from rostrum.operators.metrics import confusion_matrix
from rostrum.operators.profiling import is_too_sparse, count_missing_values
from rostrum.plans.entries import VERSION_COLUMN
from rostrum.plans.evaluation.log import MODEL_COLUMN, has_classes, rename_for_metrics
from rostrum.sources.tables import Source, publish
from rostrum.streaming.runner import TriggerConfig, StreamJob
from rostrum.streaming.sinks import HistoryTable, RunningTotals, read_current

# Candidate features that can contain missing-value markers.
MONITORED_COLUMNS = (
    "alt",
    "q1",
    "q2",
    "q3",
    "driver_number",
    "fp1_time",
    "fp2_time",
    "fp3_time",
    "quali_time",
    "sprint_time",
)
SECONDS_PER_DAY = 86_400
WINDOW_KEY_COLUMNS = (MODEL_COLUMN, "window_start")


def stream_missing_marker_monitor(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Flag columns with more than 30% missing-value markers, per UTC publication date.

    Rows are not deduplicated. The result is published to `<output>/marker_shares` after each batch.
    """
    job = StreamJob(spark, "marker-monitor", output, pace)
    # Derive the date from epoch seconds so it is independent of the session time zone.
    utc_date = date_from_unix_date(
        floor(unix_seconds(VERSION_COLUMN) / SECONDS_PER_DAY).cast("int")
    )
    monitored_df = job.read(source, "raw_entries").select(
        utc_date.alias("published_day"), *MONITORED_COLUMNS
    )
    stats_df = count_missing_values(monitored_df, by=["published_day"]).drop(
        "null_values"
    )
    stats_df = stats_df.withColumn("too_sparse", is_too_sparse())
    table_path = f"{job.output}/marker_shares"
    job.run(
        stats_df,
        lambda totals_df, batch_id: publish(totals_df, table_path, batch=batch_id),
        mode="complete",
    )
    return read_current(spark, table_path, stats_df.schema)


def stream_model_metrics(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track each model's accuracy, precision and F1 over four-week windows that slide weekly.

    Predictions are deduplicated. Per-window confusion matrices are published to
    `<output>/window_confusion` after each batch, and the metrics are derived from them.
    """
    job = StreamJob(spark, "model-metrics", output, pace)
    predictions_df = rename_for_metrics(job.read(source, "prediction_log")).filter(
        has_classes()
    )
    predictions_df = predictions_df.select(
        "prediction_id", MODEL_COLUMN, "scored_at", "label", "prediction"
    )
    output_dir = job.output
    history_table = HistoryTable(
        spark,
        f"{output_dir}/seen_predictions",
        predictions_df.schema,
        "prediction_id",
        "scored_at",
    )
    counts_table = RunningTotals(
        spark,
        f"{output_dir}/window_confusion",
        _compute_windowed_confusion_matrix(predictions_df).schema,
        WINDOW_KEY_COLUMNS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_table.add(batch_df, batch_id)
        counts_table.add(
            [_compute_windowed_confusion_matrix(history_table.read_batch(batch_id))],
            batch_id,
        )

    job.run(predictions_df, process_batch)
    metrics_df = counts_table.read().withColumns(weighted_metrics())
    return metrics_df.select(
        *WINDOW_KEY_COLUMNS,
        "predictions",
        "accuracy",
        "weighted_precision",
        "weighted_f1",
    )


def _compute_windowed_confusion_matrix(predictions_df: DataFrame) -> DataFrame:
    windowed_df = predictions_df.withColumn(
        "window_start", window("scored_at", "28 days", "7 days").start
    )
    return confusion_matrix(windowed_df, WINDOW_KEY_COLUMNS)
