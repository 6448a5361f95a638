"""Maintain category counts incrementally as entries are added or corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rostrum.operators.frequencies import count_labels_by_category
from rostrum.plans.entries import (
    CATEGORICAL_COLUMNS,
    KEY_COLUMN,
    VERSION_COLUMN,
    is_podium,
)
from rostrum.sources.keyed_table import KeyedTable
from rostrum.sources.tables import Source
from rostrum.streaming.runner import TriggerConfig, StreamJob
from rostrum.streaming.sinks import RunningTotals

GROUP_COLUMNS = ("column_name", "category")


def stream_frequency_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain running entry and podium counts per nationality and host country.

    Only the latest version of each entry is counted. Streaming aggregations cannot retract rows, so
    each batch is compared with the versions already counted: new versions are added and superseded
    ones are subtracted. The counts are published to `<output>/category_counts`.
    """
    job = StreamJob(spark, "frequency-report", output, pace)
    columns = [KEY_COLUMN, VERSION_COLUMN, *CATEGORICAL_COLUMNS, "race_position_order"]
    entries_df = job.read(source, "raw_entries").select(*columns)
    state_table = KeyedTable(
        spark,
        f"{job.output}/counted_entries",
        entries_df.schema,
        KEY_COLUMN,
        VERSION_COLUMN,
    )
    counts_table = RunningTotals(
        spark,
        f"{job.output}/category_counts",
        _compute_signed_counts(entries_df, 1).schema,
        GROUP_COLUMNS,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Write the counts first. After a failure between the writes, the replayed batch yields the
        # same changes and the counts table skips them. The reverse order would lose the changes.
        changes = state_table.changes(batch_df)
        counts_table.add(
            [
                _compute_signed_counts(changes.added, 1),
                _compute_signed_counts(changes.replaced, -1),
            ],
            batch_id,
        )
        state_table.apply(changes)

    job.run(entries_df, process_batch)
    return counts_table.read()


def _compute_signed_counts(entries_df: DataFrame, sign: int) -> DataFrame:
    return count_labels_by_category(
        entries_df, CATEGORICAL_COLUMNS, is_podium()
    ).select(
        *GROUP_COLUMNS,
        (sign * col("entries")).alias("entries"),
        (sign * col("positives")).alias("podiums"),
    )
