"""Start a streaming query and wait for it to terminate."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rostrum.sources.scratch import new_scratch_path, scratch_scope
from rostrum.sources.tables import Source, stream_table


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    By default the query processes all available files in batches of `batch_bytes` and terminates.
    With an `interval` such as `"1 minute"`, it polls for new files until it is stopped.
    """

    batch_bytes: int = 64 * 2**30
    interval: str | None = None


class StreamJob:
    """One run of the streaming job `name`, with its checkpoint and tables stored under `output`."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output: str | None,
        trigger_config: TriggerConfig,
    ) -> None:
        self.spark = spark
        self.output = output or new_scratch_path(spark, name)
        self.checkpoint = f"{self.output}/checkpoints/{name}"
        self.pace = trigger_config

    def read(self, source: Source, table_name: str) -> DataFrame:
        return stream_table(self.spark, source, table_name, self.pace.batch_bytes)

    def run(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> None:
        """Pass each micro-batch and its ID to `batch_handler`, which must be idempotent on replay."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                batch_handler(batch_df, batch_id)

        interval = self.pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            stream_df.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        query = writer.start(checkpointLocation=self.checkpoint)
        try:
            query.awaitTermination()
        finally:
            query.stop()
