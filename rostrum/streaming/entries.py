"""Clean and score entries as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rostrum.plans.cleaning.refresh import CleanedStore
from rostrum.plans.entries import KEY_COLUMN, VERSION_COLUMN, parse_entries
from rostrum.plans.modelling.scoring import (
    prepare_model_input,
    podium_chances,
    podium_model,
)
from rostrum.sources.tables import Source, read_table
from rostrum.streaming.runner import TriggerConfig, StreamJob
from rostrum.streaming.sinks import HistoryTable


def stream_clean_entries(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Clean incoming entries and upsert the latest version of each into the cleaned table.

    Missing values are imputed with the archive's medians as of the stream's first run. The table
    tracks each entry's latest version, so the streaming query itself is stateless.
    """
    job = StreamJob(spark, "clean-entries", output, pace)
    store = CleanedStore(spark, job.output)
    if store.medians() is None:
        store.fix_medians(read_table(spark, source, "archived_entries"))
    parsed_df = parse_entries(job.read(source, "raw_entries"), keep=[VERSION_COLUMN])
    job.run(parsed_df, lambda batch_df, _: store.add(batch_df))
    return store.table.read()


def stream_score_entries(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score each incoming version of a raw entry exactly once with the saved podium model.

    The model is trained on the archive on the first run and loaded on later runs. Predictions are
    appended to `<output>/entry_scores`.
    """
    job = StreamJob(spark, "score-entries", output, pace)
    model = podium_model(spark, source, job.output)
    schema = (
        "result_id bigint, published_at timestamp, probability double, prediction int"
    )
    scores_table = HistoryTable(
        spark, f"{job.output}/entry_scores", schema, KEY_COLUMN, VERSION_COLUMN
    )
    process_batch = partial(
        scores_table.add, derive=partial(podium_chances, model=model)
    )
    job.run(prepare_model_input(job.read(source, "raw_entries"), model), process_batch)
    return scores_table.read()
