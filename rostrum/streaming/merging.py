"""Join the race results stream to the other sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, unix_micros

from rostrum.operators.lookups import prefilter_by_keys, skew_join
from rostrum.plans.entries import ENTRANT_KEY_COLUMNS, KEY_COLUMN, VERSION_COLUMN
from rostrum.plans.merging.merge import enrich_results
from rostrum.sources.schemas import wide_schema
from rostrum.sources.tables import Source
from rostrum.streaming.runner import TriggerConfig, StreamJob
from rostrum.streaming.sinks import WEEK_MICROS, AppendTable, HistoryTable, epoch_week

RESULT_COLUMNS = (
    KEY_COLUMN,
    VERSION_COLUMN,
    *ENTRANT_KEY_COLUMNS,
    "grid",
    "race_position_order",
)
QUALIFYING_COLUMNS = (
    "qualify_id",
    VERSION_COLUMN,
    *ENTRANT_KEY_COLUMNS,
    "quali_position",
    "q1",
)
MERGED_COLUMNS = (
    KEY_COLUMN,
    VERSION_COLUMN,
    "race_year",
    "race_date",
    "country",
    "alt",
    "driver_nationality",
    "constructor_nationality",
    "grid",
    "race_position_order",
)
STATIC_TABLES = ("races", "circuits", "drivers", "constructors")
PAIR_SCHEMA = (
    "result_id bigint, result_published_at timestamp, qualify_id bigint, "
    "qualify_published_at timestamp, race_id bigint, quali_position int, q1 string, grid int, "
    "race_position_order int"
)


def stream_merge_results(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Enrich each incoming result with its race, circuit, driver and constructor.

    Rows that match all four tables are appended to `<output>/merged_results`. Corrections are
    appended as separate rows. Exact duplicates are dropped, however late they arrive.
    """
    job = StreamJob(spark, "merge-results", output, pace)
    table_path = f"{job.output}/merged_results"
    merged_table = HistoryTable(
        spark, table_path, wide_schema(MERGED_COLUMNS), KEY_COLUMN, VERSION_COLUMN
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def enrich(results_df: DataFrame) -> DataFrame:
            enriched_df = enrich_results(
                results_df, batch_df, source, MERGED_COLUMNS, tables=STATIC_TABLES
            )
            return enriched_df.select(*MERGED_COLUMNS)

        merged_table.add(batch_df, batch_id, enrich)

    job.run(job.read(source, "race_results").select(*RESULT_COLUMNS), process_batch)
    return merged_table.read()


def stream_match_qualifying(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Join the results and qualifying streams, regardless of arrival order.

    Rows match if they share a race and entrant, and the qualifying record was published 0 to 168
    hours before the result. Both streams are stored in history tables, and each pair is appended to
    `<output>/qualifying_pairs` in the batch where its second row arrives.
    """
    job = StreamJob(spark, "match-qualifying", output, pace)
    results_stream = job.read(source, "race_results").select(*RESULT_COLUMNS)
    qualifying_stream = job.read(source, "qualifying").select(*QUALIFYING_COLUMNS)
    output_dir = job.output
    results_table = HistoryTable(
        spark,
        f"{output_dir}/seen_results",
        results_stream.schema,
        KEY_COLUMN,
        VERSION_COLUMN,
    )
    qualifying_table = HistoryTable(
        spark,
        f"{output_dir}/seen_qualifying",
        qualifying_stream.schema,
        "qualify_id",
        VERSION_COLUMN,
    )
    pairs_table = AppendTable(spark, f"{output_dir}/qualifying_pairs", PAIR_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        results_table.add(
            batch_df.dropna(subset=KEY_COLUMN).select(*RESULT_COLUMNS), batch_id
        )
        qualifying_table.add(
            batch_df.dropna(subset="qualify_id").select(*QUALIFYING_COLUMNS), batch_id
        )
        qualifying_weeks = {
            week - offset for week in results_table.weeks(batch_id) for offset in (0, 1)
        }
        result_weeks = {
            week + offset
            for week in qualifying_table.weeks(batch_id)
            for offset in (0, 1)
        }
        all_qualifying_df = qualifying_table.read_weeks(
            qualifying_weeks, before=batch_id + 1
        )
        earlier_results_df = results_table.read_weeks(result_weeks, before=batch_id)
        new_results_df = results_table.read_batch(batch_id)
        new_qualifying_df = qualifying_table.read_batch(batch_id)
        new_result_pairs_df = _join_results_to_qualifying(
            new_results_df,
            prefilter_by_keys(
                all_qualifying_df, new_results_df.select(*ENTRANT_KEY_COLUMNS)
            ),
        )
        new_qualifying_pairs_df = _join_results_to_qualifying(
            prefilter_by_keys(
                earlier_results_df, new_qualifying_df.select(*ENTRANT_KEY_COLUMNS)
            ),
            new_qualifying_df,
        )
        pairs_table.append(new_result_pairs_df.union(new_qualifying_pairs_df), batch_id)

    combined_stream = results_stream.unionByName(
        qualifying_stream, allowMissingColumns=True
    )
    job.run(combined_stream.dropna(subset=ENTRANT_KEY_COLUMNS), process_batch)
    return pairs_table.read()


def _join_results_to_qualifying(
    results_df: DataFrame, qualifying_df: DataFrame
) -> DataFrame:
    """Return the matching pairs. The join key includes the week to compare only rows close in time."""
    result_ts_col = "result_published_at"
    qualifying_ts_col = "qualify_published_at"
    week = epoch_week(VERSION_COLUMN)
    results_df = results_df.withColumn("week", week).withColumnRenamed(
        VERSION_COLUMN, result_ts_col
    )
    qualifying_df = qualifying_df.withColumn("week", explode(array(week, week + 1)))
    candidates_df = skew_join(
        results_df,
        qualifying_df.withColumnRenamed(VERSION_COLUMN, qualifying_ts_col),
        [*ENTRANT_KEY_COLUMNS, "week"],
    )
    lag_micros = unix_micros(result_ts_col) - unix_micros(qualifying_ts_col)
    return candidates_df.filter(lag_micros.between(0, WEEK_MICROS)).select(
        KEY_COLUMN,
        result_ts_col,
        "qualify_id",
        qualifying_ts_col,
        "race_id",
        "quali_position",
        "q1",
        "grid",
        "race_position_order",
    )
