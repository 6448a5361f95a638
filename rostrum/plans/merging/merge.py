"""Join race results to the other source tables on their foreign keys."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    concat_ws,
    count,
    count_if,
    desc,
    isnotnull,
    lit,
    when,
)

from rostrum.operators.lookups import TASK, SkewAwarePartitioner, lookup_join
from rostrum.operators.ranking import with_row_number
from rostrum.operators.sizing import fits_broadcast
from rostrum.operators.versions import get_latest_records, deduplicate_hot_keys
from rostrum.plans.entries import (
    ENTRANT_KEY_COLUMNS,
    KEY_COLUMN,
    VERSION_COLUMN,
    get_latest_entries,
    is_podium,
)
from rostrum.sources.schemas import WIDE_COLUMNS
from rostrum.sources.scratch import new_scratch_path
from rostrum.sources.tables import Source, publish, read_table

# Join keys for each lookup table. Circuits are joined through races.
LOOKUP_KEYS = {
    "races": ("race_id",),
    "circuits": ("circuit_id",),
    "drivers": ("driver_id",),
    "constructors": ("constructor_id",),
    "finish_statuses": ("status_id",),
    "qualifying": ENTRANT_KEY_COLUMNS,
}

# Tables that grow with the results are joined first, starting with the narrowest, so that rows
# are still narrow whenever they have to be shuffled.
GROWING_TABLES = ("qualifying", "drivers", "races")
JOIN_ORDER = (*GROWING_TABLES, "circuits", "constructors", "finish_statuses")

# Ordering columns that select an entrant's latest qualifying record.
RECENCY_COLUMNS = (VERSION_COLUMN, "qualify_id")


def has_match_in(table_name: str) -> Column:
    """Check whether a row returned by `enrich_results` had a match in `table_name`."""
    return isnotnull(f"_in_{table_name}")


def enrich_results(
    results_df: DataFrame,
    raw_results_df: DataFrame,
    source: Source,
    columns: Collection[str],
    how: str = "inner",
    tables: Collection[str] = JOIN_ORDER,
) -> DataFrame:
    """Add the requested `columns` from the lookup `tables`. A null or unknown ID matches nothing.

    Each table is pruned to those columns first, so the broadcast decision uses the size that would
    actually be sent. Hot keys are detected in `raw_results_df`, from which `results_df` was
    derived, to avoid recomputing the earlier joins.
    """
    required_columns = {
        *columns,
        *(key for name in tables for key in LOOKUP_KEYS[name]),
    }
    results_df = results_df.select(
        *[
            name
            for name in results_df.columns
            if name in {KEY_COLUMN, *required_columns}
        ]
    )
    skew_profiles = dict.fromkeys(tables, raw_results_df)
    pending_lookups = {}
    seen_columns = set(results_df.columns)
    for name in sorted(tables, key=JOIN_ORDER.index):
        lookup_df, join_keys = (
            read_table(results_df.sparkSession, source, name),
            LOOKUP_KEYS[name],
        )
        new_columns = [
            column
            for column in lookup_df.columns
            if column in required_columns and column not in seen_columns
        ]
        seen_columns.update(new_columns)
        if name == "qualifying":
            lookup_df, new_columns = lookup_df.dropna(subset=join_keys), dict.fromkeys(
                [*new_columns, *RECENCY_COLUMNS]
            )
        pending_lookups[name] = lookup_df = lookup_df.select(
            *join_keys, *new_columns, lit(True).alias(f"_in_{name}")
        )
        if name == "races":
            skew_profiles["circuits"] = lookup_join(
                raw_results_df.select(KEY_COLUMN, *join_keys),
                lookup_df,
                join_keys,
                "left",
            )

    requires_all_matches = how == "inner" and set(GROWING_TABLES) <= set(tables)
    if requires_all_matches and not any(
        fits_broadcast(pending_lookups[name]) for name in ("qualifying", "races")
    ):
        results_df = _join_growing_tables(
            results_df, raw_results_df, *map(pending_lookups.pop, GROWING_TABLES)
        )
    for name, lookup_df in pending_lookups.items():
        if name == "qualifying":
            lookup_df = get_latest_records(
                lookup_df, ENTRANT_KEY_COLUMNS, RECENCY_COLUMNS
            ).drop(VERSION_COLUMN, *set(RECENCY_COLUMNS) - required_columns)
        results_df = lookup_join(
            results_df, lookup_df, LOOKUP_KEYS[name], how, skew_profiles[name]
        )
    return results_df


def _join_growing_tables(
    results_df: DataFrame,
    raw_results_df: DataFrame,
    qualifying_df: DataFrame,
    drivers_df: DataFrame,
    races_df: DataFrame,
) -> DataFrame:
    """Inner join results to qualifying, drivers and races without shuffling enriched result rows.

    A qualifying record shares its result's `race_id`, so races are joined in the shuffle that
    deduplicates qualifying. Results then join both qualifying and drivers in one shuffle by driver.
    """
    race_partitioner = SkewAwarePartitioner(
        qualifying_df, "race_id", ENTRANT_KEY_COLUMNS
    )
    versions_df = race_partitioner.deal(
        deduplicate_hot_keys(
            qualifying_df,
            ENTRANT_KEY_COLUMNS,
            RECENCY_COLUMNS,
            race_partitioner.heavy_keys,
        )
    )
    latest_qualifying_df = get_latest_records(
        versions_df, race_partitioner.columns(ENTRANT_KEY_COLUMNS), RECENCY_COLUMNS
    ).drop(VERSION_COLUMN)
    latest_qualifying_df = lookup_join(
        latest_qualifying_df, races_df, LOOKUP_KEYS["races"], placement=race_partitioner
    )

    driver_partitioner = SkewAwarePartitioner(
        raw_results_df, "driver_id", ENTRANT_KEY_COLUMNS
    )
    results_df = lookup_join(
        driver_partitioner.deal(results_df),
        latest_qualifying_df,
        ENTRANT_KEY_COLUMNS,
        placement=driver_partitioner,
    )
    return lookup_join(
        results_df, drivers_df, LOOKUP_KEYS["drivers"], placement=driver_partitioner
    ).drop(TASK)


def _enrich_latest_results(
    spark: SparkSession, source: Source, columns: Collection[str], how: str
) -> DataFrame:
    raw_results_df = read_table(spark, source, "race_results")
    return enrich_results(
        get_latest_entries(raw_results_df), raw_results_df, source, columns, how
    )


def build_wide_table(spark: SparkSession, source: Source) -> DataFrame:
    """Build the wide table by inner joining the latest results to all six lookup tables."""
    return _enrich_latest_results(spark, source, WIDE_COLUMNS, "inner").select(
        *WIDE_COLUMNS
    )


def merge_source_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Merge the seven source tables into the wide table that the cleaning jobs read.

    Results and qualifying records are deduplicated to their latest version. Values pass through
    unchanged, including missing-value markers. The table is written to `<output>/raw_entries`.
    """
    output = output or new_scratch_path(spark, "merge")
    return publish(
        build_wide_table(spark, source), f"{output}/raw_entries", file_format
    )


def merge_keep_unmatched(spark: SparkSession, source: Source) -> DataFrame:
    """Left join the sources to keep every result; `missing_sources` lists its failed lookups."""
    columns = [
        KEY_COLUMN,
        "race_year",
        "race_date",
        "country",
        "alt",
        "driver_nationality",
        "constructor_nationality",
        "status_text",
        "q1",
        "grid",
        "race_position_order",
    ]
    merged_df = _enrich_latest_results(spark, source, columns, "left")
    return merged_df.select(*columns, _missing_sources().alias("missing_sources"))


def merge_loss_by_season(spark: SparkSession, source: Source) -> DataFrame:
    """Count the results and podiums the merge drops per season, as the loss biases the models."""
    merged_df = _enrich_latest_results(
        spark, source, ["race_year", "race_position_order"], "left"
    )
    is_fully_matched = _missing_sources() == ""
    return merged_df.groupBy("race_year").agg(
        count("*").alias("results"),
        count_if(is_fully_matched).alias("merged"),
        count_if(~has_match_in("qualifying")).alias("without_qualifying"),
        count_if(is_podium()).alias("podiums"),
        count_if(is_podium() & is_fully_matched).alias("merged_podiums"),
        (count_if(~is_fully_matched) / count("*")).alias("lost_share"),
    )


def podium_nationalities_from_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Rank driver nationalities by podium finishes, directly from the source tables."""
    podiums_df = get_latest_entries(read_table(spark, source, "race_results")).filter(
        is_podium()
    )
    # Pre-aggregate by driver so the join is one-to-one, however many podiums a driver has.
    driver_counts_df = podiums_df.groupBy("driver_id").count()
    nationality_counts_df = (
        driver_counts_df.join(read_table(spark, source, "drivers"), "driver_id")
        .groupBy("driver_nationality")
        .agg(F.sum("count").alias("podiums"))
    )
    sort_order = [desc("podiums"), asc_nulls_last("driver_nationality")]
    return with_row_number(nationality_counts_df, "place", sort_order).select(
        "place", *nationality_counts_df.columns
    )


def _missing_sources() -> Column:
    return concat_ws(",", *[when(~has_match_in(name), name) for name in LOOKUP_KEYS])
