"""Test that large-table joins share shuffles for any key distribution. All rows are synthetic."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from rostrum import jobs
from rostrum.plans.entries import ENTRANT_KEY_COLUMNS, get_latest_entries
from rostrum.plans.merging.merge import enrich_results
from rostrum.sources.schemas import WIDE_COLUMNS
from rostrum.sources.tables import read_table
from tests.awkward_tables import CUT_OFF
from tests.support import assert_matches_sql, physical_plan, settings, write_tables

IDS, ENTRIES = 400, 3000
SKEWED_KEY_CASES = [(), ("race_id",), ("driver_id",), ENTRANT_KEY_COLUMNS]


@pytest.fixture(autouse=True)
def only_fixed_tables_are_small(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        yield


def write_skewed_sources(folder, skewed_columns=()) -> str:
    """Write source tables with null, unmatched and duplicate IDs.

    A third of the rows share the same value in `skewed_columns`.
    """
    rng = random.Random(5)

    def make_entrant_key(index: int) -> dict:
        ids = {
            "race_id": rng.choice([None, *range(IDS + 5)]),
            "driver_id": rng.choice([None, *range(IDS + 5)]),
            "constructor_id": rng.choice([None, *range(10)]),
        }
        return ids | dict.fromkeys(skewed_columns if index % 3 == 0 else (), 7)

    def make_record(ids: dict, day_offset: int, **fields) -> dict:
        return ids | fields | {"published_at": CUT_OFF + timedelta(days=day_offset)}

    results, qualifying = [], []
    for index in range(ENTRIES):
        ids = make_entrant_key(index)
        results.append(make_record(ids, 1, result_id=index, status_id=1))
        qualifying.append(make_record(ids, 1, qualify_id=index, q1="first"))
        if index % 10 == 0:
            day_offset = rng.choice([0, 2])
            results.append(
                make_record(
                    make_entrant_key(index), day_offset, result_id=index, status_id=1
                )
            )
        if index % 7 == 0:
            qualifying.append(
                make_record(ids, rng.randrange(3), qualify_id=ENTRIES + index)
            )
    races = [
        {"race_id": i, "circuit_id": 1, "race_name": f"race {i}"} for i in range(IDS)
    ]
    drivers = [{"driver_id": i, "surname": f"name {i}"} for i in range(IDS)]
    return write_tables(
        folder,
        race_results=results + results[::20],
        qualifying=qualifying[50:] + qualifying[::20],
        races=races + races[:3],
        drivers=drivers + drivers[:3],
        circuits=[{"circuit_id": 1}],
        constructors=[{"constructor_id": i} for i in range(9)],
        finish_statuses=[{"status_id": 1}],
    )


def build_enriched_results(spark, folder):
    raw_results_df = read_table(spark, folder, "race_results")
    return enrich_results(
        get_latest_entries(raw_results_df), raw_results_df, folder, WIDE_COLUMNS
    )


def test_results_are_not_shuffled_after_enrichment(spark, tmp_path):
    plan = physical_plan(build_enriched_results(spark, write_skewed_sources(tmp_path)))
    # Results and qualifying records are each shuffled twice; races and drivers once each.
    assert plan.count("- Exchange ") == 6
    assert plan.partition("- Exchange ")[0].count("SortMergeJoin") == 2
    assert plan.count("BroadcastExchange") == 3


@pytest.mark.parametrize("heavy", SKEWED_KEY_CASES)
def test_shared_shuffles_preserve_results_for_edge_case_and_skewed_keys(
    spark, tmp_path, heavy
):
    folder = write_skewed_sources(tmp_path, heavy)
    merged_df = jobs.merge_source_tables(spark, folder)
    assert merged_df.count() > ENTRIES / 2
    assert_matches_sql(merged_df, jobs.merge_source_tables, folder)


@pytest.mark.parametrize("heavy", SKEWED_KEY_CASES[1:])
def test_skewed_join_key_is_spread_across_partitions(spark, tmp_path, heavy):
    merged_df = build_enriched_results(spark, write_skewed_sources(tmp_path, heavy))
    partition_sizes = [
        count for _, count in merged_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 0.15 * sum(partition_sizes)


def test_empty_sources_merge_without_broadcasts(spark, empty):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert jobs.merge_source_tables(spark, empty).count() == 0
