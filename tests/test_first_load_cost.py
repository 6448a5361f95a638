"""Test that the initial load of a keyed table shuffles its rows once. All rows are synthetic."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from rostrum import jobs
from rostrum.operators.reshaping import create_small_dataframe
from rostrum.operators.versions import get_latest_records
from rostrum.sources.keyed_table import KeyedTable
from tests.support import assert_matches_sql, assert_same_rows, physical_plan, settings

SCHEMA = "id int, version int, season int, note string"
SINGLE_VERSION_ROWS = [(key, 1, 2020 + key % 3, "only") for key in range(100, 2100)]
EDGE_CASE_ROWS = [
    (1, 1, 2020, "old"),
    (1, 2, 2021, "moved"),
    (2, 1, 2020, "old"),
    (2, 2, 2021, "moved"),
    (2, 3, 2020, "moved back"),
    (3, 2, None, "lost its season"),
    (3, 1, 2020, "late"),
    (4, 1, None, "old"),
    (4, 2, 2022, None),
    (5, 1, 2020, "copy"),
    (5, 1, 2020, "copy"),
    (6, None, 2020, "no version"),
    (6, 1, 2021, "newer"),
    (7, None, None, None),
    (None, 1, 2020, "old"),
    (None, 2, 2021, "no key"),
]
HOT_KEY_ROWS = [
    (8, version // 2, 2020 + version // 2 % 3, "heavy") for version in range(2000)
]


@pytest.fixture(params=[None, "season"])
def table(request, spark, tmp_path):
    schema = StructType.fromDDL(SCHEMA)
    return KeyedTable(
        spark, str(tmp_path / "table"), schema, "id", "version", request.param
    )


def test_first_batch_is_shuffled_and_sorted_once(spark, small, monkeypatch):
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    cleaned_df = jobs.stream_clean_entries(spark, small)
    assert re.findall(r"- Exchange (\w+)", plans[-1]) == ["rangepartitioning"]
    assert plans[-1].count("- Sort ") == 1 and "Broadcast" not in "".join(plans)
    assert_matches_sql(cleaned_df, jobs.stream_clean_entries, small)


@pytest.mark.parametrize(
    "rows",
    [
        SINGLE_VERSION_ROWS + EDGE_CASE_ROWS,
        SINGLE_VERSION_ROWS + EDGE_CASE_ROWS + HOT_KEY_ROWS,
        (SINGLE_VERSION_ROWS + EDGE_CASE_ROWS) * 3,
        [],
    ],
    ids=["odd", "heavy", "redelivered", "empty"],
)
def test_initial_load_keeps_latest_record_per_key(spark, table, rows):
    batch_df = create_small_dataframe(spark, rows, SCHEMA)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        table.upsert(batch_df)
    assert table.exists()
    assert_same_rows(table.read(), get_latest_records(batch_df, ["id"], ["version"]))
    assert not batch_df.select(table.schema.names).storageLevel.useDisk

    key_ranges = sorted(
        (path.rpartition("/")[0], stats) for path, stats in table.files().items()
    )
    for (partition, stats), (next_partition, next_stats) in zip(
        key_ranges, key_ranges[1:]
    ):
        assert partition != next_partition or stats.high < next_stats.low


@pytest.mark.parametrize(
    "rows",
    [SINGLE_VERSION_ROWS + HOT_KEY_ROWS, SINGLE_VERSION_ROWS * 3],
    ids=["heavy", "redelivered"],
)
def test_many_versions_are_deduplicated_before_range_partitioning(
    spark, table, monkeypatch, rows
):
    row_counts = []
    original_in_ranges = KeyedTable._in_ranges

    def capture_row_count(self, df):
        row_counts.append(df.count())
        return original_in_ranges(self, df)

    monkeypatch.setattr(KeyedTable, "_in_ranges", capture_row_count)
    table.upsert(create_small_dataframe(spark, rows, SCHEMA))
    assert row_counts == [len({key for key, *_ in rows})]
