"""Test that shards are balanced, have contiguous slots and co-locate groups that fit in a shard."""

import random
import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from rostrum.llm.jobs import document_shards
from rostrum.llm.sharding import assign_shards, write_shards
from rostrum.operators.reshaping import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    write_input_tables,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.support import physical_plan


def shard(df, shards=8):
    return assign_shards(df, shards, col("size"), col("group"), col("id"))


def assert_contiguous_slots(sharded_pdf):
    for _, slots in sharded_pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


@pytest.mark.parametrize("hot_share", [0.08, 0.4])
def test_shards_are_balanced_and_only_oversized_groups_are_split(spark, hot_share):
    rng = random.Random(1)
    rows = [
        (
            row_id,
            None if rng.random() < hot_share else rng.randrange(6000),
            rng.randint(1, 400),
        )
        for row_id in range(20_000)
    ]
    records_df = create_small_dataframe(
        spark, rows, "id long, group long, size long"
    ).coalesce(2)
    sharded_pdf = shard(records_df).toPandas().sort_values("id", ignore_index=True)
    assert list(sharded_pdf.id) == list(range(20_000))
    assert_contiguous_slots(sharded_pdf)
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(8))
        and shard_sizes.max() < 1.03 * shard_sizes.min()
    )
    assert sharded_pdf.groupby("group").shard.nunique().max() == 1
    assert (sharded_pdf[sharded_pdf.group.isna()].shard.nunique() > 1) == (
        hot_share > 1 / 8
    )
    repartitioned_pdf = (
        shard(records_df.repartition(3)).toPandas().sort_values("id", ignore_index=True)
    )
    assert sharded_pdf.equals(repartitioned_pdf)


def test_job_shards_edge_case_and_duplicate_rows_without_python_udfs(spark, tmp_path):
    ids = [None, *range(1, 9), 9, 9]
    folder = write_input_tables(
        tmp_path, documents=make_documents_df(spark, EDGE_CASE_TEXTS, ids)
    )
    result_df = document_shards(spark, folder)
    encoded = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in zip(ids, encoded)
    ]
    assert collect_sorted_rows(result_df, "doc_id", "size", "text_crc32") == expected
    assert_contiguous_slots(result_df.toPandas())
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", physical_plan(result_df)
    )


def test_shards_are_written_in_slot_order_with_conflicting_columns(spark, tmp_path):
    records_df = spark.range(300).withColumns(
        {"group": col("id"), "size": lit(None).cast("long")}
    )
    records_df = with_conflicting_columns(records_df, "key slot shard number rows")
    write_shards(
        shard(records_df, shards=3), str(tmp_path / "shards"), rows_per_file=40
    )
    file_tables = [
        pq.ParquetFile(path).read()
        for path in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert sum(map(len, file_tables)) == 300 and max(map(len, file_tables)) == 40
    assert all(table.equals(table.sort_by("slot")) for table in file_tables)
    assert all(table["key"][0].as_py() == "own" for table in file_tables)
    assert shard(records_df.limit(0)).count() == 0


@pytest.mark.parametrize("repeated_id", [-1, None])
def test_shards_stay_balanced_when_a_third_of_rows_are_identical(spark, repeated_id):
    doc_id = when(col("id") % 3 > 0, col("id")).otherwise(repeated_id)
    records_df = with_conflicting_columns(
        spark.range(9000).select(doc_id.alias("doc_id")), "row key copy slot"
    )

    def collect_assignments(df):
        sharded_df = assign_shards(df, 8, lit(1), df.doc_id, df.doc_id)
        assert sharded_df.columns == [*records_df.columns, "shard"]
        return collect_sorted_rows(sharded_df, "shard", "slot", "doc_id", "copy")

    assignments = collect_assignments(records_df)
    assert Counter(row[2:] for row in assignments) == Counter(
        collect_sorted_rows(records_df, "doc_id", "copy")
    )
    for shard_id in range(8):
        slots = [slot for shard, slot, *_ in assignments if shard == shard_id]
        assert slots == list(range(len(slots))) and len(slots) == pytest.approx(
            9000 / 8, rel=0.02
        )
    assert collect_assignments(records_df.repartition(5)) == assignments
