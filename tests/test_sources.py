"""Test reading, publishing and upserting tables. The edge-case strings are synthetic."""

import math
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import asc_nulls_last, assert_true, col
from pyspark.sql.types import StructType

from rostrum.concurrency import run_concurrently
from rostrum.operators.reshaping import create_small_dataframe
from rostrum.sources import filesystem, keyed_table
from rostrum.sources.csv_files import read_csv
from rostrum.sources.keyed_table import KeyedTable
from rostrum.sources.schemas import SchemaError
from rostrum.sources.scratch import (
    CHECKPOINT_DIR_CONF,
    scratch_scope,
    get_checkpoint_dir,
    stage,
)
from rostrum.sources.tables import Tables, publish, read_published, read_table
from tests.support import settings

ROW_SCHEMA = "id int, version int, season int, note string"


def test_csv_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(4)
    tokens = [*"\"',\\\n\r\t #a\u00e9\ufeff\x00", "\\N", "\r\n"]
    texts = [None, "", '""', "null", *tokens]
    texts += ["".join(rng.choices(tokens, k=rng.randrange(1, 6))) for _ in range(2000)]
    doubles = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        5e-324,
        1.7976931348623157e308,
        0.1 + 0.2,
    ]
    rows = [
        (text, row_id, doubles[row_id % 8], text) for row_id, text in enumerate(texts)
    ]
    rows.append((None, None, None, None))
    df = create_small_dataframe(
        spark, rows, "first string, id int, x double, last string"
    )
    actual = publish(df, str(tmp_path), "csv").orderBy(asc_nulls_last("id")).collect()
    assert [repr(tuple(row)) for row in actual] == [repr(row) for row in rows]


def test_read_published_validates_csv_header(spark, tmp_path):
    publish(
        create_small_dataframe(spark, [(1, 2)], "a int, b int"), str(tmp_path), "csv"
    )
    with pytest.raises(Exception, match="header does not conform"):
        read_published(
            spark, str(tmp_path), StructType.fromDDL("b int, a int")
        ).collect()


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_publish_replaces_table_atomically_without_deleting_files(
    spark, tmp_path, file_format
):
    (tmp_path / "notes.txt").write_text("not ours")
    publish(spark.range(5), str(tmp_path), file_format)
    publish(spark.range(3), str(tmp_path), file_format)
    existing_paths = set(tmp_path.rglob("*"))
    failing_df = spark.range(9).filter(assert_true(col("id") < 8, "stopped").isNull())
    with pytest.raises(Exception, match="stopped"):
        publish(failing_df, str(tmp_path), file_format)
    assert read_published(spark, str(tmp_path)).count() == 3
    assert publish(spark.range(0), str(tmp_path), file_format).count() == 0
    assert existing_paths <= set(tmp_path.rglob("*"))


@pytest.mark.parametrize("multi_line", [True, False])
def test_external_csv_is_mapped_by_header_and_parsed_permissively(
    spark, tmp_path, multi_line
):
    lines = [
        "status_text,laps,status_id",
        '"Out, ""early""",3,1',
        "\\N,4,\\N",
        ",5,many",
    ]
    (tmp_path / "finish_statuses.csv").write_bytes("\r\n".join(lines).encode())
    df = read_table(
        spark, Tables(str(tmp_path), csv_multi_line=multi_line), "finish_statuses"
    )
    assert df.dtypes == [
        ("status_text", "string"),
        ("laps", "int"),
        ("status_id", "bigint"),
    ]
    assert df.collect() == [('Out, "early"', 3, 1), ("\\N", 4, None), (None, 5, None)]


@pytest.mark.parametrize(
    "text, is_split", [('say ""hi"", twice', True), ("two\nlines", False)]
)
def test_large_csv_is_split_unless_it_has_multiline_fields(
    spark, tmp_path, text, is_split
):
    (tmp_path / "any.csv").write_text("id,text\n" + f'1,"{text}"\n' * 500)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        df = read_csv(spark, str(tmp_path))
        assert (df.rdd.getNumPartitions() > 1) == is_split
        assert df.collect() == [(1, text.replace('""', '"'))] * 500


def test_undeclared_column_with_null_marker_is_inferred_as_string(spark, tmp_path):
    (tmp_path / "any.csv").write_text("whole,marked\n1,1\n2,\\N\n")
    assert read_csv(spark, str(tmp_path)).dtypes == [
        ("whole", "int"),
        ("marked", "string"),
    ]


def test_read_table_reports_missing_tables_and_type_mismatches(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="races"):
        read_table(spark, str(tmp_path), "races")
    create_small_dataframe(spark, [("1",)], "race_id string").write.parquet(
        str(tmp_path / "races")
    )
    with pytest.raises(SchemaError, match="race_id is string, not bigint"):
        read_table(spark, str(tmp_path), "races")


def test_scratch_scope_deletes_only_tables_staged_inside_it(spark):
    outer_df = stage(spark.range(3), "before")
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: stage(outer_df, "inside")])
        files = scoped_df.inputFiles()
    assert not any(filesystem.exists(spark, path) for path in files)
    assert outer_df.count() == 3


def test_scratch_tables_are_written_to_configured_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    with settings(spark, allow_core_confs), settings(
        spark, {CHECKPOINT_DIR_CONF: str(tmp_path)}
    ):
        assert stage(spark.range(3), "numbers").count() == 3
    assert list(tmp_path.rglob("*.parquet"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_CONF):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture(params=[None, "season"])
def table(request, spark, tmp_path):
    schema = StructType.fromDDL(ROW_SCHEMA)
    return KeyedTable(
        spark, str(tmp_path / "a table"), schema, "id", "version", request.param
    )


def deliver(table, *rows, name=None):
    table.upsert(create_small_dataframe(table.spark, rows, ROW_SCHEMA), name)
    return sorted(table.read().collect())


def test_upsert_replaces_rows_only_with_newer_versions(table):
    assert table.read().count() == 0
    deliver(
        table,
        (1, 1, 2020, "a"),
        (1, 2, 2020, "b"),
        (2, 5, None, "c"),
        (3, 1, 2021, "d"),
    )
    updates = [
        (1, 3, 2022, None),
        (2, 4, 2020, "late"),
        (3, 1, 2021, "d"),
        (4, 1, None, "new"),
    ]
    expected = [
        (1, 3, 2022, None),
        (2, 5, None, "c"),
        (3, 1, 2021, "d"),
        (4, 1, None, "new"),
    ]
    assert deliver(table, *updates) == expected
    files = table.files()
    assert deliver(table, *updates) == expected
    assert table.files() == files
    assert sorted(read_published(table.spark, table.folder).collect()) == expected


def test_upsert_rewrites_only_files_with_updated_rows(table):
    deliver(table, (1, 1, 2020, "stays"))
    unchanged_files = set(table.files())
    deliver(table, (2, 1, 2021, "changes"))
    stale_files = set(table.files()) - unchanged_files
    deliver(table, (2, 2, 2021, "changed"))
    assert unchanged_files < set(table.files()) and not stale_files & set(table.files())


def test_upsert_prunes_files_by_key_range(table):
    for start in (0, 100, 200):
        deliver(table, (start, 1, 2020, "old"), (start + 10, 1, 2020, "old"))
    for name, stats in table.files().items():
        if stats.low > 0:
            # Corrupt the file so that any attempt to read it fails.
            Path(table.folder, name).write_bytes(b"not Parquet")
    rows = [(10, 2, 2020, "corrected"), (99, 1, 2020, "late"), (211, 1, 2020, "new")]
    table.upsert(create_small_dataframe(table.spark, rows, ROW_SCHEMA))
    assert sum(stats.rows for stats in table.files().values()) == 8


def test_small_files_are_compacted_periodically(table, monkeypatch):
    monkeypatch.setattr(keyed_table, "DELIVERIES_PER_MERGE", 3)
    for key in range(3):
        deliver(table, (key, 1, 2020, "old"))
    assert len(table.files()) == 3
    assert [row.note for row in deliver(table, (0, 2, 2020, "new"))] == [
        "new",
        "old",
        "old",
    ]
    assert len(table.files()) == 1


def test_failure_before_commit_leaves_table_unchanged(table, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    original_rows = deliver(table, (1, 1, 2020, "old"), name="first")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "write_text", raise_interrupted)
        deliver(table, (1, 2, 2020, "new"), name="second")
    assert table.read().collect() == original_rows and table.deliveries() == ["first"]
    assert deliver(table, (1, 2, 2020, "new"), name="second") == [(1, 2, 2020, "new")]
