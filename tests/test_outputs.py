"""Test batch job outputs, job chaining and rerun behaviour."""

from datetime import timedelta

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rostrum import cli, jobs
from rostrum.plans.cleaning.refresh import CleanedStore
from rostrum.plans.deliveries.layout import HEADER
from rostrum.plans.merging.merge import LOOKUP_KEYS
from rostrum.plans.merging.upsert import get_results_store
from rostrum.sources.keyed_table import KeyedTable
from rostrum.sources.schemas import SchemaError
from rostrum.sources.tables import read_published, read_table
from tests.awkward_tables import CUT_OFF
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    write_tables,
)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def stored(spark, output):
    return lambda name: read_published(spark, f"{output}/{name}")


def test_cli_processes_csv_sources_end_to_end(
    spark, small, tmp_path, output, stored, capsys
):
    for name in ["race_results", *LOOKUP_KEYS]:
        duckdb.execute(
            f"COPY (FROM '{small}/{name}.parquet') TO '{tmp_path}/{name}.csv' (HEADER)"
        )
    csv_args = ["--set", "file_format=csv"]
    exact_args = ["--set", "rank_error=0"]
    cli.main(
        ["merge_source_tables", "--input", str(tmp_path), "--output", output, *csv_args]
    )
    cli.main(["clean_entries", "--input", output, "--output", output, *exact_args])
    cli.main(["frequency_report", "--input", output, "--output", output])
    table_arg = f"archived_entries={output}/archived_entries"
    cli.main(["index_label", "--table", table_arg, "--output", output])

    assert_matches_sql(stored("raw_entries"), jobs.merge_source_tables, small)
    entry_count = stored("raw_entries").count()
    for counts_df in (
        stored("frequency_report").filter("report = 'country'"),
        stored("index_label"),
    ):
        assert counts_df.agg(F.sum("entries")).first()[0] == entry_count
    assert "pinned_label" in capsys.readouterr().out


def test_cleans_export_with_renamed_and_missing_columns(
    spark, tmp_path, output, stored
):
    lines = [
        "id,season,day,country,driver_nationality,constructor_nationality,grid,alt,q1,place,remark",
        "1,2020,2020-07-05,A,B,C,2,\\N,1:04.111,1,fine",
        "2,2020,2020-13-01,A,B,C,9,678,\\N,\\N,odd",
    ]
    (tmp_path / "raw_entries.csv").write_text("\n".join(lines))
    renames = [
        "id=result_id",
        "season=race_year",
        "day=race_date",
        "place=race_position_order",
    ]
    options = [f"--rename={rename}" for rename in renames]
    cli.main(["clean_entries", "--input", str(tmp_path), "--output", output, *options])
    assert sorted(stored("archived_entries").collect()) == [
        (1, 2020, "A", "B", "C", 2, 678, 64111, 7, "yes"),
        (2, 2020, "A", "B", "C", 9, 678, 64111, 13, "no"),
    ]


def test_cleaned_table_without_ids_can_be_split_but_fails_validation(
    spark, small, tmp_path
):
    archive_df = read_table(spark, small, "archived_entries")
    archive_df.drop("result_id").write.parquet(str(tmp_path / "archived_entries"))
    train_df = jobs.split_and_folds(spark, str(tmp_path)).filter("subset = 'train'")
    assert train_df.count() / archive_df.count() == pytest.approx(0.7, abs=0.05)
    with pytest.raises(SchemaError, match="column result_id is absent"):
        jobs.validate_model_input(spark, str(tmp_path))


def test_cli_sets_nested_option_fields(spark, small, output, stored):
    two_fold_args = ["--set", 'split={"folds": 2}']
    cli.main(["split_and_folds", "--input", small, "--output", output, *two_fold_args])
    assert {row.fold for row in stored("training_entries").collect()} == {0, 1}
    combined_df = stored("training_entries").drop("fold").union(stored("test_entries"))
    assert_same_rows(combined_df, read_table(spark, small, "archived_entries"))


@pytest.mark.parametrize(
    "arguments, message",
    [
        (["index_label"], "--input or --table"),
        (["index_label", "--input", ".", "--set", "bins=3"], "no option bins"),
        (["index_label", "--table", "races"], "NAME=VALUE"),
    ],
)
def test_cli_reports_usage_errors(capsys, arguments, message):
    with pytest.raises(SystemExit):
        cli.main(arguments)
    assert message in capsys.readouterr().err


def test_rejected_lines_are_quarantined_with_a_reason(spark, tmp_path, output, stored):
    # Synthetic lines; all but the first four are deliberately malformed.
    valid = '1,2020,,"A, ""B""",\\N,,,-3,,,2.5,""'
    lines = [
        HEADER,
        valid,
        "",
        None,
        valid + ",",
        valid + '"',
        "x" + valid,
        valid.replace("2.5", "2."),
    ]
    rows = [
        {
            "line_id": line_no,
            "file_name": "a.csv",
            "line_no": line_no,
            "line_text": text,
        }
        for line_no, text in enumerate(lines, 1)
    ]
    accepted_df = jobs.csv_load_entries(
        spark, write_tables(tmp_path, entry_lines=rows), output
    )
    (row,) = accepted_df.collect()
    assert (row.line_id, row.race_name, row.country, row.grid) == (
        2,
        'A, "B"',
        None,
        -3,
    )
    reasons = ["field_count", "bad_quoting", "bad_result_id", "bad_points"]
    expected = [(*row.values(), reason) for row, reason in zip(rows[4:], reasons)]
    assert sorted(stored("rejected_lines").collect()) == expected


def test_csv_export_is_idempotent(spark, awkward, output, stored):
    for _ in range(2):
        jobs.csv_export_round_trip(spark, awkward, output)
    assert_matches_sql(stored("archived_entries"), jobs.csv_export_round_trip, awkward)
    reader = spark.read.options(
        header=True, multiLine=True, escape='"', recursiveFileLookup=True
    )
    assert (
        reader.csv(f"{output}/archived_entries").count()
        == stored("archived_entries").count()
    )


def test_column_pruning_preserves_all_rows(spark, small, output, stored):
    report_df = (
        jobs.drop_sparse_columns(spark, small, output).dropna().orderBy("kept_position")
    )
    kept_cols = [row.column_name for row in report_df.collect()]
    assert_same_rows(
        stored("pruned_entries"),
        read_table(spark, small, "raw_entries").select(kept_cols),
    )


def test_union_of_valid_and_invalid_entries_matches_input(
    spark, awkward, output, stored
):
    violations_df = jobs.validate_model_input(spark, awkward, output)
    invalid_df = stored("unsound_entries").drop("problems")
    assert_same_rows(
        invalid_df.select("result_id"), violations_df.select("result_id").distinct()
    )
    archive_df = read_table(spark, awkward, "archived_entries")
    assert_same_rows(stored("sound_entries").union(invalid_df), archive_df)


def test_extra_cleaned_columns_become_named_feature_slots(spark, small, output, stored):
    cleaned_df = jobs.clean_entries(
        spark, small, output, keep=["race_round", "status_text"]
    )
    jobs.prepare_feature_table(spark, output, output)
    names = [row.slot_name for row in stored("feature_slots").orderBy("slot").collect()]
    assert names[-1] == "race_round" and any(
        name.startswith("status_text=") for name in names
    )
    counts = stored("feature_row_counts").first()
    vectors = stored("feature_vectors").collect()
    assert sum(counts) == cleaned_df.count() and counts.kept == len(vectors)
    assert {row.features.size for row in vectors} == {len(names)}


def test_restarted_upsert_applies_remaining_deliveries(
    spark, small, output, monkeypatch
):
    attempts, original_apply = [], KeyedTable.apply

    def fail_second_apply(table, changes, delivery):
        attempts.append(delivery)
        if len(attempts) == 2:
            raise InterruptedError
        original_apply(table, changes, delivery)

    monkeypatch.setattr(KeyedTable, "apply", fail_second_apply)
    with pytest.raises(InterruptedError):
        jobs.upsert_race_results(spark, small, output, deliveries=3)
    assert get_results_store(spark, output).read().count() > 0
    result_df = jobs.upsert_race_results(spark, small, output, deliveries=3)
    assert_matches_sql(result_df, jobs.upsert_race_results, small)
    assert len(attempts) == 4 and attempts[1] == attempts[2]


def test_refresh_reuses_medians_and_rewrites_only_affected_partitions(
    spark, small, tmp_path, output
):
    store = CleanedStore(spark, output)
    jobs.refresh_cleaned_entries(spark, small, output)
    files = store.table.files()
    medians = store.medians()
    rerun_df = jobs.refresh_cleaned_entries(spark, small, output)
    assert_matches_sql(rerun_df, jobs.refresh_cleaned_entries, small)
    assert store.table.files() == files

    entry = rerun_df.dropna().first()
    updated_at = CUT_OFF + timedelta(days=9999)
    updated_row = {
        "result_id": entry.result_id,
        "race_year": 1900,
        "published_at": updated_at,
    }
    delivery_dir = write_tables(tmp_path, raw_entries=[updated_row])
    result_df = jobs.refresh_cleaned_entries(spark, delivery_dir, output)
    updated_df = result_df.filter(col("result_id") == entry.result_id).select(
        "race_year", "alt"
    )
    assert updated_df.collect() == [(1900, medians["alt"])]
    changed_partitions = {
        name.split("/")[1] for name in set(files) ^ set(store.table.files())
    }
    assert changed_partitions == {"part=1900", f"part={entry.race_year}"}


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_resumed_or_repeated_refresh_cleans_only_new_rows(
    spark, tmp_path, output, monkeypatch, file_format
):
    cleaned_ids, original_add = [], CleanedStore.add

    def fail_first_add(store, parsed):
        cleaned_ids.append(sorted(row.result_id for row in parsed.collect()))
        if len(cleaned_ids) == 1:
            raise InterruptedError
        original_add(store, parsed)

    def append_and_refresh(*days):
        if days:
            rows = [
                {"result_id": day, "published_at": CUT_OFF + timedelta(day)}
                for day in days
            ]
            delivery_df = spark.createDataFrame(make_arrow_table("raw_entries", rows))
            table_dir = str(tmp_path / "in box/raw_entries")
            delivery_df.write.save(table_dir, file_format, "append", header=True)
        return jobs.refresh_cleaned_entries(
            spark, str(tmp_path / "in box"), output
        ).count()

    monkeypatch.setattr(CleanedStore, "add", fail_first_add)
    with pytest.raises(InterruptedError):
        append_and_refresh(-1, 1)
    assert [
        append_and_refresh(-2),
        append_and_refresh(),
        append_and_refresh(-3, 3),
    ] == [3, 3, 5]
    assert cleaned_ids == [[1], [-2, 1], [-3, 3]]
