"""Test that external CSV files load without data loss. Inline data is synthetic or malformed."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import lit

from rostrum import jobs
from rostrum.functions.splits import Split
from rostrum.sources.csv_files import read_csv
from rostrum.sources.schemas import TABLE_SCHEMAS, SchemaError
from rostrum.sources.tables import read_table
from tests.support import assert_same_rows

SINGLE_CANDIDATE_OPTIONS = {
    "grid": {"penalty": [0.01], "l1_share": [0.0]},
    "split": Split(folds=2),
}


@pytest.fixture(scope="module")
def exported(small, tmp_path_factory) -> str:
    """Export the sample tables with pandas, which writes `3.0` in integer columns with nulls."""
    export_dir = tmp_path_factory.mktemp("exported")
    for name in TABLE_SCHEMAS:
        pd.read_parquet(f"{small}/{name}.parquet").to_csv(
            export_dir / f"{name}.csv", index=False
        )
    return str(export_dir)


@pytest.mark.parametrize(
    "job, options",
    [
        (jobs.merge_source_tables, {}),
        (jobs.clean_entries, {"rank_error": 0}),
        (jobs.correlation_screen, {}),
        (jobs.logistic_study, SINGLE_CANDIDATE_OPTIONS),
    ],
)
def test_pandas_csv_and_parquet_inputs_give_same_result(
    spark, small, exported, job, options
):
    exported_pdf = pd.read_csv(Path(exported, "race_results.csv"), dtype=str)
    assert exported_pdf.grid.dropna().iloc[0].endswith(".0")
    assert_same_rows(job(spark, exported, **options), job(spark, small, **options))


@pytest.mark.parametrize("strays", [[10], [10, 500]])
def test_unclosed_quote_corrupts_only_its_own_line(spark, tmp_path, strays):
    header = "result_id,race_year,race_date,grid,alt,q1,race_position_order,country,"
    lines = [f'{i},2020,2020-07-05,2,10,1:04.111,1,"A, B",C,D' for i in range(1000)]
    for i in strays:
        lines[i] = lines[i].replace('B"', "B")
    text = "\n".join([f"{header}driver_nationality,constructor_nationality", *lines])
    (tmp_path / "raw_entries.csv").write_text(text)
    cleaned_df = jobs.clean_entries(spark, str(tmp_path))
    assert cleaned_df.count() == 1000
    assert cleaned_df.where("country = 'A, B'").count() == 1000 - len(strays)


def test_multiline_fields_and_unclosed_quotes_are_distinguished_per_file(
    spark, tmp_path
):
    multiline_csv = 'id,text\n1,"two\nlines"\n2,"\n"\n3,"\n,\n"""\n'
    (tmp_path / "a spanning.csv").write_text(multiline_csv)
    (tmp_path / "stray.csv").write_text('id,text\n4,"open\n5,next\n')
    expected = [(1, "two\nlines"), (2, "\n"), (3, '\n,\n"'), (4, "open"), (5, "next")]
    assert sorted(read_csv(spark, str(tmp_path)).collect()) == expected
    (tmp_path / "both.csv").write_text(f'{multiline_csv}4,"open\n5,next\n')
    with pytest.raises(ValueError, match="both.csv"):
        read_csv(spark, str(tmp_path))


@pytest.mark.parametrize("between", ["", "2,whole,row\n" * 5])
def test_two_stray_quotes_are_not_parsed_as_a_multiline_field(spark, tmp_path, between):
    (tmp_path / "inches.csv").write_text(f'id,a,b\n1,"open,x\n{between}3,19",y\n')
    with pytest.raises(ValueError, match="inches.csv"):
        read_csv(spark, str(tmp_path))
    assert read_csv(
        spark, str(tmp_path), multi_line=False
    ).count() == 2 + between.count("\n")


def test_integers_parse_exactly_and_unparseable_column_raises(spark, tmp_path):
    csv_path = tmp_path / "finish_statuses.csv"
    csv_path.write_text(
        "status_id\n" + "\\N\n" * 1500 + "3.0\n1e3\n9007199254740993.0\n3.5\n1e30\n"
    )
    parsed_df = read_table(spark, str(tmp_path), "finish_statuses").dropna()
    assert [value for (value,) in parsed_df.collect()] == [3, 1000, 9007199254740993]
    csv_path.write_text("status_id\none\ntwo\n\\N\n")
    with pytest.raises(SchemaError, match="none of the 2 values of column status_id"):
        read_table(spark, str(tmp_path), "finish_statuses")


def test_split_without_ids_is_independent_of_labels(spark, small, tmp_path):
    archive_df = read_table(spark, small, "archived_entries").drop("result_id")
    split_dfs = []
    for name, df in [
        ("kept", archive_df),
        ("changed", archive_df.withColumn("top_3", lit("yes"))),
    ]:
        df.write.parquet(str(tmp_path / name / "archived_entries"))
        split_dfs.append(
            jobs.split_and_folds(spark, str(tmp_path / name)).drop("top_3")
        )
    assert_same_rows(*split_dfs)
