"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rostrum.plans.statements import load_job_sql
from rostrum.sources.schemas import TABLE_SCHEMAS


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling omitted columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write every input table to `folder` as Parquet. Tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the tables in `folder` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def _normalise_value(value):
    return value.timestamp() if isinstance(value, datetime) else value


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows so that small floating-point differences have minimal effect on their order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(_normalise_value(value))
            for value in row
            if not isinstance(value, float)
        ]
        return exact_values, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return found == wanted


def _column_types(table: pa.Table) -> list[tuple[str, object]]:
    def normalise_type(dtype: pa.DataType) -> object:
        return (
            [normalise_type(dtype.value_type)]
            if pa.types.is_list(dtype)
            else str(dtype).partition("[")[0]
        )

    return [(field.name, normalise_type(field.type)) for field in table.schema]


def assert_same_rows(found: DataFrame, wanted: DataFrame | pa.Table) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    found = found.toArrow()
    wanted = wanted.toArrow() if isinstance(wanted, DataFrame) else wanted
    assert _column_types(found) == _column_types(
        wanted
    ), f"{_column_types(found)} != {_column_types(wanted)}"
    assert (
        found.num_rows == wanted.num_rows
    ), f"{found.num_rows} rows, not {wanted.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(found), _sorted_rows(wanted)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result_df: DataFrame, job, folder: str) -> None:
    assert_same_rows(result_df, run_sql(load_job_sql(job), folder))


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
