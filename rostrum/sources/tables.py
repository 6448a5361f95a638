"""Locate, read and publish named tables."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from fnmatch import fnmatch
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, regexp_replace, unix_millis
from pyspark.sql.types import StructType

from rostrum.operators.reshaping import create_small_dataframe
from rostrum.sources import csv_files, filesystem
from rostrum.sources.schemas import TABLE_SCHEMAS, validate_schema
from rostrum.sources.snapshots import (
    Snapshot,
    iter_complete_snapshots,
    get_current_snapshot,
    new_snapshot,
)

FORMATS = ("parquet", "csv")
CSV_GLOB = "*.csv*"
URI_SCHEME_PATTERN = "^[^/]*/+"

# By default Spark skips files over a week older than the newest, such as moved or backfilled ones.
UNLIMITED_FILE_AGE = "365000d"


@dataclass(frozen=True)
class Tables:
    """Locations and read options for a job's input tables.

    A table resolves to `<name>.parquet`, `<name>.csv` or `<name>` under `folder`, unless `paths`
    overrides its location. A location is a file, a directory, or the output of an upstream job.
    `renames` maps column names used by other exports to the declared names. `csv_multi_line`
    specifies whether CSV fields contain line breaks, which avoids a scan to detect them.
    """

    folder: str | None = None
    paths: Mapping[str, str] = field(default_factory=dict)
    renames: Mapping[str, str] = field(default_factory=dict)
    csv_multi_line: bool | None = None

    @classmethod
    def at(cls, source: Source) -> Tables:
        return source if isinstance(source, cls) else cls(str(source))

    def locate(self, spark: SparkSession, table_name: str) -> str:
        if table_name in self.paths:
            return self.paths[table_name].rstrip("/")
        if self.folder is not None:
            for suffix in (".parquet", ".csv", ""):
                path = f"{self.folder.rstrip('/')}/{table_name}{suffix}"
                if filesystem.exists(spark, path):
                    return path
        raise FileNotFoundError(
            f"table {table_name} has no path of its own and is not in {self.folder}"
        )


# Input location accepted by every job: a directory of tables or a full Tables.
Source = str | Tables


def _is_csv_source(spark: SparkSession, path: str) -> bool:
    basename = path.rpartition("/")[2]
    if basename.endswith(".parquet"):
        return False
    return fnmatch(basename, CSV_GLOB) or filesystem.holds(spark, path, CSV_GLOB)


def _read_raw_table(
    spark: SparkSession, config: Tables, table_name: str, file_filter: Column
) -> DataFrame:
    """Read the input table's files that match `file_filter`, without renaming columns."""
    path = config.locate(spark, table_name)
    if snapshot := get_current_snapshot(spark, path):
        return read_snapshot(spark, snapshot).filter(file_filter)
    if _is_csv_source(spark, path):
        column_types = {
            column.name: column.dataType for column in TABLE_SCHEMAS[table_name]
        }
        column_types |= {
            old: column_types[new]
            for old, new in config.renames.items()
            if new in column_types
        }
        return csv_files.read_csv(
            spark, path, column_types, config.csv_multi_line, file_filter
        )
    if filesystem.is_empty_folder(spark, path):
        return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)
    return spark.read.parquet(path).filter(file_filter)


def _rename_and_validate(
    raw_df: DataFrame, config: Tables, table_name: str
) -> DataFrame:
    renamed_df = (
        raw_df.withColumnsRenamed(dict(config.renames)) if config.renames else raw_df
    )
    return validate_schema(renamed_df, table_name)


def read_table(
    spark: SparkSession,
    source: Source,
    table_name: str,
    skip_signatures: Collection[str] = (),
) -> DataFrame:
    """Read an input table from Parquet or CSV, and validate its types against the declared schema.

    Columns that a job does not use may be missing. Files listed in `skip_signatures` (see
    `get_file_signatures`) are pruned from the scan.
    """
    config = Tables.at(source)
    file_filter = (
        ~_file_signature().isin(*skip_signatures) if skip_signatures else lit(True)
    )
    return _rename_and_validate(
        _read_raw_table(spark, config, table_name, file_filter), config, table_name
    )


def get_file_signatures(df: DataFrame) -> set[str]:
    """Return a signature (path, size and mtime) for each input file, including skipped files."""
    signatures = set()
    for uri in df.inputFiles():
        _, size, modified_at = filesystem.get_path_stats(df.sparkSession, unquote(uri))
        signatures.add(f"{re.sub(URI_SCHEME_PATTERN, '', uri)} {size} {modified_at}")
    return signatures


def _file_signature() -> Column:
    metadata = col("_metadata")
    path = regexp_replace(metadata["file_path"], URI_SCHEME_PATTERN, "")
    return concat_ws(
        " ",
        path,
        metadata["file_size"],
        unix_millis(metadata["file_modification_time"]),
    )


def stream_table(
    spark: SparkSession, source: Source, table_name: str, batch_bytes: int
) -> DataFrame:
    """Read an input table as a file stream, with roughly `batch_bytes` per micro-batch."""
    config = Tables.at(source)
    path = config.locate(spark, table_name)
    if get_current_snapshot(spark, path):
        raise ValueError(
            f"{path} holds snapshots, but a stream needs a folder of plain files"
        )
    schema = _read_raw_table(spark, config, table_name, lit(True)).schema
    # File streams require a directory or glob. Wrapping the name in braces also allows a single file.
    path_glob = re.sub(r"[^/]+$", r"{\g<0>}", path)
    options = {"maxBytesPerTrigger": batch_bytes, "maxFileAge": UNLIMITED_FILE_AGE}
    if _is_csv_source(spark, path):
        stream_df = csv_files.stream_csv(
            spark, path_glob, schema, config.csv_multi_line, **options
        )
    else:
        stream_df = (
            spark.readStream.schema(schema).options(**options).parquet(path_glob)
        )
    return _rename_and_validate(stream_df, config, table_name)


def fingerprint_tables(
    spark: SparkSession, source: Source, table_names: Sequence[str]
) -> str:
    """Return a short hash that changes when any of the tables is replaced or gains files."""
    paths = [Tables.at(source).locate(spark, name) for name in table_names]
    path_stats = [(path, filesystem.get_path_stats(spark, path)) for path in paths]
    return hashlib.sha256(repr(path_stats).encode()).hexdigest()[:16]


def write_snapshot(
    df: DataFrame, snapshot: Snapshot, file_format: str = "parquet"
) -> None:
    if file_format == "csv":
        csv_files.write_csv(df, snapshot.path)
    elif file_format == "parquet":
        df.write.parquet(snapshot.path)
    else:
        raise ValueError(f"file format must be one of {FORMATS}, not {file_format!r}")
    snapshot.notes.update(format=file_format, schema=df.schema.jsonValue())


def publish(
    df: DataFrame, folder: str, file_format: str = "parquet", **metadata: Any
) -> DataFrame:
    """Write `df` as the current snapshot in `folder` and read it back."""
    with new_snapshot(df.sparkSession, folder, **metadata) as snapshot:
        write_snapshot(df, snapshot, file_format)
    return read_snapshot(df.sparkSession, snapshot)


def publish_report(df: DataFrame, output: str | None, table_name: str) -> DataFrame:
    """Publish `df` to `<output>/<table_name>`, or return it unchanged if `output` is None."""
    return df if output is None else publish(df, f"{output}/{table_name}")


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: str | StructType
) -> DataFrame:
    """Read zero or more Parquet files or directories with partition discovery disabled."""
    if not paths:
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def read_snapshot(
    spark: SparkSession, snapshot: Snapshot, schema: StructType | None = None
) -> DataFrame:
    """Read the table as of `snapshot`.

    Only the snapshot's own files are read, unless its metadata has an explicit `files` list or sets
    `appends`, which includes all earlier snapshots.
    """
    schema = schema or StructType.fromJson(snapshot.notes["schema"])
    if snapshot.notes.get("format") == "csv":
        return csv_files.read_written_csv(spark, snapshot.path, schema)
    paths = [snapshot.path]
    if "files" in snapshot.notes:
        paths = [f"{snapshot.folder}/{name}" for name in snapshot.notes["files"]]
    elif snapshot.notes.get("appends"):
        snapshots = iter_complete_snapshots(spark, snapshot.folder)
        paths = [s.path for s in snapshots if s.number <= snapshot.number]
    return read_parquet(spark, paths, schema)


def read_published(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Read the current table in `folder`. `schema` defaults to the one it was written with."""
    snapshot = get_current_snapshot(spark, folder)
    if snapshot is None:
        raise FileNotFoundError(f"no complete table in {folder}")
    return read_snapshot(spark, snapshot, schema)
