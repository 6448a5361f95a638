"""Ingest a cleaned table that another tool exported without IDs or a schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.types import DoubleType, StringType

from rostrum.functions.splits import Split
from rostrum.operators.conversion import infer_types, cast_columns
from rostrum.plans.entries import KEY_COLUMN, LABEL_COLUMN, with_surrogate_key
from rostrum.sources.csv_files import read_csv_text
from rostrum.sources.scratch import new_scratch_path, stage
from rostrum.sources.tables import Source, Tables, publish


def split_keyless_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    split: Split = Split(),
) -> DataFrame:
    """Infer the schema of a cleaned CSV file without IDs and make an unstratified train/test split.

    The file is read as table `archived_entries`. Empty fields become null. A feature is numeric if
    all its values are, and a string otherwise. Rows with identical features get the same `subset`
    and `fold`. The subsets are written to `<output>/train` and `<output>/test`, each a directory of
    input tables for the model jobs.
    """
    output = output or new_scratch_path(spark, "keyless")
    config = Tables.at(source)
    raw_df = read_csv_text(
        spark, config.locate(spark, "archived_entries"), config.csv_multi_line
    )
    raw_df = (
        raw_df.withColumnsRenamed(dict(config.renames))
        .drop(KEY_COLUMN)
        .replace("", None)
    )
    column_types = infer_types(raw_df, raw_df.columns, [DoubleType()]) | {
        LABEL_COLUMN: StringType()
    }
    entries_df = stage(
        with_surrogate_key(cast_columns(raw_df, column_types)), "keyless-entries"
    )
    is_training = split.is_training(KEY_COLUMN)
    subset = when(is_training, "train").otherwise("test")
    for name in ("train", "test"):
        publish(entries_df.filter(subset == name), f"{output}/{name}/archived_entries")
    fold = when(is_training, split.fold(KEY_COLUMN))
    return entries_df.withColumns({"subset": subset, "fold": fold}).drop(KEY_COLUMN)
