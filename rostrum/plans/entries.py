"""Shared constants and helpers for race entries. An entry represents one entrant in one race."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when, xxhash64

from rostrum.functions.parsing import lap_millis, month_field, whole_number
from rostrum.operators.reshaping import column_named
from rostrum.operators.roles import ColumnRoles
from rostrum.operators.versions import get_latest_records
from rostrum.sources.schemas import CLEANED_ENTRIES
from rostrum.sources.tables import Source, read_table

KEY_COLUMN = "result_id"
VERSION_COLUMN = "published_at"
LABEL_COLUMN = "top_3"
PODIUM, NO_PODIUM = "yes", "no"
PODIUM_PLACES = 3

# Join key between a result and its qualifying record.
ENTRANT_KEY_COLUMNS = ("race_id", "driver_id", "constructor_id")

CATEGORICAL_COLUMNS = ("country", "driver_nationality", "constructor_nationality")

# Cleaned columns whose missing values are imputed with the median.
IMPUTED_COLUMNS = ("alt", "q1_millsec")


def is_podium(position_column: str = "race_position_order") -> Column:
    """Check whether the finishing position is 1 to 3. A null position evaluates to false."""
    return col(position_column).between(1, PODIUM_PLACES).eqNullSafe(True)


def podium_label(position_column: str = "race_position_order") -> Column:
    return when(is_podium(position_column), PODIUM).otherwise(NO_PODIUM)


def get_latest_entries(versions_df: DataFrame) -> DataFrame:
    """Deduplicate to the most recently published row for each result."""
    return get_latest_records(versions_df, [KEY_COLUMN], [VERSION_COLUMN])


def parse_entries(wide_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the wide table into the cleaned schema plus the `keep` columns, without imputation."""
    derived_columns = {
        "alt": whole_number("alt").cast("double"),
        "q1_millsec": lap_millis("q1").cast("double"),
        "race_month": month_field("race_date"),
        LABEL_COLUMN: podium_label(),
    }
    return wide_df.withColumns(derived_columns).select(
        *dict.fromkeys([*CLEANED_ENTRIES.names, *keep])
    )


def infer_column_roles(cleaned_df: DataFrame) -> ColumnRoles:
    """Treat all columns but the key and label as features, so new columns need no configuration."""
    return ColumnRoles.infer(cleaned_df, KEY_COLUMN, LABEL_COLUMN, PODIUM)


def with_surrogate_key(cleaned_df: DataFrame) -> DataFrame:
    """Add a hash of the features as a surrogate key, which is enough to split a table without IDs.

    The label is excluded so that it cannot influence the split. Numeric features are cast to double
    so that their data type does not affect the hash.
    """
    roles = infer_column_roles(cleaned_df)
    numeric_columns = [column_named(name).cast("double") for name in roles.numerics]
    key = xxhash64(*numeric_columns, *map(column_named, roles.categories))
    return cleaned_df.select(key.alias(KEY_COLUMN), "*")


def read_archive(spark: SparkSession, source: Source) -> tuple[DataFrame, ColumnRoles]:
    """Return the cleaned table used for exploration and modelling, and its column roles."""
    archive_df = read_table(spark, source, "archived_entries")
    if KEY_COLUMN not in archive_df.columns:
        archive_df = with_surrogate_key(archive_df)
    return archive_df, infer_column_roles(archive_df)


def read_complete_entries(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, ColumnRoles]:
    """Like `read_archive`, but keep only entries whose features are all non-null and finite."""
    archive_df, roles = read_archive(spark, source)
    return archive_df.filter(roles.is_complete()), roles
