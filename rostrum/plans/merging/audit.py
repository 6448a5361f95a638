"""Check the source tables' foreign keys before they are merged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rostrum.operators.key_audit import ForeignKey, audit_foreign_keys
from rostrum.plans.entries import ENTRANT_KEY_COLUMNS
from rostrum.sources.tables import Source, read_table


def _foreign_key(source: str, column: str, target: str) -> ForeignKey:
    return ForeignKey(f"{source}.{column}", source, target, (column,))


FOREIGN_KEYS = (
    _foreign_key("race_results", "race_id", "races"),
    _foreign_key("race_results", "driver_id", "drivers"),
    _foreign_key("race_results", "constructor_id", "constructors"),
    _foreign_key("race_results", "status_id", "finish_statuses"),
    _foreign_key("qualifying", "race_id", "races"),
    _foreign_key("qualifying", "driver_id", "drivers"),
    _foreign_key("qualifying", "constructor_id", "constructors"),
    _foreign_key("races", "circuit_id", "circuits"),
    ForeignKey(
        "race_results.qualifying", "race_results", "qualifying", ENTRANT_KEY_COLUMNS
    ),
)


def source_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """For each foreign key, count the rows with a null key, no match or multiple matches.

    All delivered rows are counted on both sides, including duplicates and corrections.
    """
    table_names = sorted(
        {name for fk in FOREIGN_KEYS for name in (fk.source, fk.target)}
    )
    return audit_foreign_keys(
        {name: read_table(spark, source, name) for name in table_names}, FOREIGN_KEYS
    )
