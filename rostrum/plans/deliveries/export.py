"""Export the cleaned table as CSV for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rostrum.sources.scratch import new_scratch_path
from rostrum.sources.snapshots import hide_superseded_snapshots
from rostrum.sources.tables import Source, publish, read_table


def csv_export_round_trip(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Export the cleaned table as CSV files with a header, and return the rows read back.

    Once complete, the export replaces any previous one in `<output>/archived_entries`, which is
    retained under a name that readers skip. Each file's header is validated against the schema on
    read. The round trip is lossless: null, empty string and the missing-value marker stay distinct.
    """
    export_path = f"{output or new_scratch_path(spark, 'csv-export')}/archived_entries"
    exported_df = publish(
        read_table(spark, source, "archived_entries"), export_path, "csv"
    )
    hide_superseded_snapshots(spark, export_path)
    return exported_df
