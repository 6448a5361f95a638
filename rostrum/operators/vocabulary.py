"""Index categorical values by frequency and assign their one-hot encoding slots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, concat, count, desc, isnotnull, lit, when

from rostrum.operators.lookups import lookup_join
from rostrum.operators.ranking import with_row_number
from rostrum.operators.reshaping import unpivot_categories, lookup_by_column_name
from rostrum.sources.scratch import stage

TABLE_SCHEMA = "column_name string, category string, entries bigint, category_index int"


@dataclass(frozen=True)
class Vocabulary:
    """The categories of string columns, indexed from 0 by descending frequency, then code point.

    Categories are stored in a Spark `table` and applied with joins, so cardinality is not limited
    by one machine's memory. With `drops_baseline`, each column's last category gets no slot.
    """

    table: DataFrame
    sizes: Mapping[str, int]
    drops_baseline: bool = True

    @classmethod
    def fit(
        cls,
        frame: DataFrame,
        columns: Sequence[str],
        drop_baseline: bool = True,
        in_turn: bool = False,
    ) -> Vocabulary:
        """Build the vocabulary for all columns in one scan, ignoring nulls.

        With `in_turn`, a column counts only rows where all preceding columns are non-null. This is
        equivalent to fitting the columns sequentially and dropping null rows after each one.
        """
        if in_turn:
            for previous_name, name in zip(columns, columns[1:]):
                frame = frame.withColumn(
                    name, when(isnotnull(previous_name), col(name))
                )
        counts_df = (
            unpivot_categories(frame, columns)
            .filter(isnotnull("category"))
            .groupBy("column_name", "category")
            .agg(count("*").alias("entries"))
        )
        order_by = [desc("entries"), asc("category")]
        indexed_df = with_row_number(
            counts_df, "category_index", order_by, ["column_name"], start=0
        )
        vocabulary_df = stage(indexed_df, "vocabulary")
        sizes = dict(vocabulary_df.groupBy("column_name").count().collect())
        return cls(
            vocabulary_df, {name: sizes.get(name, 0) for name in columns}, drop_baseline
        )

    @property
    def columns(self) -> list[str]:
        return list(self.sizes)

    @property
    def widths(self) -> dict[str, int]:
        """The number of one-hot slots for each column."""
        return {
            name: max(0, size - self.drops_baseline)
            for name, size in self.sizes.items()
        }

    @property
    def width(self) -> int:
        return sum(self.widths.values())

    @property
    def first_slots(self) -> dict[str, int]:
        return dict(zip(self.columns, accumulate(self.widths.values(), initial=0)))

    def with_indexes(self, frame: DataFrame) -> DataFrame:
        """Add `<name>_index` for each column; null and unseen values map to null."""
        indexed_df = frame
        for name in self.columns:
            lookup_df = self.table.filter(col("column_name") == name).select(
                col("category").alias(name),
                col("category_index").alias(f"{name}_index"),
            )
            indexed_df = lookup_join(
                indexed_df, lookup_df, [name], "left", profile=frame
            )
        return indexed_df

    def slot(self, column: str) -> Column:
        """Return the column's active one-hot slot, or null if none. Requires `with_indexes` first."""
        index = col(f"{column}_index")
        return when(index < self.widths[column], index + self.first_slots[column])

    def slots(self) -> DataFrame:
        """Return one row per indicator: `slot`, `slot_name` (`column=value`) and `column_name`."""
        index = col("category_index")
        return self.table.filter(index < lookup_by_column_name(self.widths)).select(
            (index + lookup_by_column_name(self.first_slots)).alias("slot"),
            indicator_name().alias("slot_name"),
            "column_name",
        )


def indicator_name() -> Column:
    return concat("column_name", lit("="), "category")
