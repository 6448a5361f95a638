"""Check the referential integrity of foreign keys before joining on them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from rostrum.operators.reshaping import create_small_dataframe


@dataclass(frozen=True)
class ForeignKey:
    """Integer columns in table `source` that reference columns of the same name in `target`."""

    name: str
    source: str
    target: str
    columns: Sequence[str]


def audit_foreign_keys(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return one row per foreign key, counting the source rows a join would drop or duplicate.

    `null_rows` have a null in the key, `unmatched_rows` (with `unmatched_keys` distinct keys) match
    no target row, and `multiplied_rows` match several. Each table is scanned once for all its
    foreign keys. Both sides are counted in one aggregation instead of being joined, so hot keys
    are reduced to one row per map task.
    """
    key_cols = [
        f"key_{index}" for index in range(max(len(fk.columns) for fk in foreign_keys))
    ]

    def build_key_struct(fk: ForeignKey, is_source: bool) -> Column:
        padded_key = [col(name) for name in fk.columns] + [lit(0)] * len(key_cols)
        return struct(
            lit(foreign_keys.index(fk)).alias("link"),
            lit(is_source).alias("is_source"),
            *[
                value.cast("bigint").alias(key_col)
                for key_col, value in zip(key_cols, padded_key)
            ],
        )

    key_dfs = []
    for name, table in tables.items():
        key_structs = [
            build_key_struct(fk, True) for fk in foreign_keys if fk.source == name
        ]
        key_structs += [
            build_key_struct(fk, False) for fk in foreign_keys if fk.target == name
        ]
        key_dfs.append(table.select(inline(array(*key_structs))))
    # Placeholders count for neither side, but keep a foreign key in the output if both are empty.
    fk_ids = [(fk_id,) for fk_id in range(len(foreign_keys))]
    placeholders = create_small_dataframe(key_dfs[0].sparkSession, fk_ids, "link int")
    key_counts = (
        reduce(DataFrame.unionByName, key_dfs)
        .unionByName(placeholders, allowMissingColumns=True)
        .groupBy("link", *key_cols)
        .agg(
            count_if(col("is_source")).alias("sources"),
            count_if(~col("is_source")).alias("targets"),
        )
    )

    def count_source_rows(condition: Column) -> Column:
        return F.sum(when(condition, col("sources")).otherwise(0))

    has_null = reduce(or_, [col(key_col).isNull() for key_col in key_cols])
    is_unmatched = ~has_null & (col("targets") == 0)
    audit_df = key_counts.groupBy("link").agg(
        F.sum("sources").alias("source_rows"),
        count_source_rows(has_null).alias("null_rows"),
        count_source_rows(is_unmatched).alias("unmatched_rows"),
        count_if(is_unmatched).alias("unmatched_keys"),
        count_source_rows(~has_null & (col("targets") > 1)).alias("multiplied_rows"),
    )
    return audit_df.withColumn(
        "link", lit([fk.name for fk in foreign_keys])[col("link")]
    )
