"""Test that broadcast decisions use a table's in-memory size rather than its size on disk."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, expr, lit, sequence, when

from rostrum.operators.lookups import lookup_join, prefilter_by_keys
from rostrum.operators.sizing import fits_broadcast, would_auto_broadcast
from rostrum.sources.scratch import stage
from tests.support import physical_plan


@pytest.mark.parametrize("length, is_broadcast", [(10, True), (1000, False)])
def test_broadcast_check_uses_uncompressed_array_size(spark, length, is_broadcast):
    array_col = when(col("id") > 0, sequence(lit(1).cast("long"), lit(length)))
    lookup_df = stage(spark.range(3000).withColumn("values", array_col), "alike-arrays")
    assert would_auto_broadcast(lookup_df)
    joined_df = lookup_join(spark.range(3001), lookup_df, ["id"], "left")
    assert ("Broadcast" in physical_plan(joined_df)) == is_broadcast
    assert joined_df.agg(count("*"), F.sum(array_size("values"))).first() == (
        3001,
        2999 * length,
    )


@pytest.mark.parametrize(
    "value",
    ["text", "binary(text)", "struct(id, text)", "array(text, NULL)", "map(1, text)"],
)
def test_broadcast_check_uses_uncompressed_string_size_including_nested_types(
    spark, value
):
    def make_staged_df(length):
        text_df = spark.range(3000).withColumn(
            "text", when(col("id") > 0, "x" * length)
        )
        return stage(text_df.select("id", expr(value).alias("odd.name")), "alike-texts")

    assert fits_broadcast(make_staged_df(10))
    large_df = make_staged_df(5000)
    assert would_auto_broadcast(large_df) and not fits_broadcast(large_df)
    assert fits_broadcast(large_df.limit(0))


def test_heavily_duplicated_key_is_not_broadcast(spark):
    keys_df = stage(
        spark.range(2_000_000).select(lit(7).cast("long").alias("id")), "alike-keys"
    )
    assert would_auto_broadcast(keys_df)
    assert "Broadcast" not in physical_plan(prefilter_by_keys(spark.range(10), keys_df))
