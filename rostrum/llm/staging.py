"""Materialize the result of a multi-step computation and clean up its intermediate data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rostrum.sources.scratch import new_scratch_path, scratch_scope

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_result(
    spark: SparkSession, purpose: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of `build` to the shared scratch directory and delete its staged tables.

    Staging a table truncates its lineage, so its shuffle files are released as soon as it is
    written instead of waiting for garbage collection.
    """
    path = new_scratch_path(spark, purpose)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, True)
    try:
        with scratch_scope(spark):
            result_df = build()
            result_df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(result_df.schema).parquet(path)
