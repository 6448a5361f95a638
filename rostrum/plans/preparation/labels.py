"""Index the label column and split the entries into training and test sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, lit

from rostrum.concurrency import run_concurrently
from rostrum.functions.splits import Split
from rostrum.operators.ranking import with_row_number
from rostrum.plans.entries import KEY_COLUMN, LABEL_COLUMN, read_archive
from rostrum.sources.scratch import new_scratch_path
from rostrum.sources.tables import Source, publish

SUBSETS = ("train", "test")


def index_label(spark: SparkSession, source: Source) -> DataFrame:
    """Index label values by descending frequency and report the class balance.

    `label` would flip if podiums became the majority class, so the models train on `pinned_label`.
    """
    archive_df, roles = read_archive(spark, source)
    counts_df = archive_df.groupBy(LABEL_COLUMN).agg(count("*").alias("entries"))
    indexed_df = with_row_number(
        counts_df, "label", [desc("entries"), asc_nulls_last(LABEL_COLUMN)], start=0
    )
    share = col("entries") / indexed_df.agg(F.sum("entries")).scalar()
    pinned_label = roles.is_positive().cast("int").alias("pinned_label")
    return indexed_df.select(
        LABEL_COLUMN, "label", pinned_label, "entries", share.alias("share")
    )


def split_and_folds(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    split: Split = Split(),
) -> DataFrame:
    """Create a deterministic train/test split and assign training rows to cross-validation folds.

    The two sets are written to `<output>/training_entries` and `<output>/test_entries`.
    """
    output = output or new_scratch_path(spark, "split")
    archive_df, _ = read_archive(spark, source)
    is_training = split.is_training(KEY_COLUMN)
    train_with_folds_df = archive_df.filter(is_training).withColumn(
        "fold", split.fold(KEY_COLUMN)
    )
    published_dfs = run_concurrently(
        spark,
        [
            lambda: publish(train_with_folds_df, f"{output}/training_entries"),
            lambda: publish(archive_df.filter(~is_training), f"{output}/test_entries"),
        ],
    )
    train_df, test_df = (
        df.withColumn("subset", lit(name)) for df, name in zip(published_dfs, SUBSETS)
    )
    return train_df.unionByName(test_df, allowMissingColumns=True).select(
        KEY_COLUMN, "subset", "fold", LABEL_COLUMN
    )
