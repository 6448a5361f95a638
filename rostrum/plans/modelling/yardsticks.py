"""Baselines and calibration checks for interpreting a model's test metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, floor, least, lit, stack, when

from rostrum.functions.splits import Split
from rostrum.operators.metrics import QUALITY_METRICS, quality_metrics
from rostrum.plans.entries import PODIUM_PLACES
from rostrum.plans.modelling.experiment import Experiment
from rostrum.plans.modelling.single_fits import logistic_predictions
from rostrum.sources.tables import Source


def grid_baseline(
    spark: SparkSession, source: Source, split: Split = Split()
) -> DataFrame:
    """Compute test metrics for two rule-based baselines that a model should outperform.

    `front_of_grid` predicts a podium for the top three grid positions and ranks entries by grid
    position, with pit-lane starts (grid 0) last. `never_podium` always predicts the majority class.
    """
    experiment = Experiment.on_archive(spark, source, split)
    grid = col("grid")
    baselines = stack(
        lit(2),
        lit("front_of_grid"),
        when(grid > 0, 1 / grid).otherwise(0.0),
        grid.between(1, PODIUM_PLACES).cast("int"),
        lit("never_podium"),
        lit(0.0),
        lit(0),
    )
    label = experiment.roles.is_positive().cast("int").alias("label")
    predictions_df = experiment.held_out.select(
        label, baselines.alias("rule", "score", "prediction")
    )
    test_rows = col("predictions").alias("test_rows")
    return quality_metrics(predictions_df, ["rule"]).select(
        "rule", test_rows, *QUALITY_METRICS
    )


def logistic_calibration(
    spark: SparkSession, source: Source, bands: int = 10, split: Split = Split()
) -> DataFrame:
    """Compare predicted and observed podium rates on the test set, per probability bin."""
    bin_index = least(floor(col("score") * bands), lit(bands - 1))
    return (
        logistic_predictions(spark, source, split=split)
        .groupBy((bin_index / bands).alias("band_start"))
        .agg(
            count("*").alias("entries"),
            avg("score").alias("mean_probability"),
            avg("label").alias("podium_rate"),
        )
    )
