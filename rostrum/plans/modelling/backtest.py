"""Run a walk-forward backtest of the preferred model on unseen seasons to mirror real use."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rostrum.models.classifier import with_scores
from rostrum.models.examples import TrainingData, training_examples
from rostrum.models.families import Logistic
from rostrum.operators.features import FeatureLayout
from rostrum.operators.metrics import quality_metrics
from rostrum.operators.reshaping import create_small_dataframe
from rostrum.plans.entries import read_complete_entries
from rostrum.sources.scratch import stage
from rostrum.sources.tables import Source

REPORT_SCHEMA = (
    "race_year int, train_rows bigint, test_rows bigint, test_podiums bigint, accuracy double, "
    "roc_auc double"
)


def season_backtest(
    spark: SparkSession, source: Source, penalty: float = 0.01
) -> DataFrame:
    """Predict each season with a logistic regression fitted on the earlier seasons only.

    Testing starts at the first season whose training data contains both classes. Entries are
    encoded once, unscaled and with a slot for every category value. This causes no data leakage: a
    value that first appears later is all zeros in training, so it gets no weight.
    """
    entries_df, roles = read_complete_entries(spark, source)
    first_season_per_class = (
        entries_df.groupBy(roles.is_positive()).agg(F.min("race_year")).collect()
    )
    if len(first_season_per_class) < 2:
        return create_small_dataframe(spark, [], REPORT_SCHEMA)
    initial_train_cutoff = max(season for _, season in first_season_per_class)

    layout = FeatureLayout.fit(entries_df, roles, scale=False, drop_baseline=False)
    with training_examples(
        entries_df, roles, layout, part=col("race_year")
    ) as examples:
        test_seasons = [
            season for season in examples.part_rows if season > initial_train_cutoff
        ]
        if not test_seasons:
            return create_small_dataframe(spark, [], REPORT_SCHEMA)
        prediction_dfs = examples.run_fits(
            [
                partial(_backtest_season, examples, season, penalty)
                for season in test_seasons
            ]
        )
        scored_df = stage(
            reduce(DataFrame.union, prediction_dfs).hint("rebalance"), "backtest"
        )
    return quality_metrics(scored_df, ["race_year", "train_rows"]).select(
        "race_year",
        "train_rows",
        col("predictions").alias("test_rows"),
        col("positives").alias("test_podiums"),
        "accuracy",
        "roc_auc",
    )


def _backtest_season(examples: TrainingData, season: int, penalty: float) -> DataFrame:
    """Score one season's rows with a model trained on all earlier seasons."""
    family = Logistic()
    model = family.fit(examples.frame.filter(col("part") < season), penalty)
    train_row_count = sum(
        row_count for year, row_count in examples.part_rows.items() if year < season
    )
    return with_scores(
        examples.frame.filter(col("part") == season), family, model
    ).select(
        col("part").alias("race_year"),
        lit(train_row_count).cast("bigint").alias("train_rows"),
        "label",
        "score",
        "prediction",
    )
