"""Train the preferred model, logistic regression, and use it to score raw entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rostrum.models.classifier import Classifier
from rostrum.models.families import Logistic
from rostrum.operators.features import FeatureLayout
from rostrum.plans.entries import (
    KEY_COLUMN,
    VERSION_COLUMN,
    get_latest_entries,
    parse_entries,
    read_complete_entries,
)
from rostrum.sources.scratch import new_scratch_path
from rostrum.sources.snapshots import get_current_snapshot, new_snapshot
from rostrum.sources.tables import Source, publish, read_table


def podium_model(
    spark: SparkSession, source: Source, output: str, retrain: bool = False
) -> Classifier:
    """Load `<output>/podium_model`, first training it on the archive if missing or `retrain` is set."""
    folder = f"{output}/podium_model"
    snapshot = get_current_snapshot(spark, folder)
    if retrain or snapshot is None:
        entries_df, roles = read_complete_entries(spark, source)
        layout = FeatureLayout.fit(
            entries_df, roles, fill_gaps=True, drop_baseline=False
        )
        with new_snapshot(spark, folder) as snapshot:
            Classifier.train(entries_df, roles, layout, Logistic()).save(snapshot.path)
    return Classifier.load(spark, snapshot.path)


def prepare_model_input(wide_df: DataFrame, model: Classifier) -> DataFrame:
    """Parse the wide table and select the key, version and model feature columns."""
    features = model.layout.columns
    return parse_entries(wide_df, keep=[VERSION_COLUMN, *features]).select(
        KEY_COLUMN, VERSION_COLUMN, *features
    )


def podium_chances(entries: DataFrame, model: Classifier) -> DataFrame:
    """Score every row from `prepare_model_input`, including rows with missing values."""
    predictions_df = model.predict(entries)
    return predictions_df.select(
        KEY_COLUMN, VERSION_COLUMN, col("score").alias("probability"), "prediction"
    )


def score_new_entries(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    retrain: bool = False,
) -> DataFrame:
    """Score the latest version of each raw entry with the saved podium model.

    The model is trained on the archive and saved under `output` on the first run, or if `retrain`
    is set. Unparsable numbers are imputed with the training median, and null or unseen categories
    are encoded as all zeros. The predictions are written to `<output>/predictions`.
    """
    output = output or new_scratch_path(spark, "scoring")
    model = podium_model(spark, source, output, retrain)
    entries_df = get_latest_entries(
        prepare_model_input(read_table(spark, source, "raw_entries"), model)
    )
    return publish(podium_chances(entries_df, model), f"{output}/predictions")
