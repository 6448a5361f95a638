"""Resumable end-to-end pipeline from source tables to test set predictions."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rostrum.functions.splits import Split
from rostrum.models.classifier import Classifier
from rostrum.models.families import ParamGrid, Logistic
from rostrum.models.tuning import tune
from rostrum.operators.features import FeatureLayout
from rostrum.operators.imputation import column_medians, fill_missing
from rostrum.plans.entries import (
    CATEGORICAL_COLUMNS,
    IMPUTED_COLUMNS,
    KEY_COLUMN,
    infer_column_roles,
    parse_entries,
)
from rostrum.plans.merging.merge import LOOKUP_KEYS, build_wide_table
from rostrum.plans.modelling.experiment import Experiment
from rostrum.sources.scratch import new_scratch_path
from rostrum.sources.snapshots import Snapshot, get_current_snapshot, new_snapshot
from rostrum.sources.tables import (
    Source,
    fingerprint_tables,
    read_snapshot,
    write_snapshot,
)

log = logging.getLogger(__name__)

# Entries missing a required feature are dropped. Missing values in other features are imputed.
REQUIRED_FEATURES = (*CATEGORICAL_COLUMNS, "race_year", "grid")
IMPUTED_FEATURES = (*IMPUTED_COLUMNS, "race_month")


def sources_to_podium_forecast(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    grid: ParamGrid | None = None,
    split: Split = Split(),
) -> DataFrame:
    """Join and clean the source tables, tune a logistic regression and score the test set.

    Stages are checkpointed under `output` as `raw_entries`, `archived_entries`, `podium_model` and
    `predictions`. Each records a fingerprint of its inputs, so a rerun resumes after the last
    completed stage and recomputes a stage only if its inputs or settings have changed. Medians,
    scaling ranges and vocabularies are fitted on the training set only.
    """
    output = output or new_scratch_path(spark, "forecast")
    family = Logistic(grid)

    def get_or_build_snapshot(
        name: str, inputs: list[object], build: Callable[[Snapshot], None]
    ) -> Snapshot:
        folder = f"{output}/{name}"
        fingerprint = repr(inputs)
        snapshot = get_current_snapshot(spark, folder)
        if snapshot and snapshot.notes.get("made_from") == fingerprint:
            log.info("%s is up to date", name)
            return snapshot
        with new_snapshot(spark, folder, made_from=fingerprint) as snapshot:
            build(snapshot)
        return snapshot

    def merge(snapshot: Snapshot) -> None:
        write_snapshot(build_wide_table(spark, source), snapshot)

    def clean(snapshot: Snapshot) -> None:
        parsed_df = parse_entries(read_snapshot(spark, merged_snapshot)).dropna(
            subset=REQUIRED_FEATURES
        )
        train_df = parsed_df.filter(split.is_training(KEY_COLUMN))
        imputed_df = fill_missing(
            parsed_df, column_medians(train_df, IMPUTED_FEATURES, required=True)
        )
        write_snapshot(
            imputed_df.withColumn("race_month", imputed_df.race_month.cast("int")),
            snapshot,
        )

    def train(snapshot: Snapshot) -> None:
        layout = FeatureLayout.fit(
            experiment.training, experiment.roles, fill_gaps=True, drop_baseline=False
        )
        with experiment.folds(layout) as examples:
            tune(examples, family).classifier.save(snapshot.path)

    def predict(snapshot: Snapshot) -> None:
        predictions_df = experiment.predictions(
            Classifier.load(spark, model_snapshot.path)
        )
        write_snapshot(
            predictions_df.withColumnRenamed("score", "probability"), snapshot
        )

    source_fingerprint = fingerprint_tables(
        spark, source, ["race_results", *LOOKUP_KEYS]
    )
    merged_snapshot = get_or_build_snapshot("raw_entries", [source_fingerprint], merge)
    cleaned_snapshot = get_or_build_snapshot(
        "archived_entries", [merged_snapshot.number, split], clean
    )
    entries_df = read_snapshot(spark, cleaned_snapshot)
    experiment = Experiment(entries_df, infer_column_roles(entries_df), split)
    model_snapshot = get_or_build_snapshot(
        "podium_model", [cleaned_snapshot.number, family.settings()], train
    )
    return read_snapshot(
        spark, get_or_build_snapshot("predictions", [model_snapshot.number], predict)
    )
