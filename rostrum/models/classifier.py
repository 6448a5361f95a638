"""A fitted model together with the feature layout it was trained on."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from rostrum.models.examples import TrainingData, training_examples
from rostrum.models.families import MODEL_FAMILIES, ModelFamily
from rostrum.operators.features import FeatureLayout
from rostrum.operators.reshaping import create_small_dataframe
from rostrum.operators.roles import ColumnRoles
from rostrum.sources import filesystem


@dataclass(frozen=True)
class Classifier:
    """A binary classifier that scores cleaned rows and reports feature weights by slot name."""

    family: ModelFamily
    layout: FeatureLayout
    model: Model

    @classmethod
    def fit(
        cls, training_data: TrainingData, family: ModelFamily, **hyperparams: float
    ) -> Classifier:
        return cls(
            family, training_data.layout, family.fit(training_data.frame, **hyperparams)
        )

    @classmethod
    def train(
        cls,
        frame: DataFrame,
        roles: ColumnRoles,
        layout: FeatureLayout,
        family: ModelFamily,
        **hyperparams: float,
    ) -> Classifier:
        """Encode `frame` and fit a model on all rows with the given hyperparameters."""
        with training_examples(frame, roles, layout) as training_data:
            return cls.fit(training_data, family, **hyperparams)

    def predict(self, frame: DataFrame) -> DataFrame:
        """Add `score` and a 0/1 `prediction`."""
        scored_df = with_scores(
            self.layout.with_vectors(frame), self.family, self.model
        )
        return scored_df.drop("features")

    def ranked_weights(self) -> DataFrame:
        """Return each slot's `weight` (coefficient or importance) and rank by magnitude (`place`).

        The model already holds all weights on one machine, so an unpartitioned window is safe.
        """
        slots_df = self.layout.slots()
        weights = self.family.weights(self.model).tolist()
        weights_df = create_small_dataframe(
            slots_df.sparkSession, enumerate(weights), "slot int, weight double"
        )
        rank_window = Window.orderBy(F.abs("weight").desc(), "slot_name")
        return slots_df.join(weights_df, "slot").withColumn(
            "place", row_number().over(rank_window)
        )

    def parameters(self) -> dict[str, object]:
        """Return all MLlib parameters of the model, including defaults."""
        return {
            parameter.name: value
            for parameter, value in self.model.extractParamMap().items()
        }

    def save(self, path: str) -> None:
        """Save the model and feature layout (medians, ranges, vocabularies) to a new directory."""
        self.layout.save(f"{path}/features")
        self.model.write().save(f"{path}/model")
        metadata = {"family": self.family.name, "parameters": self.parameters()}
        spark = self.layout.vocabulary.table.sparkSession
        filesystem.write_text(
            spark, f"{path}/classifier.json", json.dumps(metadata, indent=2)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        metadata = json.loads(filesystem.read_text(spark, f"{path}/classifier.json"))
        family = MODEL_FAMILIES[metadata["family"]]()
        layout = FeatureLayout.load(spark, f"{path}/features")
        return cls(family, layout, family.model_type.load(f"{path}/model"))


def with_scores(features_df: DataFrame, family: ModelFamily, model: Model) -> DataFrame:
    """Add `score` and a 0/1 `prediction` to rows that already have `features`."""
    scored_df = model.transform(features_df).select(
        *features_df.columns, family.score().alias("score")
    )
    return scored_df.withColumn(
        "prediction", (col("score") > family.threshold).cast("int")
    )
