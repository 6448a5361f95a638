"""The three model families and their hyperparameter grids."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Hashable, Mapping, Sequence
from itertools import product

import numpy as np
from pyspark.ml import Model
from pyspark.ml import classification as mllib
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, lit

from rostrum.operators.features import FeatureLayout

Hyperparameters = Mapping[str, float]
ParamGrid = Mapping[str, Sequence[float]]

# A logistic coefficient is non-zero only if its standardised feature's covariance with the 0/1
# label exceeds the L1 penalty. That covariance is below 0.5 for any dataset.
PROHIBITIVE_L1_PENALTY = 0.5


class ModelFamily(ABC):
    """Base class for binary classifiers that predict positive when `score > threshold`."""

    name: str
    default_grid: ParamGrid
    model_type: type[Model]
    score_vector: str
    threshold: float
    # Whether training draws random numbers per partition, so the input must not be repartitioned.
    follows_partitions = False

    def __init__(self, grid: ParamGrid | None = None) -> None:
        """`grid` overrides the default search values for some or all hyperparameters."""
        self.grid = {**self.default_grid, **(grid or {})}
        if self.grid.keys() != self.default_grid.keys() or not all(
            map(len, self.grid.values())
        ):
            raise ValueError(
                f"a {self.name} grid lists values for {list(self.default_grid)}"
            )

    def settings(self) -> list[Hyperparameters]:
        """Return every parameter combination in the grid, with the last one varying fastest."""
        return [dict(zip(self.grid, values)) for values in product(*self.grid.values())]

    @abstractmethod
    def fit(self, train_df: DataFrame, **params: float) -> Model:
        """Fit a model with the given hyperparameters on the `features` and `label` columns."""

    def score(self) -> Column:
        """Return the positive-class score from the output of a fitted model's `transform`."""
        return vector_to_array(self.score_vector)[1]

    def weights(self, model: Model) -> np.ndarray:
        return model.coefficients.toArray()

    def row_bytes(self, layout: FeatureLayout) -> int:
        """Estimate bytes cached per training row: a label, plus an index and value per column."""
        return 12 * (1 + len(layout.columns))

    def sharing_key(self, params: Hyperparameters) -> Hashable:
        """Return the key that groups parameter sets that can share work in `fit_together`."""
        return tuple(params.values())

    def fit_together(
        self, train_df: DataFrame, param_sets: Mapping[str, Hyperparameters]
    ) -> dict[str, Model]:
        return {
            name: self.fit(train_df, **params) for name, params in param_sets.items()
        }


class Logistic(ModelFamily):
    """Logistic regression with an intercept and an elastic-net penalty on standardised features."""

    name = "logistic"
    default_grid = {"penalty": (0.01, 0.1, 1.0), "l1_share": (0.0, 0.5, 1.0)}
    model_type = mllib.LogisticRegressionModel
    score_vector = "probability"
    threshold = 0.5

    def fit(
        self, train_df: DataFrame, penalty: float = 0.01, l1_share: float = 0.0
    ) -> Model:
        # With two-class label metadata but only negative rows, MLlib would predict positives.
        train_df = train_df.withMetadata("label", {})
        return mllib.LogisticRegression(regParam=penalty, elasticNetParam=l1_share).fit(
            train_df
        )

    def sharing_key(self, params: Hyperparameters) -> Hashable:
        return (
            "intercept"
            if self._has_only_intercept(params)
            else super().sharing_key(params)
        )

    def fit_together(
        self, train_df: DataFrame, param_sets: Mapping[str, Hyperparameters]
    ) -> dict[str, Model]:
        """Fit each parameter set. Intercept-only sets share one model, fitted on class counts."""
        if not all(map(self._has_only_intercept, param_sets.values())):
            return super().fit_together(train_df, param_sets)
        zeros = array_to_vector(array_repeat(lit(0.0), len(train_df.first().features)))
        class_counts = train_df.groupBy("label").count().withMetadata("label", {})
        estimator = mllib.LogisticRegression(weightCol="count")
        return dict.fromkeys(
            param_sets, estimator.fit(class_counts.withColumn("features", zeros))
        )

    @staticmethod
    def _has_only_intercept(params: Hyperparameters) -> bool:
        return params["penalty"] * params["l1_share"] >= PROHIBITIVE_L1_PENALTY


class LinearSvm(ModelFamily):
    """A hinge-loss linear classifier with an intercept and L2 penalty on standardised features."""

    name = "svm"
    default_grid = {"max_iterations": (10, 50, 100), "penalty": (0.1, 0.01, 1.0)}
    model_type = mllib.LinearSVCModel
    score_vector = "rawPrediction"
    threshold = 0.0

    def fit(
        self, train_df: DataFrame, max_iterations: int = 100, penalty: float = 0.01
    ) -> Model:
        return mllib.LinearSVC(maxIter=max_iterations, regParam=penalty).fit(train_df)

    def sharing_key(self, params: Hyperparameters) -> Hashable:
        return params["penalty"]

    def fit_together(
        self, train_df: DataFrame, param_sets: Mapping[str, Hyperparameters]
    ) -> dict[str, Model]:
        """Fit by descending iteration limit, reusing a model for every limit it did not exceed."""
        models, model = {}, None
        for name in sorted(
            param_sets, key=lambda name: -param_sets[name]["max_iterations"]
        ):
            if (
                model is None
                or model.summary().totalIterations > param_sets[name]["max_iterations"]
            ):
                model = self.fit(train_df, **param_sets[name])
            models[name] = model
        return models


class Forest(ModelFamily):
    """A seeded random forest with bootstrap sampling and Gini impurity."""

    name = "forest"
    default_grid = {"max_depth": (5, 10, 15), "trees": (20, 50, 100)}
    model_type = mllib.RandomForestClassificationModel
    score_vector = "probability"
    threshold = 0.5
    follows_partitions = True
    seed = 1

    def fit(self, train_df: DataFrame, max_depth: int = 10, trees: int = 50) -> Model:
        # Cache node IDs to avoid sending all trees to executors and traversing them at every level.
        estimator = mllib.RandomForestClassifier(
            maxDepth=max_depth, numTrees=trees, seed=self.seed, cacheNodeIds=True
        )
        return estimator.fit(train_df)

    def weights(self, model: Model) -> np.ndarray:
        return model.featureImportances.toArray()

    def row_bytes(self, layout: FeatureLayout) -> int:
        """Estimate bytes per row: a bin per slot, plus a bootstrap count and 4 node IDs per tree."""
        return 4 * (layout.width + 5 * int(max(self.grid["trees"])))


MODEL_FAMILIES: Mapping[str, type[ModelFamily]] = {
    family.name: family for family in (Logistic, Forest, LinearSvm)
}
