"""Variance inflation factors (VIF), which measure multicollinearity between feature slots.

The regression of each slot on all the others is derived from the inverse correlation matrix, so the
data is scanned once. Only the matrix is collected, and its size depends only on the slot count.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from rostrum.operators.correlation import SlotCorrelations
from rostrum.operators.features import FeatureLayout
from rostrum.operators.reshaping import create_small_dataframe

MAX_SLOTS = 4096
# Eigenvalues and squared loadings below this are treated as floating-point error.
NUMERICAL_TOLERANCE = 1e-12
# A slot with less unexplained variance than this has no finite VIF.
MIN_UNEXPLAINED_VARIANCE = 1e-9


def _unexplained_variance_ratios(matrix: np.ndarray) -> np.ndarray:
    """Return 1 - R^2 for each slot of a possibly singular correlation matrix."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    is_zero = eigenvalues < NUMERICAL_TOLERANCE
    squared_loadings = eigenvectors**2
    # Perfectly collinear slots are fully explained. The remaining slots are unaffected by that
    # dependency, so the pseudo-inverse is valid for them.
    is_collinear = squared_loadings[:, is_zero].sum(axis=1) > NUMERICAL_TOLERANCE
    inverse_diagonal = squared_loadings[:, ~is_zero] @ (1 / eigenvalues[~is_zero])
    return np.where(is_collinear, 0.0, 1 / inverse_diagonal).clip(0, 1)


def variance_inflation_factors(df: DataFrame, layout: FeatureLayout) -> DataFrame:
    """Return each slot's `r_squared` against the others and VIF (`inflation`); null if constant."""
    if layout.width > MAX_SLOTS:
        raise ValueError(
            f"{layout.width} slots are too many to invert; at most {MAX_SLOTS} are"
        )
    matrix_df = (
        SlotCorrelations.of(df, layout)
        .matrix()
        .select("index_a", "index_b", "r")
        .dropna()
    )
    rows, columns, correlations = (
        column.to_numpy() for column in matrix_df.toArrow().columns
    )
    matrix = np.zeros((layout.width, layout.width))
    matrix[rows, columns] = correlations
    non_constant = np.flatnonzero(matrix.diagonal())
    ratios = zip(
        non_constant.tolist(),
        _unexplained_variance_ratios(
            matrix[np.ix_(non_constant, non_constant)]
        ).tolist(),
    )
    ratios_df = create_small_dataframe(
        df.sparkSession, ratios, "slot int, unexplained double"
    )
    unexplained = col("unexplained")
    return (
        layout.slots()
        .join(ratios_df, "slot", "left")
        .select(
            "slot_name",
            "column_name",
            (1 - unexplained).alias("r_squared"),
            when(unexplained >= MIN_UNEXPLAINED_VARIANCE, 1 / unexplained).alias(
                "inflation"
            ),
        )
    )
