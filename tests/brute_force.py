"""NumPy and pandas reference implementations used to validate the model jobs."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd

CATEGORICAL_COLUMNS = ["country", "driver_nationality", "constructor_nationality"]
NUMERIC_COLUMNS = ["race_year", "grid", "alt", "q1_millsec", "race_month"]


def hash_key(salt: str, key: int) -> int:
    return int(hashlib.md5(f"{salt}:1:{key}".encode()).hexdigest()[:8], 16)


def is_training(key: int) -> bool:
    return hash_key("split", key) % 10_000 < 7_000


def load_complete_entries(input_dir: str) -> pd.DataFrame:
    """Load complete archived entries by `result_id`, adding `label`, `is_training` and `fold`."""
    entries = pd.read_parquet(f"{input_dir}/archived_entries.parquet").set_index(
        "result_id"
    )
    entries = entries.replace([np.inf, -np.inf], np.nan).dropna()
    return entries.assign(
        label=(entries.top_3 == "yes").astype(int),
        is_training=[is_training(key) for key in entries.index],
        fold=[hash_key("fold", key) % 5 for key in entries.index],
    )


def build_feature_matrix(entries: pd.DataFrame) -> pd.DataFrame:
    """Build dense features: one-hot categoricals (rarest dropped), then IQR-scaled numerics."""
    features = {}
    for name in CATEGORICAL_COLUMNS:
        counts = entries[name].value_counts()
        for value in sorted(counts.index, key=lambda value: (-counts[value], value))[
            :-1
        ]:
            features[f"{name}={value}"] = (entries[name] == value).astype(float)
    for name in NUMERIC_COLUMNS:
        lower, upper = np.quantile(entries[name], [0.25, 0.75], method="inverted_cdf")
        features[name] = (
            entries[name] / (upper - lower) if upper > lower else entries[name] * 0.0
        )
    return pd.DataFrame(features)


def roc_auc(labels, scores) -> float:
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (ranks[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def _build_standardised_design(
    features: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the standardised design matrix (intercept last), means and standard deviations."""
    means = features.mean(axis=0)
    stds = features.std(axis=0, ddof=1)
    stds[stds == 0] = np.inf
    return np.c_[(features - means) / stds, np.ones(len(features))], means, stds


def _run_proximal_gradient(
    design: np.ndarray,
    loss_gradient,
    curvature: float,
    l1: float,
    l2: float,
    num_steps: int,
):
    """Run accelerated proximal gradient descent, leaving the last coefficient unpenalised."""
    penalty_mask = np.r_[np.ones(design.shape[1] - 1), 0]
    step_size = 1 / (
        curvature * np.linalg.eigvalsh(design.T @ design)[-1] / len(design) + l2
    )
    weights = lookahead = np.zeros(design.shape[1])
    for step in range(num_steps):
        gradient = (
            design.T @ loss_gradient(design @ lookahead) / len(design)
            + l2 * penalty_mask * lookahead
        )
        updated = lookahead - step_size * gradient
        updated = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * l1 * penalty_mask, 0
        )
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return weights


def logistic_objective(
    features, labels, coefficients, intercept, reg_param, l1_ratio
) -> float:
    margins = features @ coefficients + intercept
    weights = coefficients * features.std(axis=0, ddof=1)
    penalty = l1_ratio * np.abs(weights).sum() + (1 - l1_ratio) * (weights**2).sum() / 2
    return np.mean(np.logaddexp(0, margins) - labels * margins) + reg_param * penalty


def fit_logistic(features, labels, reg_param, l1_ratio) -> tuple[np.ndarray, float]:
    design, means, stds = _build_standardised_design(features)

    def loss_gradient(margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-margins)) - labels

    weights = _run_proximal_gradient(
        design,
        loss_gradient,
        0.25,
        reg_param * l1_ratio,
        reg_param * (1 - l1_ratio),
        200,
    )
    coefficients = weights[:-1] / stds
    return coefficients, weights[-1] - coefficients @ means


def hinge_objective(features, labels, coefficients, intercept, reg_param) -> float:
    margins = (2 * labels - 1) * (features @ coefficients + intercept)
    weights = coefficients * features.std(axis=0, ddof=1)
    return np.maximum(1 - margins, 0).mean() + reg_param * (weights**2).sum() / 2


def hinge_objective_lower_bound(features, labels, reg_param, smoothing=0.02) -> float:
    """Return a guaranteed lower bound on `hinge_objective`: its dual at a feasible point."""
    design, _, _ = _build_standardised_design(features)
    signs = 2 * labels - 1

    def compute_duals(margins: np.ndarray) -> np.ndarray:
        return np.clip((1 - signs * margins) / smoothing, 0, 1)

    weights = _run_proximal_gradient(
        design, lambda m: -signs * compute_duals(m), 1 / smoothing, 0, reg_param, 2000
    )
    duals = compute_duals(design @ weights)
    class_sums = np.array([duals[labels == 0].sum(), duals[labels == 1].sum()])
    duals *= class_sums.min() / class_sums[labels]
    weighted_mean = design[:, :-1].T @ (duals * signs) / len(duals)
    return duals.mean() - weighted_mean @ weighted_mean / (2 * reg_param)
