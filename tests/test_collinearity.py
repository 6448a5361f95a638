"""Test correlations and variance inflation factors (VIF) against NumPy."""

import numpy as np
import pandas as pd
import pytest

from rostrum import jobs
from tests import brute_force
from tests.support import write_tables


def write_modified_archive(folder, tmp_path, transform) -> str:
    entries = pd.read_parquet(f"{folder}/archived_entries.parquet").dropna()
    return write_tables(
        tmp_path, archived_entries=transform(entries).to_dict("records")
    )


def test_correlations_are_correct_when_squared_value_overflows(spark, small, tmp_path):
    folder = write_modified_archive(
        small, tmp_path, lambda pdf: pdf.assign(alt=[1e200, *pdf.alt[1:]])
    )
    entries = brute_force.load_complete_entries(folder)
    features = brute_force.build_feature_matrix(entries).assign(alt=entries.alt / 1e200)
    actual_df = (
        jobs.correlation_matrix(spark, folder)
        .where("slot_a = 'alt'")
        .select("slot_b", "r")
    )
    assert dict(actual_df.collect()) == pytest.approx(
        features.corrwith(features.alt).to_dict(), abs=1e-9
    )
    label_correlation = (
        jobs.label_correlations(spark, folder).where("slot_name = 'alt'").first().r
    )
    assert label_correlation == pytest.approx(features.alt.corr(entries.label))


@pytest.mark.parametrize(
    "change",
    [
        lambda pdf: pdf,
        lambda pdf: pdf.assign(alt=2.0 * pdf.grid - pdf.race_year, race_month=7),
    ],
)
def test_vif_matches_per_feature_regression(spark, small, tmp_path, change):
    folder = write_modified_archive(small, tmp_path, change)
    features = brute_force.build_feature_matrix(
        brute_force.load_complete_entries(folder)
    )
    features -= features.mean()
    actual = {
        row.slot_name: row[2:]
        for row in jobs.variance_inflation(spark, folder).collect()
    }
    assert sorted(actual) == sorted(features.columns)
    for name, target in features.items():
        if not target.any():
            assert actual[name] == (None, None)
            continue
        predictors = features.drop(columns=name).to_numpy()
        residuals = (
            target - predictors @ np.linalg.lstsq(predictors, target, rcond=1e-10)[0]
        )
        unexplained_fraction = (residuals**2).sum() / (target**2).sum()
        expected_vif = (
            pytest.approx(1 / unexplained_fraction, rel=1e-8)
            if unexplained_fraction >= 1e-9
            else None
        )
        assert actual[name] == (
            pytest.approx(1 - unexplained_fraction, abs=1e-9),
            expected_vif,
        )


def test_empty_archive_has_only_constant_features(spark, empty):
    assert {row[2:] for row in jobs.variance_inflation(spark, empty).collect()} == {
        (None, None)
    }
