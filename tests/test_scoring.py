"""Test scoring raw entries with the saved model and the resumable end-to-end forecast pipeline."""

import math

import pytest

from rostrum import jobs
from rostrum.plans.modelling import forecast
from rostrum.plans.modelling.scoring import podium_model
from rostrum.plans.statements import load_job_sql
from rostrum.sources.tables import Tables
from tests import awkward_tables
from tests.brute_force import (
    NUMERIC_COLUMNS,
    load_complete_entries,
    is_training,
    roc_auc,
)
from tests.support import assert_same_rows, run_sql, write_tables

LATEST_ENTRIES_SQL = """
SELECT result_id, grid, coalesce(race_position_order BETWEEN 1 AND 3, false) AS label
FROM raw_entries QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY published_at DESC) = 1
"""
SINGLE_CANDIDATE_GRID = {"penalty": [0.1], "l1_share": [0.0]}
STAGES = ("raw_entries", "archived_entries", "podium_model", "predictions")


def test_scores_all_new_entries_with_auc_comparable_to_grid_position_baseline(
    spark, medium
):
    scored_pdf = jobs.score_new_entries(spark, medium).toPandas()
    expected_pdf = run_sql(LATEST_ENTRIES_SQL, medium).to_pandas()
    assert sorted(scored_pdf.result_id) == sorted(expected_pdf.result_id)
    assert scored_pdf.probability.between(0, 1).all()
    assert list(scored_pdf.prediction) == list(scored_pdf.probability > 0.5)
    joined = expected_pdf.dropna().merge(scored_pdf)
    assert (
        roc_auc(joined.label, joined.probability)
        > roc_auc(joined.label, -joined.grid) - 0.03
    )


def test_missing_values_use_training_medians_and_all_zero_encoding(
    spark, small, tmp_path
):
    output = str(tmp_path / "out")
    version = {"published_at": awkward_tables.CUT_OFF}
    model = podium_model(spark, small, output)
    invalid_fields = {
        "country": "Nowhere",
        "alt": "high",
        "q1": "slow",
        "race_date": "soon",
    }
    rows = [{"result_id": 1, **version}, {"result_id": 2, **version, **invalid_fields}]
    # The archive in this directory is empty, so scoring can only succeed with the saved model.
    input_dir = write_tables(tmp_path, raw_entries=rows)

    medians = load_complete_entries(small)[NUMERIC_COLUMNS].quantile(
        0.5, interpolation="lower"
    )
    margin = model.model.intercept + sum(
        model.model.coefficients[slot]
        * medians[name]
        / model.layout.scaling.ranges[name]
        for name, slot in model.layout.numeric_slots.items()
    )
    actual = [
        row.probability
        for row in jobs.score_new_entries(spark, input_dir, output).collect()
    ]
    assert actual == pytest.approx([1 / (1 + math.exp(-margin))] * 2)


@pytest.mark.slow
def test_forecast_scores_exactly_the_held_out_merged_results(spark, medium):
    scored_pdf = jobs.sources_to_podium_forecast(spark, medium).toPandas()
    merged = run_sql(load_job_sql(jobs.merge_source_tables), medium).to_pandas()
    merged = merged.dropna(subset=forecast.REQUIRED_FEATURES)
    assert sorted(scored_pdf.result_id) == sorted(
        merged.result_id[~merged.result_id.map(is_training)]
    )
    joined = merged.merge(scored_pdf)
    assert list(joined.label) == list(joined.race_position_order.between(1, 3))
    assert list(joined.prediction) == list(joined.probability > 0.5)
    assert (
        roc_auc(joined.label, joined.probability)
        > roc_auc(joined.label, -joined.grid) - 0.03
    )


def test_forecast_resumes_and_reruns_only_stale_stages(
    spark, small, medium, tmp_path, monkeypatch
):
    def run_forecast(source=small, grid=SINGLE_CANDIDATE_GRID):
        return jobs.sources_to_podium_forecast(spark, source, str(tmp_path), grid)

    def count_stage_versions() -> list[int]:
        return [len(list(tmp_path.glob(f"{stage}/*/_COMPLETE"))) for stage in STAGES]

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(forecast, "tune", raise_interrupted)
        run_forecast()
    assert count_stage_versions() == [1, 1, 0, 0]
    assert_same_rows(run_forecast(), run_forecast())
    assert count_stage_versions() == [1, 1, 1, 1]
    run_forecast(grid={**SINGLE_CANDIDATE_GRID, "penalty": [1.0]})
    assert count_stage_versions() == [1, 1, 2, 2]
    run_forecast(Tables(small, {"drivers": f"{medium}/drivers.parquet"}))
    assert count_stage_versions() == [2, 2, 3, 3]
