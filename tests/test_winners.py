"""Tests for the parameters and prediction log of the best tuned models."""

import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression

from rostrum import jobs
from rostrum.functions.splits import Split
from rostrum.sources.schemas import PREDICTION_LOG
from rostrum.sources.tables import Tables
from tests.brute_force import roc_auc
from tests.support import assert_same_rows

TWO_FOLDS = Split(folds=2)
GRIDS = {
    "logistic": {"penalty": [1.0, 0.01], "l1_share": [0.5]},
    "forest": {"max_depth": [1, 8], "trees": [30]},
    "svm": {"max_iterations": [20], "penalty": [0.01]},
}


def test_best_model_reports_tuned_and_default_parameters(spark, small):
    options = {"grid": GRIDS["logistic"], "split": TWO_FOLDS}
    best = jobs.tune_logistic(spark, small, **options).where("is_best").first()
    ((*values, actual_params),) = jobs.winner_parameters(
        spark, small, **options
    ).collect()
    assert values == [best.train_rows, 0.01, 0.5, 100, 1e-6, 0.5, True, True]
    estimator = LogisticRegression(regParam=best.penalty, elasticNetParam=best.l1_share)
    expected = estimator.extractParamMap()
    assert actual_params == sorted(
        f"{param.name}={value}" for param, value in expected.items()
    )


def test_prediction_log_covers_all_entries_and_is_read_by_evaluation_jobs(
    spark, medium, tmp_path
):
    log_df = jobs.log_tuned_predictions(
        spark, medium, str(tmp_path), grids=GRIDS, split=TWO_FOLDS
    )
    assert log_df.schema.simpleString() == PREDICTION_LOG.simpleString()
    log_pdf = log_df.toPandas()
    assert log_pdf.prediction_id.is_unique and log_pdf.scored_at.notna().all()

    versions_pdf = pd.read_parquet(f"{medium}/raw_entries.parquet").sort_values(
        "published_at"
    )
    latest_pdf = versions_pdf.drop_duplicates("result_id", keep="last").dropna(
        subset="race_id"
    )
    labels = (
        latest_pdf.set_index("result_id").race_position_order.between(1, 3).astype(int)
    )
    aucs = dict(
        jobs.roc_auc_exact(spark, str(tmp_path))
        .select("model_name", "roc_auc")
        .collect()
    )
    assert aucs.keys() == GRIDS.keys()
    for name, model_pdf in log_pdf.groupby("model_name"):
        assert sorted(zip(model_pdf.result_id, model_pdf.true_label)) == sorted(
            labels.items()
        )
        assert list(model_pdf.predicted_label) == list(
            model_pdf.score > (0 if name == "svm" else 0.5)
        )
        assert (
            0.85
            < aucs[name]
            == pytest.approx(roc_auc(model_pdf.true_label, model_pdf.score))
        )

    source_without_archive = Tables(
        paths={"raw_entries": f"{medium}/raw_entries.parquet"}
    )
    rerun_df = jobs.log_tuned_predictions(spark, source_without_archive, str(tmp_path))
    run_specific_cols = "prediction_id", "scored_at"
    assert_same_rows(rerun_df.drop(*run_specific_cols), log_df.drop(*run_specific_cols))
