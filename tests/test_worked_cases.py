"""Check reports on small synthetic datasets against hand-calculated results."""

import math
from datetime import timedelta

import pytest

from rostrum import jobs
from rostrum.sources.schemas import PREDICTION_LOG
from tests import brute_force
from tests.awkward_tables import CUT_OFF
from tests.support import write_tables

FEATURES = dict.fromkeys(brute_force.CATEGORICAL_COLUMNS, "x") | dict.fromkeys(
    brute_force.NUMERIC_COLUMNS, 1
)


def make_records(columns: str, *rows) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def days_after_cut_off(days: int):
    return CUT_OFF + timedelta(days)


@pytest.fixture(scope="module")
def sources(tmp_path_factory) -> str:
    join_keys = "race_id driver_id constructor_id"
    return write_tables(
        tmp_path_factory.mktemp("sources"),
        circuits=[{"circuit_id": 1}],
        constructors=[{"constructor_id": 1}],
        finish_statuses=[{"status_id": 1}],
        drivers=make_records("driver_id", [1], [2]),
        races=make_records("race_id circuit_id race_year", (1, 1, 2020), (2, 9, 2021)),
        qualifying=make_records(
            f"qualify_id {join_keys} published_at",
            (1, 1, 1, 1, days_after_cut_off(0)),
            (1, 1, 1, 1, days_after_cut_off(1)),
            (2, 2, 1, 1, days_after_cut_off(0)),
        ),
        race_results=make_records(
            f"result_id {join_keys} status_id race_position_order published_at",
            (1, 1, 1, 1, 1, 9, days_after_cut_off(0)),
            (1, 1, 1, 1, 1, 2, days_after_cut_off(1)),
            (2, 1, 2, 1, 1, 3, days_after_cut_off(0)),
            (3, 2, 1, 1, 1, 1, days_after_cut_off(0)),
            (4, None, 7, 1, 1, None, days_after_cut_off(0)),
        ),
    )


@pytest.fixture(scope="module")
def log(tmp_path_factory) -> str:
    # Fields: model name, result ID, true label, score and predicted label.
    # Model "a" scores entry 4 twice; the last row is a failed prediction.
    predictions = [
        ("a", 1, 1, 0.9, 1),
        ("a", 2, 0, 0.6, 1),
        ("a", 3, 1, 0.6, 1),
        ("a", 4, 0, 0.95, 1),
        ("a", 4, 0, 0.1, 0),
        ("b", 1, 1, -1.0, 0),
        ("b", 2, 0, -2.0, 0),
        ("b", 4, 0, -3.0, 0),
        ("b", 3, 1, None, None),
    ]
    rows = [
        (
            prediction_id,
            model,
            result_id,
            1,
            1,
            *values,
            days_after_cut_off(prediction_id),
        )
        for prediction_id, (model, result_id, *values) in enumerate(predictions)
    ]
    records = make_records(" ".join(PREDICTION_LOG.names), *rows)
    return write_tables(tmp_path_factory.mktemp("log"), prediction_log=records)


def test_source_key_audit(spark, sources):
    assert {
        key: counts for key, *counts in jobs.source_key_audit(spark, sources).collect()
    } == {
        "race_results.race_id": [5, 1, 0, 0, 0],
        "race_results.driver_id": [5, 0, 1, 1, 0],
        "race_results.constructor_id": [5, 0, 0, 0, 0],
        "race_results.status_id": [5, 0, 0, 0, 0],
        "race_results.qualifying": [5, 1, 1, 1, 2],
        "qualifying.race_id": [3, 0, 0, 0, 0],
        "qualifying.driver_id": [3, 0, 0, 0, 0],
        "qualifying.constructor_id": [3, 0, 0, 0, 0],
        "races.circuit_id": [2, 0, 1, 1, 0],
    }


def test_merge_loss_by_season(spark, sources):
    assert set(jobs.merge_loss_by_season(spark, sources).collect()) == {
        (2020, 2, 1, 1, 2, 1, 0.5),
        (2021, 1, 0, 0, 1, 0, 1.0),
        (None, 1, 0, 1, 0, 0, 1.0),
    }


def test_csv_delivery_audit(spark, tmp_path):
    lines = ["a,b", '1,"x,y"', "", "a,b", '1,"x', "1,2,3", '1,"x,y"', "1,2,3"]
    rows = [(line_no, "first", line_no, text) for line_no, text in enumerate(lines, 1)]
    rows += [(20, "second", 5, "c,d"), (21, "second", 6, '1,"x,y"')]
    records = make_records("line_id file_name line_no line_text", *rows)
    source_dir = write_tables(tmp_path, entry_lines=records)
    assert sorted(
        row[1:] for row in jobs.csv_delivery_audit(spark, source_dir).collect()
    ) == [
        (3, "blank", None),
        (4, "repeated_header", 2),
        (5, "bad_quoting", None),
        (6, "field_count", 3),
        (7, "repeated_line", 2),
        (8, "field_count", 3),
    ]


def test_model_agreement(spark, log):
    assert jobs.model_agreement(spark, log).collect() == [
        ("a", "b", 3, 1, 1, 1, 0, 1 / 3, 0.0)
    ]


def test_race_podium_picks(spark, log):
    columns = "model_name", "place", "result_id", "race_hits"
    picks_df = jobs.race_podium_picks(spark, log).select(*columns)
    assert sorted(picks_df.collect()) == [
        ("a", 1, 1, 2),
        ("a", 2, 2, 2),
        ("a", 3, 3, 2),
        ("b", 1, 1, 1),
        ("b", 2, 2, 1),
        ("b", 3, 4, 1),
    ]


def test_best_threshold(spark, log):
    expected = [("a", 5, 0.9, 3, 0.6, 0.6), ("b", 3, -1.0, 3, 1.0, 2 / 3)]
    assert sorted(jobs.best_threshold(spark, log).collect()) == expected


def test_grid_baseline(spark, tmp_path):
    holdout_keys = [key for key in range(100) if not brute_force.is_training(key)]
    outcomes = [(1, "yes"), (2, "no"), (5, "yes"), (0, "no")]
    rows = [
        {**FEATURES, "result_id": key, "grid": grid, "top_3": label}
        for key, (grid, label) in zip(holdout_keys, outcomes)
    ]
    report_df = jobs.grid_baseline(spark, write_tables(tmp_path, archived_entries=rows))
    assert sorted(report_df.collect()) == [
        ("front_of_grid", 4, 0.5, 0.5, 0.5, 0.5, 0.75),
        ("never_podium", 4, 0.5, 0.25, 0.5, pytest.approx(1 / 3), 0.5),
    ]


def test_feature_drift(spark, tmp_path):
    archive = [
        {**FEATURES, "result_id": key, "grid": key, "top_3": "no"} for key in (1, 2)
    ]
    new_entries = make_records(
        "result_id published_at grid country",
        (1, days_after_cut_off(0), 1, "old"),
        (1, days_after_cut_off(1), 9, "x"),
        (2, days_after_cut_off(0), None, "x"),
    )
    source_dir = write_tables(
        tmp_path, archived_entries=archive, raw_entries=new_entries
    )
    report_df = jobs.feature_drift(spark, source_dir)
    metrics_by_feature = {name: metrics for name, *metrics in report_df.collect()}
    assert metrics_by_feature["country"] == [0, 0, 1, 0.0]
    # Four bins, each with a proportion of 3/8 in one dataset and 1/8 in the other.
    assert metrics_by_feature["grid"] == pytest.approx([0, 1, 4, math.log(3)])
