"""Test table operators against brute-force implementations on small edge-case datasets."""

import math
import random
from datetime import date
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.ml.feature import (
    OneHotEncoder,
    RobustScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.stat import Correlation

from rostrum.operators import profiling, quantiles, roc
from rostrum.operators.correlation import SlotCorrelations
from rostrum.operators.features import FeatureLayout, explode_non_zero_slots
from rostrum.operators.imputation import column_medians, fill_missing
from rostrum.operators.metrics import quality_metrics
from rostrum.operators.reshaping import create_small_dataframe
from rostrum.operators.roles import ColumnRoles
from rostrum.operators.scaling import RobustScaling
from rostrum.operators.vocabulary import Vocabulary
from rostrum.plans.entries import read_complete_entries
from rostrum.sources.schemas import SchemaError
from tests.brute_force import roc_auc


def make_numeric_df(spark, **columns):
    schema = ", ".join(f"{name} double" for name in columns)
    return create_small_dataframe(spark, zip(*columns.values()), schema)


def values(df, column: str) -> list:
    return [row[column] for row in df.collect()]


def test_exact_quantiles_of_adversarial_distributions_need_few_scans(
    spark, monkeypatch
):
    rng = random.Random(5)
    samplers = {
        "normal": lambda: rng.gauss(0, 1),
        "neighbours": lambda: 1 + rng.randrange(100) * 2**-52,
        "nested": lambda: -1 - rng.random() * 2.0 ** -rng.randrange(7, 60),
        "any_size": lambda: rng.choice([-1, 1]) * 2.0 ** rng.uniform(-1074, 1023),
        "tiny": lambda: rng.randrange(-3, 5000) * 5e-324,
        "hot": lambda: rng.choice([0.0, -0.0, rng.random(), math.nan, math.inf, None]),
    }
    columns = {
        name: [sampler() for _ in range(3000)] for name, sampler in samplers.items()
    }
    histograms_spy = Mock(wraps=quantiles._histograms)
    monkeypatch.setattr(quantiles, "_histograms", histograms_spy)

    fractions = [0, 0.25, 0.5, 0.75, 1]
    actual = quantiles.exact_quantiles(
        make_numeric_df(spark, **columns), list(columns), fractions
    )
    for name, column in columns.items():
        finite = [
            value for value in column if value is not None and math.isfinite(value)
        ]
        assert (actual[name].count, actual[name].missing) == (
            len(finite),
            3000 - len(finite),
        )
        assert actual[name].values == list(
            np.quantile(finite, fractions, method="inverted_cdf")
        )
    assert histograms_spy.call_count <= 5


@pytest.mark.parametrize("rank_error", [0, 0.01])
def test_median_is_an_observed_value_and_required_all_null_column_raises(
    spark, rank_error
):
    df = make_numeric_df(spark, x=[1, 2, 3, 4, None, math.nan], void=[None] * 6)
    medians = column_medians(df, ["x", "void"], rank_error)
    assert medians == {"x": 2, "void": None}
    assert values(fill_missing(df, medians), "x") == [1, 2, 3, 4, 2, 2]
    with pytest.raises(ValueError, match="column void"):
        column_medians(df, ["x", "void"], rank_error, required=True)


def test_scaling_divides_by_iqr_without_centring(spark):
    df = make_numeric_df(
        spark,
        x=[1, 2, 3, 4, 100, math.inf],
        flat=[7, 7, 7, 7, 9, None],
        void=[None] * 6,
    )
    scaled_df = RobustScaling.fit(df, df.columns).transform(df)
    assert values(scaled_df, "x_scaled") == [0.5, 1, 1.5, 2, 50, None]
    assert values(scaled_df, "flat_scaled") == [0, 0, 0, 0, 0, None]
    assert values(scaled_df, "void_scaled") == [None] * 6


def test_fill_gaps_ranges_match_fitting_after_imputation(spark):
    powers = [2**exponent for exponent in range(14)]
    columns = {
        f"gaps_{nulls}": [None] * nulls + powers[: 14 - nulls] for nulls in range(14)
    }
    df = make_numeric_df(spark, **columns)
    scaling = RobustScaling.fit(df, df.columns, fill_gaps=True)
    assert (
        scaling.ranges
        == RobustScaling.fit(fill_missing(df, scaling.medians), df.columns).ranges
    )


def test_column_with_exactly_thirty_percent_null_markers_is_not_sparse(spark):
    rows = [
        ("\\N" if n < 3 else None, "\\N" if n < 4 else "x", n, "\\N") for n in range(10)
    ]
    df = create_small_dataframe(
        spark, rows, "three string, four string, number int, link string"
    )
    decisions = profiling.plan_column_pruning(df, ["number", "four", "three", "absent"])
    assert list(decisions.values()) == ["kept", "sparse", "kept", "unwanted"]


def test_sequential_vocabulary_fit_excludes_rows_dropped_by_earlier_columns(spark):
    rows = [(None, "y"), (None, "y"), ("a", "y"), ("a", "x"), ("b", "x")]
    df = create_small_dataframe(spark, rows, "first string, second string")
    for in_turn, most_frequent in [(True, "x"), (False, "y")]:
        vocabulary = Vocabulary.fit(df, df.columns, in_turn=in_turn)
        slot_names = values(vocabulary.slots().orderBy("slot"), "slot_name")
        assert slot_names == ["first=a", f"second={most_frequent}"]


def test_role_inference_reports_column_with_unsupported_type(spark):
    df = create_small_dataframe(
        spark, [(1, "y", date(2020, 1, 1))], "id int, label string, day date"
    )
    with pytest.raises(SchemaError, match="column day is date"):
        ColumnRoles.infer(df, "id", "label", "y")


@pytest.mark.parametrize(
    "columns, wanted",
    [
        (["only", "x"], {(1, 0, 0.5), (2, 0, 1.5), (3, 0, 1.0)}),
        (["x"], {(1, 0, 0.5), (2, 0, 1.5), (3, 0, 1.0)}),
        (["kind"], {(1, 0, 1.0), (2, 0, 1.0)}),
    ],
)
def test_feature_layout_without_one_hot_or_without_numeric_features(
    spark, columns, wanted
):
    rows = [
        (1, "y", "same", "a", 1),
        (2, "n", "same", "a", 3),
        (3, "n", "same", "b", 2),
    ]
    df = create_small_dataframe(
        spark, rows, "id int, label string, only string, kind string, x int"
    )
    df = df.select("id", "label", *columns)
    layout = FeatureLayout.fit(df, ColumnRoles.infer(df, "id", "label", "y"))
    vectors_df = layout.with_vectors(df).select("id", "features")
    assert set(explode_non_zero_slots(vectors_df).collect()) == wanted


def test_vectors_and_correlations_match_mllib(spark, small):
    entries_df, roles = read_complete_entries(spark, small)
    index_cols = [f"{name}_code" for name in roles.categories]
    one_hot_cols = [f"{name}_block" for name in roles.categories]
    mllib_df = entries_df
    for stage in [
        StringIndexer(inputCols=roles.categories, outputCols=index_cols),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=roles.numerics, outputCol="numbers"),
        RobustScaler(inputCol="numbers", outputCol="scaled", relativeError=0),
        VectorAssembler(inputCols=[*one_hot_cols, "scaled"], outputCol="wanted"),
    ]:
        mllib_df = (stage.fit(mllib_df) if hasattr(stage, "fit") else stage).transform(
            mllib_df
        )

    layout = FeatureLayout.fit(entries_df, roles)
    for row in layout.with_vectors(mllib_df).select("features", "wanted").collect():
        assert np.allclose(row.features.toArray(), row.wanted.toArray())
    cells_pdf = SlotCorrelations.of(entries_df, layout).matrix().toPandas()
    actual = cells_pdf.pivot(index="index_a", columns="index_b", values="r")
    assert np.allclose(
        actual, Correlation.corr(mllib_df, "wanted").first()[0].toArray()
    )


@pytest.mark.parametrize("count", [3, 5000])
def test_strongest_pairs_match_top_n_of_all_pairs(spark, count):
    rng = random.Random(count)
    categories = ["common", "usual"] * 40 + [f"rare {n}" for n in range(40)]
    rows = [
        (row_id, "y", rng.choice(categories), f"even {row_id % 20}", 1e9 + rng.random())
        for row_id in range(400)
    ]
    df = create_small_dataframe(
        spark, rows, "id int, label string, kind string, even string, x double"
    )
    layout = FeatureLayout.fit(df, ColumnRoles.infer(df, "id", "label", "y"))
    correlations = SlotCorrelations.of(df, layout)
    ranked_pairs = sorted(
        (-round(abs(pair.r), 9), *sorted([pair.slot_a, pair.slot_b]))
        for pair in correlations.pairs().collect()
    )
    actual = [
        (row.slot_a, row.slot_b)
        for row in sorted(correlations.strongest(count).collect())
    ]
    assert actual == [tuple(names) for _, *names in ranked_pairs[:count]]


def test_metrics_match_hand_computed_values(spark):
    rows = [
        ("never", 1, 0, 0.9),
        ("never", 0, 0, 0.5),
        ("never", 0, 0, 0.9),
        ("never", 0, 0, 1.0),
    ]
    rows += [
        (None, 1, 1, 0.9),
        (None, 1, 0, 0.0),
        (None, 0, 0, -0.0),
        (None, 0, 0, -0.1),
    ]
    df = create_small_dataframe(
        spark, rows, "model string, label int, prediction int, score double"
    )
    metrics = {row.model: row for row in quality_metrics(df, ["model"]).collect()}
    assert (metrics["never"].accuracy, metrics["never"].weighted_precision) == (
        0.75,
        0.5625,
    )
    assert metrics["never"].weighted_f1 == pytest.approx(9 / 14)
    assert (metrics["never"].roc_auc, metrics[None].roc_auc) == (0.5, 0.875)


def test_binned_auc_is_within_tolerance_with_ties_class_imbalance_and_outliers(spark):
    rng = random.Random(2)
    labels = [int(rng.random() < 0.2) for _ in range(20_000)]
    scores_by_model = {
        "smooth": [(label, rng.gauss(label, 1)) for label in labels],
        "narrow": [(label, 0.5 + rng.gauss(label, 1) * 1e-12) for label in labels]
        + [(0, 1e300)],
        "just above a tie": [(0, 0.5)] * 20_000
        + [(1, 0.5 + n * 1e-9) for n in range(1, 4)],
        "just below a tie": [(0, 0.5)] * 20_000
        + [(1, 0.5 - n * 1e-9) for n in range(1, 4)],
        None: [(0, 1.0), (1, 1.0)],
    }
    rows = [(name, *row) for name, scored in scores_by_model.items() for row in scored]
    df = create_small_dataframe(spark, rows, "model string, label int, score double")
    expected = {
        name: roc_auc(*zip(*scored)) for name, scored in scores_by_model.items()
    }
    for compute_auc, tolerance in [(roc.exact_area, 1e-12), (roc.binned_area, 0.003)]:
        actual = {
            row.model: row.roc_auc for row in compute_auc(df, ["model"]).collect()
        }
        assert actual == pytest.approx(expected, abs=tolerance)
