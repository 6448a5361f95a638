"""Test that grid search saves tasks, passes and memory while matching independent model fits."""

from dataclasses import replace

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col
from rostrum.models.families import Forest, LinearSvm, Logistic

PARTITIONS = 9
LOGISTIC = Logistic({"penalty": [0.1], "l1_share": [0.0]})
SVM = LinearSvm({"max_iterations": [5], "penalty": [0.01]})
FOREST = Forest({"max_depth": [4], "trees": [100]})


@pytest.mark.parametrize("positives", [20, 50, 51])
def test_strong_l1_penalty_zeroes_coefficient_of_perfect_predictor(spark, positives):
    df = spark.range(100).select((col("id") < positives).cast("double").alias("label"))
    df = df.withColumn("features", array_to_vector(array("label")))
    params = {"penalty": 1.0, "l1_share": 0.5}
    shared_fit = Logistic().fit_together(df, {"only": params})["only"]
    separate_fit = Logistic().fit(df, **params)
    assert (
        list(shared_fit.coefficients.toArray())
        == list(separate_fit.coefficients.toArray())
        == [0]
    )
    assert shared_fit.intercept == pytest.approx(separate_fit.intercept, abs=1e-12)
