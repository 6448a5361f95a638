"""Test that large-input code paths give the same results and the expected physical plans."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from rostrum import jobs
from rostrum.functions.splits import Split
from rostrum.operators import ranking, roc
from rostrum.operators.lookups import SALT, lookup_join, skew_join
from rostrum.operators.sampling import bounded_sample
from rostrum.operators.versions import get_latest_records
from rostrum.plans.entries import CATEGORICAL_COLUMNS
from rostrum.sources.tables import read_table
from rostrum.streaming.sinks import HistoryTable
from tests.support import assert_same_rows, physical_plan, settings

SIZE_DEPENDENT_JOBS = [
    jobs.merge_source_tables,
    jobs.merge_keep_unmatched,
    jobs.podium_nationalities_from_sources,
    jobs.csv_delivery_audit,
    jobs.frequency_report,
    jobs.prepare_feature_table,
    jobs.train_fitted_features,
    jobs.correlation_screen,
    jobs.label_correlations,
    jobs.roc_curve,
    jobs.metrics_by_constructor_nationality,
    jobs.upsert_race_results,
    jobs.stream_merge_results,
    jobs.stream_match_qualifying,
]


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    monkeypatch.setattr(ranking, "SINGLE_TASK_BYTES", 0)
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, large_input_conf):
        yield


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every table staged or published during a test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        plans.append(physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


def largest_share(df, group_col) -> float:
    sizes = [count for *_, count in df.groupBy(group_col).count().collect()]
    return max(sizes) / sum(sizes)


def test_streaming_scores_match_batch_without_broadcasts(
    spark, awkward, nothing_is_small, tmp_path
):
    streamed_df = jobs.stream_score_entries(spark, awkward, str(tmp_path))
    batch_df = jobs.score_new_entries(spark, awkward, str(tmp_path))
    assert_same_rows(
        streamed_df.join(batch_df, ["result_id", "published_at"], "left_semi"), batch_df
    )


@pytest.mark.parametrize(
    "job, options",
    [
        (jobs.roc_auc_binned, {}),
        (
            jobs.tune_forest,
            {"grid": {"max_depth": [2, 4], "trees": [3]}, "split": Split(folds=2)},
        ),
    ],
)
def test_jobs_without_reference_sql_do_not_depend_on_broadcasts(
    spark, awkward, job, options
):
    expected = job(spark, awkward, **options).toArrow()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_same_rows(job(spark, awkward, **options), expected)


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_join_spreads_hot_key_across_partitions(
    spark, nothing_is_small, hot_key
):
    join_key = when(col("id") % 2 == 0, hot_key).otherwise(col("id"))
    skewed_df = spark.range(20_000).withColumn("key", join_key)
    lookup_df = spark.range(20_000).select(
        col("id").alias("key"), col("id").alias("found")
    )
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], "left")
    assert SALT not in joined_df.columns
    assert joined_df.where("key <=> found").count() == joined_df.count() == 20_000
    assert largest_share(joined_df, spark_partition_id()) < 0.35


def test_lookup_join_spreads_duplicate_rows_across_partitions(spark, nothing_is_small):
    duplicates_df = spark.range(0, 20_000, 1, 40).select((col("id") * 0).alias("id"))
    joined_df = lookup_join(duplicates_df, spark.range(10), ["id"])
    assert joined_df.count() == 20_000
    assert largest_share(joined_df, spark_partition_id()) < 0.5


@pytest.mark.parametrize(
    "left_copies, right_copies", [(4000, 1), (1, 4000), (300, 300)]
)
def test_skew_join_spreads_hot_key_on_either_side(
    spark, nothing_is_small, left_copies, right_copies
):
    def make_skewed_df(name, copies):
        join_key = greatest(col("id"), lit(0)).alias("key")
        return spark.range(1 - copies, 1001).select(join_key, col("id").alias(name))

    left_df = make_skewed_df("left", left_copies)
    right_df = make_skewed_df("right", right_copies)
    with settings(spark, {"spark.sql.shuffle.partitions": 25}):
        joined_df = skew_join(left_df, right_df, ["key"])
        assert largest_share(joined_df, spark_partition_id()) < 0.25
        assert_same_rows(joined_df, left_df.join(right_df, "key"))


def test_bounded_sample_reaches_limit_and_is_independent_of_partitioning(spark):
    first_df, second_df = (
        bounded_sample(spark.range(0, 50_000, 1, n), 100, ["id"]) for n in (1, 40)
    )
    assert first_df.count() == 100
    assert_same_rows(first_df, second_df)
    assert_same_rows(bounded_sample(spark.range(7), 100, ["id"]), spark.range(7))


def test_delivery_audit_does_not_shuffle_line_text(
    spark, awkward, nothing_is_small, written_plans
):
    plans = [physical_plan(jobs.csv_delivery_audit(spark, awkward)), *written_plans]
    assert ["Exchange" in plan for plan in plans if "line_text" in plan] == [False]


def test_single_model_score_bands_stay_small_regardless_of_score_range(spark):
    score = when(col("id") == 0, 1e300).otherwise(0.5 + col("id") * 1e-15)
    scored_df = spark.range(20_000).select(lit(0).alias("label"), score.alias("score"))
    assert largest_share(roc._count_by_score(scored_df, [], {}), "_band") < 0.03


@pytest.mark.parametrize("tasks", [2, 200])
def test_sample_collected_for_score_banding_is_bounded(
    spark, monkeypatch, written_plans, tasks
):
    monkeypatch.setattr(roc, "MAX_BANDS", 100)
    scored_df = spark.range(0, 200_000, 1, tasks).selectExpr(
        "id % 2 AS label", "id / 7 AS score"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 2000}):
        sample = roc._sample_scores(scored_df, [])
        auc_df = roc.exact_area(scored_df, [])
    assert 3000 < len(sample) < 3400
    assert not re.search("SinglePartition|percentile", "".join(written_plans))
    assert auc_df.first().roc_auc == pytest.approx(100_001 / 200_000, rel=1e-12)


def test_small_batch_does_not_shuffle_history_table(spark, tmp_path, written_plans):
    df = spark.range(100_000).select("id", timestamp_seconds("id").alias("at"))
    history = HistoryTable(spark, str(tmp_path), df.schema, "id", "at")
    history.add(df.where("id > 0"), 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        history.add(df.where("id < 100"), 1)
    plan_above_scan = written_plans[-1].partition("FileScan")[0]
    assert re.search(
        "BroadcastHashJoin .* LeftSemi", plan_above_scan.rpartition("Exchange")[2]
    )
    assert [row.id for row in history.read_batch(1).collect()] == [0]


def test_versions_are_partially_deduplicated_before_shuffle(spark, small):
    versions_df = read_table(spark, small, "raw_entries")
    plan = physical_plan(
        get_latest_records(versions_df, ["result_id"], ["published_at"])
    )
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit .* Partial", plan
    )


@pytest.mark.parametrize(
    "job, columns",
    [
        (jobs.approx_medians, {"alt", "q1"}),
        (jobs.conversion_failures, {"result_id", "alt", "q1", "race_date"}),
        (jobs.impute_exact_medians, {"result_id", "published_at", "alt", "q1"}),
        (jobs.classification_metrics, {"model_name", "true_label", "predicted_label"}),
        (jobs.roc_auc_exact, {"model_name", "true_label", "score"}),
        (jobs.one_hot_encode, {"result_id", *CATEGORICAL_COLUMNS}),
        (
            jobs.metrics_by_constructor_nationality,
            {
                "model_name",
                "true_label",
                "predicted_label",
                "score",
                "constructor_id",
                "constructor_nationality",
            },
        ),
    ],
)
def test_jobs_scan_only_required_columns(
    spark, small, nothing_is_small, written_plans, job, columns
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        plans = "".join([physical_plan(job(spark, small)), *written_plans])
    read_schemas = re.findall(rf"{re.escape(small)}.*ReadSchema: struct<(.*)>", plans)
    assert set(re.findall(r"(\w+):", ",".join(read_schemas))) == columns


@pytest.mark.parametrize(
    "job",
    [*jobs.AREAS["merging"], *jobs.AREAS["exploration"], *jobs.AREAS["evaluation"]],
)
def test_reports_avoid_cross_joins_and_python_udfs(spark, small, written_plans, job):
    plans = "".join([physical_plan(job(spark, small)), *written_plans])
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plans)


def test_approx_distinct_counts_do_not_expand_rows(spark, small):
    plan = physical_plan(jobs.approx_category_counts(spark, small))
    assert not re.search("Expand|Generate", plan.partition("Exchange")[2])
