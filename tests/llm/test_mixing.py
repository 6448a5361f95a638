"""Test mix targets against hand-computed values and sampling against a full sort of each source."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, when

from rostrum.llm import mixing
from rostrum.llm.mixing import MixRecipe, mix_documents, build_mix_report
from rostrum.operators.ranking import running_totals
from tests.llm.support import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.support import settings

CYCLE = MixRecipe((1, 2, 3))


def test_excess_budget_of_capped_sources_is_redistributed(spark):
    # Weights are 1, 2, 3, 1. "b" hits its cap immediately, and "a" only after redistribution.
    sizes = {"B": 590, "a": 100, "b": 10, None: 300}
    documents_df = make_documents_df(
        spark, [generate_text(1, size) for size in sizes.values()], sources=sizes
    )
    assert collect_sorted_rows(
        build_mix_report(documents_df, CYCLE),
        "doc_id",
        "source_size",
        "target",
        "taken",
    ) == [
        (0, 590, 335.0, 590),
        (1, 100, 300.0, 300),
        (2, 10, 30.0, 30),
        (3, 300, 335.0, 300),
    ]


def test_sample_is_prefix_in_key_order_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BAND_ROWS", 5)
    rng = random.Random(1)
    texts = [generate_text(seed, rng.randint(1, 40)) for seed in range(6000)]
    sources = rng.choices(["a", "b", None], [6, 2, 2], k=len(texts))
    documents_df = make_documents_df(spark, texts, sources=sources)
    report_rows = collect_sorted_rows(build_mix_report(documents_df, CYCLE))
    sampling_keys = dict(
        documents_df.select(
            "doc_id", mixing._sampling_columns(CYCLE, None, None)[-1]
        ).collect()
    )
    for source in ("a", "b", None):
        rows = sorted(
            (row for row in report_rows if row[-1] == source),
            key=lambda row: sampling_keys[row[0]],
        )
        for row, running_total in zip(rows, accumulate(size for _, size, *_ in rows)):
            _, size, source_size, target, sampled_size, copies, _ = row
            epochs, remainder = divmod(target, source_size)
            assert (copies, sampled_size) == (
                epochs + (running_total - size / 2 < remainder),
                copies * size,
            )
        assert abs(sum(row[4] for row in rows) - target) <= 20
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            collect_sorted_rows(build_mix_report(documents_df.repartition(5), CYCLE))
            == report_rows
        )


@pytest.mark.parametrize(
    "budget, taken, long_copies",
    [(900, 900, 0), (2000, 1000, 0), (3500, 4000, 1), (4100, 4100, 1)],
)
def test_short_documents_fill_budget_left_by_long_document_at_cutoff(
    spark, budget, taken, long_copies
):
    documents_df = make_documents_df(spark, ["word"] * 1001, sources=[None] * 1001)
    recipe = MixRecipe((1,), volume=budget / 5000)
    sampling_keys = dict(
        documents_df.select(
            "doc_id", mixing._sampling_columns(recipe, None, None)[-1]
        ).collect()
    )
    sorted_ids = sorted(sampling_keys, key=sampling_keys.get)
    long_id = sorted_ids.pop(500)
    size = when(col("doc_id") == long_id, 4000).otherwise(1)
    with settings(spark, NO_BROADCAST_CONF if long_copies else {}):
        actual = collect_sorted_rows(
            mix_documents(documents_df, recipe, size), "doc_id"
        )
    expected = [long_id] * long_copies + sorted_ids[: taken - 4000 * long_copies]
    assert [doc_id for (doc_id,) in actual] == sorted(expected)


def test_higher_quality_documents_are_sampled_more_often(spark):
    documents_df = make_documents_df(spark, ["word"] * 4000)
    quality = when(col("doc_id") % 2 == 0, 4.0).otherwise(1.0)
    report_df = build_mix_report(
        documents_df, MixRecipe({"web": 1}, volume=0.1), quality=quality
    )
    sampled_ids = [
        doc_id
        for (doc_id,) in collect_sorted_rows(report_df.filter("copies = 1"), "doc_id")
    ]
    assert len(sampled_ids) == 400
    assert sum(doc_id % 2 == 0 for doc_id in sampled_ids) / 400 == pytest.approx(
        0.79, abs=0.05
    )


def test_sorts_few_rows_even_with_skewed_weights(spark, monkeypatch):
    sorted_row_counts = []

    def running_totals_spy(keys_df, *args):
        sorted_row_counts.append(keys_df.count())
        return running_totals(keys_df, *args)

    monkeypatch.setattr(mixing, "running_totals", running_totals_spy)
    quality = when(col("doc_id") % 2 == 0, 1e6)
    recipe = MixRecipe({"web": 1}, volume=0.3)
    report_df = build_mix_report(
        make_documents_df(spark, ["word"] * 10_000), recipe, quality=quality
    )
    assert (
        report_df.filter("copies = 1").count()
        == report_df.filter("copies > doc_id % 2").count()
        == 3000
    )
    assert 0 < sum(sorted_row_counts) < 300


def test_mix_matches_reported_copy_counts_for_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 100_000), None]
    ids = [*range(9), 9, 9, None, 12]
    sources = [*"aaaaaaaaabb", None, "empty"]
    documents_df = make_documents_df(spark, texts, ids, sources)
    documents_df = with_conflicting_columns(
        documents_df, "size key row origin epochs col"
    )
    report_rows = collect_sorted_rows(
        build_mix_report(documents_df, CYCLE), "doc_id", "copies"
    )
    mixed_df = mix_documents(documents_df, CYCLE)
    assert len(report_rows) == len(texts) and mixed_df.columns == documents_df.columns
    assert collect_sorted_rows(mixed_df, "doc_id", "key") == [
        (doc_id, "own") for doc_id, n in report_rows for _ in range(n)
    ]


def test_handles_empty_input_and_rejects_invalid_recipe(spark):
    assert build_mix_report(make_documents_df(spark, []), CYCLE).count() == 0
    with pytest.raises(ValueError):
        MixRecipe((1, -1))
