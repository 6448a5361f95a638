"""Test the Jaccard similarity join and connected components against an all-pairs comparison."""

import random
from itertools import combinations

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from rostrum.llm import jaccard, prefix_join
from rostrum.llm.components import connected_components
from rostrum.llm.jobs import near_copy_groups
from rostrum.llm.shingles import (
    block_count,
    choose_min_matches,
    build_ordered_shingle_sets,
)
from rostrum.operators.reshaping import create_small_dataframe
from rostrum.plans.statements import load_job_sql
from rostrum.sources.scratch import stage
from tests.llm.support import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, settings


def shingles(text, width):
    words = tuple((text or "").encode().lower().split())
    return {words[i : i + width] for i in range(max(1, len(words) - width + 1))} - {()}


def all_links(shingle_sets, threshold_percent):
    return {
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= threshold_percent * len(left | right)
    }


def label_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def generate_near_duplicates():
    """Generate texts by successive small edits, so many pairs are near any similarity threshold."""
    rng = random.Random(1)
    texts = [
        generate_text(seed, size).split()
        for seed, size in enumerate((6, 12, 30, 60, 120, 200))
    ]
    for _ in range(300):
        words = list(rng.choice(texts))
        position = rng.choice([0, rng.randrange(len(words) + 1), len(words)])
        inserted = rng.choices(["Ad", "ad", "Cookie"], k=rng.randint(0, 3))
        words[position : position + rng.randint(0, 2)] = inserted
        texts.append(words)
    rng.shuffle(texts)
    return [*map(" ".join, texts), *EDGE_CASE_TEXTS, "", "ONE", "two\twords"]


@pytest.fixture
def pair_counts(monkeypatch) -> list[int]:
    """Record the number of candidate pairs, then of fully compared pairs, for each join pass."""
    counts = []

    def stage_spy(df, purpose):
        staged_df = stage(df, purpose)
        if purpose == "pairs":
            counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(prefix_join, "stage", stage_spy)
    return counts


@pytest.mark.parametrize(
    "width, percent, few_partners, changes",
    [(3, 90, 64, NO_BROADCAST_CONF), (5, 80, 0, {}), (1, 100, 64, {})],
)
def test_groups_match_all_pairs_comparison(
    spark, monkeypatch, width, percent, few_partners, changes
):
    monkeypatch.setattr(prefix_join, "SHARE_ROWS", 10)
    monkeypatch.setattr(jaccard, "FEW_PARTNERS", few_partners)
    texts = generate_near_duplicates()
    shingle_sets = [shingles(text, width) for text in texts]
    expected = label_connected_components(len(texts), all_links(shingle_sets, percent))
    with settings(spark, changes):
        actual = collect_sorted_rows(
            jaccard.similar_groups(make_documents_df(spark, texts), width, percent)
        )
    assert actual == list(zip(range(len(texts)), map(len, shingle_sets), expected))


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    texts = generate_near_duplicates()
    shingle_sets = [shingles(text, 2) for text in texts]
    pairs_df, members_df = jaccard.find_similar_pairs(
        make_documents_df(spark, texts), width=2, percent=75
    )
    representatives = [
        shingle_sets.index(shingle_set) if shingle_set else i
        for i, shingle_set in enumerate(shingle_sets)
    ]
    assert collect_sorted_rows(members_df, "doc_id", "representative") == list(
        enumerate(representatives)
    )
    expected = [
        (
            i,
            j,
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in sorted(all_links(shingle_sets, 75))
        if representatives[i] == i and representatives[j] == j
    ]
    assert (
        sorted((*sorted(pair), similarity) for *pair, similarity in pairs_df.collect())
        == expected
    )
    assert any(similarity == 0.75 for *_, similarity in expected)


def test_candidate_count_is_linear_in_near_duplicate_group_size(spark, pair_counts):
    words = generate_text(1, 300).split()
    texts = [
        " ".join([*words[: i % 300], f"edit{i}", *words[i % 300 :]]) for i in range(900)
    ]
    groups_df = jaccard.similar_groups(make_documents_df(spark, texts))
    assert set(collect_sorted_rows(groups_df, "component_id")) == {(0,)}
    assert sum(pair_counts[::2]) < 10 * len(texts)


def test_group_without_hub_is_connected_over_multiple_passes(spark, pair_counts):
    rng = random.Random(1)
    words = generate_text(1, 150).split()
    deletions = [(rng.randrange(150), rng.randrange(20)) for _ in range(4000)]
    texts = [
        " ".join([f"own{i}", *words[:start], *words[start + length :]])
        for i, (start, length) in enumerate(deletions)
    ]
    groups_df = jaccard.similar_groups(
        make_documents_df(spark, texts), width=3, percent=90
    )
    assert set(collect_sorted_rows(groups_df, "component_id")) == {(0,)}
    assert len(pair_counts) > 4 and sum(pair_counts[::2]) < 50 * len(texts)


def test_postings_are_not_broadcast_even_when_small(spark):
    texts = [f"{generate_text(1)} edit{i}" for i in range(20)]
    _, _, postings_df = jaccard._prepare_join_inputs(
        make_documents_df(spark, texts), 3, 90
    )
    singletons_df = postings_df.withColumn("component", postings_df.doc_id)
    for candidates_df in (
        prefix_join.find_hub_candidates(postings_df, 90),
        prefix_join.find_cross_component_candidates(
            singletons_df, singletons_df.is_indexed, 90
        ),
    ):
        assert (
            "Broadcast"
            not in candidates_df._jdf.queryExecution().executedPlan().toString()
        )


def test_min_matches_grows_while_extra_shingles_are_rare():
    assert (
        choose_min_matches(np.array([1.0] * 10 + [5000.0] * 90), prefix=10, most=16)
        == 1
    )
    assert (
        choose_min_matches(np.array([1.0] * 13 + [5000.0] * 87), prefix=10, most=16)
        == 4
    )
    assert choose_min_matches(np.ones(1000), prefix=100, most=16) == 16


def test_extended_prefix_filter_avoids_full_set_comparisons(spark, pair_counts):
    # Each word appears in exactly two texts, and each pair of texts shares one word.
    texts = [
        " ".join(f"w{min(i, j)}-{max(i, j)}" for j in range(101) if j != i)
        for i in range(101)
    ]
    pairs_df, _ = jaccard.find_similar_pairs(
        make_documents_df(spark, texts), width=1, percent=80
    )
    num_candidates, num_compared = pair_counts
    assert num_candidates > 100 and num_compared == pairs_df.count() == 0


def test_block_size_scales_with_square_root_of_large_corpus_size():
    assert block_count(2**30) == 256
    assert (
        block_count(10**14) == 5_000_000 and 10**14 / block_count(10**14) == 20_000_000
    )


def test_handles_duplicate_ids_null_ids_and_empty_input(spark):
    texts = [
        generate_text(1),
        generate_text(2),
        generate_text(1),
        generate_text(2),
        generate_text(3),
        generate_text(3),
        None,
    ]
    documents_df = make_documents_df(spark, texts, ids=[2, 3, 5, 5, 5, None, 7])
    assert collect_sorted_rows(
        jaccard.similar_groups(documents_df), "doc_id", "component_id"
    ) == [
        (None, None),
        (2, 2),
        (3, 2),
        (5, 2),
        (5, 2),
        (5, 2),
        (7, 7),
    ]
    assert jaccard.similar_groups(documents_df.limit(0)).count() == 0


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_does_not_skew_partitions(spark, doc_id):
    text, num_copies = generate_text(1, 500), 2000
    texts = [*[text] * num_copies, f"{text} more", generate_text(2)]
    documents_df = make_documents_df(spark, texts, ids=[*[doc_id] * num_copies, 8, 9])
    partition_counts_df = (
        build_ordered_shingle_sets(documents_df, 5, 80)
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(collect_sorted_rows(partition_counts_df, "count")) < (num_copies / 4,)
    assert collect_sorted_rows(
        jaccard.similar_groups(documents_df), "doc_id", "component_id"
    ) == [
        *[(doc_id, doc_id)] * num_copies,
        (8, doc_id or 8),
        (9, 9),
    ]


def test_connected_components_of_long_chains(spark):
    nodes = random.Random(1).sample(range(120), 120)
    edges = [
        (src, dst) for i, (src, dst) in enumerate(zip(nodes, nodes[1:])) if i % 40 != 39
    ]
    actual_df = connected_components(
        create_small_dataframe(spark, [*edges, *edges[:3], (5, 5)], "a long, b long")
    )
    expected = enumerate(label_connected_components(120, edges))
    assert collect_sorted_rows(actual_df) == [
        (node, root) for node, root in expected if node != root
    ]


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    long_text = generate_text(1, 100_000)
    texts = [
        long_text,
        f"{long_text} more",
        generate_text(2),
        generate_text(2),
        generate_text(2),
        generate_text(2),
        None,
        None,
        "",
    ]
    documents_df = make_documents_df(spark, texts, ids=[9, 8, 3, 3, 4, None, 5, 6, 7])
    documents_df = with_conflicting_columns(
        documents_df, "row place size block component_id"
    )
    deduplicated_df = jaccard.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "place") == [
        (doc_id, "own") for doc_id in (None, 3, 5, 6, 7, 8)
    ]


def test_job_matches_reference_sql(spark, medium):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{medium}/documents.parquet'"
        )
        expected = connection.sql(load_job_sql(near_copy_groups)).to_arrow_table()
    assert_same_rows(near_copy_groups(spark, medium), expected)
