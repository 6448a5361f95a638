"""Test running jobs from the CLI, chaining their outputs and handling edge-case inputs."""

import pytest

from rostrum.cli import main
from rostrum.llm import jobs
from rostrum.operators.reshaping import create_small_dataframe
from rostrum.sources.tables import read_published
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    write_input_tables,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string, html string"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"
INTERNAL_COLUMN_NAMES = (
    "row key size score words at first content original origin place block shard kept"
)
ROW_BY_ROW_JOBS = [
    jobs.url_verdicts,
    jobs.quality_verdicts,
    jobs.toxicity_scores,
    jobs.license_labels,
    jobs.near_copy_groups,
    jobs.text_fingerprints,
    jobs.source_mix,
    jobs.document_tokens,
    jobs.token_digests,
    jobs.document_shards,
    jobs.sharded_documents,
    jobs.archive_pages,
]


def run(*args):
    main([*map(str, args), "--show", "0"], jobs.AREAS)


@pytest.fixture(scope="module")
def odd_and_empty(spark, tmp_path_factory):
    ids = [None, None, *range(7), 7, 7]
    tables = {
        "documents": make_documents_df(
            spark, EDGE_CASE_TEXTS, ids, [None, *"aaaaabbbbb"]
        ),
        "pages": create_small_dataframe(
            spark, zip(ids, EDGE_CASE_TEXTS, EDGE_CASE_TEXTS), PAGE_SCHEMA
        ),
        "labels": create_small_dataframe(
            spark, zip(ids, [None] * 11, [1, None, 0] * 4), LABEL_SCHEMA
        ),
    }
    edge_case_tables = {
        name: with_conflicting_columns(df, INTERNAL_COLUMN_NAMES)
        for name, df in tables.items()
    }
    empty_tables = {name: df.limit(0) for name, df in tables.items()}
    return [
        write_input_tables(tmp_path_factory.mktemp("corpus"), **dataset)
        for dataset in (edge_case_tables, empty_tables)
    ]


@pytest.mark.parametrize("job", ROW_BY_ROW_JOBS)
def test_preserves_row_count_for_edge_case_and_empty_input(spark, odd_and_empty, job):
    assert [len(job(spark, input_dir).collect()) for input_dir in odd_and_empty] == [
        len(EDGE_CASE_TEXTS),
        0,
    ]


def test_ablations_apply_new_policy_to_stored_verdicts(spark, tmp_path):
    documents_df = make_documents_df(
        spark, [generate_text(1), generate_text(2, 10), generate_text(3).upper()]
    )
    input_dir = write_input_tables(
        tmp_path / "in", documents=documents_df.withColumnRenamed("text", "body")
    )
    work_dir = tmp_path / "work"
    run(
        "quality_verdicts",
        "--input",
        input_dir,
        "--rename",
        "body=text",
        "--output",
        work_dir,
    )
    policy = 'policy={"version": 3, "rules": ["shouting"]}'
    run("quality_ablations", "--input", work_dir, "--output", work_dir, "--set", policy)
    verdicts_df = read_published(spark, f"{work_dir}/quality_verdicts")
    assert collect_sorted_rows(verdicts_df, "doc_id", "kept") == [
        (0, True),
        (1, False),
        (2, False),
    ]
    ablations_df = read_published(spark, f"{work_dir}/quality_ablations").filter(
        "failing_documents > 0"
    )
    assert collect_sorted_rows(ablations_df) == [
        ("shouting", True, 1, 1, 120),
        ("too_short", False, 1, 1, 10),
    ]


def test_near_copy_links_also_writes_set_members(spark, tmp_path):
    texts = [
        generate_text(1, 21),
        generate_text(1, 21).upper(),
        f"{generate_text(1, 21)} more",
        generate_text(2),
    ]
    input_dir = write_input_tables(
        tmp_path / "in", documents=make_documents_df(spark, texts)
    )
    assert collect_sorted_rows(
        jobs.near_copy_links(spark, input_dir, str(tmp_path))
    ) == [(2, 0, 19 / 20)]
    members_df = read_published(spark, f"{tmp_path}/set_members")
    assert collect_sorted_rows(members_df, "doc_id", "representative") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_reads_archived_pages_by_url_pattern(spark, tmp_path):
    rows = [(i, f"http://site{i % 2}.example/{i}", generate_text(i)) for i in range(6)]
    input_dir = write_input_tables(
        tmp_path / "in", pages=create_small_dataframe(spark, rows, PAGE_SCHEMA)
    )
    run("archive_pages", "--input", input_dir, "--output", tmp_path)
    records_df = jobs.archived_records(
        spark, f"{tmp_path}/archives/v000001", urls="//site1[.]"
    )
    expected = [(url, html.encode()) for _, url, html in rows[1::2]]
    assert collect_sorted_rows(records_df, "url", "payload") == expected


def test_sharded_documents_match_shard_assignments(spark, small):
    columns = "doc_id", "shard", "slot"
    sharded_df = jobs.sharded_documents(spark, small)
    assignments_df = jobs.document_shards(spark, small)
    assert collect_sorted_rows(sharded_df, *columns) == collect_sorted_rows(
        assignments_df, *columns
    )


def test_license_passages_match_labels(spark, small):
    labelled_rows = collect_sorted_rows(
        jobs.license_labels(spark, small).filter("labels != ''"), "doc_id", "labels"
    )
    expected = {
        (doc_id, label)
        for doc_id, labels in labelled_rows
        for label in labels.split(",")
    }
    assert (
        set(collect_sorted_rows(jobs.license_passages(spark, small), "doc_id", "label"))
        == expected
        != set()
    )
