"""Test the pipeline end to end on a synthetic corpus with one case per stage."""

from pathlib import Path

import corpus_pipeline
from rostrum.operators.reshaping import create_small_dataframe
from rostrum.sources.scratch import new_scratch_path, stage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    write_input_tables,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)


def empty_labels(spark):
    return create_small_dataframe(spark, [], "doc_id long, quality int, toxic int")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = [generate_text(seed) for seed in range(5)]
    texts = [
        *clean_texts,
        clean_texts[0],
        f"{clean_texts[1]} more",
        f"{generate_text(7)}. You idiot.",
        *EDGE_CASE_TEXTS,
    ]
    documents_df = make_documents_df(spark, texts, sources=[*"aaaa", None, *"a" * 14])
    df = with_conflicting_columns(documents_df, "kept score row size token_ids")
    input_dir = write_input_tables(tmp_path, documents=df, labels=empty_labels(spark))
    ids_by_stage = {}
    for name, transform in corpus_pipeline.STAGES:
        assert df.columns[:5] == documents_df.columns and df.first().row == "own"
        df = stage(transform(spark, df, input_dir), name)
        ids_by_stage[name] = [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")]
    assert ids_by_stage["quality_rules"] == list(range(8))
    assert ids_by_stage["toxicity"] == list(range(7))
    assert ids_by_stage["near_duplicates"] == list(range(5))
    # The null source is capped at three epochs of its only document, leaving two documents for "a".
    assert (
        ids_by_stage["source_mix"][2:] == [4, 4, 4]
        and len(set(ids_by_stage["source_mix"])) == 3
    )
    assert ids_by_stage["bpe_encoding"] == ids_by_stage["source_mix"]
    assert df.filter("round_trip AND n_tokens > 120").count() == 5


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path, documents=make_documents_df(spark, []), labels=empty_labels(spark)
    )
    assert corpus_pipeline.run(spark, input_dir).count() == 0


def test_cleans_up_scratch_files_except_final_stage(spark, tmp_path):
    documents_df = make_documents_df(
        spark,
        [generate_text(1), generate_text(1), generate_text(2), generate_text(3)],
        ids=[1, 1, None, 2],
    )
    input_dir = write_input_tables(
        tmp_path, documents=documents_df, labels=empty_labels(spark)
    )
    scratch_dir = Path(new_scratch_path(spark, "unused").removeprefix("file:")).parent
    existing_paths = set(scratch_dir.glob("*"))
    assert collect_sorted_rows(corpus_pipeline.run(spark, input_dir), "doc_id") == [
        (None,),
        (1,),
        (2,),
    ]
    (remaining_path,) = set(scratch_dir.glob("*")) - existing_paths
    assert remaining_path.name.startswith("bpe_encoding")
