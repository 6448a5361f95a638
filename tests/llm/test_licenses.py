"""Test base phrases against a brute-force search and edited notices against hand-computed spans."""

import random
import re

from rostrum.llm.jobs import license_labels
from rostrum.llm.license_templates import BASE_PHRASES, LicenseTemplate
from rostrum.llm.licenses import label_licenses, find_license_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.support import physical_plan


def brute_force(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, phrase.label)
        for start in range(len(words))
        for phrase in BASE_PHRASES
        if words[start : start + len(phrase.text.split())] == phrase.text.split()
    ]
    starts = [start for start, _ in matches] or [None]
    labels = ",".join(sorted({label for _, label in matches}))
    return len(words), len(matches), starts[0], starts[-1], labels


def test_base_phrases_match_brute_force_search(spark):
    rng = random.Random(1)
    fragments = "cc,BY,general public,public,License,all rights,reserved,é,the".split(
        ","
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "CC-BY",
        "cc by cc by cc",
        "ccby écc by",
        "ALL_RIGHTS\nRESERVED",
        "all rİghts reserved",
        generate_text(1, 100_000) + " cc by",
        " ".join(f"cc{chr(code)}by" for code in range(0x180)),
        " ".join(f"a{letter}l rights reserved" for letter in map(chr, range(0x2200))),
        *(" ".join(rng.choices(fragments, k=60)) for _ in range(30)),
    ]
    actual = collect_sorted_rows(label_licenses(make_documents_df(spark, texts)))
    assert [row[1:6] for row in actual] == [brute_force(text) for text in texts]
    assert all(
        labels == base_labels and score == bool(base_labels)
        for *_, base_labels, labels, score in actual
    )


def test_edited_notices_are_merged_across_diagonals_and_verified(spark):
    notice = generate_text(1, 20).split()
    passages = [
        notice,
        [*notice[:8], "two", "more", *notice[8:]],
        notice[:8] + notice[10:],
        notice + notice,
        notice[:10],
        notice[10:] + notice[:10],
        [*notice[:10], generate_text(2, 30), *notice[10:]],
    ]
    documents_df = make_documents_df(
        spark, [f"{generate_text(3, 5)} {' '.join(words)} end" for words in passages]
    )
    spans_df = find_license_spans(
        documents_df, [LicenseTemplate("own", " ".join(notice), min_score=0.75)]
    )
    assert collect_sorted_rows(
        spans_df, "doc_id", "start_word", "end_word", "score"
    ) == [
        (0, 5, 25, 1.0),
        (1, 5, 27, 20 / 22),
        (2, 5, 23, 0.9),
        (3, 5, 25, 1.0),
        (3, 25, 45, 1.0),
    ]


def test_handles_non_base_labels_duplicates_null_ids_column_conflicts_and_empty_input(
    spark,
):
    texts = ["Licensed under CC BY-NC 4.0."] * 2 + ["Under the MIT License.", "None."]
    documents_df = make_documents_df(spark, texts, [1, 1, None, None])
    documents_df = with_conflicting_columns(documents_df, "words at score template")
    assert collect_sorted_rows(
        label_licenses(documents_df), "doc_id", "n_base", "base_labels", "labels"
    ) == [
        (None, 0, "", ""),
        (None, 0, "", "mit"),
        *[(1, 1, "cc-by", "cc-by,cc-by-nc")] * 2,
    ]
    assert label_licenses(documents_df.limit(0)).count() == 0


def test_plan_has_single_file_scan_and_no_python_udfs(spark, small):
    plan = physical_plan(license_labels(spark, small))
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
