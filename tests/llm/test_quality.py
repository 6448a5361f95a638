"""Test quality metrics against brute force, and policies and ablations on hand-computed cases."""

import re

from rostrum.llm import quality
from rostrum.llm.jobs import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    write_input_tables,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = [words[i : i + 3] for i in range(len(words) - 2)]
    repeated_word_count = sum(
        any(trigrams.count(trigram) > 1 for trigram in trigrams[max(0, i - 2) : i + 1])
        for i in range(len(words))
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)),
        repeated_word_count,
        len(words) < 50 or 2 * repeated_word_count > len(words),
    )


def test_metrics_match_brute_force(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b\n\n \n \na b\na b\r\na b",
        "a b c d a b c <b> 5% $",
        generate_text(1, 49),
        generate_text(1, 50),
        f"{generate_text(2, 25)} {generate_text(3, 50)} {generate_text(2, 25)}",
        f"{generate_text(2, 25)} {generate_text(3, 49)} {generate_text(2, 25)}",
    ]
    folder = write_input_tables(tmp_path, documents=make_documents_df(spark, texts))
    actual = collect_sorted_rows(quality_verdicts(spark, folder))
    assert [row[1:7] for row in actual] == [brute_force(text) for text in texts]
    assert [row[7] for row in actual[-4:]] == [False, True, True, False]
    assert not any(base_failed and kept for *_, base_failed, kept, _, _ in actual)


def test_each_rule_sets_its_own_failure_bit(spark):
    words = generate_text(1).split()
    texts_by_rule = {
        "too_short": generate_text(1, 10),
        "repeated_phrases": f"{generate_text(1)} {generate_text(1)}",
        "many_symbols": "# ".join(words),
        "odd_word_length": " ".join(word * 4 for word in words),
        "repeated_lines": generate_text(1) + "\nmenu" * 5,
        "one_word_dominates": " buy ".join(words),
        "shouting": generate_text(1).upper(),
        "mostly_digits": " ".join(map(str, range(1000, 1100))),
        "only_bullets": "\n".join(f"• {generate_text(line, 12)}" for line in range(10)),
        "teasers": "\n".join(f"{generate_text(line, 12)}..." for line in range(10)),
    }
    rule_results_df = quality.evaluate_quality_rules(
        make_documents_df(spark, [*texts_by_rule.values(), generate_text(9, 200_000)])
    )
    actual = [
        bits
        for _, bits in collect_sorted_rows(rule_results_df, "doc_id", "failure_bits")
    ]
    assert actual == [*(quality.RULE_BITS[name] for name in texts_by_rule), 0]
    assert texts_by_rule.keys() == quality.RULES.keys()


def test_policies_and_ablations_need_only_failure_bits_and_word_counts(spark):
    texts = [
        generate_text(1),
        generate_text(2, 10),
        generate_text(3, 10).upper(),
        generate_text(4, 60).upper(),
    ]
    rule_results_df = quality.evaluate_quality_rules(
        make_documents_df(spark, texts)
    ).select("failure_bits", "n_words")
    policies = [quality.BASE_POLICY, quality.PROSE_POLICY]
    assert collect_sorted_rows(quality.policy_retention(rule_results_df, policies)) == [
        (1, 2, 180),
        (2, 1, 120),
    ]
    base_df, prose_df = (
        quality.rule_ablations(rule_results_df, policy).filter("failing_documents > 0")
        for policy in policies
    )
    assert collect_sorted_rows(base_df) == [
        ("shouting", False, 2, 1, 60),
        ("too_short", True, 2, 2, 20),
    ]
    assert collect_sorted_rows(prose_df) == [
        ("shouting", True, 2, 1, 60),
        ("too_short", True, 2, 1, 10),
    ]
    assert quality.rule_ablations(rule_results_df.limit(0)).count() == 0


def test_filter_preserves_duplicates_and_conflicting_columns(spark):
    documents_df = make_documents_df(
        spark,
        [generate_text(1), generate_text(1), None, generate_text(2)],
        ids=[1, 1, 2, None],
    )
    documents_df = with_conflicting_columns(
        documents_df, "kept n_words failure_bits row"
    )
    filtered_df = quality.filter_by_policy(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        documents_df.filter("text IS NOT NULL")
    )
    assert quality.evaluate_quality_rules(documents_df).first().n_words == 120
    assert quality.filter_by_policy(documents_df.limit(0)).count() == 0


def test_policy_matches_labels_for_documents_passing_base_rules(spark, medium):
    labels_df = spark.read.parquet(f"{medium}/labels.parquet")
    verdicts_df = (
        quality_verdicts(spark, medium)
        .filter("NOT base_failed")
        .join(labels_df, "doc_id")
    )
    assert set(collect_sorted_rows(verdicts_df, "kept", "quality")) == {
        (False, 0),
        (True, 1),
    }
