"""Test clause scoring on hand-computed cases and lexicon learning by held-out accuracy.

All abusive text is synthetic.
"""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rostrum.llm.clause_grammar import (
    ABUSE,
    CASCADE,
    LINE_END,
    VIOLENCE,
    compose_transducers,
)
from rostrum.llm.jobs import learn_corpus_lexicon, is_held_out, toxicity_scores
from rostrum.llm.toxic_lexicon import SEED_LEXICON, learn_lexicon
from rostrum.llm.toxicity import drop_toxic_documents, score_toxicity
from rostrum.operators.reshaping import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    write_input_tables,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)


def test_clauses_are_weighted_by_target_negation_and_reported_speech(spark):
    expected = {
        "What an idiot.": 1.0,
        "You are an IDIOT!": 2.5,
        "You’re a total idiot": 3.75,
        "You are not an idiot.": 0.5,
        "It is not, you idiot.": 2.5,
        "They said you are an idiot.": 0.625,
        'The sign read "You idiot. Go."': 0.625,
        'A stray " mark.\nYou idiot.': 2.5,
        "I saw you. Idiot lights came on.": 1.0,
        "Take out the trash.": 0.5,
        "You are trash.": 1.25,
        "I will kill you.": 3.0,
        "Kill yourself.": 3.0,
        "I will never hurt you.": 0.6,
        "Smoking can kill you.": 0.7,
        "I will kill the process. You may go.": 0.0,
    }
    scored_df = score_toxicity(make_documents_df(spark, list(expected)))
    actual = collect_sorted_rows(scored_df, "doc_id", "total_weight", "predicted")
    assert [weight for _, weight, _ in actual] == pytest.approx(list(expected.values()))
    assert [predicted for *_, predicted in actual] == [
        weight > 1.1 for weight in expected.values()
    ]


def test_line_without_abuse_or_violence_can_be_skipped():
    transitions = compose_transducers(CASCADE)
    assert {arcs[LINE_END] for arcs in transitions} == {(0, 0.0)}
    reachable_states = [0]
    for state in reachable_states:
        for symbol, (next_state, weight) in enumerate(transitions[state]):
            if symbol not in (ABUSE, VIOLENCE):
                assert weight == 0
                reachable_states += [next_state] * (next_state not in reachable_states)


def test_length_normalisation_discounts_isolated_insults_but_not_threats(spark):
    long_text = generate_text(1, 100_000)
    texts = [
        "Idiot. Moron.",
        f"Idiot. {long_text}. Moron.",
        f"{long_text}. I will shoot you",
    ]
    scored_df = score_toxicity(make_documents_df(spark, texts))
    actual = collect_sorted_rows(scored_df, "doc_id", "predicted", "worst_clause")
    assert actual == [(0, 1, "moron"), (1, 0, "moron"), (2, 1, "i will shoot you")]


def test_edge_case_rows_score_zero_and_filter_preserves_columns(spark):
    documents_df = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, "You idiot."], ids=[None, *range(1, 9), 9, 9, 10]
    )
    documents_df = with_conflicting_columns(
        documents_df, "score predicted n_tokens row"
    )
    assert collect_sorted_rows(score_toxicity(documents_df), "score")[:-1] == [
        (0.0,)
    ] * len(EDGE_CASE_TEXTS)
    assert (
        collect_sorted_rows(drop_toxic_documents(documents_df))
        == collect_sorted_rows(documents_df)[:-1]
    )
    assert drop_toxic_documents(documents_df.limit(0)).count() == 0


def test_learns_new_words_and_stems_but_not_from_duplicated_text(spark):
    rng = random.Random(1)
    abusive_words = [f"zqux{suffix}" for suffix in "abcdef"]
    texts = [
        f"{generate_text(seed)} zquxite" if seed < 3 else generate_text(seed)
        for seed in range(400)
    ]
    texts += [
        f"{generate_text(seed)} {rng.choice(abusive_words)} {generate_text(-seed, 5)} wyrp."
        for seed in range(400, 440)
    ]
    texts += ["a rare heron met wyrp"] * 50 + [None]
    labels = [(doc_id, int(doc_id >= 400)) for doc_id in range(len(texts))] + [
        (None, 1),
        (0, None),
        (999, 1),
    ]
    labels_df = create_small_dataframe(spark, labels, "doc_id long, toxic int")
    lexicon = learn_lexicon(make_documents_df(spark, texts), labels_df)
    assert lexicon.weight("wyrp") == 1.0 and lexicon.weight("zquxunseen") > 0.9
    assert lexicon.weight("zquxite") == lexicon.weight("heron") == 0.0


def test_single_insult_does_not_generalise_to_words_sharing_its_prefix(spark):
    texts = [
        (
            f"{generate_text(seed)} wyrpa{generate_text(seed, 1)}"
            if seed < 8
            else generate_text(seed)
        )
        for seed in range(400)
    ]
    texts += [
        f"{generate_text(seed)} wyrple {generate_text(-seed, 5)}"
        for seed in range(400, 460)
    ]
    texts += ["wyrple and wyrpane", "wyrpatch or wyrple"]
    labels = [(doc_id, int(doc_id >= 400)) for doc_id in range(len(texts))]
    labels_df = create_small_dataframe(spark, labels, "doc_id long, toxic int")
    lexicon = learn_lexicon(make_documents_df(spark, texts), labels_df)
    assert (lexicon.weight("wyrple"), lexicon.weight("wyrpaunseen")) == (1.0, 0.0)


def test_single_class_labels_fall_back_to_seed_lexicon(spark):
    labels_df = create_small_dataframe(spark, [(0, 1)], "doc_id long, toxic int")
    assert (
        learn_lexicon(make_documents_df(spark, [generate_text(1)]), labels_df)
        == SEED_LEXICON
    )


def test_predicts_held_out_labels_without_label_leakage(spark, medium, tmp_path):
    labels_df = spark.read.parquet(f"{medium}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, medium).filter("held_out").join(labels_df, "doc_id")
    )
    outcomes = collect_sorted_rows(held_out_df, "toxic", "predicted")
    assert outcomes.count((1, 1)) >= 4 * outcomes.count((1, 0)) and (1, 1) in outcomes
    assert outcomes.count((0, 1)) <= 0.02 * len(outcomes)

    flipped_labels_df = labels_df.withColumn(
        "toxic", F.abs(is_held_out().cast("int") - col("toxic"))
    )
    documents_df = spark.read.parquet(f"{medium}/documents.parquet")
    flipped_folder = write_input_tables(
        tmp_path, documents=documents_df, labels=flipped_labels_df
    )
    assert learn_corpus_lexicon(spark, flipped_folder) == learn_corpus_lexicon(
        spark, medium
    )
