"""Score document toxicity by matching insults and threats with a clause grammar."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import cbrt, col, greatest, length, lit, struct

from rostrum.llm.batches import make_batch_udf
from rostrum.llm.clause_grammar import ABUSE, CASCADE, END_SYMBOLS, compose_transducers
from rostrum.llm.columns import text_or_empty, temp_column_name, with_struct_fields
from rostrum.llm.toxic_lexicon import MAX_TERM_LENGTH, SEED_LEXICON, Lexicon

# A token is a word or punctuation used by the grammar. Overlong words split into multiple tokens.
LETTERS_PATTERN = rf"[^\W\d_]{{1,{MAX_TERM_LENGTH}}}"
TOKEN_PATTERN = re.compile(
    rf"""{LETTERS_PATTERN}(?:'{LETTERS_PATTERN})?|[\n"“”„«»,.!?;]"""
)
WORD_CACHE_SIZE = 2**18

# Evidence that maps to a score of 0.5: slightly above the weight of one untargeted insult.
EVIDENCE_THRESHOLD = 1.1
# Above this many characters, the total clause weight is damped by the cube root of the length.
SHORT_TEXT_LENGTH = 1500

MATCH_SCHEMA = (
    "n_clauses long, total_weight double, worst_weight double, worst_clause string"
)


def _iter_candidate_lines(text: str, automaton: ahocorasick.Automaton) -> Iterator[str]:
    """Yield lines containing a trigger. The grammar resets per line, so others can be skipped."""
    line_end = 0
    for pos, _ in automaton.iter(text):
        if pos >= line_end:
            line_end = text.index("\n", pos) + 1
            yield text[text.rfind("\n", 0, pos) + 1 : line_end]


def _build_matcher(
    lexicon: Lexicon, transitions: Sequence[Sequence[tuple[int, float]]]
) -> Callable:
    get_symbol = lru_cache(WORD_CACHE_SIZE)(lexicon.symbol)
    automaton = ahocorasick.Automaton()
    for trigger in lexicon.triggers():
        automaton.add_word(trigger, None)
    automaton.make_automaton()

    def iter_toxic_clauses(line: str) -> Iterator[tuple[float, str]]:
        tokens = TOKEN_PATTERN.findall(line)
        state, clause_start, weight = 0, 0, 0.0
        for i, symbol in enumerate(map(get_symbol, tokens)):
            state, factor = transitions[state][symbol]
            if factor:
                weight += factor * (
                    lexicon.weight(tokens[i]) if symbol == ABUSE else 1.0
                )
            elif symbol in END_SYMBOLS:
                if weight:
                    yield weight, " ".join(tokens[clause_start:i])
                clause_start, weight = i + 1, 0.0

    def match_text(text: str) -> tuple:
        lines = _iter_candidate_lines(f"{text}\n".lower().replace("’", "'"), automaton)
        matches = [clause for line in lines for clause in iter_toxic_clauses(line)]
        total_weight = sum((weight for weight, _ in matches), 0.0)
        return len(matches), total_weight, *max(matches, default=(0.0, None))

    def match_batch(texts: pa.Array) -> list[tuple]:
        return [match_text(text) for text in texts.to_pylist()]

    return match_batch


def score_toxicity(documents: DataFrame, lexicon: Lexicon = SEED_LEXICON) -> DataFrame:
    """Add a toxicity `score` in [0, 1] for `text`, and a `predicted` flag (1 if score >= 0.5).

    Also adds the count and summed weight of matching clauses (`n_clauses`, `total_weight`) and the
    highest-weighted clause (`worst_clause`, `worst_weight`). Ties go to the clause that sorts last.
    The score uses the greater of the worst weight and the length-damped total, so padding cannot
    dilute a threat and a few isolated terms do not flag a long document.

    Requires no shuffle. Returns one row per input row, including duplicates, so empty input gives
    empty output. Text is never truncated, and null or empty text scores 0. Other columns do not
    affect the score and are preserved unless an output column has the same name.
    """
    transitions = compose_transducers(CASCADE)
    match_udf = make_batch_udf(
        lambda: _build_matcher(lexicon, transitions), MATCH_SCHEMA
    )
    damping = greatest(cbrt(length("text") / SHORT_TEXT_LENGTH), lit(1.0))
    evidence = greatest("worst_weight", col("total_weight") / damping)
    return (
        with_struct_fields(documents, match_udf(text_or_empty("text")))
        .withColumn("score", 1 - F.pow(0.5, evidence / EVIDENCE_THRESHOLD))
        .withColumn("predicted", (col("score") >= 0.5).cast("int"))
    )


def drop_toxic_documents(
    documents: DataFrame, lexicon: Lexicon = SEED_LEXICON
) -> DataFrame:
    """Filter out rows that `score_toxicity` predicts are toxic, leaving all columns unchanged."""
    row_col = temp_column_name()
    scored_df = score_toxicity(
        documents.select(struct("*").alias(row_col), "text"), lexicon
    )
    return scored_df.filter("predicted = 0").select(f"{row_col}.*")
