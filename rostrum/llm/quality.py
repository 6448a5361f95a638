"""Text quality rules, with failures recorded as a bitmask per document.

The text is scanned once to record each document's statistics and failed rules. Policies and
ablations are then bitwise operations on that narrow results table, so evaluating another policy
does not rescan the text.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct, when

from rostrum.llm.batches import make_row_udf
from rostrum.llm.columns import (
    SYMBOLS,
    text_or_empty,
    temp_column_name,
    with_struct_fields,
)


class TextStats(NamedTuple):
    """Per-document counts. Words are split on ASCII whitespace, and blank lines are ignored."""

    n_words: int
    n_lines: int
    n_dup_lines: int
    n_repeat_words: int
    n_top_word: int
    n_bullet_lines: int
    n_ellipsis_lines: int
    word_chars: int
    n_symbols: int
    n_capitals: int
    n_digits: int


# Failure condition per rule. A rule's position is its bit in stored results, so only append rules.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "one_word_dominates": "100 * n_top_word > 30 * n_words",
    "shouting": "100 * n_capitals > 50 * word_chars",
    "mostly_digits": "100 * n_digits > 40 * word_chars",
    "only_bullets": "100 * n_bullet_lines > 90 * n_lines",
    "teasers": "100 * n_ellipsis_lines > 30 * n_lines",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}

BULLETS = tuple(marker.encode() for marker in ("- ", "* ", "•"))
ELLIPSES = tuple(marker.encode() for marker in ("...", "…"))
# Byte masks for the last four `TextStats` fields. Bytes 128 to 191 are UTF-8 continuation bytes.
BYTE_CLASSES = np.array(
    [
        [
            not 128 <= byte < 192 and chr(byte) not in string.whitespace
            for byte in range(256)
        ],
        *(
            [chr(byte) in charset for byte in range(256)]
            for charset in (SYMBOLS, string.ascii_uppercase, string.digits)
        ),
    ],
    np.int64,
)


@dataclass(frozen=True)
class QualityPolicy:
    """The rules a document must pass. Versions are immutable; add a new one to change the rules."""

    version: int
    rules: Sequence[str]

    @property
    def mask(self) -> int:
        return sum(RULE_BITS[name] for name in set(self.rules))


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_phrases"))
PROSE_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "odd_word_length",
        "repeated_lines",
        "one_word_dominates",
        "shouting",
        "mostly_digits",
        "only_bullets",
        "teasers",
    ),
)


def _count_repeated_trigram_words(words: list[bytes]) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    starts = [start for start, trigram in enumerate(trigrams) if counts[trigram] > 1]
    return len({start + offset for start in starts for offset in range(3)})


def _compute_text_stats(text: bytes) -> TextStats:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return TextStats(
        len(words),
        len(lines),
        len(lines) - len(set(lines)),
        _count_repeated_trigram_words(words),
        max(Counter(words).values(), default=0),
        sum(line.lstrip().startswith(BULLETS) for line in lines),
        sum(line.rstrip().endswith(ELLIPSES) for line in lines),
        *(
            BYTE_CLASSES @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        ).tolist(),
    )


def evaluate_quality_rules(documents_df: DataFrame) -> DataFrame:
    """Add the `TextStats` columns for each row's `text`, and its failed rules as `failure_bits`.

    Requires no shuffle. Returns one row per input row, including duplicates, so empty input gives
    empty output. Text is never truncated; null or empty text has zero counts and fails `too_short`.
    A ratio exactly at a rule's threshold passes. Other columns are preserved, unless an output
    column has the same name.
    """
    stats_udf = make_row_udf(
        _compute_text_stats, ", ".join(f"{name} long" for name in TextStats._fields)
    )
    stats_df = with_struct_fields(
        documents_df, stats_udf(text_or_empty("text").cast("binary"))
    )
    bits = [
        expr(condition).cast("long") * RULE_BITS[name]
        for name, condition in RULES.items()
    ]
    return stats_df.withColumn("failure_bits", sum(bits))


def _passes_rules(mask: Column | int) -> Column:
    return col("failure_bits").bitwiseAND(mask) == 0


def apply_policy(
    results_df: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Add `policy_version` and a `kept` flag that is true for rows passing all the policy's rules."""
    policy_cols = {
        "policy_version": lit(policy.version),
        "kept": _passes_rules(policy.mask),
    }
    return results_df.withColumns(policy_cols)


def filter_by_policy(
    documents_df: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Return the rows that pass `policy`, with all columns unchanged."""
    row_col = temp_column_name()
    results_df = evaluate_quality_rules(
        documents_df.select(struct("*").alias(row_col), "text")
    )
    return apply_policy(results_df, policy).filter("kept").select(f"{row_col}.*")


def _count_failure_patterns(results_df: DataFrame) -> DataFrame:
    """Count documents and words per combination of failed rules, a low-cardinality key."""
    totals = count("*").alias("documents"), F.sum("n_words").alias("words")
    return results_df.groupBy("failure_bits").agg(*totals)


def _sum_if(column: str, condition: Column) -> Column:
    return F.sum(when(condition, col(column)).otherwise(0))


def rule_ablations(
    results_df: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Count, per rule, the failing documents and the documents and words affected by toggling it.

    Affected documents would be restored by removing a rule that is in the policy, or filtered out
    by adding one that is not. Empty input returns no rows.
    """
    rules = [
        struct(lit(name).alias("rule"), lit(RULE_BITS[name]).alias("bit"))
        for name in RULES
    ]
    bit = col("bit")
    changes_outcome = _passes_rules(policy.mask) != _passes_rules(
        bit.bitwiseXOR(policy.mask)
    )
    return (
        _count_failure_patterns(results_df)
        .select("*", inline(array(*rules)))
        .groupBy("rule", (bit.bitwiseAND(policy.mask) != 0).alias("in_policy"))
        .agg(
            _sum_if("documents", ~_passes_rules(bit)).alias("failing_documents"),
            _sum_if("documents", changes_outcome).alias("decided_documents"),
            _sum_if("words", changes_outcome).alias("decided_words"),
        )
    )


def policy_retention(
    results_df: DataFrame, policies: Sequence[QualityPolicy]
) -> DataFrame:
    """Count the documents and words retained by each policy version. Empty input returns no rows."""
    versions = [
        struct(
            lit(policy.version).alias("policy_version"), lit(policy.mask).alias("mask")
        )
        for policy in policies
    ]
    is_retained = _passes_rules(col("mask"))
    return (
        _count_failure_patterns(results_df)
        .select("*", inline(array(*versions)))
        .groupBy("policy_version")
        .agg(
            *[
                _sum_if(metric, is_retained).alias(f"kept_{metric}")
                for metric in ("documents", "words")
            ]
        )
    )
