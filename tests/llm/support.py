"""Helpers for building small test corpora. All texts and addresses are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rostrum.operators.reshaping import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\x0b\x0c",
    "one",
    "two words",
    "a\u00a0b\u2003c\x1cd\x85e",
    "İ ß \u212a 😀 中文",
    "nul\0inside",
    "x" * 70_000,
    "same same same same",
    "same same same same",
)
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate random pseudo-words. Different seeds rarely share a word sequence."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnrv" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def make_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    sources: Iterable[str | None] | None = None,
) -> DataFrame:
    records = zip(ids or range(len(texts)), texts, sources or ["web"] * len(texts))
    rows = [(doc_id, text, None, source, None) for doc_id, text, source in records]
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns that collide with an operator's internal names, plus a dotted name."""
    return df.withColumns(
        dict.fromkeys([*column_names.split(), "odd.name"], lit("own"))
    )


def write_input_tables(input_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(input_dir / f"{name}.parquet"))
    return str(input_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(x is not None, x) for x in row],
    )
