"""Corpus pipeline that filters, deduplicates, mixes and tokenizes raw documents.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Its
result is written to the shared checkpoint directory and read back, so losing an executor only
requires recomputing some tasks of the current stage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from rostrum.cli import main
from rostrum.llm.bpe import encode_documents
from rostrum.llm.jaccard import drop_near_duplicates
from rostrum.llm.jobs import (
    DEFAULT_MIX_RECIPE,
    learn_corpus_lexicon,
    load_corpus_tokenizer,
    read_corpus_table,
)
from rostrum.llm.mixing import mix_documents
from rostrum.llm.quality import filter_by_policy
from rostrum.llm.staging import materialize_result
from rostrum.llm.toxicity import drop_toxic_documents


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that pass the quality policy.

    Null and empty texts are dropped. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_policy(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a lexicon learned from `labels`. Null and empty texts are kept."""
    return drop_toxic_documents(docs, learn_corpus_lexicon(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% Jaccard similarity on five-word shingles), keeping the lowest id.

    Rows with no words or no id never match another row and are always kept.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole rows so each source, including null, meets its target."""
    return mix_documents(docs, DEFAULT_MIX_RECIPE)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and flag whether its ids decode back to its text.

    Null text is treated as an empty string and produces no token ids.
    """
    return encode_documents(docs, load_corpus_tokenizer(), decode=True).select(
        "doc_id",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("round_trip"),
    )


# Every stage reads untruncated text and returns empty output for empty input. All stages except
# the last preserve the input columns.
STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def _run_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Callable]]
) -> DataFrame:
    """Run `stages` in order and return the final output.

    Once a stage is materialized, the previous stage's files are deleted.
    """
    if not stages:
        return read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (name, stage_fn) = stages
    return materialize_result(
        spark,
        name,
        lambda: stage_fn(spark, _run_stages(spark, sf_dir, upstream_stages), sf_dir),
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table. The input directory must also contain `labels`."""
    return _run_stages(spark, sf_dir, STAGES)


if __name__ == "__main__":
    main(areas={"pipeline": [run]})
