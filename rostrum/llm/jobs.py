"""Jobs that run the corpus operators with production settings on a directory of tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    xxhash64,
)

from rostrum.llm.bpe import Tokenizer, encode_documents
from rostrum.llm.fingerprints import fingerprint
from rostrum.llm.jaccard import similar_groups, find_similar_pairs
from rostrum.llm.licenses import label_licenses, find_license_spans
from rostrum.llm.mixing import MixRecipe, build_mix_report
from rostrum.llm.quality import (
    BASE_POLICY,
    PROSE_POLICY,
    QualityPolicy,
    apply_policy,
    evaluate_quality_rules,
    rule_ablations,
)
from rostrum.llm.sharding import assign_shards, write_shards
from rostrum.llm.toxic_lexicon import Lexicon, learn_lexicon
from rostrum.llm.toxicity import score_toxicity
from rostrum.llm.urls import ALLOW, BLOCK, SiteRule, classify_urls
from rostrum.llm.warc_records import ORIGINAL_PAGE_ID, PAGE_ID
from rostrum.llm.web_archives import locate_records, read_records, write_packages
from rostrum.sources.scratch import new_scratch_path, stage
from rostrum.sources.snapshots import get_current_snapshot, new_snapshot
from rostrum.sources.tables import (
    Source,
    Tables,
    publish,
    publish_report,
    read_snapshot,
)

SITE_RULES = (
    SiteRule(BLOCK, "net"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)
DEFAULT_MIX_RECIPE = MixRecipe(weights=(1, 2, 3), volume=1.0, max_epochs=3)
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(
    spark: SparkSession, source: Source, table_name: str
) -> DataFrame:
    """Read a table such as `documents`, from Parquet files or from the output of an earlier job."""
    config = Tables.at(source)
    path = config.locate(spark, table_name)
    snapshot = get_current_snapshot(spark, path)
    df = read_snapshot(spark, snapshot) if snapshot else spark.read.parquet(path)
    return df.withColumnsRenamed(dict(config.renames))


def is_held_out() -> Column:
    """Flag the 20% holdout split, whose labels are never used for training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def learn_corpus_lexicon(spark: SparkSession, source: Source) -> Lexicon:
    """Learn a lexicon of abusive terms from the labelled documents, excluding the holdout split."""
    labels = read_corpus_table(spark, source, "labels").filter(~is_held_out())
    return learn_lexicon(read_corpus_table(spark, source, "documents"), labels)


def load_corpus_tokenizer(path: str | None = None) -> Tokenizer:
    """Load the tokenizer from `path`, defaulting to the standard one in TOKENIZER_DIR."""
    return Tokenizer.from_file(
        path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def url_verdicts(spark: SparkSession, source: Source) -> DataFrame:
    """Allow or block each page using site rules, falling back to the terms in its URL."""
    pages = read_corpus_table(spark, source, "pages").select("page_id", "url")
    return classify_urls(pages, SITE_RULES).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_terms",
        "soft_terms",
        "soft_weight",
    )


def toxicity_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score each document's toxicity and flag the holdout documents for unbiased evaluation."""
    documents = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    return score_toxicity(documents, learn_corpus_lexicon(spark, source)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        "n_clauses",
        "worst_clause",
    )


def near_copy_groups(
    spark: SparkSession, source: Source, width: int = 3, percent: int = 90
) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their word shingles."""
    return similar_groups(read_corpus_table(spark, source, "documents"), width, percent)


def near_copy_links(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    width: int = 3,
    percent: int = 90,
) -> DataFrame:
    """Return every near-duplicate pair of distinct shingle sets, with its similarity.

    A set is identified by its smallest document id. `<output>/set_members` maps documents to sets.
    """
    pairs, members = find_similar_pairs(
        read_corpus_table(spark, source, "documents"), width, percent
    )
    publish_report(members, output, "set_members")
    return publish_report(pairs, output, "near_copy_links")


def quality_verdicts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    policy: QualityPolicy = PROSE_POLICY,
) -> DataFrame:
    """Evaluate the quality rules on each document and report whether it passes `policy`.

    The metrics and rule failure bitmask are written to `<output>/quality_ledger`.
    """
    documents = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    results_path = f"{output or new_scratch_path(spark, 'quality')}/quality_ledger"
    rule_results = publish(evaluate_quality_rules(documents).drop("text"), results_path)
    base_verdicts = apply_policy(rule_results, BASE_POLICY).withColumn(
        "base_failed", ~col("kept")
    )
    verdicts = apply_policy(base_verdicts, policy).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failure_bits",
        "policy_version",
    )
    return publish_report(verdicts, output, "quality_verdicts")


def quality_ablations(
    spark: SparkSession, source: Source, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Report each rule's individual effect under `policy`, using a stored `quality_ledger`."""
    return rule_ablations(read_corpus_table(spark, source, "quality_ledger"), policy)


def license_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Label each document with the licenses whose names or notices it contains."""
    return label_licenses(read_corpus_table(spark, source, "documents"))


def license_passages(spark: SparkSession, source: Source) -> DataFrame:
    """Return the spans in each document that match a license name or notice."""
    return find_license_spans(read_corpus_table(spark, source, "documents"))


def text_fingerprints(spark: SparkSession, source: Source) -> DataFrame:
    """Compute a short, deterministic fingerprint of each document's text."""
    documents = read_corpus_table(spark, source, "documents")
    return documents.select("doc_id", fingerprint("text").alias("fingerprint"))


def document_tokens(
    spark: SparkSession, source: Source, tokenizer: str | None = None
) -> DataFrame:
    """Encode each document as token ids."""
    documents = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    return encode_documents(documents, load_corpus_tokenizer(tokenizer)).drop("text")


def token_digests(
    spark: SparkSession, source: Source, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, and hash both results so that runs can be compared."""
    documents = read_corpus_table(spark, source, "documents").select("doc_id", "text")
    token_ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return encode_documents(
        documents, load_corpus_tokenizer(tokenizer), decode=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(token_ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def archive_pages(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Archive all pages with payload deduplication, then read back and return the record metadata.

    The packages and their `manifest` are written as a snapshot of `<output>/archives`.
    """
    pages = read_corpus_table(spark, source, "pages")
    with new_snapshot(
        spark, f"{output or new_scratch_path(spark, 'pages')}/archives"
    ) as snapshot:
        packages = write_packages(pages, snapshot.path)

    def parse_id_header(header_name: str) -> Column:
        return col("headers")[header_name.lower()].cast("long")

    return read_records(locate_records(packages), with_payload=False).select(
        parse_id_header(PAGE_ID).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_id_header(ORIGINAL_PAGE_ID).alias("refers_to"),
    )


def archived_records(spark: SparkSession, source: Source, urls: str = "") -> DataFrame:
    """Read the records whose URL matches the `urls` regex from the packages in a `manifest`."""
    locations = locate_records(read_corpus_table(spark, source, "manifest"))
    return read_records(locations.filter(col("url").rlike(urls)))


def source_mix(
    spark: SparkSession, source: Source, recipe: MixRecipe = DEFAULT_MIX_RECIPE
) -> DataFrame:
    """Report how many words each document contributes when sources are mixed to target weights."""
    return build_mix_report(read_corpus_table(spark, source, "documents"), recipe)


def _text_bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _stored_size() -> Column:
    """Return the size in bytes of a document's text plus its trailing separator."""
    return length(_text_bytes()).cast("long") + 1


def document_shards(spark: SparkSession, source: Source, shards: int = 8) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, co-locating identical texts."""
    metadata = read_corpus_table(spark, source, "documents").select(
        "doc_id",
        _stored_size().alias("size"),
        crc32(_text_bytes()).alias("text_crc32"),
        xxhash64(_text_bytes()).alias("text_hash"),
    )
    sharded = assign_shards(
        stage(metadata, "sizes"), shards, col("size"), col("text_hash"), col("doc_id")
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def sharded_documents(
    spark: SparkSession, source: Source, output: str | None = None, shards: int = 8
) -> DataFrame:
    """Write the full documents to `<output>/shards`, using the `document_shards` assignment."""
    documents = read_corpus_table(spark, source, "documents")
    text_hash = xxhash64(_text_bytes())
    sharded = assign_shards(documents, shards, _stored_size(), text_hash, col("doc_id"))
    with new_snapshot(
        spark, f"{output or new_scratch_path(spark, 'sharded')}/shards"
    ) as snapshot:
        write_shards(sharded, snapshot.path)
    return spark.read.schema(sharded.schema).parquet(snapshot.path)


AREAS = {
    "filtering": (
        url_verdicts,
        quality_verdicts,
        quality_ablations,
        toxicity_scores,
        license_labels,
        license_passages,
    ),
    "comparison": (near_copy_groups, near_copy_links, text_fingerprints),
    "assembly": (
        source_mix,
        document_tokens,
        token_digests,
        document_shards,
        sharded_documents,
    ),
    "archive": (archive_pages, archived_records),
}
