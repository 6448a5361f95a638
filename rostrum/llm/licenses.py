"""Detect license text by diagonal voting, using only DataFrame operations.

Each k-word n-gram of a text is hashed and joined to the template n-grams on that hash. A match
votes for its diagonal: the text position minus the template position. A verbatim copy puts all its
votes on one diagonal, while an inserted or deleted word shifts later votes to an adjacent one.
Nearby diagonals are therefore merged into spans, and each span is verified word by word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    lag,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from rostrum.llm.license_templates import TEMPLATES, LicenseTemplate

# A word is a run of ASCII letters, digits and non-ASCII characters.
LICENSE_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
# Limit the total size of the templates because they are broadcast.
MAX_TEMPLATE_CHARACTERS = 2_000_000
DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_words")
TEMPLATE_COLUMNS = ("number", "label", "is_base", "min_score", "length", "width")


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(
        lower(coalesce(text_col, lit(""))), lit(LICENSE_WORD_PATTERN), 0
    )


def _ngram_columns(k: int) -> list[Column]:
    """Return `width` words from position `at`, padded to `k` with nulls, which the hash ignores."""
    return [
        when(col("width") > offset, get("words", col("at") + offset))
        for offset in range(k)
    ]


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], k: int
) -> DataFrame:
    """Return each template's `k`-word n-grams. A shorter template yields a single, shorter one."""
    if (
        not 0
        < sum(len(template.text) for template in templates)
        <= MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"templates must hold 1 to {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    template_structs = [
        struct(
            lit(index).alias("number"),
            *[lit(value).alias(name) for name, value in vars(template).items()],
        )
        for index, template in enumerate(templates)
    ]
    return (
        spark.range(0, 1, 1, 1)
        .select(inline(array(*template_structs)))
        .withColumn("words", _tokenize("text"))
        .withColumns({"length": size("words"), "width": least(size("words"), lit(k))})
        .filter("length > 0")
        .withColumn("at", explode(sequence(lit(0), col("length") - col("width"))))
        .select(
            xxhash64(*_ngram_columns(k)).alias("gram_hash"),
            concat_ws(" ", *_ngram_columns(k)).alias("expected"),
            col("at").alias("template_at"),
            struct(*TEMPLATE_COLUMNS).alias("template"),
        )
    )


def _match_ngrams(
    documents: DataFrame, template_ngrams: DataFrame, k: int
) -> DataFrame:
    """Return one vote per n-gram match, plus one sentinel vote per input row.

    The sentinel votes preserve unmatched documents downstream, so the input is scanned only once.
    """
    widths = [
        width
        for (width,) in template_ngrams.select("template.width").distinct().collect()
    ] or [k]
    is_sentinel = col("at") < 0
    return (
        documents.select("doc_id", "text")
        .withColumns({"text_hash": xxhash64("text"), "words": _tokenize("text")})
        .withColumn("n_words", size("words"))
        .withColumn("at", explode_outer(sequence(lit(-1), col("n_words") - 1)))
        .withColumn("width", explode_outer(lit(widths)))
        .withColumn("gram_hash", when(~is_sentinel, xxhash64(*_ngram_columns(k))))
        .join(broadcast(template_ngrams), "gram_hash", "left")
        .filter(
            col("width")
            == when(is_sentinel, widths[0]).otherwise(col("template.width"))
        )
        .select(
            *DOCUMENT_COLUMNS,
            "template",
            (col("at") - col("template_at")).alias("diagonal"),
            struct(
                "at",
                "template_at",
                "expected",
                concat_ws(" ", *_ngram_columns(k)).alias("found"),
            ).alias("vote"),
        )
    )


def _merge_diagonals(votes: DataFrame, max_gap: int) -> DataFrame:
    """Merge diagonals at most `max_gap` apart into spans. Full template matches stay separate."""
    diagonals = votes.groupBy(*DOCUMENT_COLUMNS, "template", "diagonal").agg(
        collect_set("vote").alias("votes"), count("*").alias("n_votes")
    )
    window = Window.partitionBy(*DOCUMENT_COLUMNS).orderBy(
        "template.number", "diagonal"
    )
    is_full_match = size("votes") == col("template.length") - col("template.width") + 1
    continues_span = (
        (lag("template.number").over(window) == col("template.number"))
        & (col("diagonal") - lag("diagonal").over(window) <= max_gap)
        & ~(is_full_match | lag(is_full_match).over(window))
    )
    return (
        diagonals.withColumn("opens", when(continues_span, 0).otherwise(1))
        .withColumn("span", F.sum("opens").over(window))
        .groupBy(*DOCUMENT_COLUMNS, "template", "span")
        .agg(
            sort_array(flatten(collect_list("votes"))).alias("votes"),
            F.sum("n_votes").alias("n_votes"),
        )
    )


def _score_spans(spans: DataFrame) -> DataFrame:
    """Score each span by the words that match the template in order."""
    width = col("template.width")

    def extend_chain(chain: Column, vote: Column) -> Column:
        added_words = least(
            width, *[vote[name] - chain[name] for name in ("at", "template_at")]
        )
        extended_chain = struct(
            coalesce(chain["start"], vote["at"]).alias("start"),
            vote["at"].alias("at"),
            vote["template_at"].alias("template_at"),
            (chain["matched"] + added_words).alias("matched"),
        )
        return when(
            (vote["found"] == vote["expected"]) & (added_words > 0), extended_chain
        ).otherwise(chain)

    null_positions = [
        lit(None).cast("int").alias(name) for name in ("start", "at", "template_at")
    ]
    chain = aggregate(
        "votes", struct(*null_positions, lit(0).alias("matched")), extend_chain
    )
    start = col("chain.start")
    end = col("chain.at") + width
    return spans.withColumn("chain", chain).withColumns(
        {
            "start_word": start.cast("long"),
            "end_word": end.cast("long"),
            "score": col("chain.matched") / greatest("template.length", end - start),
        }
    )


def _scan_documents(
    documents: DataFrame, templates: Sequence[LicenseTemplate], k: int, max_gap: int
) -> DataFrame:
    """Return the accepted spans, plus a null-template row per document with its input row count."""
    if k < 1 or max_gap < 0:
        raise ValueError("k must be at least 1 and slack at least 0")
    votes = _match_ngrams(
        documents, _build_template_ngrams(documents.sparkSession, templates, k), k
    )
    spans = _score_spans(_merge_diagonals(votes, max_gap))
    return spans.filter("template IS NULL OR score >= template.min_score")


def find_license_spans(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    k: int = 3,
    max_gap: int = 4,
) -> DataFrame:
    """Return one row per matched span: `doc_id`, `label`, `start_word`, `end_word` and `score`.

    Word offsets are zero-based and end-exclusive. The score is the matched word count divided by
    the template or span length, whichever is greater. Duplicate (`doc_id`, `text`) rows count once.
    """
    spans = _scan_documents(documents, templates, k, max_gap).filter(
        "template IS NOT NULL"
    )
    return spans.select("doc_id", "template.label", "start_word", "end_word", "score")


def label_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    k: int = 3,
    max_gap: int = 4,
) -> DataFrame:
    """Summarize the license matches in each row's `text`.

    Returns `doc_id`, `n_words`, the number of base phrase matches (`n_base`), the start offsets of
    the first and last of them (`first_word`, `last_word`), their `base_labels`, all `labels` and
    the highest `score`. Labels are distinct, sorted and comma-separated. `max_gap` is the alignment
    slack: the maximum number of words inserted or deleted at any one position in a span.

    Texts are scanned in full regardless of length, and only matches are shuffled. A null, empty or
    unmatched text has empty labels, null offsets and score 0. The output has one row per input row,
    including duplicates and null ids, so empty input yields empty output. Other columns are ignored.
    """
    is_base = col("template.is_base")

    def concat_labels(label: Column) -> Column:
        return array_join(sort_array(collect_set(label)), ",")

    return (
        _scan_documents(documents, templates, k, max_gap)
        .groupBy(*DOCUMENT_COLUMNS)
        .agg(
            count_if(is_base).alias("n_base"),
            F.min(when(is_base, col("start_word"))).alias("first_word"),
            F.max(when(is_base, col("start_word"))).alias("last_word"),
            concat_labels(when(is_base, col("template.label"))).alias("base_labels"),
            concat_labels(col("template.label")).alias("labels"),
            zeroifnull(F.max("score")).alias("score"),
            F.sum(when(isnull("template"), col("n_votes"))).alias("rows"),
        )
        .withColumn("rows", explode(sequence(lit(1), "rows")))
        .withColumn("n_words", col("n_words").cast("long"))
        .drop("text_hash", "rows")
    )
