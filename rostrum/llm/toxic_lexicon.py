"""Define the clause grammar's lexicon and learn additional abusive terms from labelled texts."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    left,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    substr,
    xxhash64,
    zeroifnull,
)

from rostrum.llm.clause_grammar import (
    ABUSE,
    BOOSTER,
    CLAUSE_END,
    FILLER,
    INTENT,
    LINE_END,
    NEGATOR,
    PAUSE,
    PERSON,
    QUOTE,
    REPORT,
    SELF,
    VIOLENCE,
    WORD,
)
from rostrum.llm.columns import text_or_empty
from rostrum.operators.sampling import bounded_sample
from rostrum.sources.scratch import scratch_scope, stage

# The cue words of each class, in English, German, French and Spanish.
CUES = {
    FILLER: "a an the is are am was be to such what like ein eine bist ist un une es est eres una",
    BOOSTER: "absolute complete total utter damn fucking verdammter espèce maldito",
    VIOLENCE: "kill murder hurt stab shoot strangle punch töte töten tuer matar",
    INTENT: "will i'll we'll gonna going shall should werde werden vais allons voy vamos",
    PERSON: "you you're your he he's him she she's her they they're them du dich tu toi vous tú",
    SELF: "yourself yourselves",
    NEGATOR: "not never isn't aren't wasn't don't won't wouldn't nicht kein keine pas jamais nunca",
    REPORT: "said says wrote told called claimed shouted sagte nannte dit écrit dijo llamó",
    QUOTE: '" “ ” „ « »',
    PAUSE: ",",
    CLAUSE_END: ". ! ? ;",
}
CUE_SYMBOLS = {"\n": LINE_END} | {
    cue: symbol for symbol, cues in CUES.items() for cue in cues.split()
}

MIN_STEM, MAX_STEM = 4, 12
MIN_STEM_WORDS = 3
MAX_TERM_LENGTH = 64
MIN_PRECISION = 0.75


@dataclass(frozen=True)
class Lexicon:
    """Toxicity weights from 0 to 1. A word not in `words` falls back to its longest matching stem."""

    words: Mapping[str, float]
    stems: Mapping[str, float]

    def weight(self, word: str) -> float:
        if word in self.words:
            return self.words[word]
        prefixes = (
            word[:length]
            for length in range(min(len(word), MAX_STEM), MIN_STEM - 1, -1)
        )
        return next((self.stems[stem] for stem in prefixes if stem in self.stems), 0.0)

    def symbol(self, word: str) -> int:
        return CUE_SYMBOLS.get(word) or (ABUSE if self.weight(word) else WORD)

    def triggers(self) -> list[str]:
        """Return substrings such that every abusive or violent word contains at least one."""
        abusive_words = [word for word, weight in self.words.items() if weight]
        return [*abusive_words, *self.stems, *CUES[VIOLENCE].split()]


# Common insults. Those with benign meanings have lower weights, so they need a target or another
# insult to be flagged.
SEED_LEXICON = Lexicon(
    words={
        **dict.fromkeys(
            "idiot idiots moron morons imbecile cretin scum scumbag loser losers asshole bastard "
            "bitch arschloch dummkopf connard imbécile idiota imbécil gilipollas".split(),
            1.0,
        ),
        **dict.fromkeys(
            "stupid dumb pathetic worthless useless disgusting ugly trash clown fool jerk".split(),
            0.5,
        ),
    },
    stems={},
)


def _count_words_by_label(examples_df: DataFrame) -> DataFrame:
    """Count each word's occurrences in `toxic` and `clean` texts, and its toxic document `support`.

    Support is deduplicated by context: only the first document with the same previous and next word
    counts. Otherwise a heavily duplicated toxic text would make all its rare words look abusive.
    """
    words = regexp_extract_all(
        lower(text_or_empty("text")), lit(r"\p{L}+(?:'\p{L}+)?"), 0
    )
    tokenized_df = examples_df.withColumn("words", words)
    occurrences_df = tokenized_df.select("*", posexplode("words").alias("at", "word"))
    context_hash = xxhash64(get("words", col("at") - 1), get("words", col("at") + 1))
    toxic_df = (
        occurrences_df.filter("toxic = 1")
        .groupBy("word", context_hash)
        .agg(F.min("doc_id").alias("first"), count("*").alias("uses"))
        .groupBy("word")
        .agg(count_distinct("first").alias("support"), F.sum("uses").alias("toxic"))
    )
    clean_df = (
        occurrences_df.filter("toxic = 0")
        .groupBy("word")
        .agg(count("*").alias("clean"))
    )
    return (
        toxic_df.join(clean_df, "word", "full")
        .fillna(0)
        .filter(F.length("word") <= MAX_TERM_LENGTH)
    )


def _select_significant_terms(
    terms_df: DataFrame, toxic_rate: float, num_tests: int, max_terms: int
) -> dict[str, float]:
    """Return the precision of each `term` that is significantly overrepresented in toxic texts."""
    support = col("support")
    clean_count = col("clean")
    precision = support / (support + clean_count)
    log_likelihood_ratio = support * log(precision / toxic_rate) + zeroifnull(
        clean_count * log((1 - precision) / (1 - toxic_rate))
    )
    return dict(
        terms_df.filter(precision >= max(MIN_PRECISION, (1 + toxic_rate) / 2))
        .filter(log_likelihood_ratio > math.log(num_tests))
        .orderBy(log_likelihood_ratio.desc(), "term")
        .select("term", precision)
        .take(max_terms)
    )


def _aggregate_stem_counts(stemmed_df: DataFrame) -> DataFrame:
    """Sum the `support` and `clean` counts of each stem (`term`) shared by several abusive words.

    A stem must still look abusive after excluding its best-supported next letter. This favours the
    longest common stem and stops one insult from flagging every word with the same prefix.
    """
    support = F.sum("support")
    clean_count = F.sum("clean")
    totals = support.alias("support"), clean_count.alias("clean")
    next_letter = substr("word", col("length") + 1, lit(1))
    branches_df = stemmed_df.groupBy("term", next_letter).agg(
        *totals, count_if(col("support") > 0).alias("words")
    )
    top_branch = F.max(struct("support", "clean"))
    has_broad_support = (
        support - top_branch["support"] > clean_count - top_branch["clean"]
    )
    is_valid_stem = has_broad_support & (F.sum("words") >= MIN_STEM_WORDS)
    return (
        branches_df.groupBy("term")
        .agg(*totals, is_valid_stem.alias("is_family"))
        .filter("is_family")
    )


def _select_terms(counts_df: DataFrame, max_terms: int) -> Lexicon:
    supported_count = count_if(col("support") > 0)
    toxic_count, clean_count, num_tests = counts_df.agg(
        F.sum("toxic"), F.sum("clean"), supported_count
    ).first()
    if not toxic_count or not clean_count:
        return Lexicon({}, {})
    selection_args = toxic_count / (toxic_count + clean_count), num_tests, max_terms
    stemmed_df = (
        counts_df.withColumn("length", explode(sequence(lit(MIN_STEM), lit(MAX_STEM))))
        .filter(F.length("word") >= col("length"))
        .withColumn("term", left("word", "length"))
    )
    stems = _select_significant_terms(
        _aggregate_stem_counts(stemmed_df), *selection_args
    )
    benign_df = stemmed_df.filter(
        col("term").isin(list(stems)) & (col("clean") > col("support"))
    )
    allowlist_df = (
        benign_df.select("word", "clean").distinct().orderBy(desc("clean"), "word")
    )
    words = _select_significant_terms(
        counts_df.withColumnRenamed("word", "term"), *selection_args
    )
    return Lexicon(
        {word: 0.0 for word, _ in allowlist_df.take(max_terms)} | words, stems
    )


def learn_lexicon(
    documents_df: DataFrame,
    labels_df: DataFrame,
    seed_lexicon: Lexicon = SEED_LEXICON,
    max_examples: int = 30_000,
    max_terms: int = 10_000,
) -> Lexicon:
    """Extend `seed_lexicon` with words and stems, in any language, that predict `toxic` = 1.

    At most `max_examples` labelled documents are sampled by id hash, which bounds the broadcast
    size. `max_terms` separately caps the words, the stems and the benign words matching those stems
    that are collected to the driver. Labels other than 0 and 1 are ignored, and an id with both is
    treated as toxic. Nothing is learned unless both classes have examples.
    """
    valid_labels_df = labels_df.filter(col("toxic").isin(0, 1))
    deduped_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    sampled_labels_df = bounded_sample(deduped_labels_df, max_examples, ["doc_id"])
    with scratch_scope(documents_df.sparkSession):
        examples_df = documents_df.select("doc_id", "text").join(
            broadcast(sampled_labels_df), "doc_id"
        )
        counts_df = stage(
            _count_words_by_label(stage(examples_df, "examples")), "word-counts"
        )
        learned = _select_terms(counts_df, max_terms)
    return Lexicon(
        {**seed_lexicon.words, **learned.words}, {**seed_lexicon.stems, **learned.stems}
    )
