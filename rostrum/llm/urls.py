"""Classify URLs using site rules and single-pass Aho-Corasick matching of weighted terms."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, size, when

from rostrum.llm.batches import make_row_udf
from rostrum.llm.columns import ascii_lower, text_or_empty, with_struct_fields

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
SEPARATOR_PATTERN = re.compile(r"[\W_]+")


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a `path` prefix on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlVocabulary:
    """Blocklist terms and thresholds for URL filtering.

    A single strict term blocks a URL. Soft terms block it only when the distinct matches reach
    both `min_soft_terms` and `min_soft_weight`.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 1.0


# Terms associated with adult, gambling, pharmacy, piracy, spam and tracking sites.
BLOCKED_URL_TERMS = UrlVocabulary(
    strict=(
        "porn",
        "porno",
        "xxx",
        "hentai",
        "camgirls",
        "casino",
        "casinos",
        "sportsbook",
        "viagra",
        "cialis",
        "warez",
        "keygen",
        "link farm",
        "spam farm",
        "payday loans",
    ),
    soft={
        "adult": 0.75,
        "sex": 0.75,
        "nude": 0.75,
        "escort": 0.75,
        "dating": 0.5,
        "webcam": 0.5,
        "bet": 0.75,
        "bets": 0.75,
        "betting": 0.75,
        "poker": 0.75,
        "jackpot": 0.75,
        "slots": 0.5,
        "pills": 0.75,
        "pharmacy": 0.5,
        "replica": 0.5,
        "crack": 0.5,
        "torrent": 0.5,
        "spam": 0.75,
        "ads": 0.75,
        "popup": 0.5,
        "track": 0.25,
        "tracker": 0.25,
        "click": 0.25,
        "free": 0.25,
        "cheap": 0.5,
        "bonus": 0.5,
        "win": 0.25,
        "hot": 0.25,
        "x": 0.25,
    },
)


def _normalize_url_text(text: str) -> str:
    """Percent-decode and case-fold the text, replacing each run of punctuation with one space."""
    return SEPARATOR_PATTERN.sub(" ", unquote(text).casefold())


def _match_terms(url: Column, vocabulary: UrlVocabulary) -> Column:
    strict_terms = frozenset(vocabulary.strict)
    soft_weights = dict(vocabulary.soft)
    automaton = ahocorasick.Automaton()
    for term in (*soft_weights, *strict_terms):
        automaton.add_word(
            _normalize_url_text(term), (term, len(_normalize_url_text(term)))
        )
    automaton.make_automaton()

    def match_url(raw_url: str) -> tuple[list[str], list[str], float]:
        text = f" {_normalize_url_text(raw_url)} "
        matches = {
            term
            for end, (term, length) in (automaton.iter(text) if len(automaton) else ())
            if not text[end - length].isalpha()
            and not text[end + 1 : end + 2].isalpha()
        }
        soft_matches = sorted(matches - strict_terms)
        return (
            sorted(matches & strict_terms),
            soft_matches,
            math.fsum(soft_weights[term] for term in soft_matches),
        )

    schema = "strict_terms array<string>, soft_terms array<string>, soft_weight double"
    return make_row_udf(match_url, schema)(url)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[SiteRule] = (),
    vocabulary: UrlVocabulary = BLOCKED_URL_TERMS,
) -> DataFrame:
    """Add a `verdict` for each `url` from the longest matching rule, falling back to `vocabulary`.

    Also adds `host`, `path`, the applied `rule` (null if none), the distinct matched `strict_terms`
    and `soft_terms`, and the total `soft_weight`. A term matches anywhere in the URL unless it is
    adjacent to a letter, so "sex" matches "sex-shop" and "sex24" but not "essex". Rules of equal
    length apply in list order. `rules` compiles to a single expression, so it is intended for a
    small, manually maintained list.

    Requires no shuffle. Returns one row per input row, including duplicates, so empty input gives
    empty output. A URL that is null or lacks "://" gets an empty host and path. URLs are never
    truncated. Other columns are preserved unless an output column has the same name.
    """
    url = text_or_empty("url")
    parsed_df = with_struct_fields(pages, _match_terms(url, vocabulary)).withColumns(
        {
            "host": ascii_lower(regexp_extract(url, HOST_AND_PATH_PATTERN, 1)),
            "path": regexp_extract(url, HOST_AND_PATH_PATTERN, 2),
        }
    )
    rule_conditions = [
        (rule, rule.fits(col("host"), col("path")))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    is_blocked_by_terms = (size("strict_terms") > 0) | (
        (size("soft_terms") >= vocabulary.min_soft_terms)
        & (col("soft_weight") >= vocabulary.min_soft_weight)
    )
    rule_names = [when(condition, rule.name) for rule, condition in rule_conditions]
    verdicts = [when(condition, rule.verdict) for rule, condition in rule_conditions]
    return parsed_df.withColumns(
        {
            "rule": coalesce(*rule_names, lit(None).cast("string")),
            "verdict": coalesce(
                *verdicts, when(is_blocked_by_terms, BLOCK).otherwise(ALLOW)
            ),
        }
    )
