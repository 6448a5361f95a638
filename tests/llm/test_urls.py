"""Test URL classification by site rules and blocklist terms. All URLs are synthetic."""

import random
import re
from urllib.parse import unquote

import pytest

from rostrum.llm.jobs import SITE_RULES, url_verdicts
from rostrum.llm.urls import BLOCKED_URL_TERMS, SiteRule, UrlVocabulary, classify_urls
from rostrum.operators.reshaping import create_small_dataframe
from tests.llm.support import collect_sorted_rows, with_conflicting_columns


def make_pages_df(spark, urls):
    return create_small_dataframe(spark, enumerate(urls), "page_id long, url string")


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.NET/en/1?q=/de/": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://casino.example.net/en/": (
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?x=/": ("example.net", "", None, "allow"),
        "http://example.com/de/#top": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "x://org/fr/http://net/": ("org", "/fr/http://net/", "org/fr/", "allow"),
        "http://É.internet/a\nb": ("É.internet", "/a\nb", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(make_pages_df(spark, expected), SITE_RULES)
    actual = collect_sorted_rows(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == list(expected.values())


def test_blocks_on_one_strict_term_or_sufficient_soft_term_weight(spark):
    expected = {
        "http://CASINO24.example/": "block",
        "http://a.example/%63asino": "block",
        "http://spam_farm.example/": "block",
        "http://cheap-pills.example/": "block",
        "http://a.example/" + "b/" * 100_000 + "viagra": "block",
        "http://occasinots.example/essex/sussex": "allow",
        "http://a.example/pills/pills/pills": "allow",
        "http://a.example/free/win": "allow",
        "http://adult-education.example/": "allow",
    }
    actual = collect_sorted_rows(
        classify_urls(make_pages_df(spark, expected)), "page_id", "verdict"
    )
    assert [verdict for _, verdict in actual] == list(expected.values())


def test_matched_terms_equal_per_term_regex_search(spark):
    rng = random.Random(1)
    parts = [
        *"-./7é_",
        "%2D",
        "bet",
        "s",
        "ting",
        "X",
        "link",
        "farm",
        "spam",
        "Casino",
        "ads",
    ]
    urls = ["http://" + "".join(rng.choices(parts, k=10)) for _ in range(2000)]

    def find_terms(terms, url):
        letter = r"[^\W\d_]"
        patterns = {term: term.replace(" ", r"[\W_]+") for term in sorted(terms)}
        return [
            term
            for term, pattern in patterns.items()
            if re.search(
                f"(?<!{letter}){pattern}(?!{letter})", unquote(url), re.IGNORECASE
            )
        ]

    actual = collect_sorted_rows(
        classify_urls(make_pages_df(spark, urls)),
        "page_id",
        "strict_terms",
        "soft_terms",
    )
    assert actual == [
        (
            page_id,
            find_terms(BLOCKED_URL_TERMS.strict, url),
            find_terms(BLOCKED_URL_TERMS.soft, url),
        )
        for page_id, url in enumerate(urls)
    ]
    assert any(
        strict_terms and len(soft_terms) > 1 for _, strict_terms, soft_terms in actual
    )


def test_handles_duplicates_conflicting_columns_and_empty_inputs(spark):
    pages_df = with_conflicting_columns(
        make_pages_df(spark, ["http://free-bets.example/"]), "host verdict soft_terms"
    )
    classified_df = classify_urls(pages_df.union(pages_df))
    actual = collect_sorted_rows(
        classified_df, "verdict", "soft_terms", "soft_weight", "`odd.name`"
    )
    assert actual == [("block", ["bets", "free"], 1.0, "own")] * 2
    assert classify_urls(pages_df.limit(0)).count() == 0
    assert (
        classify_urls(pages_df, vocabulary=UrlVocabulary((), {})).first().verdict
        == "allow"
    )
    tied_rules = [SiteRule("allow", "example"), SiteRule("block", "example")]
    assert classify_urls(pages_df, tied_rules).first().verdict == "allow"
    with pytest.raises(ValueError):
        SiteRule("maybe", "example")


def test_job_classifies_every_page(spark, small):
    pages_df = spark.read.parquet(f"{small}/pages.parquet")
    assert collect_sorted_rows(
        url_verdicts(spark, small), "page_id"
    ) == collect_sorted_rows(pages_df, "page_id")
