"""Test prefix hashes against direct string comparisons."""

import random
from os.path import commonprefix

from pyspark.sql.functions import lit

from rostrum.llm import fingerprints
from rostrum.llm.fingerprints import BASE, CHUNK_SIZE, MODULUS, PrefixHashes
from rostrum.operators.reshaping import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)


def test_prefix_hashes_match_polynomial_hash_across_chunks():
    text = "".join(random.Random(1).choices("ab\0é😀\U0010ffff", k=2 * CHUNK_SIZE))
    hashes, expected, power = PrefixHashes(text), 0, 1
    for length, char in enumerate(text, start=1):
        expected = (expected + (ord(char) + 1) * power) % MODULUS
        power = power * BASE % MODULUS
        assert hashes.prefix(length) == expected


def test_extensions_match_direct_comparisons():
    rng = random.Random(1)
    text, other_text = (
        "".join(rng.choices("aé", [300, 1], k=2 * CHUNK_SIZE + 50)) for _ in range(2)
    )
    hashes = PrefixHashes(text)
    other_hashes = PrefixHashes(other_text)
    for _ in range(500):
        offset, other_offset = (
            rng.choice([0, CHUNK_SIZE, rng.randrange(len(text)), len(text)])
            for _ in range(2)
        )
        forward_match = commonprefix([text[offset:], other_text[other_offset:]])
        backward_match = commonprefix(
            [text[:offset][::-1], other_text[:other_offset][::-1]]
        )
        assert hashes.extension(offset, other_hashes, other_offset) == len(
            forward_match
        )
        assert hashes.extension(offset, other_hashes, other_offset, -1) == len(
            backward_match
        )


def test_only_equal_texts_have_equal_fingerprints(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "\0",
        "\0\0",
        "ab",
        "ba",
        generate_text(1, 200_000),
        generate_text(1, 200_000) + ".",
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts), "fingerprint others"
    )
    fingerprints_df = documents_df.select("doc_id", fingerprints.fingerprint("text"))
    hashes = [value for _, value in collect_sorted_rows(fingerprints_df)]
    filled_texts = [text or "" for text in texts]
    assert [hashes.index(value) for value in hashes] == [
        filled_texts.index(text) for text in filled_texts
    ]
    assert (
        documents_df.limit(0).select(fingerprints.fingerprint("text")).collect() == []
    )


def test_span_fingerprint_matches_substring_fingerprint(spark):
    spans = [(0, 4), (7, 4), (1, 4), (11, 0), (8, 4), (-1, 2), (None, 1), None]
    df = create_small_dataframe(
        spark,
        [("äbracadäbra", spans), (None, None)],
        "text string, spans array<struct<start: int, length: int>>",
    )
    expected_columns = [
        fingerprints.fingerprint(lit(text)) for text in ("äbra", "brac", "")
    ]
    rows = df.select(
        fingerprints.span_fingerprints("text", "spans"), *expected_columns
    ).collect()
    (span_hashes, repeated_hash, unique_hash, empty_hash), (null_row_hashes, *_) = rows
    assert (span_hashes, null_row_hashes) == (
        [repeated_hash, repeated_hash, unique_hash, empty_hash, None, None, None, None],
        [],
    )


def test_longest_common_extension_and_similarity_columns(spark):
    expected = {
        ("banana", 1, "banana", 3): (3, 1.0),
        ("abcXefgh", 0, "abcYefgh", 0): (3, 7 / 8),
        ("aaaa", 0, "aa", 0): (2, 0.5),
        ("abc", 4, "xyz", 0): (None, 0.0),
        ("abc", None, None, 0): (None, 0.0),
        (None, 0, "", 0): (0, 1.0),
    }
    actual_df = create_small_dataframe(
        spark, expected, "a string, i int, b string, j int"
    ).select(
        fingerprints.longest_common_extension("a", "i", "b", "j"),
        fingerprints.compare_texts("a", "b")["others"][0]["likeness"],
    )
    assert list(map(tuple, actual_df.collect())) == list(expected.values())
