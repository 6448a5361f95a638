"""Fingerprint texts using polynomial prefix hashes (Karp and Rabin, 1987).

The hash of any span is the difference of two prefix hashes, so two spans can be compared in
constant time and the longest common extension of two positions can be found by binary search.
Positions are zero-based code point offsets. Hashes are 84 bits with a fixed base, which protects
against accidental collisions but not adversarial ones.

All operators here are column functions: they cause no shuffle, leave other columns untouched
regardless of name, and return one value per row, including duplicate rows. Texts are hashed in full
regardless of length, and null is treated as the empty string.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from itertools import accumulate

import numpy as np
from pyspark.sql import Column

from rostrum.llm.batches import make_row_udf
from rostrum.llm.columns import text_or_empty

# Hashes are taken modulo the product of two primes, each small enough for 64-bit array arithmetic.
PRIMES = (2**42 - 11, 2**42 - 17)
MODULUS = math.prod(PRIMES)
BASE = 0x243F6A8885A308D313198
CHUNK_SIZE = 2**13

PRIME_ROWS = np.array(PRIMES, np.uint64)[:, None]
CHUNK_POWERS = np.array(
    [
        list(
            accumulate(
                range(CHUNK_SIZE - 1), lambda power, _: power * BASE % prime, initial=1
            )
        )
        for prime in PRIMES
    ],
    np.uint64,
)
# Chinese remainder theorem coefficients that combine the two residues into one hash.
CRT_COEFFICIENTS = tuple(
    MODULUS // prime * pow(MODULUS // prime, -1, prime) for prime in PRIMES
)


class PrefixHashes:
    """Hashes of every prefix of a text, each the sum of (code point + 1) * BASE ** position."""

    def __init__(self, text: str) -> None:
        self.length = len(text)
        # Per chunk: the hash of the preceding text, BASE ** start, and the chunk's cumulative sums.
        self._chunks: list[tuple[int, int, np.ndarray]] = []
        prefix_hash = 0
        for start in range(0, self.length + 1, CHUNK_SIZE):
            codes = np.frombuffer(
                text[start : start + CHUNK_SIZE].encode("utf-32-le"), np.uint32
            )
            terms = CHUNK_POWERS[:, : len(codes)] * (codes + np.uint64(1))
            sums = np.zeros((len(PRIMES), len(codes) + 1), np.uint64)
            np.cumsum(terms % PRIME_ROWS, axis=1, out=sums[:, 1:])
            self._chunks.append((prefix_hash, pow(BASE, start, MODULUS), sums))
            prefix_hash = self._prefix(start // CHUNK_SIZE, len(codes))

    def _prefix(self, chunk_index: int, offset: int) -> int:
        prefix_hash, scale, sums = self._chunks[chunk_index]
        local_hash = (
            sums.item(0, offset) * CRT_COEFFICIENTS[0]
            + sums.item(1, offset) * CRT_COEFFICIENTS[1]
        )
        return (prefix_hash + scale * local_hash) % MODULUS

    def prefix(self, length: int) -> int:
        return self._prefix(*divmod(length, CHUNK_SIZE))

    def holds(self, start: int | None, length: int | None = 0) -> bool:
        return (
            None not in (start, length) and 0 <= start <= start + length <= self.length
        )

    def digest(self, start: int, length: int) -> str:
        """Return the position-independent fingerprint of a span."""
        span_hash = (self.prefix(start + length) - self.prefix(start)) * pow(
            BASE, -start, MODULUS
        )
        return f"{length:x}-{span_hash % MODULUS:021x}"

    def extension(
        self, pos: int, other: PrefixHashes, other_pos: int, step: int = 1
    ) -> int:
        """Return the match length from a position in each text, going backward if `step` is -1."""
        max_length = (
            min(self.length - pos, other.length - other_pos)
            if step > 0
            else min(pos, other_pos)
        )
        prefix_hash = self.prefix(pos)
        other_prefix_hash = other.prefix(other_pos)
        scale = pow(BASE, other_pos, MODULUS)
        other_scale = pow(BASE, pos, MODULUS)

        def spans_differ(length: int) -> bool:
            span_hash = self.prefix(pos + step * length) - prefix_hash
            other_span_hash = (
                other.prefix(other_pos + step * length) - other_prefix_hash
            )
            return (span_hash * scale - other_span_hash * other_scale) % MODULUS != 0

        if max_length == 0 or spans_differ(1):
            return 0
        return bisect_left(range(1, max_length + 1), True, key=spans_differ)

    def likeness(self, other: PrefixHashes) -> float:
        """Return the fraction of the longer text covered by the common prefix and suffix."""
        min_length, max_length = sorted((self.length, other.length))
        common_length = self.extension(0, other, 0) + self.extension(
            self.length, other, other.length, -1
        )
        return min(common_length, min_length) / max_length if max_length else 1.0


def fingerprint(text: Column | str) -> Column:
    """Return a short, deterministic fingerprint: the text's length and hash in hexadecimal."""
    fingerprint_udf = make_row_udf(
        lambda value: PrefixHashes(value).digest(0, len(value)), "string"
    )
    return fingerprint_udf(text_or_empty(text))


def span_fingerprints(text: Column | str, spans: Column | str) -> Column:
    """Return the `fingerprint` of each span in an array of structs with `start` and `length`.

    Equal fingerprints indicate equal spans, within or across texts, so they can be used as grouping
    and join keys. A null or out-of-bounds span yields null, and a null array yields an empty array.
    """

    def compute_digests(
        value: str, row_spans: list[dict | None] | None
    ) -> list[str | None]:
        hashes = PrefixHashes(value)
        return [
            hashes.digest(**span) if span and hashes.holds(**span) else None
            for span in row_spans or ()
        ]

    return make_row_udf(compute_digests, "array<string>")(text_or_empty(text), spans)


def longest_common_extension(
    text: Column | str, pos: Column | str, other: Column | str, other_pos: Column | str
) -> Column:
    """Return the match length in code points from two positions; null if either is out of range."""

    def compute_extension(
        value: str, start: int | None, other_value: str, other_start: int | None
    ):
        hashes = PrefixHashes(value)
        other_hashes = PrefixHashes(other_value)
        if hashes.holds(start) and other_hashes.holds(other_start):
            return hashes.extension(start, other_hashes, other_start)
        return None

    return make_row_udf(compute_extension, "long")(
        text_or_empty(text), pos, text_or_empty(other), other_pos
    )


def compare_texts(text: Column | str, *others: Column | str) -> Column:
    """Return a struct of the text's `fingerprint` and the `fingerprint` and `likeness` of `others`.

    `likeness` is the fraction of the longer text covered by the common prefix and suffix. It is 1
    for identical texts, including empty ones, and decreases as the distance between the first and
    last edit grows.
    """

    def compare(*values: str) -> tuple[str, list[tuple[str, float]]]:
        hashes, *other_hashes = map(PrefixHashes, values)
        comparisons = [
            (other.digest(0, other.length), hashes.likeness(other))
            for other in other_hashes
        ]
        return hashes.digest(0, hashes.length), comparisons

    schema = "fingerprint string, others array<struct<fingerprint: string, likeness: double>>"
    return make_row_udf(compare, schema)(*map(text_or_empty, (text, *others)))
