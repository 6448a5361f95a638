r"""Pre-tokenize batches of text into words for byte-level BPE.

The words are the matches of the standard pre-tokenization pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Word boundaries depend only on neighbouring characters, so detecting them can be vectorized.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

OTHER, LETTER, NUMBER, SPACE = range(4)
CLASS_PATTERNS = {LETTER: r"\p{L}", NUMBER: r"\p{N}", SPACE: r"\s"}
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# Keeps lookahead past the last character in bounds.
PADDING = "\0" * 3


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.int32)


def character_classes() -> np.ndarray:
    """Build a character class lookup by code point, using the Unicode version of `tokenizers`.

    Planes 4 and above have no letters, numbers or whitespace, so they share the last entry.
    """
    class_table = np.full(0x40000, OTHER, np.uint8)
    characters = "".join(map(chr, (*range(0xD800), *range(0xE000, len(class_table)))))
    for char_class, pattern in CLASS_PATTERNS.items():
        for run, _ in Split(Regex(f"[^{pattern}]+"), "removed").pre_tokenize_str(
            characters
        ):
            class_table[_code_points(run)] = char_class
    return class_table


def _word_starts(
    code_points: np.ndarray, char_classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of word starts, forcing a split wherever `is_boundary` is set."""
    is_start = is_boundary.copy()
    is_start[1:] |= char_classes[1:] != char_classes[:-1]
    # The last character of a whitespace run is its own word, but a plain space joins the next word.
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == SPACE) & is_start[1:] & ~is_boundary[1:]
    )
    is_start[last_spaces] = True
    is_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False
    apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], start=1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_boundary[matches + offset]
            ]
        is_start[matches + 1], is_start[matches + len(contraction)] = False, True
    return is_start


def split_words(
    texts: Sequence[str], class_table: np.ndarray, special_tokens: Sequence[str]
) -> pa.ListArray:
    """Split each text into UTF-8 encoded words. Each special token is always a separate word."""
    joined = "".join(texts)
    code_points = _code_points(joined + PADDING)
    text_starts = np.cumsum([0, *map(len, texts)])
    longest_first = sorted(special_tokens, key=len, reverse=True)
    special_pattern = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
    special_spans = [
        (start + match.start(), start + match.end())
        for start, text in zip(text_starts, texts)
        for match in special_pattern.finditer(text)
    ]
    is_boundary = np.zeros(len(code_points), bool)
    is_boundary[text_starts] = is_boundary[np.array(special_spans, int)] = True
    is_start = _word_starts(
        code_points, class_table.take(code_points, mode="clip"), is_boundary
    )
    for start, stop in special_spans:
        is_start[start + 1 : stop] = False

    word_starts = np.flatnonzero(is_start[: len(joined) + 1])
    data = (joined + PADDING).encode()
    # 0x80 to 0xBF are UTF-8 continuation bytes.
    byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)[
        word_starts
    ]
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_starts) - 1, buffers)
    return pa.ListArray.from_arrays(np.searchsorted(word_starts, text_starts), words)
