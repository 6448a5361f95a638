"""Byte-level BPE as a deterministic automaton over tokens (Berglund, Martens, van der Merwe, 2024).

The automaton accepts exactly the token sequences that BPE produces. It starts as one state with a
transition per byte. The gadget for a merge (a, b) adds a transition "ab" wherever "a" then "b" could
be read, and redirects "a" to a copy of its target state that has no transition "b". Each word then
corresponds to exactly one path, and the labels of that path are its tokens.

All transitions with the same label share a target state, and few transitions are missing, so a state
stores only its gaps (intervals of disallowed labels). A state that disallows "b" also disallows any
later token that begins with "b". Labels are numbered so that those tokens form a contiguous
interval, and each gadget therefore adds one gap.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

NONE = -1


@dataclass(frozen=True)
class TokenAutomaton:
    """Transition tables, indexed by token id unless noted."""

    spellings: Sequence[bytes]
    labels: array
    # Labels disallowed after token t, stored as flattened [start, stop) intervals in
    # gaps[gap_starts[t] : gap_starts[t + 1]].
    gaps: array
    gap_starts: array
    # Vocabulary trie: (256 * node + byte) -> child node, and the longest matching token per node.
    trie: dict[int, int]
    longest: array
    # The longest token that is a proper prefix of each token.
    shorter: array

    @classmethod
    def compile(
        cls, vocab: Sequence[bytes], merges: Sequence[tuple[bytes, bytes]]
    ) -> TokenAutomaton:
        """Build the automaton from the bytes of each token id and the merges in priority order."""
        token_ids = {token_bytes: token for token, token_bytes in enumerate(vocab)}
        alphabet = [token_ids[bytes([byte])] for byte in range(256)]
        merge_rules = [
            (token_ids[left], token_ids[right], token_ids[left + right])
            for left, right in merges
        ]
        labels, states = _apply_gadgets(len(vocab), alphabet, merge_rules)
        gaps = [states.get(token, array("i")) for token in range(len(vocab))]
        return cls(
            vocab,
            labels,
            array("i", b"".join(gaps)),
            array("q", accumulate(map(len, gaps), initial=0)),
            *_build_token_trie(vocab, list(states)),
        )

    def path(self, word: bytes) -> array:
        """Tokenize `word` by finding its unique path through the automaton.

        Uses greedy longest match with backtracking. Only one path reaches any position, so no
        position is visited twice and the running time is linear in the word length.
        """
        vocab = self.spellings
        labels = self.labels
        gaps = self.gaps
        gap_starts = self.gap_starts
        trie = self.trie
        longest_match = self.longest
        prefix_token = self.shorter
        tokens, position, end = array("i"), 0, len(word)
        while position < end:
            node, lookahead = 0, position
            while lookahead < end and (child := trie.get(256 * node + word[lookahead])):
                node, lookahead = child, lookahead + 1
            token = longest_match[node]
            while tokens:
                state = tokens[-1]
                if token == NONE:
                    position -= len(vocab[state])
                    token = prefix_token[tokens.pop()]
                elif (
                    bisect_right(
                        gaps, labels[token], gap_starts[state], gap_starts[state + 1]
                    )
                    % 2
                ):
                    token = prefix_token[token]
                else:
                    break
            tokens.append(token)
            position += len(vocab[token])
        return tokens


def _insert_gap(bounds: array, start: int, stop: int) -> array:
    """Return a copy of a state's sorted gap bounds with the interval [start, stop) merged in."""
    lo = bisect_left(bounds, start)
    hi = bisect_right(bounds, stop)
    new_bounds = [start] * (lo % 2 == 0) + [stop] * (hi % 2 == 0)
    return bounds[:lo] + array("i", new_bounds) + bounds[hi:]


def _apply_gadgets(
    vocab_size: int,
    alphabet: Sequence[int],
    merge_rules: Sequence[tuple[int, int, int]],
) -> tuple[array, dict[int, array]]:
    """Return each token's label and the gaps of its target state."""
    # A token's label interval covers itself and the tokens that later merges form by extending it.
    interval_sizes = [1] * vocab_size
    for left, _, merged in reversed(merge_rules):
        interval_sizes[left] += interval_sizes[merged]
    labels = array("i", [NONE]) * vocab_size
    for token, label in zip(
        alphabet, accumulate((interval_sizes[token] for token in alphabet), initial=0)
    ):
        labels[token] = label

    states = {token: array("i") for token in alphabet}
    for left, right, merged in merge_rules:
        if NONE in (labels[left], labels[right]) or labels[merged] != NONE:
            raise ValueError("each merge must make a new token out of two earlier ones")
        # Earlier merges can make this one unreachable, in which case its token gets no transitions.
        if {left, right} <= states.keys() and bisect_right(
            states[left], labels[right]
        ) % 2 == 0:
            states[merged] = states[right]
            states[left] = _insert_gap(
                states[left], labels[right], labels[right] + interval_sizes[right]
            )
        interval_sizes[left] -= interval_sizes[merged]
        labels[merged] = labels[left] + interval_sizes[left]
    return labels, states


def _build_token_trie(
    vocab: Sequence[bytes], tokens: Sequence[int]
) -> tuple[dict[int, int], array, array]:
    trie: dict[int, int] = {}
    longest_match = array("i", [NONE])
    prefix_token = array("i", [NONE]) * len(vocab)
    for token in sorted(tokens, key=lambda token: len(vocab[token])):
        node = 0
        for byte in vocab[token]:
            parent = node
            node = trie.setdefault(256 * node + byte, len(longest_match))
            if node == len(longest_match):
                longest_match.append(longest_match[parent])
        prefix_token[token], longest_match[node] = longest_match[node], token
    return trie, longest_match, prefix_token
