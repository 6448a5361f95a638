"""Encode and decode documents with a byte-level BPE tokenizer that is compiled to an automaton."""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from rostrum.llm.batches import make_batch_udf
from rostrum.llm.columns import text_or_empty, with_struct_fields
from rostrum.llm.token_automaton import TokenAutomaton
from rostrum.llm.word_splitting import character_classes, split_words

# Limits for the per-task cache of encoded words: maximum entries and maximum word size in bytes.
CACHED_WORDS, CACHED_WORD_BYTES = 2**18, 64


def _build_char_to_byte_map() -> dict[str, int]:
    """Map the characters used in tokenizer files to the bytes they represent.

    Printable Latin-1 bytes represent themselves; the rest use code points starting at U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)).difference(printable))
    remapped = {chr(0x100 + offset): byte for offset, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | remapped


def _validate_byte_level_bpe(config: Mapping) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_token_flags
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


@dataclass(frozen=True)
class Tokenizer:
    """Compiled state a task needs to encode and decode. Its size depends only on the vocabulary."""

    automaton: TokenAutomaton
    specials: Mapping[str, int]
    classes: np.ndarray

    @classmethod
    def from_file(cls, path: str | Path) -> Tokenizer:
        """Compile a `tokenizers` JSON file, ignoring its truncation and padding settings."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        char_to_byte = _build_char_to_byte_map()

        def token_to_bytes(token: str) -> bytes:
            return bytes(char_to_byte[character] for character in token)

        model = config["model"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        regular_tokens = model["vocab"].keys() - special_tokens.keys()
        id_to_bytes = {
            model["vocab"][token]: token_to_bytes(token) for token in regular_tokens
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        automaton = TokenAutomaton.compile(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            [(token_to_bytes(left), token_to_bytes(right)) for left, right in merges],
        )
        return cls(automaton, special_tokens, character_classes())

    def encoder(self) -> Callable[[pa.Array], pa.ListArray]:
        """Return a function that maps texts to token ids, encoding each distinct word once."""
        special_ids = {
            token.encode(): array("i", [token_id])
            for token, token_id in self.specials.items()
        }

        def encode_word(word: bytes) -> bytes:
            return (special_ids.get(word) or self.automaton.path(word)).tobytes()

        encode_word_cached = lru_cache(CACHED_WORDS)(encode_word)

        def encode(texts: pa.Array) -> pa.ListArray:
            words = split_words(texts.to_pylist(), self.classes, list(self.specials))
            indexed_words = words.values.dictionary_encode()
            encoded_words = [
                (
                    encode_word_cached(word)
                    if len(word) <= CACHED_WORD_BYTES
                    else encode_word(word)
                )
                for word in indexed_words.dictionary.to_numpy(zero_copy_only=False)
            ]
            # Arrow stores the packed ids contiguously, so the data buffer is the flat id array.
            _, byte_offsets, packed_ids = (
                pa.array(encoded_words, pa.large_binary())
                .take(indexed_words.indices)
                .buffers()
            )
            offsets = (
                np.frombuffer(byte_offsets, np.int64)[words.offsets.to_numpy()] // 4
            )
            return pa.ListArray.from_arrays(
                offsets, np.frombuffer(packed_ids, np.int32, offsets[-1])
            )

        return encode

    def decoder(self) -> Callable[[pa.ListArray], list[str]]:
        """Return a function that decodes lists of in-vocabulary token ids to text."""
        vocab_bytes = pa.array(self.automaton.spellings, pa.binary())

        def decode(ids: pa.ListArray) -> list[str]:
            offsets = pc.subtract(ids.offsets, ids.offsets[0])
            token_bytes = pa.ListArray.from_arrays(
                offsets, vocab_bytes.take(ids.flatten())
            )
            return [
                text.decode(errors="replace")
                for text in pc.binary_join(token_bytes, b"").tolist()
            ]

        return decode


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, decode: bool = False
) -> DataFrame:
    """Tokenize `text` into `token_ids`. With `decode`, also add `decoded` for round-trip checks.

    No special tokens are inserted, but any that appear literally in the text map to their ids.

    Requires no shuffle and returns one row per input row, including duplicates, so empty input
    gives empty output. Texts and words are never truncated. Null text is treated as empty and
    produces no ids. Other columns are preserved unless an output column has the same name.
    """
    text = text_or_empty("text")
    if not decode:
        encode_udf = make_batch_udf(tokenizer.encoder, "array<int>")
        return docs.withColumn("token_ids", encode_udf(text))

    def make_round_trip_fn() -> Callable[[pa.Array], pa.StructArray]:
        encoder = tokenizer.encoder()
        decoder = tokenizer.decoder()

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = encoder(texts)
            return pa.StructArray.from_arrays(
                [ids, decoder(ids)], ["token_ids", "decoded"]
            )

        return encode_and_decode

    round_trip_udf = make_batch_udf(
        make_round_trip_fn, "token_ids array<int>, decoded string"
    )
    return with_struct_fields(docs, round_trip_udf(text))


def decode_documents(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids`, including special tokens, into a `decoded` column.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD. Rows and other columns are preserved as in `encode_documents`.
    """
    max_id = len(tokenizer.automaton.spellings) - 1
    valid_ids = coalesce(
        F.filter("token_ids", lambda token_id: token_id.between(0, max_id)), F.array()
    )
    decoded = make_batch_udf(tokenizer.decoder, "string")(valid_ids.cast("array<int>"))
    return encoded_df.withColumn("decoded", decoded)
