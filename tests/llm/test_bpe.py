"""Test the automaton against naive BPE merging and the encoder against the `tokenizers` library."""

import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers

from rostrum.llm.bpe import Tokenizer, decode_documents, encode_documents
from rostrum.llm.jobs import TOKENIZER_FILE, load_corpus_tokenizer, token_digests
from rostrum.llm.token_automaton import TokenAutomaton
from rostrum.operators.reshaping import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return load_corpus_tokenizer()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )


def reference_bpe_merge(word, merges):
    tokens = [bytes([byte]) for byte in word]
    for left, right in merges:
        i = 0
        while i < len(tokens):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [left + right]
            i += 1
    return tokens


def test_automaton_paths_match_reference_bpe():
    rng = random.Random(1)
    for _ in range(60):
        tokens, merges = [b"a", b"b", b"c"], []
        while len(merges) < 25:
            left, right = rng.choices(tokens[: rng.randint(2, len(tokens))], k=2)
            if left + right not in tokens:
                tokens.append(left + right)
                merges.append((left, right))
        vocab = [*(bytes([byte]) for byte in range(256)), *tokens[3:]]
        automaton = TokenAutomaton.compile(vocab, merges)
        for _ in range(60):
            word = b"".join(rng.choices(tokens, k=rng.randint(0, 6)))
            actual = [vocab[token_id] for token_id in automaton.path(word)]
            assert actual == reference_bpe_merge(word, merges)


def test_encoding_edge_case_texts_matches_library(tokenizer, library):
    rng = random.Random(1)
    fragments = [*"  \n\t\r\x1c\x85\u00a0''stdmSé中😀1²!\0", "re", "ll", "ve", "the"]
    fragments += ["<|endoftext|>", "<|end"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(20_000)
    ]
    code_points = [
        code for code in range(0x80, 0x110000, 23) if not 0xD800 <= code < 0xE000
    ]
    texts += [
        "".join(f" {chr(code)}'s" for code in code_points),
        "".join(library.get_vocab())[:50_000],
    ]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert tokenizer.encoder()(pa.array(texts)).to_pylist() == expected


def test_edge_case_rows_round_trip(spark, tokenizer, library):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 200_000)]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts), "token_ids decoded"
    )
    decoded_df = decode_documents(encode_documents(documents_df, tokenizer), tokenizer)
    expected = [
        (i, library.encode(text or "").ids, text or "") for i, text in enumerate(texts)
    ]
    assert collect_sorted_rows(decoded_df, "doc_id", "token_ids", "decoded") == expected
    assert encode_documents(documents_df.limit(0), tokenizer).count() == 0
    assert (
        encode_documents(documents_df.limit(1), tokenizer, decode=True).first().decoded
        == ""
    )


def test_decoding_invalid_token_ids_matches_library(spark, tokenizer, library):
    rng = random.Random(1)
    id_lists = [
        [rng.choice([rng.randrange(256), 50256, 60000]) for _ in range(20)]
        for _ in range(200)
    ]
    rows = enumerate([*id_lists, None, [None, -1]])
    encoded_df = create_small_dataframe(spark, rows, "id long, token_ids array<int>")
    expected = [
        *(library.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "",
    ]
    assert collect_sorted_rows(
        decode_documents(encoded_df, tokenizer), "id", "decoded"
    ) == list(enumerate(expected))


def test_token_digests_match_library(spark, small, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = collect_sorted_rows(
        spark.read.parquet(f"{small}/documents.parquet"), "doc_id", "text"
    )
    encoded = [(doc_id, library.encode(text).ids, text) for doc_id, text in texts]
    assert collect_sorted_rows(token_digests(spark, small)) == [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, ids, text in encoded
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Tokenizer.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
