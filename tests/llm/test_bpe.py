"""Test that SentencePiece token IDs match tiktoken's and decode back to the original bytes."""

import base64
import os
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings, strategies

from axleyard.llm import bpe
from axleyard.llm.queries import VOCABULARY_FILE, load_default_tokenizer, token_digests
from axleyard.scaling.sizing import metadata_frame
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpus import EDGE_CASE_DOCS, documents, sha256

SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def expected_ids():
    lines = Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding_kwargs = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("expected", **encoding_kwargs).encode_ordinary


@pytest.fixture(scope="module")
def tokenizer():
    return load_default_tokenizer()


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return bpe._CachingEncoder(tokenizer)


def test_sample_digests_match_tiktoken(spark, sample, expected_ids):
    def compute_digests(doc):
        ids = expected_ids(doc["text"])
        return (
            doc["doc_id"],
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(doc["text"]),
        )

    assert_same_rows(
        token_digests(spark, sample),
        map(compute_digests, read_rows(sample, "documents")),
    )


def test_edge_case_documents_round_trip(spark, tokenizer, expected_ids):
    rows = [
        *EDGE_CASE_DOCS,
        (1, "<|endoftext|> <unk> ▁ it's   I'LL\n\n"),
        (2, "a" * 50_001),
    ]
    docs_df = documents(spark, rows, "token_ids decoded")
    result_df = bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer)
    expected = [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(result_df.select("doc_id", "token_ids", "decoded"), expected)


def test_empty_input_returns_no_rows(spark, empty_corpus):
    assert token_digests(spark, empty_corpus).collect() == []


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(strategies.text(strategies.characters(exclude_categories=["Cs", "Cn"])))
def test_token_ids_match_tiktoken_for_arbitrary_text(encoder, expected_ids, text):
    assert encoder(pa.array([text])).to_pylist() == [expected_ids(text)]


def test_unicode_whitespace_splitting_matches_tiktoken(encoder, expected_ids):
    code_points = [
        *range(0x100),
        0x1680,
        0x180E,
        *range(0x2000, 0x2065),
        0x3000,
        0xFEFF,
    ]
    texts = [
        "a {0}{0} {0}b{0}{0}.{0}'s".format(chr(code_point))
        for code_point in code_points
    ]
    assert encoder(pa.array(texts)).to_pylist() == list(map(expected_ids, texts))


def test_exact_match_uses_token_unreachable_by_merges():
    encoder = bpe._CachingEncoder(
        bpe.Tokenizer.from_ranks({**SINGLE_BYTE_VOCAB, b"xyz": 256})
    )
    assert encoder(pa.array(["xyz", "xyzx"])).to_pylist() == [[256], list(b"xyzx")]


def test_unknown_ids_decode_to_null(spark):
    rows = [
        ([104, 105], b"hi"),
        (None, b""),
        ([256], None),
        ([-1], None),
        ([1, None], None),
    ]
    token_ids_df = metadata_frame(
        spark, [row[:1] for row in rows], "token_ids array<int>"
    )
    assert_same_rows(
        bpe.decode(token_ids_df, bpe.Tokenizer.from_ranks(SINGLE_BYTE_VOCAB)), rows
    )


@pytest.mark.parametrize("ranks", [{b"a": 0}, {**SINGLE_BYTE_VOCAB, b"ab": 300}])
def test_rejects_incomplete_vocabulary(ranks):
    with pytest.raises(ValueError):
        bpe.Tokenizer.from_ranks(ranks)
