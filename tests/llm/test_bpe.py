"""Tests for byte-level BPE: parity with tiktoken and the encode/decode round trip."""

import sys
from collections import Counter
from dataclasses import replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from edgemate.llm import bpe
from edgemate.llm.tokenizing import get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text

RANKS_FILE = "byte_bpe_50k.tiktoken"
ROWS = [
    *EDGE_CASE_ROWS,
    *((n, "the hot word " * n + generate_text(n, 20)) for n in range(30)),
]


@pytest.fixture(scope="module")
def codec(session):
    return bpe.BytePairCodec.load(session, get_tokenizer_path(RANKS_FILE))


def build_tiktoken_encoding(codec):
    ranks = codec.ranks.value
    return tiktoken.Encoding(
        "own", pat_str=codec.pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoding(codec):
    return build_tiktoken_encoding(codec)


@settings(max_examples=500, deadline=None, database=None)
@given(st.text("aaehlst'.,10=-  \n\t\x1c\x85\xa0àÅ×́ 　数😀", max_size=30))
def test_split_and_merge_match_tiktoken(codec, encoding, text):
    words, indices, _ = bpe._split(pa.array([text]), codec.pattern)
    merged = (
        bpe.merge_bytes(word, codec.ranks.value)
        for word in words.take(indices).to_pylist()
    )
    assert sum(merged, []) == encoding.encode_ordinary(text)


def test_split_matches_tiktoken_for_all_unicode_letters_digits_and_whitespace(
    codec, encoding
):
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    # An apostrophe starts a contraction after a letter or digit, and joins any other character.
    text = "'s".join(regex.findall(r"[\p{L}\p{N}\s]", all_chars))
    words, indices, _ = bpe._split(pa.array([text]), codec.pattern)
    merged = (
        bpe.merge_bytes(word, codec.ranks.value)
        for word in words.take(indices).to_pylist()
    )
    assert np.array_equal(
        list(chain.from_iterable(merged)), encoding.encode_ordinary(text)
    )


def check_round_trip(codec, encoded_df):
    encode = build_tiktoken_encoding(codec).encode_ordinary
    rows = encoded_df.collect()
    expected = [
        (doc_id, *encode(text or ""), (text or "").encode()) for doc_id, text in ROWS
    ]
    assert Counter(
        (doc_id, *ids, bytes(data)) for doc_id, ids, data in rows
    ) == Counter(expected)


@pytest.mark.parametrize("broadcast_words", [0, 50, 250_000])
def test_round_trip_is_independent_of_broadcast_size(codec, documents, broadcast_words):
    check_round_trip(codec, codec.round_trip(documents(ROWS), broadcast_words))


def test_round_trip_with_pattern_matching_across_spaces(codec, documents):
    line_codec = replace(codec, pattern=r"([^\n]+)|\n")
    check_round_trip(
        line_codec,
        line_codec.encode(documents(ROWS)).select("*", line_codec.decode("ids")),
    )


def test_decode_returns_empty_bytes_for_null_and_raises_on_unknown_ids(codec, frame):
    assert (
        frame([(None,)], "ids ARRAY<INT>").select(codec.decode("ids")).first()[0] == b""
    )
    with pytest.raises(PythonException):
        frame([([60_000],)], "ids ARRAY<INT>").select(codec.decode("ids")).collect()
