"""Tests for prefix hashes against direct string comparison."""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from edgemate.llm import fingerprints
from edgemate.llm.fingerprints import BASES, PRIMES, PowerTables, PrefixHashes
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_TEXTS

texts = st.text("ab\0é😀", max_size=12)


def polynomial_hash(text):
    hashes = [
        sum((ord(char) + 1) * pow(base, i, prime) for i, char in enumerate(text or ""))
        % prime
        for base, prime in zip(BASES, PRIMES, strict=True)
    ]
    return "".join(f"{value:08x}" for value in hashes)


def common_prefix_length(left, right):
    return len(commonprefix([left, right]))


def likeness(left, right):
    overlap = min(
        common_prefix_length(left, right)
        + common_prefix_length(left[::-1], right[::-1]),
        len(left),
        len(right),
    )
    return 1.0 if left == right else overlap / max(len(left), len(right))


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.tuples(texts, texts, texts, texts), min_size=1, max_size=6))
def test_longest_common_extension_forward_and_backward(rows):
    left = PrefixHashes(pa.array([a + b for a, b, _, _ in rows]), PowerTables(200))
    right = PrefixHashes(pa.array([c + d for _, _, c, d in rows]), PowerTables(200))
    left_pos, right_pos = (
        np.array([len(row[side]) for row in rows]) for side in (0, 2)
    )
    assert left.extension(left_pos, right, right_pos).tolist() == [
        common_prefix_length(b, d) for _, b, _, d in rows
    ]
    backward = left.extension(left_pos, right, right_pos, backward=True)
    assert backward.tolist() == [
        common_prefix_length(a[::-1], c[::-1]) for a, _, c, _ in rows
    ]
    assert left.likeness(right).tolist() == [
        likeness(a + b, c + d) for a, b, c, d in rows
    ]


def test_fingerprint_matches_polynomial_hash_of_full_text(documents):
    rows = (
        documents(EDGE_CASE_ROWS)
        .select("text", fingerprints.fingerprint("text"))
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(actual == polynomial_hash(text) for text, actual in rows)


def test_compare_texts_across_multiple_columns(frame):
    rows = [
        (text, (text or "")[:-3] + "new", EDGE_CASE_TEXTS[n - 1])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    df = frame(rows, "a STRING, b STRING, c STRING")
    for *input_texts, results in df.select(
        "*", fingerprints.compare_texts("a", "b", "c")
    ).collect():
        base_text, *_ = input_texts = [text or "" for text in input_texts]
        assert [entry.likeness for entry in results] == [
            likeness(base_text, t) for t in input_texts
        ]
        matches = [entry.fingerprint == results[0].fingerprint for entry in results]
        assert matches == [text == base_text for text in input_texts]


def test_spans_equal_and_common_extension_return_null_out_of_bounds(frame):
    expected = {
        ("x😀abc", 1, "😀abd", 0, 3): (True, 3),
        ("x😀abc", 1, "😀abd", 0, 4): (False, 3),
        ("abc", 1, "bc", 0, 3): (None, 2),
        ("abc", 3, None, 0, 0): (True, 0),
        ("abc", 4, "abc", 0, 0): (None, None),
        ("abc", None, "abc", 0, 1): (None, None),
        ("abc", 0, "abc", -1, None): (None, None),
    }
    df = frame(expected, "a STRING, i INT, b STRING, j INT, n INT")
    is_equal = fingerprints.spans_equal(*df.columns)
    rows = df.select(
        "*", is_equal, fingerprints.common_extension(*df.columns[:4])
    ).collect()
    assert {row[:5]: row[5:] for row in rows} == expected
