"""Tests for best-fit packing against brute force, and for the packed-sequence round trip."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgemate.llm.packing import (
    assemble_sequences,
    best_fit,
    pack_pieces,
    tokenize_into_pieces,
)
from edgemate.llm.tokenizing import get_tokenizer_path
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text
from tests.outcomes import group_by_column

VOCABULARY_FILE = "word_bpe_49k.json"
ROWS = [
    *EDGE_CASE_ROWS,
    (1, "a " * 127),
    (2, "a " * 128),
    *((n, generate_text(n, n)) for n in range(3, 90)),
]


def check_packed_lengths(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and yield its length."""
    for pieces in group_by_column(rows, "sequence_id").values():
        pieces.sort(key=lambda row: row.offset)
        offsets = np.cumsum([0, *(row.length for row in pieces)]).tolist()
        assert [row.offset for row in pieces] == offsets[:-1] and offsets[
            -1
        ] <= capacity
        yield offsets[-1]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 17).flatmap(
        lambda c: st.tuples(st.lists(st.integers(1, c)), st.just(c))
    )
)
def test_best_fit_matches_brute_force(case):
    lengths, capacity = case
    free_spaces = [capacity - offset for _, offset in best_fit(lengths, capacity)]
    assert free_spaces == list(plain.best_fit_remaining_capacities(lengths, capacity))


def test_documents_round_trip_through_chunking_and_packing(documents, library_ids):
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(ROWS), get_tokenizer_path(VOCABULARY_FILE), 128),
        128,
    )
    rows = packed_df.collect()
    encoded = library_ids(VOCABULARY_FILE, [text for _, text in ROWS])
    expected = [
        (doc_id, start // 128, start, len(piece), np.array(piece, "<u4").tobytes())
        for (doc_id, _), ids in zip(ROWS, encoded, strict=True)
        for start in range(0, len(ids), 128)
        if (piece := ids[start : start + 128])
    ]
    assert Counter((*row[:4], bytes(row.ids)) for row in rows) == Counter(expected)
    free_spaces = plain.best_fit_remaining_capacities(
        sorted((row.length for row in rows), reverse=True), 128
    )
    assert len(list(check_packed_lengths(rows, 128))) == list(free_spaces).count(128)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(sequences[r.sequence_id][4 * r.offset :].startswith(r.ids) for r in rows)
    assert sum(map(len, sequences.values())) == sum(len(row.ids) for row in rows)


def test_sharded_packing_is_near_optimal_and_overwrites_conflicting_columns(frame):
    rng = random.Random(0)
    lengths = [min(2048, int(rng.lognormvariate(6, 1)) + 1) for _ in range(12_000)]
    pieces_df = frame(
        [(n, "x", "y") for n in lengths], "length INT, number STRING, Offset STRING"
    )
    packed_df = pack_pieces(pieces_df, shard_pieces=3000)
    assert packed_df.columns == ["length", "number", "sequence_id", "offset"]
    seq_lengths = list(check_packed_lengths(packed_df.collect(), 2048))
    assert (
        sum(seq_lengths) == sum(lengths)
        and len(seq_lengths) <= 1.003 * sum(lengths) / 2048
    )


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_null_or_out_of_range_length(frame, length):
    with pytest.raises(ValueError, match="2048"):
        pack_pieces(frame([(5,), (length,)], "length INT"))
