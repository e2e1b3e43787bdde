"""Tests for the minimal perfect hash, and for line dedup against a dictionary-based reference."""

from collections import Counter

import numpy as np
import pytest

from edgemate.llm.line_dedup import remove_repeated_lines
from edgemate.llm.perfect_hash import PerfectHash
from tests.llm import plain
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, EDGE_CASE_ROWS, generate_text

FOOTER = "All rights are reserved by the owner of this page."
UPPERCASE_FOOTER = FOOTER.upper()
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (
            n,
            f"{generate_text(~n, 12)}\n\t{UPPERCASE_FOOTER} \r\n{generate_text(n % 9, 12)}\n{FOOTER}",
        )
        for n in range(40)
    ),
    *((n, f"{'é' * 39}\n{'ü' * 40}\n") for n in range(50, 55)),
    *((n, "Ü" * 40) for n in range(60, 64)),
    (63, f"{'Ü' * 40}\n{'Ü' * 40}"),
]


@pytest.mark.parametrize("size", [0, 1, 2, 63, 64, 65, 50_000])
def test_hash_is_minimal_perfect_and_compact(size):
    keys = np.random.default_rng(size).integers(0, 2**64, (size + 100, 2), np.uint64)
    perfect_hash = PerfectHash.build(keys[:size])
    assert sorted(perfect_hash.slots(keys[:size])) == list(range(size))
    assert set(perfect_hash.slots(keys[size:])) <= set(range(-1, size))
    assert 8 * perfect_hash.words.nbytes <= 3.5 * size + 512


def check_cleaned_documents(cleaned_df):
    actual = cleaned_df.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert Counter(actual) == Counter(plain.remove_common_lines(ROWS, 40, 5))
    assert sum(row.n_dropped for row in actual) == 2 * 39 + 4 * 4 + 4


def test_broadcast_index_lookup_avoids_join_and_shuffle(documents, capsys):
    cleaned_df = remove_repeated_lines(documents(ROWS), shard_keys=50)
    check_cleaned_documents(cleaned_df)
    assert cleaned_df.first()[2:-2] == tuple(
        f"{name} value" for name in CONFLICTING_COLUMN_NAMES
    )
    cleaned_df.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Exchange" not in plan


def test_index_over_broadcast_limit_gives_same_result(documents, cluster_sized):
    check_cleaned_documents(
        remove_repeated_lines(documents(ROWS), shard_keys=30, broadcast_bytes=0)
    )


def test_rerun_overwrites_output_columns_and_drops_no_lines(documents):
    first_run_df = remove_repeated_lines(documents(ROWS))
    rerun_df = remove_repeated_lines(first_run_df)
    assert (
        rerun_df.columns == first_run_df.columns
        and rerun_df.filter("n_dropped > 0").isEmpty()
    )
