"""Tests for exact deduplication against a dictionary-based reference."""

import hashlib
from collections import Counter, defaultdict

import pytest

from edgemate.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text

ROWS = [
    *EDGE_CASE_ROWS,
    *((doc_id, generate_text(doc_id % 60, 4)) for doc_id in range(100)),
    *((doc_id, "A hot copy") for doc_id in range(200, 260)),
    (300, "a HOT copy"),
    (301, "ÉCOLE"),
    (302, "École"),
    (303, "école"),
    (None, "a hot copy"),
]


def expected_rows(select_id):
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[plain.lower(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )


@pytest.mark.parametrize(("keep", "pick"), [("smallest", min), ("largest", max)])
def test_groups_duplicates_and_selects_id_to_keep(documents, keep, pick):
    assert Counter(find_exact_duplicates(documents(ROWS), keep).collect()) == Counter(
        expected_rows(pick)
    )


def test_byte_comparison_resolves_hash_collisions(documents, cluster_sized):
    digests = {row[-1] for row in expected_rows(min)}
    assert len({digest[:2] for digest in digests}) < len(digests)
    actual = find_exact_duplicates(documents(ROWS), hash_bytes=1).collect()
    assert Counter(actual) == Counter(expected_rows(min))


def test_keeps_one_unchanged_row_per_group(documents):
    docs_df = documents(ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    rows = deduped_df.collect()
    assert deduped_df.columns == docs_df.columns and set(rows) <= set(docs_df.collect())
    keep_id_by_digest = {row[-1]: row[1] for row in expected_rows(min)}
    assert Counter(row.doc_id for row in rows) == Counter(keep_id_by_digest.values())


def test_rejects_unknown_keep_strategy(documents):
    with pytest.raises(ValueError, match="newest"):
        find_exact_duplicates(documents([]), keep="newest")
