"""Tests for MinHash banding, candidate verification and passage removal against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np

from edgemate.llm.minhash import Banding, find_similarity_links
from edgemate.llm.substring_dedup import (
    PassageRules,
    drop_repeated_passages,
    remove_repeated_passages,
)
from edgemate.plans.scratch import SizedFrame
from tests import brute
from tests.llm import plain
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    replace_words,
    generate_text,
)

PASSAGE = generate_text("passage", 51)
PARAGRAPH = generate_text("paragraph", 90)
SHORT = generate_text("short", 49)
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (
            n,
            f"{generate_text(n, 5 + 3 * n)} x{n} {PASSAGE} y{n} {generate_text(-n, 70)}",
        )
        for n in range(1, 25)
    ),
    (30, f"in other case and lines: {PASSAGE}".replace("a", "A").replace(" ", "\n")),
    # A chain of near-duplicates with no exact 50-word match; the first and last are not similar.
    (40, f"{generate_text(40, 8)}\n{replace_words(PARAGRAPH, 42)}\nlast line"),
    (41, f"{PARAGRAPH}\n\n{PARAGRAPH}"),
    (42, f"first line\n{replace_words(PARAGRAPH, 48)}\n\n{generate_text(42, 8)}"),
    *(
        (n, f"{generate_text(n, 60)} x{n} {SHORT} y{n} {generate_text(-n, 60)}")
        for n in (50, 51)
    ),
    (60, "\n".join([generate_text(60, 55)] * 2)),
    (60, "\n".join([generate_text(60, 55)] * 2)),
    (60, generate_text(60, 55)),
    *((n, "again " * size) for n, size in ((70, 49), (71, 300), (72, 60))),
    (None, PASSAGE),
]


def check_against_brute_force(cleaned_rows, rows, min_words):
    expected = []
    for (doc_id, text), removed in zip(
        rows, plain.find_duplicate_word_positions(rows, min_words), strict=True
    ):
        kept_words = [
            word for pos, word in enumerate(plain.words(text)) if pos not in removed
        ]
        expected.append(
            (doc_id, tuple(sorted(removed)), tuple(kept_words) if removed else text)
        )
    actual = []
    for row in cleaned_rows:
        removed = tuple(pos for span in row.removed_spans for pos in range(*span))
        assert row.n_removed_words == len(removed)
        actual.append(
            (row.doc_id, removed, tuple(plain.words(row.text)) if removed else row.text)
        )
    assert Counter(actual) == Counter(expected)


def test_removes_only_duplicate_passages(documents):
    cleaned_rows = remove_repeated_passages(documents(ROWS)).collect()
    check_against_brute_force(cleaned_rows, ROWS, 50)
    assert {row[2:-2] for row in cleaned_rows} == {
        tuple(f"{name} value" for name in CONFLICTING_COLUMN_NAMES)
    }
    by_id = {row.doc_id: row for row in cleaned_rows}
    assert {by_id[n].n_removed_words for n in (*range(2, 25), 30)} == {51}
    assert {by_id[n].n_removed_words for n in (1, 40, 50, 51, 60, 70, 71)} == {0}
    assert by_id[2].text == f"{generate_text(2, 11)} x2 y2 {generate_text(-2, 70)}"
    assert (by_id[41].text, by_id[42].text) == (
        "",
        f"first line\n\n{generate_text(42, 8)}",
    )


def test_removes_overlapping_passages_without_broadcast(documents, cluster_sized):
    rng = random.Random(1)
    source_words = generate_text("source", 400).split()

    def sample_excerpt():
        start = rng.randrange(0, 360, 20)
        text = " ".join(source_words[start : start + rng.choice([9, 30, 41, 42])])
        return replace_words(text, rng.randrange(9)) + rng.choice(" \n\n")

    rows = [
        (n, "".join(sample_excerpt() for _ in range(3)))
        for n in rng.sample(range(999), 40)
    ]
    cleaned_df = remove_repeated_passages(documents(rows), PassageRules(min_words=12))
    check_against_brute_force(cleaned_df.collect(), rows, 12)


def test_drops_documents_with_all_words_removed(documents):
    docs_df = documents([(1, PASSAGE), (2, f" {PASSAGE}\n"), (3, ""), (4, None)])
    deduped_df = drop_repeated_passages(docs_df)
    assert sorted(deduped_df.collect()) == sorted(
        docs_df.filter("doc_id <> 2").collect()
    )


def test_tuned_banding_meets_target_recall_at_threshold():
    banding = Banding.tuned(0.8, 0.995)
    assert (
        banding.collision_chance(0.8) >= 0.995 and banding.collision_chance(0.2) < 0.02
    )
    hashes = np.random.default_rng(0).integers(0, 2**64, (5000, 100), np.uint64)
    offsets = np.arange(5001) * 90
    left, right = (
        banding.keys(side.ravel(), offsets) for side in (hashes[:, :90], hashes[:, 10:])
    )
    assert (left == right).any(axis=1).mean() >= 0.993
    assert not (left[1:] == right[:-1]).any()


def test_multi_block_bucket_preserves_components(frame):
    rng = random.Random(2)
    sets = [
        frozenset(range(i, i + 40)) for i in (0, *rng.sample(range(1, 200), 60), 2, 3)
    ]
    sets = list(dict.fromkeys(sets))
    members_df = frame(
        [(7, node, 0) for node in range(len(sets))], "band LONG, node LONG, pivot LONG"
    )
    rows = [
        (node, np.array(sorted(hashes), "<u8").tobytes())
        for node, hashes in enumerate(sets)
    ]
    shingles = SizedFrame(frame(rows, "id LONG, shingles BINARY"), len(sets))
    actual = brute.bipartite_sides(
        find_similarity_links(members_df, shingles, 0.8, block_rows=8).df.collect()
    )
    pairs = combinations(range(len(sets)), 2)
    expected = brute.bipartite_sides(
        [(a, b) for a, b in pairs if plain.jaccard(sets[a], sets[b]) >= 0.8]
    )
    assert {node: actual[node][0] for node in actual} == {
        node: expected[node][0] for node in expected
    }
    assert len({root for root, _ in expected.values()}) > 3
