"""Tests for SimHash and its index against an all-pairs comparison."""

import random
from collections import Counter
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pytest

from edgemate.llm import simhash
from tests import brute
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, replace_words, generate_text, rank

ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (
            n,
            replace_words(
                generate_text(n % 3, 400), *range(n, 400, 400 // (1 + n % 4))
            ),
        )
        for n in range(45)
    ),
    *((n, generate_text(n, 30)) for n in range(100, 120)),
]


def expected_clusters():
    nodes = [(rank(doc_id), plain.simhash(text)) for doc_id, text in ROWS]
    roots = plain.connected_components(
        set(nodes), lambda a, b: (a[1] ^ b[1]).bit_count() <= 3
    )
    ids = {rank(doc_id): doc_id for doc_id, _ in ROWS}
    return [
        (ids[node[0]], f"{node[1]:016x}", ids[roots[node][0]]) for node in nodes
    ], roots


def clustered_fingerprints(count, centres, flips):
    rng = random.Random(count)
    centre_hashes = [rng.getrandbits(64) for _ in range(centres)]
    bits = [1 << bit for bit in (*range(0, 64, 5), 63)]
    fingerprints = {
        reduce(xor, rng.sample(bits, rng.randint(0, flips)), rng.choice(centre_hashes))
        for _ in range(count)
    }
    return np.array(sorted(fingerprints), np.uint64).view(np.int64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_fingerprints_and_components_match_brute_force(documents):
    rows, _ = expected_clusters()
    assert len({row[1:] for row in rows}) > len({row[2] for row in rows}) + 10
    assert Counter(
        simhash.simhash_near_duplicates(documents(ROWS)).collect()
    ) == Counter(rows)


def test_keeps_one_unchanged_row_per_component(documents, cluster_sized):
    docs_df = documents(ROWS)
    deduped_rows = simhash.drop_near_duplicates(docs_df).collect()
    assert set(deduped_rows) <= set(docs_df.collect())
    nodes = sorted((rank(row.doc_id), plain.simhash(row.text)) for row in deduped_rows)
    assert nodes == sorted(set(expected_clusters()[1].values()))


@pytest.mark.parametrize("max_distance", range(8))
def test_at_least_one_initial_mask_excludes_all_differing_bytes(max_distance):
    masks = simhash._build_initial_masks(max_distance).view(np.uint8).reshape(-1, 8)
    for differing_bytes in combinations(range(8), max_distance):
        assert not masks[:, differing_bytes].any(axis=1).all()


@pytest.mark.parametrize("mask", [0, 0xFF << 56])
def test_count_filter_keeps_only_pairs_with_enough_matching_bytes(mask):
    nodes = clustered_fingerprints(150, centres=1, flips=6) & 2**56 - 1
    nodes = np.unique(nodes)
    masks = np.array([mask], np.uint64).view(np.int64)
    src, dst = simhash._count_filter(
        nodes, masks.repeat(len(nodes)), np.zeros_like(nodes), 5
    )
    pairs = combinations(nodes.tolist(), 2)
    expected = [(a, b) for a, b in pairs if (a ^ b).to_bytes(8).count(0) > 4]
    assert sorted(zip(src.tolist(), dst.tolist(), strict=True)) == expected


@pytest.mark.parametrize(("max_distance", "centres"), [(1, 2), (3, 25)])
def test_splitting_oversized_shards_preserves_components(frame, max_distance, centres):
    nodes = clustered_fingerprints(500, centres, flips=9).tolist()
    links = simhash.find_near_duplicate_links(
        frame(zip(nodes), "node BIGINT"), max_distance, shard_rows=8
    )
    similar_pairs = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if hamming_distance(a, b) <= max_distance
    ]
    actual = brute.bipartite_sides(links.df.collect())
    expected = brute.bipartite_sides(similar_pairs)
    assert {node: actual[node][0] for node in actual} == {
        node: expected[node][0] for node in expected
    }


def test_rejects_max_distance_too_large_to_guarantee_a_matching_byte(frame):
    with pytest.raises(ValueError, match="max_distance"):
        simhash.find_near_duplicate_links(frame([], "node BIGINT"), 8)
