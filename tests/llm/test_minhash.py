"""Tests for candidate verification in large LSH buckets against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from edgemate.llm.minhash import find_similarity_links
from edgemate.plans.scratch import SizedFrame

THRESHOLD = 0.8
SHARED_PASSAGE = set(range(60))


def find_components(links):
    """Return the connected components of the links as sets of nodes."""
    components = {}
    for src, dst in links:
        merged = frozenset({src, dst}).union(
            components.get(src, ()), components.get(dst, ())
        )
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


@pytest.fixture
def check_bucket(frame):
    """Put all sets in one bucket with the first as pivot, then verify and return the components."""

    def check(sets):
        members_df = frame(
            [(7, n, 0) for n in range(len(sets))], "band LONG, node LONG, pivot LONG"
        )
        rows = [
            (n, np.array(sorted(hashes), "<u8").tobytes())
            for n, hashes in enumerate(sets)
        ]
        shingles = SizedFrame(frame(rows, "id LONG, shingles BINARY"), len(rows))
        components = find_components(
            find_similarity_links(
                members_df, shingles, THRESHOLD, block_rows=8
            ).df.collect()
        )
        pairs = combinations(enumerate(sets), 2)
        similar_pairs = [
            (m, n) for (m, a), (n, b) in pairs if len(a & b) / len(a | b) >= THRESHOLD
        ]
        assert components == find_components(similar_pairs)
        return components

    return check


def make_sets_with_shared_passage(count):
    """Build sets sharing only the passage, plus a subset of every tenth exactly at THRESHOLD."""
    suffixes = [range(100 * n, 100 * n + 40) for n in range(1, count + 1)]
    return [
        SHARED_PASSAGE | set(s) for s in (*suffixes, *(s[:20] for s in suffixes[::10]))
    ]


def test_shared_passage_scales_linearly_and_preserves_components(
    check_bucket, rows_written
):
    assert len(check_bucket(make_sets_with_shared_passage(200))) == 20
    baseline_rows = sum(rows_written)
    assert len(check_bucket(make_sets_with_shared_passage(400))) == 40
    assert sum(rows_written) - baseline_rows < 2.1 * baseline_rows


def test_variants_above_and_below_similarity_threshold(check_bucket, cluster_sized):
    rng = random.Random(1)
    variants = [set(rng.sample(range(30), rng.randint(20, 23))) for _ in range(60)]
    assert len(check_bucket(variants)) > 1
