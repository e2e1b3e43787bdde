"""Tests for edge operators and matching verification on a single graph."""

import pytest

from edgemate.operators import edges, proposals, verify
from tests import brute

GRAPH = [(1, 2), (2, 3), (3, 4), (5, 5)]

VERIFICATION_CASES = [
    ([(1, 2), (4, 3)], "ok"),
    ([(1, 2)], "ok"),
    ([], "ok"),
    ([(1, 2), (3, None), (2, 1)], "missing_end"),
    ([(1, 2), (2, 1)], "duplicate_edge"),
    ([(1, 4), (1, 4)], "duplicate_edge"),
    ([(1, 4)], "not_in_graph"),
    ([(1, 2), (1, 4)], "not_in_graph"),
    ([(1, 2), (2, 3)], "shared_vertex"),
    ([(5, 5)], "shared_vertex"),
]


@pytest.mark.parametrize(("pairs", "reason"), VERIFICATION_CASES)
def test_verify_matching_reports_first_failed_check(frame, pairs, reason):
    result_df = verify.verify_matching(frame(GRAPH), frame(pairs))
    assert result_df.collect() == [(reason == "ok", reason, len(pairs))]


def test_uncovered_edges_detects_non_maximal_matching(frame):
    assert verify.uncovered_edges(frame(GRAPH), frame([(2, 1)])).collect() == [(3, 4)]
    assert verify.uncovered_edges(frame(GRAPH), frame([(2, 3)])).isEmpty()


def test_perfect_matching_reaches_upper_bound(frame):
    quality_df = verify.matching_quality(
        frame(GRAPH[:3]), frame([(1, 2), (2, 1), (3, 4)])
    )
    assert quality_df.collect() == [(2, 2, 1.0, True)]


def test_canonical_edges_drops_edges_with_null_endpoint(frame):
    assert edges.canonical_edges(frame([(1, None), (3, 2)])).collect() == [(2, 3)]


def test_max_degree_counts_self_loop_twice(frame):
    assert edges.max_degree(frame([(1, 1), (1, 2)])).collect() == [(3,)]
    assert edges.max_degree(frame([])).collect() == [(0,)]


def test_merge_matchings_with_and_without_deduplication(frame):
    matchings = frame([(1, 2)]), frame([(2, 1), (2, 3)])
    assert sorted(edges.merge_matchings(*matchings).collect()) == [(1, 2), (2, 3)]
    assert edges.merge_matchings(*matchings, distinct=False).count() == 3


def test_random_priority_depends_on_seed_but_not_ordering_or_partitioning(frame):
    rows = brute.random_rows(0, vertices=20, rows=40)
    reversed_df = frame([(b, a) for a, b in reversed(rows)]).repartition(3)
    priorities = sorted(edges.random_priority(frame(rows)).collect())
    assert priorities == sorted(edges.random_priority(reversed_df).collect())
    assert priorities != sorted(edges.random_priority(reversed_df, seed=1).collect())


def test_order_edges_and_best_neighbor_select_lowest_rank(frame):
    schema = "src BIGINT, dst BIGINT, rank INT"
    edges_df = frame([(1, 2, 9), (3, 1, 4), (1, 4, 4), (5, 6, None)], schema)
    first_two_df = edges.order_edges(edges_df, "rank", limit=2)
    assert sorted(first_two_df.collect()) == [(1, 1, 4, 4), (2, 3, 1, 4)]
    proposals_df = proposals.best_neighbor(edges_df, "rank", highest=False)
    assert proposals.mutual_pairs(proposals_df).collect() == [(1, 3)]
