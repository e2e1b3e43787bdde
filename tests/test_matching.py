"""Compare matching operators with brute force, including limits that force distributed execution."""

import itertools

import pytest

from edgemate import settings
from edgemate.functions.draws import portable_random_sql
from edgemate.operators import augment, baskets
from edgemate.operators.graph import Graph
from edgemate.operators.greedy import greedy_matching, priority_matching
from edgemate.operators.luby import luby_matching, build_round_trace
from edgemate.plans.scratch import SizedFrame
from tests import brute
from tests.outcomes import index_by_id, ends, group_by_column

KEYED_EDGE_SCHEMA = "name STRING, src BIGINT, dst BIGINT"
TRIANGLE = brute.cycle([1, 2, 3])
DIRTY_EDGE_ROWS = brute.random_rows(3, vertices=90, rows=160)

# Case name -> (edges, expected greedy pairs or pair count). Expectations hold for any seed.
GRAPH_CASES = {
    "reversed": ([(2, 1)], {(1, 2)}),
    "path": ([(2, 3), (1, 2), (3, 4)], {(1, 2), (3, 4)}),
    "triangle": (TRIANGLE, 1),
    "five-cycle": (brute.cycle(range(5)), 2),
    "star": ([(0, leaf) for leaf in range(1, 6)], 1),
    "tails": ([*TRIANGLE, (1, 4), (2, 5), (3, 6)], {(1, 4), (2, 5), (3, 6)}),
    "complete": (list(itertools.combinations(range(6), 2)), 3),
    "repeats": ([(1, 2), (2, 1), (1, 2), (2, 3)], {(2, 3)}),
    "self-loop": ([(1, 1), (2, 3)], {(2, 3)}),
    "wide": ([(brute.HIGHEST, brute.LOWEST)], {(brute.LOWEST, brute.HIGHEST)}),
}


def collect_matched_rounds(pairs_df):
    return {(row.src, row.dst): row.matched_round for row in pairs_df.collect()}


def test_portable_random_sql_returns_known_values(frame):
    rows = frame([(3, 7), (-3, 7)]).selectExpr(portable_random_sql(42, 1)).collect()
    assert [row[0] for row in rows] == [673951899488873853, 24079662529611449]


def test_greedy_and_luby_on_small_graphs(frame):
    rows = [(name, *edge) for name, (edges, _) in GRAPH_CASES.items() for edge in edges]
    graph = Graph.from_rows(frame(rows, KEYED_EDGE_SCHEMA), ["name"])
    greedy_pairs = group_by_column(
        greedy_matching(graph, seed=5).pairs.collect(), "name"
    )
    luby_pairs = group_by_column(luby_matching(graph, seed=5).pairs.collect(), "name")
    for name, (edges, expected) in GRAPH_CASES.items():
        assert expected in (set(ends(greedy_pairs[name])), len(greedy_pairs[name]))
        assert set(ends(luby_pairs[name])) == brute.luby(edges, seed=5).keys()


def test_greedy_is_independent_of_limits_row_order_and_edge_direction(
    frame, cluster_sized
):
    reversed_df = frame([(b, a) for a, b in reversed(DIRTY_EDGE_ROWS)]).repartition(5)
    matching = greedy_matching(reversed_df)
    assert set(ends(matching.pairs.collect())) == brute.greedy(DIRTY_EDGE_ROWS)
    assert (matching.size, matching.converged) == (
        len(brute.greedy(DIRTY_EDGE_ROWS)),
        True,
    )


def test_luby_is_independent_of_limits_row_order_and_edge_direction(
    frame, cluster_sized
):
    matching = luby_matching(
        frame([(b, a) for a, b in reversed(DIRTY_EDGE_ROWS)]).repartition(5)
    )
    assert collect_matched_rounds(matching.pairs) == brute.luby(DIRTY_EDGE_ROWS)
    assert matching.rounds == max(brute.luby(DIRTY_EDGE_ROWS).values())


def test_greedy_preserves_input_orientation_and_widens_ids(frame):
    edges_df = frame([(2, 1), (4, 3), (3, 4)], "src INT, dst INT")
    pairs_df = greedy_matching(edges_df, keep_orientation=True).pairs
    assert sorted(ends(pairs_df.collect())) == [(2, 1), (3, 4)]


def test_path_in_scan_order_takes_one_pass_per_block_and_scales_linearly(
    frame, configure, rows_written
):
    configure(settings.TASK_ROWS, 100)
    write_totals = []
    for num_blocks in (6, 12):
        rows_written.clear()
        path_edges = brute.path(range(100 * num_blocks))
        matching = priority_matching(frame(path_edges).selectExpr("*", "0 AS priority"))
        assert (
            sorted(ends(matching.pairs.collect())) == path_edges[::2]
            and matching.rounds == 1
        )
        assert len(rows_written) <= 2 * num_blocks + 3
        write_totals.append(sum(rows_written))
    assert write_totals[1] <= 2.2 * write_totals[0]


def test_priority_matching_accepts_any_sortable_column(frame):
    edges_df = frame([(1, 2), (3, 2), (3, 4)]).selectExpr(
        "*", "timestamp_seconds(dst - src) AS at"
    )
    assert ends(priority_matching(edges_df, "at").pairs.collect()) == [(2, 3)]


def test_luby_returns_remaining_edges_at_max_rounds(frame):
    graph = Graph.from_rows(frame(DIRTY_EDGE_ROWS))
    matching = luby_matching(graph, max_rounds=1)
    first_round_pairs = brute.luby(DIRTY_EDGE_ROWS, max_rounds=1)
    edges = brute.simple(DIRTY_EDGE_ROWS)
    remaining = brute.without(edges, first_round_pairs)
    assert not matching.converged
    assert set(ends(matching.remaining.df.collect())) == remaining
    trace = [
        (
            1,
            len(edges),
            len(brute.degrees(edges)),
            len(first_round_pairs),
            len(remaining),
        )
    ]
    assert build_round_trace(graph, matching).collect() == trace


def test_basket_matching_across_tiles_equals_clique_matching(frame):
    members = [(0, item) for item in range(300)]
    members += [(1 + item // 3, item) for item in range(290, 330)]
    edges = [(a, b) for (x, a), (y, b) in itertools.combinations(members, 2) if x == y]
    pairs_df = baskets.match_within_baskets(frame(members, "basket BIGINT, id BIGINT"))
    assert collect_matched_rounds(pairs_df) == brute.luby(edges)


def test_no_short_augmenting_path_remains_when_pairs_share_free_neighbors(
    frame, cluster_sized
):
    pairs = brute.path(range(20))[::2]
    edges = {
        *pairs,
        *itertools.product(range(20), range(100, 105)),
        (30, 31),
        (30, 32),
        (31, 32),
    }
    graph = Graph.from_rows(frame(edges))
    augmented = augment.augment_short_paths(graph, SizedFrame(frame(pairs), len(pairs)))
    actual = brute.check_maximal(
        edges, index_by_id(graph.mates(augmented.df).collect())
    )
    brute.check_no_short_augmenting_path(edges, actual)
    assert len(actual) == augmented.rows == 13
