"""Invariant checks for jobs whose expected output cannot be expressed in SQL."""

import math
import re
from collections import Counter, defaultdict
from functools import cached_property
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import brute
from tests.brute import check_low_degree_first, check_mates, check_maximal, simple

CHECKS = {}


def check(function):
    CHECKS[function.__name__] = function
    return function


def to_records(table):
    return [SimpleNamespace(**row) for row in table.to_pylist()]


def group_by_column(rows, column):
    groups = defaultdict(list)
    for row in rows:
        groups[getattr(row, column)].append(row)
    return groups


def ends(rows):
    return [(row.src, row.dst) for row in rows]


def index_by_id(rows, column="mate"):
    values = {row.id: getattr(row, column) for row in rows}
    assert len(values) == len(rows)
    return values


class Tables:
    """Loads the Parquet tables in a data directory as Python objects."""

    def __init__(self, folder):
        self.folder = folder

    def rows(self, name):
        return to_records(pq.read_table(f"{self.folder}/{name}.parquet"))

    def lists(self, name, column):
        return {
            key: ends(rows)
            for key, rows in group_by_column(self.rows(name), column).items()
        }

    @cached_property
    def social(self):
        return ends(self.rows("social_edges"))

    @cached_property
    def edges(self):
        return simple(self.social)

    @cached_property
    def suite(self):
        return self.lists("suite_edges", "graph_name")

    @cached_property
    def claims(self):
        return self.lists("claimed_pairs", "claim")

    @cached_property
    def stored_matching(self):
        by_size = sorted(
            self.claims, key=lambda claim: (-len(self.claims[claim]), claim)
        )
        return brute.sound(self.edges, self.claims[by_size[0]]) if by_size else set()

    @cached_property
    def changed_edges(self):
        edges = set(self.edges)
        events = self.rows("edge_changes")
        valid_events = [
            row for row in events if row.kind in ("add", "remove") and row.event_ts
        ]
        for row in sorted(valid_events, key=lambda row: (row.event_ts, row.event_id)):
            (edges.update if row.kind == "add" else edges.difference_update)(
                simple(ends([row]))
            )
        return edges

    @cached_property
    def labels(self):
        labelled = [
            row for row in self.rows("vertex_clusters") if row.cluster_id is not None
        ]
        return {
            v: min(r.cluster_id for r in rows)
            for v, rows in group_by_column(labelled, "id").items()
        }

    @cached_property
    def lines(self):
        files = group_by_column(self.rows("edge_lines"), "graph_file")
        return {
            name: [r.raw_line.removesuffix("\r") for r in rows]
            for name, rows in files.items()
        }

    def files(self, bits=64):
        """Return the parsed rows of each well-formed edge file, keyed by file name."""
        parsed = {
            name: [tuple(map(int, line.split(","))) for line in lines if line]
            for name, lines in self.lines.items()
            if all(re.fullmatch("([+-]?[0-9]+,[+-]?[0-9]+)?", line) for line in lines)
        }
        return {
            name: rows
            for name, rows in parsed.items()
            if all(
                -(2 ** (bits - 1)) <= vertex < 2 ** (bits - 1)
                for row in rows
                for vertex in row
            )
        }


def iter_graph_results(graphs, rows, column):
    """Return an (input rows, result rows) tuple for each graph."""
    results = group_by_column(rows, column)
    assert results.keys() <= graphs.keys()
    return [(input_rows, results[name]) for name, input_rows in graphs.items()]


def check_greedy(raw_edges, rows, vertices=None):
    edges = simple(raw_edges)
    degree = brute.degrees(raw_edges)
    pairs = check_maximal(
        edges, index_by_id(rows), degree if vertices is None else vertices
    )
    check_low_degree_first(edges, pairs, degree)


def pairs_by_round(rows):
    """Group matched pairs by round, asserting that nonzero rounds are consecutive from 1."""
    round_by_id = index_by_id(rows, "matched_round")
    rounds = defaultdict(set)
    for row in rows:
        assert row.matched_round == round_by_id.get(row.mate)
        if row.mate is not None:
            rounds[row.matched_round] |= simple([(row.id, row.mate)])
    assert rounds.keys() - {0} == set(range(1, max(rounds, default=0) + 1))
    return rounds


def check_pairs_preserved(edges, preserved_pairs, rows):
    assert check_mates(edges, index_by_id(rows, "kept_mate")) == preserved_pairs
    assert check_maximal(edges, index_by_id(rows)) >= preserved_pairs


def expected_matching_size(raw_edges, algorithm):
    return len({"greedy": brute.greedy, "luby": brute.luby}[algorithm](raw_edges))


@check
def greedy_match_files(tables, rows):
    for raw_edges, result in iter_graph_results(tables.files(), rows, "graph_file"):
        assert index_by_id(result, "degree") == brute.degrees(raw_edges)
        check_greedy(raw_edges, result)


@check
def luby_match_files(tables, rows):
    for raw_edges, result in iter_graph_results(tables.files(), rows, "graph_file"):
        check_maximal(simple(raw_edges), index_by_id(result), brute.degrees(raw_edges))
        rounds = pairs_by_round(result)
        assert {pair: r for r, pairs in rounds.items() for pair in pairs} == brute.luby(
            raw_edges
        )


@check
def match_save_verify(tables, rows):
    files = tables.files()
    runs = [
        (name, algorithm)
        for name in sorted(tables.lines)
        for algorithm in ("greedy", "luby")
    ]
    assert sorted((row.graph_file, row.algorithm) for row in rows) == runs
    for row in rows:
        expected = ("compute_failed", None, None)
        if (raw_edges := files.get(row.graph_file)) is not None:
            outcome = (
                "verify_failed" if "" in tables.lines[row.graph_file] else "passed"
            )
            expected = (
                outcome,
                len(brute.degrees(raw_edges)) // 2,
                expected_matching_size(raw_edges, row.algorithm),
            )
        assert (row.outcome, row.upper_bound, row.size) == expected


def check_requests(tables, rows, bits, default, skip_empty):
    files = tables.files(bits)
    written_dirs = set()
    expected = []
    for request in sorted(
        tables.rows("compute_requests"), key=lambda row: row.request_id
    ):
        algorithm = default if request.algorithm is None else request.algorithm.lower()
        raw_edges = files.get(request.graph_file)
        metrics = (None, None)
        if algorithm is None:
            status = "usage_error"
        elif request.graph_file not in tables.lines:
            status = "missing_input"
        elif algorithm not in ("greedy", "luby"):
            status = "unknown_algorithm"
        elif raw_edges is None:
            status = "malformed_input"
        elif skip_empty and not simple(raw_edges):
            status, metrics = "empty", (len(raw_edges), 0)
        elif request.output_dir in written_dirs:
            status = "output_exists"
        else:
            status = "written"
            metrics = (len(raw_edges), expected_matching_size(raw_edges, algorithm))
            written_dirs.add(request.output_dir)
        expected.append((request.request_id, algorithm, status, *metrics))
    assert sorted(tuple(vars(row).values()) for row in rows) == expected


@check
def compute_entry_32bit(tables, rows):
    check_requests(tables, rows, 32, default="greedy", skip_empty=False)


@check
def compute_entry_64bit(tables, rows):
    check_requests(tables, rows, 64, default=None, skip_empty=True)


@check
def matching_summary(tables, rows):
    luby_rounds = max(brute.luby(tables.social).values(), default=0)
    rounds = {"greedy": min(luby_rounds, 1), "luby": luby_rounds}
    expected = [
        (name, expected_matching_size(tables.social, name), rounds[name], True)
        for name in rounds
    ]
    assert (
        sorted((row.algorithm, row.size, row.rounds, row.converged) for row in rows)
        == expected
    )
    assert 0 < rows[0].seconds != rows[1].seconds > 0


@check
def matching_accuracy(tables, rows):
    for raw_edges, result in iter_graph_results(tables.suite, rows, "graph_name"):
        largest, exact = result[0].largest_size, brute.largest_size(simple(raw_edges))
        assert 0.99 * exact <= largest <= exact
        sizes = {
            name: expected_matching_size(raw_edges, name) for name in ("greedy", "luby")
        }
        expected = [
            (n, s, largest, s / largest if largest else None) for n, s in sizes.items()
        ]
        assert (
            sorted((r.algorithm, r.size, r.largest_size, r.share) for r in result)
            == expected
        )


@check
def greedy_batch_resume(tables, rows):
    first_half = sorted(tables.suite)[: len(tables.suite) // 2]
    assert all(
        row.attempt == (1 if row.graph_name in first_half else 2) for row in rows
    )
    for raw_edges, result in iter_graph_results(tables.suite, rows, "graph_name"):
        check_greedy(raw_edges, result)


@check
def profile_choose_match(tables, rows):
    for raw_edges, result in iter_graph_results(tables.suite, rows, "graph_name"):
        edges = simple(raw_edges)
        sides = brute.bipartite_sides(edges)
        is_bipartite = all(side is not None for _, side in sides.values())
        algorithm = (
            "greedy" if 2 * len(edges) < 32 * len(sides) or is_bipartite else "luby"
        )
        assert all(row.algorithm == algorithm for row in result)
        check_maximal(edges, index_by_id(result))
        if algorithm == "greedy":
            check_greedy(raw_edges, result, sides)


@check
def random_priority(tables, rows):
    rounds = [
        {(r.src, r.dst): r.priority for r in rows if r.round_no == i} for i in (1, 2)
    ]
    assert len(rows) == 2 * len(tables.edges)
    for hub, _ in brute.degrees(tables.edges).most_common(1):
        for edges in ([edge for edge in tables.edges if hub in edge], tables.edges):
            samples, n = np.array(
                [[priority[e] for e in edges] for priority in rounds]
            ), len(edges)
            assert samples.min() >= 0 and samples.max() < 1
            for bin_counts in (
                np.histogram(values, 10, (0, 1))[0] for values in samples
            ):
                assert np.abs(bin_counts - n / 10).max() <= 2 * math.sqrt(n) + 3
        assert abs(np.corrcoef(samples)[0, 1]) <= 6 / math.sqrt(n)


@check
def order_edges(tables, rows):
    raw_edges = [
        (row.src, row.dst, row.priority) for row in tables.rows("priority_edges")
    ]
    valid_edges = [
        row for row in raw_edges if None not in row and not math.isnan(row[2])
    ]
    rows.sort(key=lambda row: row.edge_no)
    assert Counter((row.src, row.dst, row.priority) for row in rows) == Counter(
        valid_edges
    )
    assert [row.edge_no for row in rows] == list(range(1, len(rows) + 1))
    assert [row.priority for row in rows] == sorted(row.priority for row in rows)


@check
def luby_then_greedy(tables, rows):
    check_maximal(tables.edges, index_by_id(rows))
    rounds = pairs_by_round(rows)
    residual_edges = tables.edges
    for round_no in sorted(rounds.keys() - {0}):
        assert 5 * len(residual_edges) > len(tables.edges)
        residual_edges = brute.without(residual_edges, rounds[round_no])
    assert 5 * len(residual_edges) <= len(tables.edges)
    check_low_degree_first(residual_edges, rounds[0], brute.degrees(residual_edges))


@check
def match_unblocked_vertices(tables, rows):
    blocked = {row.id for row in tables.rows("blocked_vertices")}
    unblocked_edges = [row for row in tables.social if blocked.isdisjoint(row)]
    assert index_by_id(rows, "degree") == brute.degrees(unblocked_edges)
    check_greedy(unblocked_edges, rows)


@check
def cluster_first_matching(tables, rows):
    labels = tables.labels
    assert all(row.cluster_id == labels.get(row.id) for row in rows)
    intra_cluster = {
        (a, b) for a, b in tables.edges if a in labels and labels[a] == labels.get(b)
    }
    assert not brute.without(
        intra_cluster, check_maximal(tables.edges, index_by_id(rows)) & intra_cluster
    )


@check
def leaf_peeling_matching(tables, rows):
    pairs = check_mates(tables.edges, index_by_id(rows))
    assert brute.match_leaves(tables.edges, allowed=pairs) == pairs
    core_edges = brute.without(tables.edges, brute.match_leaves(tables.edges))
    assert brute.without(tables.edges, pairs) == core_edges
    core_degrees = brute.degrees(core_edges)
    assert all(row.in_core == (row.id in core_degrees) for row in rows)


@check
def residual_degree_matching(tables, rows):
    check_maximal(tables.edges, index_by_id(rows))
    residual_edges = tables.edges
    for _, pairs in sorted(pairs_by_round(rows).items()):
        adjacency = brute.build_adjacency(residual_edges)
        for a, b in pairs:
            local_min_degree = min(
                len(adjacency[vertex]) for vertex in adjacency[a] | adjacency[b]
            )
            assert min(len(adjacency[a]), len(adjacency[b])) == local_min_degree
        residual_edges = brute.without(residual_edges, pairs)


@check
def maximum_bipartite_matching(tables, rows):
    assert all(row.in_cover is not None for row in rows)
    for raw_edges, result in iter_graph_results(tables.suite, rows, "graph_name"):
        brute.check_vertex_cover(
            simple(raw_edges),
            index_by_id(result),
            {row.id for row in result if row.in_cover},
        )


@check
def near_maximum_matching(tables, rows):
    pairs = check_maximal(tables.edges, index_by_id(rows))
    assert len(pairs) >= 0.97 * brute.largest_size(tables.edges)


@check
def assign_parts_to_customers(tables, rows):
    customer_by_order = {row.o_orderkey: row.o_custkey for row in tables.rows("orders")}
    bulk_items = [row for row in tables.rows("lineitem") if (row.l_quantity or 0) >= 46]
    purchases = brute.drop_null_edges(
        (customer_by_order.get(row.l_orderkey), row.l_partkey) for row in bulk_items
    )
    edges = {(("customer", customer), ("part", part)) for customer, part in purchases}
    degree = brute.degrees(edges)
    choices = sorted(
        (key, count) for (side, key), count in degree.items() if side == "customer"
    )
    assert sorted((row.custkey, row.choices) for row in rows) == choices
    pairs = [
        (("customer", r.custkey), ("part", r.partkey))
        for r in rows
        if r.partkey is not None
    ]
    assert set(pairs) <= edges and brute.scan(pairs) == pairs
    check_low_degree_first(edges, pairs, degree)


@check
def repair_matching(tables, rows):
    for claimed_pairs, result in iter_graph_results(tables.claims, rows, "claim"):
        check_pairs_preserved(
            tables.edges, brute.sound(tables.edges, claimed_pairs), result
        )


@check
def augment_short_paths(tables, rows):
    assert (
        check_mates(tables.edges, index_by_id(rows, "start_mate"))
        == tables.stored_matching
    )
    assert all(row.mate is not None for row in rows if row.start_mate is not None)
    brute.check_no_short_augmenting_path(
        tables.edges, check_maximal(tables.edges, index_by_id(rows))
    )


@check
def rematch_after_changes(tables, rows):
    check_pairs_preserved(
        tables.changed_edges, tables.stored_matching & tables.changed_edges, rows
    )


@check
def stream_maintain_matching(tables, rows):
    check_maximal(tables.changed_edges, index_by_id(rows))


@check
def approx_graph_profile(tables, rows):
    for raw_edges, (row,) in iter_graph_results(tables.suite, rows, "graph_name"):
        assert row.edge_rows == len(brute.drop_null_edges(raw_edges))
        for estimate, exact in (
            (row.vertices, brute.degrees(raw_edges)),
            (row.edges, simple(raw_edges)),
        ):
            assert abs(estimate - len(exact)) <= max(2, 0.05 * len(exact)) and bool(
                estimate
            ) == bool(exact)
        assert row.mean_degree == (
            2 * row.edges / row.vertices if row.vertices else None
        )


@check
def approx_degree_quantiles(tables, rows):
    for raw_edges, result in iter_graph_results(tables.suite, rows, "graph_name"):
        degrees = np.array(list(brute.degrees(raw_edges).values()))
        result.sort(key=lambda row: (row.degree, row.pct))
        assert [row.pct for row in result] == (
            [10, 25, 50, 75, 90, 99] if degrees.size else []
        )
        for row in result:
            assert row.degree in degrees
            assert 200 * (degrees < row.degree).sum() <= degrees.size * (
                2 * row.pct + 1
            )
            assert 200 * (degrees <= row.degree).sum() >= degrees.size * (
                2 * row.pct - 1
            )


@check
def approx_hub_vertices(tables, rows):
    degree = brute.degrees(tables.social)
    estimates = index_by_id(rows, "degree_estimate")
    total = degree.total()
    assert {
        vertex for vertex in degree if 1000 * degree[vertex] >= total
    } <= estimates.keys()
    assert all(
        2000 * degree[v] >= total and estimates[v] == degree[v] for v in estimates
    )


@check
def estimate_matching_size(tables, rows):
    for raw_edges, (row,) in iter_graph_results(tables.suite, rows, "graph_name"):
        seeds = range(100, 100 + max(3, min(40, 100_000 // len(raw_edges))))
        mean_size = np.mean([len(brute.luby(raw_edges, seed)) for seed in seeds])
        assert abs(row.size_estimate - mean_size) <= 0.05 * mean_size + 3
        assert 0 <= 2 * row.size_estimate <= len(brute.degrees(simple(raw_edges)))


@check
def sparsify_for_matching(tables, rows):
    for raw_edges, result in iter_graph_results(tables.suite, rows, "graph_name"):
        adjacency = brute.build_adjacency(simple(raw_edges))
        rows_by_id = group_by_column(result, "id")
        assert rows_by_id.keys() == adjacency.keys()
        for vertex, group in rows_by_id.items():
            neighbors = sorted({row.neighbor for row in group} & adjacency[vertex])
            assert sorted((row.slot, row.neighbor) for row in group) == list(
                enumerate(neighbors, 1)
            )
            assert len(neighbors) == min(4, len(adjacency[vertex]))
        sparse_edges = simple((row.id, row.neighbor) for row in result)
        assert brute.largest_size(sparse_edges) >= int(
            0.95 * brute.largest_size(simple(raw_edges))
        )


@check
def fit_match_probability(tables, rows):
    degree = brute.degrees(tables.edges)
    x = np.log(list(degree.values()))
    for claimed_pairs, (row,) in iter_graph_results(tables.claims, rows, "claim"):
        matched = brute.pairs_to_mates(brute.sound(tables.edges, claimed_pairs))
        y = np.array([vertex in matched for vertex in degree], bool)
        assert row.matched == len(matched)
        if (
            y.all()
            or not y.any()
            or x[y].max() <= x[~y].min()
            or x[~y].max() <= x[y].min()
        ):
            assert row.intercept is None and row.slope is None
        else:
            residual = y - 1 / (1 + np.exp(-row.intercept - row.slope * x))
            assert [residual.mean(), (residual * x).mean()] == pytest.approx(
                [0, 0], abs=1e-10
            )


@check
def predict_vertex_clusters(tables, rows):
    train_labels = {
        vertex: label for vertex, label in tables.labels.items() if vertex % 5
    }
    adjacency = brute.build_adjacency(tables.edges)
    predicted = index_by_id(rows, "predicted_cluster")
    assert predicted.keys() == adjacency.keys() - train_labels.keys()
    assert set(predicted.values()) <= {None, *train_labels.values()}
    gain_over_baseline = 0
    for row in rows:
        votes = Counter(train_labels[v] for v in adjacency[row.id] if v in train_labels)
        assert row.held_out == (row.id in tables.labels)
        assert row.predicted_cluster is not None or not votes
        if row.held_out:
            majority = min(
                votes, key=lambda label: (-votes[label], label), default=None
            )
            true_label = tables.labels[row.id]
            gain_over_baseline += (row.predicted_cluster == true_label) - (
                majority == true_label
            )
    assert gain_over_baseline >= 0


def all_graphs(tables):
    graphs = {f"suite/{name}": raw_edges for name, raw_edges in tables.suite.items()}
    return graphs | ({"social": tables.social} if tables.social else {})


@check
def learn_edge_priority(tables, rows):
    for raw_edges, (row,) in iter_graph_results(all_graphs(tables), rows, "graph_name"):
        largest = brute.largest_size(simple(raw_edges))
        assert all(
            largest / 2 <= size <= largest
            for size in (row.baseline_size, row.learned_size)
        )
    assert (
        sum(row.learned_size - row.baseline_size for row in rows if row.split == "test")
        >= 0
    )


@check
def learn_algorithm_choice(tables, rows):
    graphs = {
        name: raw_edges
        for name, raw_edges in all_graphs(tables).items()
        if simple(raw_edges)
    }
    full_graph_rows = [row for row in rows if row.variant == "whole"]
    for raw_edges, (row,) in iter_graph_results(graphs, full_graph_rows, "graph_name"):
        assert row.edges == len(simple(raw_edges))
        assert row.greedy_size == expected_matching_size(raw_edges, "greedy")
        assert row.luby_size == expected_matching_size(raw_edges, "luby")
    assert len(rows) >= 4 * len(full_graph_rows)
    for row in rows:
        utility = {
            "greedy": math.log(row.greedy_size) - 0.05 * math.log(row.greedy_cost),
            "luby": math.log(row.luby_size) - 0.05 * math.log(row.luby_cost),
        }
        choices = (row.predicted_algorithm, row.recommended_algorithm, "greedy", "luby")
        regrets = [
            value for name, value in vars(row).items() if name.startswith("regret_")
        ]
        assert regrets == pytest.approx(
            [max(utility.values()) - utility[name] for name in choices]
        )
