"""Tests for components, profiles, estimates and models on graphs with known results."""

import itertools
import os
import random

import numpy as np
import pytest

from edgemate import settings
from edgemate.models.clusters import predict_vertex_clusters
from edgemate.operators import components
from edgemate.operators.bounds import matching_upper_bound
from edgemate.operators.estimate import estimate_matching_size
from edgemate.operators.graph import Graph
from edgemate.plans.scratch import SizedFrame
from tests import brute


def test_bipartite_sides_are_preserved_across_contraction_levels(frame, cluster_sized):
    ids = random.Random(0).sample(range(-1000, 1000), 201)
    edges = brute.cycle(ids[:101]) + brute.cycle(
        [*ids[101:], brute.LOWEST, brute.HIGHEST]
    )
    actual = components.bipartite_sides(frame(edges)).collect()
    assert {
        row.id: (row.component, row.side) for row in actual
    } == brute.bipartite_sides(brute.simple(edges))


@pytest.mark.parametrize("length", [3000, 3001])
def test_long_cycle_is_bipartite_only_if_length_is_even(frame, configure, length):
    configure(settings.TASK_ROWS, 100)
    edges_df = frame([*brute.cycle(range(length)), (5, 5)])
    assert components.is_bipartite(edges_df).collect() == [(length % 2 == 0,)]


def test_matching_size_estimate_is_within_tolerance_across_topologies(frame):
    edges_by_graph = {
        "triangles": [
            e
            for start in range(0, 900, 3)
            for e in brute.cycle(range(start, start + 3))
        ],
        "clique": list(itertools.combinations(range(150), 2)),
        "lopsided": list(itertools.product(range(40), range(100, 400))),
        "staircase": [(a, -b) for a in range(1, 120) for b in range(1, a)],
        "chain": brute.path(range(3000)),
    }
    rows = [(name, *edge) for name, edges in edges_by_graph.items() for edge in edges]
    estimates_df = estimate_matching_size(
        frame(rows, "name STRING, src BIGINT, dst BIGINT"), ["name"]
    )
    for name, estimate in estimates_df.collect():
        expected = np.mean(
            [len(brute.luby(edges_by_graph[name], seed)) for seed in range(100, 112)]
        )
        assert abs(estimate - expected) <= 0.05 * expected + 3


def test_cluster_prediction_recovers_communities_without_label_leakage(frame):
    rng = random.Random(1)
    edges_df = frame(
        [(v, v // 50 * 50 + rng.randrange(50)) for v in range(500) for _ in range(3)]
    )
    labels = [(v, v // 50) for v in range(500) if v % 5 == 0 or rng.random() < 0.3]
    masked_labels = [(v, label if v % 5 else -1) for v, label in labels]
    schema = "id BIGINT, cluster_id BIGINT"
    predictions_df, accuracy = predict_vertex_clusters(edges_df, frame(labels, schema))
    masked_predictions_df, masked_accuracy = predict_vertex_clusters(
        edges_df, frame(masked_labels, schema)
    )
    assert accuracy > 0.95 and masked_accuracy == 0
    assert sorted(predictions_df.collect()) == sorted(masked_predictions_df.collect())


def test_matching_upper_bound_holds_and_is_tight_for_unbalanced_graph(frame):
    rng = random.Random(3)
    schema = "name STRING, src BIGINT, dst BIGINT"
    edges_by_graph = {
        str(n): sorted(brute.simple(rng.sample(range(20), 2) for _ in range(n)))
        for n in range(1, 60)
    }
    # Ten users follow three accounts. One user also follows three niche accounts, each of which
    # has two other followers and therefore a lower degree than that user.
    niche_edges = [
        (niche, user)
        for niche in (3, 4, 5)
        for user in (10, 10 * niche, 10 * niche + 1)
    ]
    edges_by_graph["lopsided"] = [
        *itertools.product(range(3), range(19, 9, -1)),
        *niche_edges[::-1],
    ]
    rows = [(name, *edge) for name, edges in edges_by_graph.items() for edge in edges]
    pairs = [
        (name, *edge)
        for name, edges in edges_by_graph.items()
        for edge in brute.scan(edges)
    ]
    graphs = Graph.from_rows(frame(rows, schema), ["name"])
    bounds = matching_upper_bound(graphs, SizedFrame(frame(pairs, schema), len(pairs)))
    actual = dict(bounds.df.collect())
    for name, edges in edges_by_graph.items():
        assert (
            brute.largest_size(edges)
            <= actual[name]
            <= len(brute.build_adjacency(edges)) // 2
        )
    assert actual["lopsided"] == 6
