"""Property-based tests comparing task-local array kernels with brute-force references."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgemate.functions import kernels
from tests import brute
from tests.blossom import maximum_matching
from tests.outcomes import ends, to_records

ids = st.sampled_from([brute.LOWEST, brute.HIGHEST, *range(-4, 14)])
graphs = (
    st.lists(st.tuples(ids, ids), max_size=45).map(brute.simple).filter(bool).map(list)
)
thorough_settings = settings(max_examples=300, deadline=None, database=None)


@thorough_settings
@given(graphs, st.integers(1, 8))
def test_blockwise_greedy_matching_equals_sequential_scan(edges, block_rows):
    residual_edges, pairs = edges, []
    while residual_edges:
        assigned_ids = set()
        for start in range(0, len(residual_edges), block_rows):
            block = residual_edges[start : start + block_rows]
            owned_ids = brute.degrees(block).keys() - assigned_ids
            assigned_ids |= owned_ids
            owned = pa.table({"id": pa.array(list(owned_ids), pa.int64())})
            pairs += ends(
                to_records(
                    kernels.greedy_match_block(brute.to_arrow_table(block), owned, [])
                )
            )
        uncovered_edges = brute.without(residual_edges, pairs)
        assert uncovered_edges.isdisjoint(residual_edges[:block_rows])
        residual_edges = [edge for edge in residual_edges if edge in uncovered_edges]
    assert sorted(pairs) == sorted(brute.scan(edges))


@thorough_settings
@given(graphs, st.dictionaries(ids, st.tuples(st.integers(0, 3), ids), max_size=4))
def test_relax_block_finds_min_depth_candidates(edges, seeds):
    arcs = [(a, b, 1 + (a + b) % 2) for edge in edges for a, b in (edge, edge[::-1])]
    rows = [(*arc, *seeds.get(arc[0], (None, None))) for arc in arcs]
    columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)]
    block = pa.table(columns, ["src", "dst", "weight", "src_depth", "src_tree"])
    actual = {
        r.id: (r.depth, r.tree, r.parent)
        for r in to_records(kernels.relax_block(block, []))
    }
    assert actual == brute.min_depth_candidates(arcs, seeds)


@thorough_settings
@given(graphs, st.integers(0, 10))
def test_rematch_block_finds_maximum_matching_from_any_initial_matching(
    edges, prefix_length
):
    edges = [(a, b) for a, b in edges if (a + b) % 2] + [(100, 101)]
    initial_pairs = set(brute.scan(edges[:prefix_length]))
    block = brute.to_arrow_table(edges).append_column(
        "side", [[a % 2 for a, _ in edges]]
    )
    block = block.append_column("taken", [[edge in initial_pairs for edge in edges]])
    vertices = list(brute.degrees(edges))
    matched = brute.degrees(initial_pairs)
    owned = pa.table(
        {"id": vertices, "matched": [vertex in matched for vertex in vertices]}
    )
    pairs = ends(
        row for row in to_records(kernels.rematch_block(block, owned, [])) if row.taken
    )
    assert (
        len(brute.degrees(pairs))
        == 2 * len(pairs)
        == 2 * brute.tutte_matching_size(edges)
    )


@thorough_settings
@given(graphs)
def test_contract_block_finds_components_and_bipartition(edges):
    block = brute.to_arrow_table(edges)
    for name, values in (("src_rank", block["src"]), ("dst_rank", block["dst"])):
        block = block.append_column(name, values)
    stars = kernels.contract_block(
        block.append_column("flip", pa.array([True] * len(edges))), []
    )
    actual = {
        row.id: (row.root, None if row.odd else row.flip) for row in to_records(stars)
    }
    assert actual == brute.bipartite_sides(edges)


@thorough_settings
@given(graphs)
def test_blossom_search_finds_maximum_matching(edges):
    mates = maximum_matching(brute.build_adjacency(edges))
    assert len(brute.check_mates(set(edges), mates)) == brute.tutte_matching_size(edges)


@pytest.mark.parametrize("rows", [70, 100, 150])
def test_blossom_search_on_graphs_with_nested_odd_cycles(rows):
    for seed in range(150):
        edges = brute.simple(brute.random_rows(seed, vertices=80, rows=rows))
        mates = maximum_matching(brute.build_adjacency(edges))
        assert len(brute.check_mates(edges, mates)) == brute.tutte_matching_size(edges)


def test_vertex_ids_are_scoped_per_graph():
    block = pa.table({"g": ["a", "b", "a"], "src": [1, 1, 2], "dst": [2, 2, 3]})
    owned = pa.table({"g": list("aaabb"), "id": [1, 2, 3, 1, 2]})
    assert kernels.greedy_match_block(block, owned, ["g"]) == block.slice(0, 2)
