"""Naive reference implementations of the algorithms, and invariant checks for their results."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from tests.blossom import maximum_matching

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def drop_null_edges(rows):
    return [(a, b) for a, b in rows if a is not None and b is not None]


def simple(rows):
    return {(min(a, b), max(a, b)) for a, b in drop_null_edges(rows) if a != b}


def degrees(rows):
    return Counter(vertex for row in drop_null_edges(rows) for vertex in row)


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    return adjacency


def pairs_to_mates(pairs):
    return {a: b for pair in pairs for a, b in (pair, pair[::-1])}


def without(edges, pairs):
    matched = pairs_to_mates(pairs)
    return {(a, b) for a, b in edges if a not in matched and b not in matched}


def hash_priority(seed, round_no, a, b):
    return int(hashlib.md5(f"{seed}:{round_no}:{a}:{b}".encode()).hexdigest()[:15], 16)


def scan(edges):
    """Return the greedy matching obtained by visiting the edges in the given order."""
    matched, pairs = set(), []
    for a, b in edges:
        if a != b and a not in matched and b not in matched:
            matched.update((a, b))
            pairs.append((a, b))
    return pairs


def greedy(rows, seed=42):
    degree = degrees(rows)
    rank = {
        e: (min(degree[e[0]], degree[e[1]]), hash_priority(seed, 0, *e), e)
        for e in simple(rows)
    }
    return set(scan(sorted(rank, key=rank.get)))


def luby(rows, seed=42, max_rounds=50):
    """Run Luby's algorithm and map each matched pair to the round that matched it."""
    remaining, matched = simple(rows), {}
    for round_no in range(1, max_rounds + 1):
        best = {}
        for edge in sorted(
            remaining, key=lambda e: (hash_priority(seed, round_no, *e), e)
        ):
            best[edge[0]] = best[edge[1]] = edge
        selected = [
            edge for edge in remaining if best[edge[0]] == best[edge[1]] == edge
        ]
        matched |= dict.fromkeys(selected, round_no)
        remaining = without(remaining, selected)
    return matched


def match_leaves(edges, allowed=None):
    """Repeatedly match leaves to their neighbors, using only ``allowed`` pairs if given."""
    adjacency, pairs = build_adjacency(edges), set()
    stack = list(adjacency)
    while stack:
        leaf = stack.pop()
        if len(adjacency[leaf]) == 1:
            pair = tuple(sorted((leaf, *adjacency[leaf])))
            if allowed is None or pair in allowed:
                pairs.add(pair)
                for vertex in pair:
                    for neighbor in adjacency.pop(vertex):
                        adjacency[neighbor].discard(vertex)
                        stack.append(neighbor)
    return pairs


def min_depth_candidates(arcs, seeds):
    """Return each target's minimum (depth, tree, parent) via weighted arcs from (depth, tree) seeds."""
    labels, candidates = dict(seeds), {}
    for _ in arcs:
        for src, dst, weight in arcs:
            if src in labels:
                candidate = (labels[src][0] + weight, labels[src][1], src)
                candidates[dst] = min(candidate, candidates.get(dst, candidate))
                labels[dst] = min(candidate[:2], labels.get(dst, candidate[:2]))
    return candidates


def bipartite_sides(edges):
    """Map each vertex to (smallest id in its component, side or None if not bipartite)."""
    adjacency, labels = build_adjacency(edges), {}
    for start in sorted(adjacency):
        if start in labels:
            continue
        sides, queue = {start: 0}, [start]
        for vertex in queue:
            for neighbor in adjacency[vertex]:
                if neighbor not in sides:
                    sides[neighbor] = 1 - sides[vertex]
                    queue.append(neighbor)
        is_bipartite = all(sides[a] != sides[b] for a in sides for b in adjacency[a])
        labels |= {
            vertex: (start, side if is_bipartite else None)
            for vertex, side in sides.items()
        }
    return labels


def sound(edges, rows):
    claimed = simple(rows) & edges
    degree = degrees(claimed)
    return {(a, b) for a, b in claimed if degree[a] == degree[b] == 1}


def tutte_matching_size(edges):
    """Return the maximum matching size of a small graph: half the rank of its Tutte matrix."""
    index = {vertex: i for i, vertex in enumerate(build_adjacency(edges))}
    matrix = np.zeros((len(index) + 1,) * 2)
    rng = random.Random(0)
    for a, b in edges:
        matrix[index[a], index[b]] = rng.uniform(1, 2)
    return np.linalg.matrix_rank(matrix - matrix.T) // 2


def to_arrow_table(edges):
    return pa.table({"src": [a for a, _ in edges], "dst": [b for _, b in edges]})


def largest_size(edges):
    """Like ``tutte_matching_size`` for larger graphs, using the blossom matcher tested against it."""
    return len(simple(maximum_matching(build_adjacency(edges)).items()))


def random_rows(seed, vertices, rows):
    """Generate a dirty multigraph with a hub, extreme ids, self-loops and null endpoints."""
    rng = random.Random(seed)
    ids = [LOWEST, HIGHEST, 0, *rng.sample(range(-(2**40), 2**40), vertices - 3)]
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(rows)]
    edges += [(0, rng.choice(ids)) for _ in range(rows // 3)]
    edges += [(b, a) for a, b in edges[::7]] + [
        (ids[5], ids[5]),
        (None, ids[4]),
        (None, None),
    ]
    rng.shuffle(edges)
    return edges


def path(ids):
    ids = list(ids)
    return list(zip(ids, ids[1:], strict=False))


def cycle(ids):
    ids = list(ids)
    return path([*ids, ids[0]])


def check_mates(edges, mates, vertices=None):
    """Assert that ``mates`` lists the vertices and is a matching of ``edges``; return its pairs."""
    assert mates.keys() == set(build_adjacency(edges) if vertices is None else vertices)
    assert all(
        mate is None or mates[mate] == vertex != mate for vertex, mate in mates.items()
    )
    pairs = simple(mates.items())
    assert pairs <= edges
    return pairs


def check_maximal(edges, mates, vertices=None):
    pairs = check_mates(edges, mates, vertices)
    assert not without(edges, pairs)
    return pairs


def check_low_degree_first(edges, pairs, degree):
    """Assert that every edge shares a vertex with a pair of equal or lower minimum degree."""
    rank = {vertex: min(degree[a], degree[b]) for a, b in pairs for vertex in (a, b)}
    for a, b in edges:
        assert min(rank.get(a, np.inf), rank.get(b, np.inf)) <= min(
            degree[a], degree[b]
        )


def check_no_short_augmenting_path(edges, pairs):
    adjacency = build_adjacency(edges)
    matched = pairs_to_mates(pairs)
    for pair in pairs:
        free_left, free_right = (
            {v for v in adjacency[u] if v not in matched} for u in pair
        )
        assert not (free_left and free_right and len(free_left | free_right) > 1)


def check_vertex_cover(edges, mates, cover):
    """Assert that ``cover`` certifies a maximum matching of the bipartite components."""
    sides = bipartite_sides(edges)
    edges = {edge for edge in edges if sides[edge[0]][1] is not None}
    pairs = check_mates(edges, mates)
    assert all(a in cover or b in cover for a, b in edges)
    assert len(cover) == len(pairs)
