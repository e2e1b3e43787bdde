"""Array routines that a task applies to one bounded block of edges.

They are sent to the executors by value, so those need NumPy and PyArrow but not this package.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_UNDECIDED, _FREE, _MATCHED = 0, 1, 2
_UNREACHED = np.iinfo(np.int64).max
_MIN_OWNED_FRACTION = 3 / 4


def encode_vertices(
    keys: Sequence[str], *columns: tuple[pa.Table, str]
) -> list[np.ndarray]:
    """Number the vertices in some id columns from 0; equal ids of different graphs stay apart."""
    ids = np.concatenate([table[column].to_numpy() for table, column in columns])
    codes = np.unique(ids, return_inverse=True)[1]
    for key in keys:
        values = pa.concat_arrays([table[key].combine_chunks() for table, _ in columns])
        graphs = values.dictionary_encode().indices.to_numpy().astype(np.int64)
        codes = np.unique(graphs * len(codes) + codes, return_inverse=True)[1]
    return np.split(codes, np.cumsum([table.num_rows for table, _ in columns])[:-1])


def build_local_graph(
    block: pa.Table, keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """The codes of both ends of each edge, and the ``keys`` and ``id`` of each code."""
    u, v = encode_vertices(keys, (block, "src"), (block, "dst"))
    ends = [
        block.select([*keys, end]).rename_columns([*keys, "id"])
        for end in ("src", "dst")
    ]
    codes = np.concatenate([u, v])
    row_of_code = np.empty(codes.max() + 1, np.int64)
    row_of_code[codes] = np.arange(len(codes))
    return u, v, pa.concat_tables(ends, promote_options="default").take(row_of_code)


def select_greedy_edges(
    u: np.ndarray, v: np.ndarray, known_free: np.ndarray
) -> np.ndarray:
    """Row numbers of the edges that a scan in row order is certain to take.

    A vertex outside ``known_free`` may yet be matched elsewhere. An edge to it cannot be decided,
    and so neither can any later edge at its other end.
    """
    state = bytearray(np.where(known_free, _FREE, _UNDECIDED).astype(np.uint8))
    taken = []
    for row, (a, b) in enumerate(zip(u.tolist(), v.tolist(), strict=True)):
        if state[a] == _MATCHED or state[b] == _MATCHED:
            continue
        if state[a] == state[b] == _FREE:
            state[a] = state[b] = _MATCHED
            taken.append(row)
        else:
            state[a] = state[b] = _UNDECIDED
    return np.array(taken, np.int64)


def greedy_match_block(
    block: pa.Table, owned: pa.Table, keys: Sequence[str]
) -> pa.Table:
    """Scan a block in row order, matching only ``owned`` vertices."""
    u, v, own = encode_vertices(keys, (block, "src"), (block, "dst"), (owned, "id"))
    known_free = np.zeros(2 * len(u), bool)
    known_free[own] = True
    return block.take(select_greedy_edges(u, v, known_free))


def augment_matching(left: np.ndarray, right: np.ndarray, mate: list[int]) -> None:
    """Swap augmenting paths into ``mate``, where -1 is free, until these edges offer no more."""
    order = np.argsort(left, kind="stable")
    starts = np.searchsorted(left[order], np.arange(len(mate) + 1)).tolist()
    onward, roots, tried = right[order].tolist(), np.unique(left).tolist(), 0
    while len(roots := [a for a in roots if mate[a] < 0]) != tried:
        tried = len(roots)
        parent = {}
        queue = [(a, a) for a in roots]
        for a, root in queue:
            for b in onward[starts[a] : starts[a + 1]] if mate[root] < 0 else ():
                if b in parent:
                    continue
                parent[b] = a
                if mate[b] < 0:
                    while b >= 0:
                        a = mate[b] = parent[b]
                        mate[a], b = b, mate[a]
                    break
                queue.append((mate[b], root))


def rematch_block(block: pa.Table, owned: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Renew ``taken`` so that a block of two-sided edges has the most pairs of ``owned`` vertices.

    A block that owns too few of its edges cannot tell who is scarce, and returns just its pairs.
    """
    u, v, own = encode_vertices(keys, (block, "src"), (block, "dst"), (owned, "id"))
    inner = np.isin(u, own) & np.isin(v, own)
    taken = block["taken"].to_numpy().copy()
    if inner.mean() < _MIN_OWNED_FRACTION:
        return block.filter(block["taken"])
    mate = np.full(2 * len(u), -1)
    free = np.zeros(2 * len(u), bool)
    free[own[~owned["matched"].to_numpy()]] = True
    rows = np.flatnonzero(free[u] & free[v])
    taken[rows[select_greedy_edges(u[rows], v[rows], free)]] = True
    mate[u[taken & inner]], mate[v[taken & inner]] = v[taken & inner], u[taken & inner]
    movable = free | (mate >= 0)
    flip = block["side"].to_numpy() == 1
    usable = movable[u] & movable[v]
    mates = mate.tolist()
    augment_matching(np.where(flip, v, u)[usable], np.where(flip, u, v)[usable], mates)
    taken = np.where(usable, np.array(mates)[u] == v, taken)
    return block.set_column(block.column_names.index("taken"), "taken", [taken])


def relax_block(block: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Carry the labels that some sources have along the arcs; return each target's best offer.

    An offer is the source's ``depth`` plus the arc's ``weight``, its ``tree``, and the source as
    ``parent``. The least one in that order is the best.
    """
    block = block.sort_by([(column, "ascending") for column in (*keys, "src")])
    u, v, vertices = build_local_graph(block, keys)
    weight = block["weight"].to_numpy()
    seeded = block["src_depth"].is_valid().to_numpy()
    depth = np.full(len(vertices), _UNREACHED)
    tree = np.zeros(len(vertices), np.int64)
    depth[u[seeded]] = block["src_depth"].drop_null()
    tree[u[seeded]] = block["src_tree"].drop_null()
    arc_count = np.bincount(u, minlength=len(vertices))
    first_arc = np.full(len(vertices), len(u))
    np.minimum.at(first_arc, u, np.arange(len(u)))

    def best_offers(arcs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        arcs = arcs[np.lexsort((tree[u[arcs]], depth[u[arcs]] + weight[arcs], v[arcs]))]
        arcs = arcs[np.diff(v[arcs], prepend=-1) != 0]
        return arcs, depth[u[arcs]] + weight[arcs], tree[u[arcs]]

    arcs = np.flatnonzero(seeded)
    while len(arcs):
        arcs, depths, trees = best_offers(arcs)
        better = (depths < depth[v[arcs]]) | (depths == depth[v[arcs]]) & (
            trees < tree[v[arcs]]
        )
        improved = v[arcs[better]]
        depth[improved], tree[improved], counts = (
            depths[better],
            trees[better],
            arc_count[improved],
        )
        shifts = first_arc[improved] - (counts.cumsum() - counts)
        arcs = np.arange(counts.sum()) + shifts.repeat(counts)
    arcs, depths, trees = best_offers(np.flatnonzero(depth[u] < _UNREACHED))
    offers = (
        vertices.take(v[arcs])
        .append_column("depth", [depths])
        .append_column("tree", [trees])
    )
    return offers.append_column("parent", block["src"].take(arcs))


def label_components(u: np.ndarray, v: np.ndarray, size: int) -> np.ndarray:
    """The smallest code in each vertex's component, by hooking and pointer jumping."""
    root = np.arange(size)
    while len(u):
        np.minimum.at(root, np.maximum(u, v), np.minimum(u, v))
        while not np.array_equal(jumped := root[root], root):
            root = jumped
        apart = root[u] != root[v]
        u, v = root[u[apart]], root[v[apart]]
    return root


def contract_block(block: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Point each vertex at the lowest-ranked vertex that the block connects it with.

    ``flip`` says that two vertices lie on opposite sides, in the input links and in the result.
    Sides come from the double cover, which has one copy of each vertex per side; ``odd`` marks the
    vertices whose two copies are connected, which happens exactly on an odd cycle.
    """
    u, v, vertices = build_local_graph(block, keys)
    rank = np.empty(vertices.num_rows, np.int64)
    rank[u], rank[v] = block["src_rank"].to_numpy(), block["dst_rank"].to_numpy()
    by_rank = np.argsort(rank)
    place = np.argsort(by_rank)
    near = 2 * place[u]
    far = 2 * place[v] + block["flip"].to_numpy()
    reached = label_components(
        np.concatenate([near, near ^ 1]), np.concatenate([far, far ^ 1]), 2 * len(rank)
    )
    own = reached[2 * place]
    other = reached[2 * place + 1]
    return (
        vertices.append_column("root", vertices["id"].take(by_rank[own // 2]))
        .append_column("flip", pa.array(own % 2 == 1))
        .append_column("odd", pa.array(own == other))
    )


def pack_neighbors(block: pa.Table, keys: Sequence[str], longest: int) -> pa.Table:
    """Gather the ``id`` values of each ``neighbor`` into lists ``ids`` of at most ``longest``."""
    (codes,) = encode_vertices(keys, (block, "neighbor"))
    order = np.argsort(codes, kind="stable")
    sizes = np.bincount(codes)
    places = np.arange(len(order)) - (sizes.cumsum() - sizes).repeat(sizes)
    starts = np.flatnonzero(places % longest == 0)
    ids = pa.ListArray.from_arrays(
        np.append(starts, len(order)), block["id"].to_numpy()[order]
    )
    return (
        block.select([*keys, "neighbor"]).take(order[starts]).append_column("ids", ids)
    )
