"""Edmonds' blossom algorithm (1965), an exact single-machine reference for the tests."""

_UNMATCHED = -1


def maximum_matching(adjacency: dict) -> dict:
    """Return a maximum matching as a map from each vertex to its mate, or None if unmatched."""
    ids = list(adjacency)
    index = {vertex: i for i, vertex in enumerate(ids)}
    neighbors = [[index[neighbor] for neighbor in adjacency[vertex]] for vertex in ids]
    mate, excluded = [_UNMATCHED] * len(ids), {}
    for root in sorted(range(len(ids)), key=lambda vertex: len(neighbors[vertex])):
        if mate[root] == _UNMATCHED:
            excluded |= _augment(root, neighbors, mate, excluded)
    return {ids[i]: None if j == _UNMATCHED else ids[j] for i, j in enumerate(mate)}


def _augment(
    root: int, neighbors: list[list[int]], mate: list[int], excluded: dict[int, bool]
) -> dict[int, bool]:
    """Match ``root`` along an augmenting path, or return its alternating tree if there is none.

    The tree maps each vertex to whether it is inner. No later augmenting path can enter it.
    """
    is_inner, predecessor, blossom_parent, queue = {root: False}, {}, {}, [root]

    def find_base(vertex: int) -> int:
        while (parent := blossom_parent.get(vertex, vertex)) != vertex:
            blossom_parent[vertex] = vertex = blossom_parent.get(parent, parent)
        return vertex

    def find_lowest_common_ancestor(a: int | None, b: int | None) -> int:
        seen = set()
        while a is None or find_base(a) not in seen:
            if a is not None:
                seen.add(a := find_base(a))
                a = predecessor.get(mate[a])
            a, b = b, a
        return find_base(a)

    def contract(vertex: int, neighbor: int, base: int) -> list[int]:
        """Mark one side of a blossom as outer, reachable via the edge that closed the odd cycle."""
        members = []
        while find_base(vertex) != base:
            predecessor[vertex], neighbor = neighbor, mate[vertex]
            members += [find_base(vertex), find_base(neighbor)]
            if is_inner[neighbor]:
                is_inner[neighbor] = False
                queue.append(neighbor)
            vertex = predecessor[neighbor]
        return members

    for u in queue:
        for v in neighbors[u]:
            if v in excluded or is_inner.get(v):
                continue
            if v in is_inner:
                if find_base(u) != find_base(v):
                    base = find_lowest_common_ancestor(u, v)
                    blossom_parent |= dict.fromkeys(
                        contract(u, v, base) + contract(v, u, base), base
                    )
                continue
            predecessor[v] = u
            if mate[v] == _UNMATCHED:
                while v != _UNMATCHED:
                    u = predecessor[v]
                    mate[v], mate[u], v = u, v, mate[u]
                return {}
            is_inner[v], is_inner[mate[v]] = True, False
            queue.append(mate[v])
    return is_inner
