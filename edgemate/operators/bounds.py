"""A provable upper bound on matching size, computed in two passes over the edges with no search.

The bound comes from a fractional vertex cover scaled by two: each vertex has weight 0, 1 or 2, and
each edge's endpoint weights sum to at least 2. Matched pairs are vertex-disjoint, so the matching
size is at most half the total weight. Any vertex ranking gives such a cover: an edge requires
weight 2 on its higher-ranked endpoint, or 1 on each endpoint in a tie.
"""

from pyspark.sql import functions as F

from edgemate.operators.edges import with_mates
from edgemate.operators.graph import Graph
from edgemate.operators.neighbors import from_neighbors, neighbor_lists
from edgemate.plans.joins import prepare_lookup_table
from edgemate.plans.scratch import SizedFrame, MaterializedFrame, materialize

# Ranking heuristics that prioritize bottleneck vertices, which many others depend on for a match.
_RANK_AGGREGATES = {
    "neighbors": "count(*)",
    "leaves": "count_if(neighbor_leaf)",
    "free": "count_if(neighbor_free)",
}


def matching_upper_bound(
    graph: Graph, pairs: SizedFrame, adjacency: SizedFrame | None = None
) -> MaterializedFrame:
    """Compute the ``upper_bound`` for each graph with edges, capped at half its vertex count.

    The bound is valid for any matching ``pairs``, but a larger one tends to tighten it because its
    unmatched vertices identify the bottlenecks. Pass precomputed ``neighbor_lists`` as
    ``adjacency`` to reuse them; only the graphs they cover are included in the result.
    """
    if adjacency is None:
        with neighbor_lists(graph) as computed_adjacency:
            return matching_upper_bound(graph, pairs, computed_adjacency)
    keys = graph.keys
    vertex_keys = ["id", *graph.keys]
    states = with_mates(graph.degrees.df, pairs.df, keys).selectExpr(
        *vertex_keys, "degree = 1 AS leaf", "mate IS NULL AS free"
    )
    with prepare_lookup_table(states, graph.degrees.rows) as state_lookup:
        by_vertex = from_neighbors(adjacency, state_lookup, keys).groupBy(*vertex_keys)
        ranks = materialize(
            by_vertex.agg(
                *(F.expr(expr).alias(name) for name, expr in _RANK_AGGREGATES.items())
            )
        )
    with ranks:
        # A vertex's cover weight is determined by the edge to its lowest-ranked neighbour.
        min_rank_exprs = (
            F.expr(f"min(neighbor_{name}) AS lowest_{name}")
            for name in _RANK_AGGREGATES
        )
        by_vertex = (
            from_neighbors(adjacency, ranks, keys)
            .groupBy(*vertex_keys)
            .agg(*min_rank_exprs)
        )
        weight_exprs = (
            f"1 + int(sign({name} - lowest_{name})) AS {name}"
            for name in _RANK_AGGREGATES
        )
        cover_weights = by_vertex.join(ranks.df, vertex_keys).selectExpr(
            *keys, *weight_exprs
        )
        totals = ", ".join(f"sum({name})" for name in _RANK_AGGREGATES)
        bound = F.expr(f"least(count(*), {totals}) DIV 2 AS upper_bound")
        return materialize(cover_weights.groupBy(*keys).agg(bound))
