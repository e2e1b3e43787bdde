"""Multi-stage and constrained matching algorithms."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from edgemate.functions.draws import DEFAULT_SEED
from edgemate.operators.edges import remove_vertices, with_mates
from edgemate.operators.graph import Graph, as_graph
from edgemate.operators.greedy import greedy_matching
from edgemate.operators.luby import luby_matching
from edgemate.plans.joins import join_vertices
from edgemate.plans.scratch import SizedFrame, materialize


def extend_matching(graph: Graph, pairs: SizedFrame) -> SizedFrame:
    """Extend a matching, low degree first, until it is maximal; ``kept`` flags the input pairs."""
    extension = greedy_matching(graph.without(pairs))
    columns = (*graph.keys, "src", "dst")
    all_pairs = pairs.df.selectExpr(*columns, "true AS kept").unionByName(
        extension.pairs.selectExpr(*columns, "false AS kept")
    )
    return SizedFrame(all_pairs, pairs.rows + extension.size)


def luby_then_greedy(
    edges: DataFrame | Graph, reduction_factor: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Reduce the edge count by ``reduction_factor`` with Luby rounds, then match low degree first.

    Returns each vertex's ``mate`` and ``matched_round``, which is 0 for the greedy stage.
    """
    graph = as_graph(edges)
    luby_result = luby_matching(
        graph, math.inf, seed, spare_edges=graph.edge_count // reduction_factor
    )
    greedy_result = greedy_matching(
        Graph.from_simple(luby_result.remaining, graph.keys), seed
    )
    greedy_pairs = greedy_result.pairs.selectExpr(
        *graph.keys, "src", "dst", "0 AS matched_round"
    )
    return graph.mates(luby_result.pairs.unionByName(greedy_pairs), "matched_round")


def match_unblocked_vertices(edges: DataFrame, blocked: DataFrame) -> DataFrame:
    """Return each vertex's ``degree`` and greedy ``mate`` after removing the ``blocked`` ids."""
    graph = Graph.from_rows(remove_vertices(edges, blocked))
    return with_mates(graph.row_degrees.df, greedy_matching(graph).pairs)


def get_min_cluster_ids(clusters: DataFrame) -> DataFrame:
    """Return the smallest non-null ``cluster_id`` for each labelled ``id``."""
    labelled = clusters.filter("cluster_id IS NOT NULL")
    return labelled.groupBy("id").agg(expr("min(cluster_id) AS cluster_id"))


def cluster_first_matching(edges: DataFrame, clusters: DataFrame) -> DataFrame:
    """Match within clusters first, then across them. Returns ``id, cluster_id, mate``."""
    graph = Graph.from_rows(edges)
    labels = materialize(get_min_cluster_ids(clusters))
    intra_cluster_edges = join_vertices(graph.edges.df, labels).filter(
        "src_cluster_id = dst_cluster_id"
    )
    intra_cluster_matching = greedy_matching(graph.subgraph(intra_cluster_edges))
    mates = graph.mates(extend_matching(graph, intra_cluster_matching.sized).df)
    return mates.join(labels.df, "id", "left").select("id", "cluster_id", "mate")
