"""Validation of pair lists against a graph.

A table of pairs may hold multiple lists, identified by ``keys``; each is validated against the same
graph. The individual checks return the violating rows, so an empty result means the check passed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from edgemate.operators.edges import (
    drop_null_endpoints,
    degrees,
    distinct_pairs,
    pair_counts,
    prefilter_edges_for_join,
    remove_vertices,
    simple_edges,
    vertices,
)
from edgemate.plans.joins import union_all

OK = "ok"
VIOLATION_COUNT_COLUMNS = (
    "null_rows",
    "pair_rows",
    "duplicate_pairs",
    "foreign_pairs",
    "shared_vertices",
)


def duplicate_edges(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each list's duplicate pairs, ignoring direction, with their count as ``copies``."""
    return pair_counts(drop_null_endpoints(pairs), keys).filter("copies > 1")


def foreign_edges(
    edges: DataFrame, pairs: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each list's distinct pairs that are not edges of the graph in either direction."""
    graph_edges = prefilter_edges_for_join(edges, pairs)
    unknown_pairs = distinct_pairs(pairs, keys).join(
        graph_edges, ["src", "dst"], "anti"
    )
    return unknown_pairs.select(*keys, "src", "dst")


def overmatched_vertices(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the vertices that occur more than once in a list, with their count as ``degree``."""
    return degrees(pairs, keys).filter("degree > 1")


def uncovered_edges(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the distinct edges with neither endpoint in ``pairs``, treated as a single list.

    A matching is maximal if there are none.
    """
    return simple_edges(remove_vertices(edges, vertices(pairs)))


def count_violations(
    edges: DataFrame, pairs: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Count each list's rows and violations per check, returned as ``VIOLATION_COUNT_COLUMNS``."""
    graph_edges = prefilter_edges_for_join(edges, pairs).withColumn("known", lit(True))
    pair_stats = pair_counts(pairs, keys).join(graph_edges, ["src", "dst"], "left")
    return (
        union_all([pair_stats, overmatched_vertices(pairs, keys)], fill_missing=True)
        .groupBy(*keys)
        .agg(
            expr("coalesce(sum(if(src IS NULL, copies, 0)), 0) AS null_rows"),
            expr("coalesce(sum(if(src IS NULL, 0, copies)), 0) AS pair_rows"),
            expr("count_if(src IS NOT NULL AND copies > 1) AS duplicate_pairs"),
            expr("count_if(src IS NOT NULL AND known IS NULL) AS foreign_pairs"),
            expr("count(id) AS shared_vertices"),
        )
    )


def verify_matching(
    edges: DataFrame, pairs: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Validate each list, returning ``valid``, the first failed check as ``reason``, and ``size``.

    Maximality is not required, so an empty list is valid.
    """
    reason = f"""
        CASE WHEN null_rows > 0 THEN 'missing_end'
             WHEN duplicate_pairs > 0 THEN 'duplicate_edge'
             WHEN foreign_pairs > 0 THEN 'not_in_graph'
             WHEN shared_vertices > 0 THEN 'shared_vertex'
             ELSE '{OK}' END"""
    return count_violations(edges, pairs, keys).selectExpr(
        *keys,
        f"{reason} = '{OK}' AS valid",
        f"{reason} AS reason",
        "null_rows + pair_rows AS size",
    )


def matching_quality(
    edges: DataFrame, pairs: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compare each list's distinct pair count with the upper bound of half the graph's vertices."""
    vertex_count = vertices(edges).agg(expr("count(*)")).scalar()
    return (
        pair_counts(pairs, keys)
        .groupBy(*keys)
        .agg(expr("count(src) AS size"))
        .withColumn("vertices", vertex_count)
        .selectExpr(
            *keys,
            "size",
            "vertices DIV 2 AS upper_bound",
            "try_divide(size, vertices DIV 2) AS ratio",
            "2 * size = vertices AS perfect",
        )
    )
