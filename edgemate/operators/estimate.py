"""Estimate the size of a random-proposal matching from its first rounds and the residual degrees.

Two rounds run on the raw rows with cheap hash-based priorities. They resolve the small and sparse
regions, where degrees are a poor predictor. The rest is estimated as a fractional matching: every
edge starts with weight one and is normalized twice by the larger total weight of its endpoints.
This is exact for stars, regular graphs and unbalanced complete bipartite graphs. More rounds run
as long as the second normalization changes the estimate significantly.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

from edgemate.operators.edges import (
    CANONICAL_EDGE_EXPRS,
    explode_endpoints,
    fill_missing_graph_counts,
)
from edgemate.operators.graph import drop_matched
from edgemate.operators.proposals import mutual_pairs
from edgemate.plans.joins import join_vertices, prepare_lookup_table, union_all
from edgemate.plans.scratch import SizedFrame, MaterializedFrame, materialize

_ROUNDS_PER_CHECK = 2
# An estimate has converged once the second normalization changes it by at most this relative
# tolerance plus this absolute tolerance, in pairs.
_DOUBT_SHARE, _DOUBT_PAIRS = 0.04, 2


def estimate_matching_size(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each graph's expected number of pairs as ``size_estimate``, within a few percent."""
    remaining = edges.filter("src <> dst").selectExpr(*keys, *CANONICAL_EDGE_EXPRS)
    matchings = []
    residual = None
    for round_no in itertools.count(1):
        matchings.append(materialize(_run_approximate_round(remaining, keys, round_no)))
        remaining = drop_matched(remaining, matchings[-1], keys)
        if round_no % _ROUNDS_PER_CHECK:
            continue
        previous = residual
        residual = materialize(remaining.distinct())
        if previous:
            previous.release()
        remaining = residual.df
        estimates = _extrapolate(
            union_all([pairs.df for pairs in matchings]), residual, keys
        )
        if not estimates.metrics["doubtful"]:
            break
        estimates.release()
    for frame in (residual, *matchings):
        frame.release()
    return fill_missing_graph_counts(
        estimates.df.select(*keys, "size_estimate"), edges, keys
    )


def _run_approximate_round(
    edges: DataFrame, keys: Sequence[str], round_no: int
) -> DataFrame:
    """Run one proposal round with hash-based priorities, breaking ties arbitrarily.

    Duplicate edges get the same priority, so the input does not need to be deduplicated.
    """
    endpoints = explode_endpoints(
        edges.withColumn("draw", xxhash64(lit(round_no), "src", "dst")), "*"
    )
    proposals = endpoints.groupBy(*keys, "id").agg(
        expr("max_by(neighbor, draw) AS neighbor")
    )
    return mutual_pairs(proposals, keys)


def _extrapolate(
    pairs: DataFrame, residual: SizedFrame, keys: Sequence[str]
) -> MaterializedFrame:
    def sum_vertex_weights(weighted_edges: DataFrame) -> SizedFrame:
        by_vertex = explode_endpoints(weighted_edges, *keys, "weight").groupBy(
            *keys, "id"
        )
        return prepare_lookup_table(
            by_vertex.agg(expr("sum(weight) AS total")), 2 * residual.rows
        )

    def normalize(weighted_edges: DataFrame, vertex_totals: SizedFrame) -> DataFrame:
        weight_expr = "weight / greatest(src_total, dst_total) AS weight"
        joined = join_vertices(weighted_edges, vertex_totals, keys)
        return joined.selectExpr(*residual.df.columns, "weight AS before", weight_expr)

    unit_edges = residual.df.withColumn("weight", lit(1.0))
    with sum_vertex_weights(unit_edges) as degrees, sum_vertex_weights(
        first_pass := normalize(unit_edges, degrees)
    ) as loads:
        contributions = union_all(
            [pairs.withColumn("weight", lit(1.0)), normalize(first_pass, loads)], True
        )
        estimates = contributions.groupBy(*keys).agg(
            expr("floor(round(sum(weight), 3)) AS size_estimate"),
            expr("sum(weight - before) AS doubt"),
        )
        tolerance_expr = f"{_DOUBT_SHARE} * size_estimate + {_DOUBT_PAIRS}"
        return materialize(estimates, doubtful=f"count_if(doubt > {tolerance_expr})")
