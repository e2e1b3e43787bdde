"""Matching augmentation using augmenting paths of length three."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from edgemate.operators.edges import CANONICAL_EDGE_EXPRS, explode_endpoints
from edgemate.operators.graph import Graph
from edgemate.operators.proposals import resolve_bid_conflicts
from edgemate.operators.staged import extend_matching
from edgemate.plans.joins import broadcast_if_small, join_vertices
from edgemate.plans.scratch import SizedFrame, materialize


def augment_short_paths(graph: Graph, pairs: SizedFrame) -> SizedFrame:
    """Augment a matching until no augmenting path of length one or three remains.

    The result is at least two thirds the size of a maximum matching. Once the matching is maximal,
    only edges between a matched and a free vertex matter, and augmenting only shrinks that set.
    """
    keys = graph.keys
    pair_keys = [*graph.keys, "src", "dst"]
    maximal = extend_matching(graph, pairs)
    mates = SizedFrame(
        explode_endpoints(maximal.df, *keys, other="mate"), 2 * maximal.rows
    )
    frontier = materialize(
        join_vertices(graph.edges.df, mates, keys, "left")
        .filter("src_mate IS NULL OR dst_mate IS NULL")
        .selectExpr(
            *keys,
            "if(src_mate IS NULL, src, dst) AS free",
            "if(src_mate IS NULL, dst, src) AS id",
            "coalesce(src_mate, dst_mate) AS mate",
        )
        .selectExpr(
            *keys, "least(id, mate) AS src", "greatest(id, mate) AS dst", "id", "free"
        )
    )
    paths = SizedFrame(_find_augmenting_candidates(frontier.df, keys, 0).limit(0), 0)
    for round_no in itertools.count(1):
        with frontier, materialize(
            _find_augmenting_candidates(frontier.df, keys, round_no)
        ) as candidates:
            priority = f"xxhash64({round_no}, src)"
            accepted = resolve_bid_conflicts(
                candidates.df, keys, ("for_src", "for_dst"), priority
            )
            with paths as previous_paths:
                paths = materialize(previous_paths.df.unionByName(accepted))
            if paths.rows == previous_paths.rows + candidates.rows:
                break
            candidate_ids = SizedFrame(
                candidates.df.selectExpr(*keys, "src AS id"), candidates.rows
            )
            used_ids = paths.df.selectExpr(
                *keys, "explode(array(src, for_src, for_dst)) AS id"
            )
            remaining = join_vertices(frontier.df, candidate_ids, keys, "semi", ["src"])
            frontier = materialize(
                join_vertices(
                    remaining,
                    SizedFrame(used_ids, 3 * paths.rows),
                    keys,
                    "anti",
                    ["src", "free"],
                )
            )
    added = paths.df.selectExpr(
        *keys, "stack(2, src, for_src, dst, for_dst) AS (src, dst)"
    )
    retained = maximal.df.select(*pair_keys).join(
        broadcast_if_small(paths), pair_keys, "anti"
    )
    return SizedFrame(
        retained.union(added.selectExpr(*keys, *CANONICAL_EDGE_EXPRS)),
        maximal.rows + paths.rows,
    )


def _find_augmenting_candidates(
    frontier: DataFrame, keys: Sequence[str], round_no: int
) -> DataFrame:
    """Pick distinct free neighbours ``for_src`` and ``for_dst`` for each pair that has them."""
    sort_key = f"struct(xxhash64({round_no}, id, free), free)"
    agg_exprs = (
        expr(f"{agg}(if(id = {endpoint}, {sort_key}, NULL)).free AS {endpoint}_{agg}")
        for endpoint in ("src", "dst")
        for agg in ("min", "max")
    )
    return (
        frontier.groupBy(*keys, "src", "dst")
        .agg(*agg_exprs)
        .withColumn("for_src", expr("if(src_min = dst_min, src_max, src_min)"))
        .withColumn("for_dst", expr("if(dst_min = for_src, dst_max, dst_min)"))
        .filter("for_src <> for_dst")
        .select(*keys, "src", "dst", "for_src", "for_dst")
    )
