"""Compute connected components and their bipartitions by iterative contraction.

Each level splits the edges into bounded-size blocks and contracts every block into stars. A vertex
that appears in several blocks connects their roots, and those connections become the next level's
edges. Roots are chosen at random, so long paths shrink geometrically regardless of their ids, and a
high-degree vertex has at most one row per block.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from edgemate import settings
from edgemate.functions import kernels
from edgemate.operators.edges import fill_missing_graph_counts
from edgemate.operators.graph import Graph
from edgemate.plans.blocks import (
    get_initial_block_size,
    fits_one_task,
    build_keyed_schema,
    map_blocks,
    sort_globally,
)
from edgemate.plans.joins import join_vertices, lookup, union_all
from edgemate.plans.scratch import (
    Releasable,
    SizedFrame,
    MaterializedFrame,
    materialize,
)

log = logging.getLogger(__name__)

_STAR_SCHEMA = "id BIGINT, root BIGINT, flip BOOLEAN, odd BOOLEAN"


@dataclass(frozen=True)
class Components(Releasable):
    """The connected components of a graph.

    ``members`` maps each vertex to an arbitrary ``root`` of its component, with ``flip`` set if the
    two are on opposite sides. ``summary`` has one row per root: the ``component`` (its smallest id),
    ``component_size``, whether it is ``bipartite``, and the number of ``flipped`` vertices.
    """

    members: SizedFrame
    summary: SizedFrame
    keys: tuple[str, ...]

    def release(self) -> None:
        self.members.release()
        self.summary.release()

    def labels(self) -> DataFrame:
        """Return each vertex's ``component``, ``component_size`` and ``side``.

        The smallest id is on side 0. The side is null in a component with an odd cycle.
        """
        return lookup(self.members.df, self.summary, [*self.keys, "root"]).selectExpr(
            *self.keys,
            "id",
            "component",
            "component_size",
            "if(bipartite, int(flip <> component_flip), NULL) AS side",
        )


def component_roots(edges: SizedFrame, keys: Sequence[str] = ()) -> MaterializedFrame:
    """Map each vertex ``id`` to the ``root`` that represents its component.

    ``flip`` is true if the two are on opposite sides, and ``odd`` if an odd cycle was detected at
    the vertex.
    """
    *lower_levels, members = _contract(edges, keys)
    for level in reversed(lower_levels):
        with level, members:
            resolved = join_vertices(
                level.df, members, keys, "left", ends=["root"]
            ).selectExpr(
                *keys,
                "id",
                "coalesce(root_root, root) AS root",
                "flip <> (root_flip IS TRUE) AS flip",
                "odd OR root_odd IS TRUE AS odd",
            )
            members = materialize(resolved)
    return members


def find_components(edges: SizedFrame, keys: Sequence[str] = ()) -> Components:
    """Find the connected components of deduplicated pairs. A self-loop only adds its vertex."""
    members = component_roots(edges, keys)
    summary = members.df.groupBy(*keys, "root").agg(
        expr("min(id) AS component"),
        expr("min_by(flip, id) AS component_flip"),
        expr("count(*) AS component_size"),
        expr("count_if(flip) AS flipped"),
        expr("NOT bool_or(odd) AS bipartite"),
    )
    return Components(
        replace(members, df=members.df.drop("odd")), materialize(summary), tuple(keys)
    )


def _contract(edges: SizedFrame, keys: Sequence[str]) -> list[MaterializedFrame]:
    """Contract the graph and return the vertex-to-root mapping for each level."""
    level_edges = SizedFrame(
        edges.df.selectExpr(*keys, "src", "dst", "src <> dst AS flip"), edges.rows
    )
    block_size = get_initial_block_size(level_edges)
    levels = []
    while level_edges.rows or not levels:
        if levels and fits_one_task(level_edges):
            levels.append(
                materialize(
                    _compute_block_stars(
                        level_edges.df.coalesce(1), keys, len(levels), level_edges.rows
                    )
                )
            )
            break
        stars = _merge_stars(level_edges.df, keys, len(levels), block_size)
        level_edges.release()
        parents = stars.df.filter("is_parent").select(
            *keys, "id", "root", "flip", "odd"
        )
        levels.append(replace(stars, df=parents, rows=stars.metrics["vertices"]))
        # Propagate an odd cycle to the next level as a self-loop on the root with ``flip`` set.
        root_edges_expr = "stack(2, parent, root, flip <> parent_flip, root, root, odd) AS (src, dst, flip)"
        root_edges = stars.df.filter("NOT is_parent").selectExpr(*keys, root_edges_expr)
        level_edges = materialize(root_edges.filter("src <> dst OR flip").distinct())
        block_size = settings.task_rows(edges.df.sparkSession)
        log.info("contraction level %d left %d links", len(levels), level_edges.rows)
    return levels


def _compute_block_stars(
    edges: DataFrame, keys: Sequence[str], level: int, block_size: int
) -> DataFrame:
    rank_exprs = (
        f"xxhash64({level}, {endpoint}) AS {endpoint}_rank"
        for endpoint in ("src", "dst")
    )
    kernel = partial(kernels.contract_block, keys=keys)
    schema = build_keyed_schema(edges, keys, _STAR_SCHEMA)
    return map_blocks(edges.selectExpr("*", *rank_exprs), kernel, schema, block_size)


def _merge_stars(
    edges: DataFrame, keys: Sequence[str], level: int, block_size: int
) -> MaterializedFrame:
    """Return each vertex's root per block, with the lowest-ranked of those roots as its ``parent``."""
    # Sort on all columns so that a retried task produces the same block boundaries.
    stars = _compute_block_stars(
        sort_globally(edges, edges.columns), keys, level, block_size
    )
    window_spec = f"PARTITION BY {', '.join(['id', *keys])} ORDER BY rank, root, flip"
    running_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    )
    merged = stars.withColumn("rank", expr(f"xxhash64({level}, root)")).selectExpr(
        "*",
        f"first(root) {running_window} AS parent",
        f"first(flip) {running_window} AS parent_flip",
        f"row_number() {running_window} = 1 AS is_parent",
    )
    return materialize(merged.drop("rank"), vertices="count_if(is_parent)")


def odd_cycle_witnesses(edges: SizedFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return a ``witnesses`` count per graph, positive if and only if it has an odd cycle."""
    all_levels = union_all([level.df for level in _contract(edges, keys)])
    return all_levels.groupBy(*keys).agg(expr("count_if(odd) AS witnesses"))


def connected_components(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Each vertex's ``component`` (the smallest id it reaches) and ``component_size``."""
    return (
        find_components(Graph.from_rows(edges, keys).pairs, keys).labels().drop("side")
    )


def bipartite_sides(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each vertex's ``component`` and bipartition ``side``, ignoring self-loops."""
    components = find_components(Graph.from_rows(edges, keys).edges, keys)
    return components.labels().drop("component_size")


def is_bipartite(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Check whether each graph is bipartite (has no odd cycle), ignoring self-loops."""
    witnesses = odd_cycle_witnesses(Graph.from_rows(edges, keys).edges, keys)
    return fill_missing_graph_counts(witnesses, edges, keys).selectExpr(
        *keys, "witnesses = 0 AS bipartite"
    )


def component_matching_bound(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute two upper bounds on the matching size of each graph.

    ``half_bound`` is half the vertex count. ``component_bound`` sums the smaller side of each
    bipartite component and half of each non-bipartite one, so it is also tight for unbalanced graphs.
    """
    summary = find_components(Graph.from_rows(edges, keys).edges, keys).summary.df
    bound_expr = (
        "if(bipartite, least(flipped, component_size - flipped), component_size DIV 2)"
    )
    bounds = summary.groupBy(*keys).agg(
        expr("count(*) AS components"),
        expr("count_if(bipartite) AS bipartite_components"),
        expr("sum(component_size) DIV 2 AS half_bound"),
        expr(f"sum({bound_expr}) AS component_bound"),
    )
    return fill_missing_graph_counts(bounds, edges, keys)
