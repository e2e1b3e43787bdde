"""A cleaned graph that can be reused across the steps of a job."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from edgemate.operators.edges import (
    CANONICAL_EDGE_EXPRS,
    drop_null_endpoints,
    explode_endpoints,
    with_mates,
)
from edgemate.plans.joins import HotKeyCache, join_vertices, lookup
from edgemate.plans.members import filter_vertices
from edgemate.plans.scratch import (
    Releasable,
    SizedFrame,
    MaterializedFrame,
    materialize,
)


@dataclass(frozen=True)
class Graph(Releasable):
    """The distinct unordered pairs of an edge table, materialized once.

    ``pairs`` has ``src <= dst``, the number of ``copies`` of the pair, and ``forward``, which is true
    if any input row had the smaller id first. With ``keys`` it holds one graph per key.
    """

    pairs: SizedFrame
    edge_count: int
    keys: tuple[str, ...] = ()

    @classmethod
    def from_rows(cls, raw_edges: DataFrame, keys: Sequence[str] = ()) -> "Graph":
        """Build a graph from rows that may be duplicated, reversed, self-loops or missing an endpoint."""
        pairs = (
            drop_null_endpoints(raw_edges)
            .selectExpr(*keys, "bigint(src) AS src", "bigint(dst) AS dst")
            .selectExpr(*keys, *CANONICAL_EDGE_EXPRS, "src < dst AS forward")
            .groupBy(*keys, "src", "dst")
            .agg(expr("count(*) AS copies"), expr("bool_or(forward) AS forward"))
        )
        return cls._from_pairs(pairs, keys)

    @classmethod
    def _from_pairs(cls, pairs: DataFrame, keys: Sequence[str]) -> "Graph":
        materialized = materialize(pairs, edges="count_if(src < dst)")
        return cls(materialized, materialized.metrics["edges"], tuple(keys))

    @classmethod
    def from_simple(cls, edges: SizedFrame, keys: Sequence[str] = ()) -> "Graph":
        """Wrap edges that are already counted, deduplicated and have ``src < dst``."""
        pairs = edges.df.selectExpr(
            *keys, "src", "dst", "1L AS copies", "true AS forward"
        )
        return cls(replace(edges, df=pairs), edges.rows, tuple(keys))

    def release(self) -> None:
        self.pairs.release()
        if counts := vars(self).get("_vertex_counts"):
            counts.release()

    @property
    def spark(self) -> SparkSession:
        return self.pairs.df.sparkSession

    @cached_property
    def edges(self) -> SizedFrame:
        """The pairs eligible for matching: those with ``src < dst``, which excludes self-loops."""
        edges = self.pairs.df.filter("src < dst").select(*self.keys, "src", "dst")
        return SizedFrame(edges, self.edge_count)

    @cached_property
    def _vertex_counts(self) -> MaterializedFrame:
        return materialize(
            explode_endpoints(self.pairs.df, *self.keys, "copies")
            .groupBy(*self.keys, "id")
            .agg(
                expr("sum(copies) AS row_ends"),
                expr("count_if(id <> neighbor) AS degree"),
            )
        )

    @cached_property
    def row_degrees(self) -> SizedFrame:
        """Each vertex's ``degree`` in the raw rows, including duplicates and self-loops."""
        counts = self._vertex_counts
        return SizedFrame(
            counts.df.selectExpr(*self.keys, "id", "row_ends AS degree"), counts.rows
        )

    @cached_property
    def degrees(self) -> SizedFrame:
        """Each non-isolated vertex's ``degree``, as its number of distinct neighbors."""
        counts = self._vertex_counts
        return SizedFrame(counts.df.filter("degree > 0").drop("row_ends"), counts.rows)

    @property
    def vertices(self) -> DataFrame:
        """The vertices with at least one neighbor."""
        return self.degrees.df.drop("degree")

    def only(self, graph_keys: SizedFrame) -> "Graph":
        """Filter to the graphs listed in ``graph_keys``, reusing cached degrees if available."""
        filtered = Graph._from_pairs(
            lookup(self.pairs.df, graph_keys, self.keys, "semi"), self.keys
        )
        if counts := vars(self).get("_vertex_counts"):
            vars(filtered)["_vertex_counts"] = materialize(
                lookup(counts.df, graph_keys, self.keys, "semi")
            )
        return filtered

    def subgraph(self, edges: DataFrame) -> "Graph":
        """Build a subgraph from a subset of this graph's ``edges``."""
        return Graph.from_simple(
            materialize(edges.select(*self.keys, "src", "dst")), self.keys
        )

    def without(self, pairs: SizedFrame) -> "Graph":
        """Return the residual graph after removing the vertices matched in ``pairs``."""
        return self.subgraph(drop_matched(self.edges.df, pairs, self.keys))

    def mates(self, pairs: DataFrame, *carried: str) -> DataFrame:
        """Return every vertex with its ``mate`` in ``pairs`` and that pair's ``carried`` columns."""
        vertex_mates = with_mates(self.vertices, pairs, self.keys, *carried)
        return vertex_mates.select(*self.keys, "id", "mate", *carried)


def as_graph(edges: DataFrame | Graph) -> Graph:
    """Convert the edge rows of a single graph to a ``Graph``; return an existing one unchanged."""
    return edges if isinstance(edges, Graph) else Graph.from_rows(edges)


def contract_pairs(graph: Graph, pairs: SizedFrame) -> DataFrame:
    """Contract each pair into its smaller id; an edge's ``weight`` counts the edges merged into it."""
    keys = graph.keys
    id_mapping = SizedFrame(
        pairs.df.selectExpr(*keys, *CANONICAL_EDGE_EXPRS).toDF(*keys, "new", "id"),
        pairs.rows,
    )
    relabeled = join_vertices(graph.edges.df, id_mapping, keys, "left").selectExpr(
        *keys, "coalesce(src_new, src) AS src", "coalesce(dst_new, dst) AS dst"
    )
    contracted_edges = relabeled.filter("src <> dst").selectExpr(
        *keys, *CANONICAL_EDGE_EXPRS
    )
    return contracted_edges.groupBy(*keys, "src", "dst").agg(expr("count(*) AS weight"))


def drop_matched(
    edges: DataFrame,
    pairs: SizedFrame,
    keys: Sequence[str] = (),
    hot_keys: HotKeyCache | None = None,
) -> DataFrame:
    """Drop the edges incident to any vertex matched in ``pairs``."""
    matched_ids = pairs.df.selectExpr(*keys, "explode(array(src, dst)) AS id")
    return filter_vertices(
        edges, SizedFrame(matched_ids, 2 * pairs.rows), keys, "anti", hubs=hot_keys
    )
