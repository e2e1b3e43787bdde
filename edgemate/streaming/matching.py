"""Matchings maintained incrementally from a stream of edge changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from edgemate.jobs.graph_tables import EDGE_COLUMNS, IncrementalGraphTable
from edgemate.operators.edges import CANONICAL_EDGE_EXPRS, explode_endpoints, vertices
from edgemate.operators.graph import Graph
from edgemate.operators.greedy import greedy_matching, ordered_matching
from edgemate.plans.joins import join_vertices, prepare_lookup_table
from edgemate.plans.members import filter_vertices
from edgemate.plans.scratch import SizedFrame, materialize
from edgemate.sources.versioned import VersionedTable
from edgemate.streaming.job import StreamJob


def _build_vertex_lookup(edges: SizedFrame) -> SizedFrame:
    return prepare_lookup_table(vertices(edges.df), 2 * edges.rows)


class FirstFitMatching(StreamJob):
    """Online matching: permanently accept an added edge if both endpoints are unmatched.

    Batches must be in arrival order. The ``accepted`` table has one row per matched vertex.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "id BIGINT, event_id BIGINT, src BIGINT, dst BIGINT"
        self.accepted = VersionedTable(
            spark, f"{folder}/accepted", schema, ["id"], append_only=True
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter("kind = 'add' AND src <> dst").select(
            "arrived_ts", "event_id", *EDGE_COLUMNS
        )

    def apply(self, batch: SizedFrame, version: int) -> None:
        vertex_ids = _build_vertex_lookup(batch)
        matched_ids = SizedFrame(
            self.accepted.read_keys(vertex_ids, version).select("id"), vertex_ids.rows
        )
        candidates = SizedFrame(
            join_vertices(batch.df, matched_ids, how="anti"), batch.rows
        )
        matching = ordered_matching(
            candidates, ["arrived_ts", "event_id"], (), "event_id"
        )
        self.accepted.upsert(
            version,
            SizedFrame(
                explode_endpoints(matching.pairs, "event_id", *EDGE_COLUMNS),
                2 * matching.size,
            ),
        )

    def pairs(self) -> DataFrame:
        """Return the accepted edges as ``event_id, src, dst``, in their original orientation."""
        return self.accepted.read().filter("id = src").drop("id")


class MaintainedMatching(StreamJob):
    """Maintain the ``mates`` table: a matching that is valid and maximal after every batch.

    A pair is unmatched only when its edge is removed. Only new edges and edges incident to newly
    unmatched vertices can then have two unmatched endpoints, so only those are candidates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.graph = IncrementalGraphTable(spark, f"{folder}/graph")
        self.mates = VersionedTable(
            spark, f"{folder}/mates", "id BIGINT, mate BIGINT", ["id"]
        )
        schema = "id BIGINT, neighbor BIGINT, present BOOLEAN"
        key = ["id", "neighbor"]
        self._neighbors = VersionedTable(
            spark, f"{folder}/neighbors", schema, key, lookup_by=["id"]
        )

    def start_from(self, edges_df: DataFrame) -> None:
        """Store the initial graph and its greedy matching, unless already initialized."""
        self.graph.start_from(edges_df)
        if not self.mates.next_version():
            edges = SizedFrame(self.graph.edges(), self.graph.edges().count())
            self._neighbors.upsert(
                0,
                SizedFrame(
                    explode_endpoints(edges.df, "true AS present"), 2 * edges.rows
                ),
            )
            matching = greedy_matching(Graph.from_simple(edges))
            self.mates.upsert(
                0,
                SizedFrame(
                    explode_endpoints(matching.pairs, other="mate"), 2 * matching.size
                ),
            )

    def apply(self, batch: SizedFrame, version: int) -> None:
        self.graph.merge(version, batch)
        changes_df = self.graph.flips(version)
        self._neighbors.upsert(
            version,
            SizedFrame(explode_endpoints(changes_df, "present"), 2 * batch.rows),
        )
        removed_df = explode_endpoints(changes_df.filter("NOT present"), other="mate")
        affected_df = self.mates.read_keys(
            _build_vertex_lookup(SizedFrame(changes_df, batch.rows)), version
        )
        newly_unmatched = materialize(
            affected_df.join(removed_df, ["id", "mate"], "semi")
        )
        candidates = materialize(
            self._edges_at(newly_unmatched, version)
            .union(changes_df.filter("present"))
            .distinct()
        )
        matched_df = (
            self.mates.read_keys(_build_vertex_lookup(candidates), version)
            .filter("mate IS NOT NULL")
            .join(newly_unmatched.df, "id", "anti")
        )
        matched_ids = prepare_lookup_table(matched_df.select("id"), 2 * candidates.rows)
        eligible_df = filter_vertices(candidates.df, matched_ids, (), "anti")
        new_matches = ordered_matching(
            SizedFrame(eligible_df, candidates.rows),
            ["xxhash64(src, dst)", *EDGE_COLUMNS],
        )
        null_mates_df = newly_unmatched.df.selectExpr("id", "NULL AS mate")
        updates_df = explode_endpoints(new_matches.pairs, other="mate").union(
            null_mates_df
        )
        updates_df = updates_df.groupBy("id").agg(expr("max(mate) AS mate"))
        self.mates.upsert(
            version, SizedFrame(updates_df, 2 * new_matches.size + newly_unmatched.rows)
        )

    def _edges_at(self, vertex_ids: SizedFrame, version: int) -> DataFrame:
        """Return the edges incident to ``vertex_ids`` that are present after ``version``."""
        neighbors_df = self._neighbors.read_keys(vertex_ids, version + 1)
        return (
            neighbors_df.filter("present")
            .toDF(*EDGE_COLUMNS, "present")
            .selectExpr(*CANONICAL_EDGE_EXPRS, "present")
        )

    def current(self) -> DataFrame:
        """Return every non-isolated vertex with its ``mate``, which is null if unmatched."""
        return vertices(self.graph.edges()).join(self.mates.read(), "id", "left")
