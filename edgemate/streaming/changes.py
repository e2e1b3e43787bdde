"""Tables maintained from a stream of edge changes. Late-arriving changes are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from edgemate.jobs.graph_tables import EDGE_COLUMNS, IncrementalGraphTable
from edgemate.operators.changes import CHANGE_STRUCT_SQL, filter_valid_changes
from edgemate.operators.edges import degrees, explode_endpoints
from edgemate.plans.scratch import SizedFrame
from edgemate.sources.versioned import VersionedTable
from edgemate.streaming.job import StreamJob, deduplicate_stream

_MICROS_PER_DAY = 86_400_000_000


class EdgeState(StreamJob):
    """Maintain the ``state`` table: the latest change and the number of ``changes`` per edge."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "src BIGINT, dst BIGINT, event_ts TIMESTAMP, event_id BIGINT, present BOOLEAN, "
            "changes BIGINT"
        )
        self.state = VersionedTable(spark, f"{folder}/state", schema, EDGE_COLUMNS)

    def prepare(self, stream: DataFrame) -> DataFrame:
        events_df = filter_valid_changes(stream).select(
            *EDGE_COLUMNS, "event_id", "event_ts", "kind"
        )
        return deduplicate_stream(events_df)

    def apply(self, batch: SizedFrame, version: int) -> None:
        stored_fields = (
            "old_event_ts AS event_ts, old_event_id AS event_id, old_present AS present"
        )
        updates_df = batch.df.groupBy(*EDGE_COLUMNS).agg(
            expr(f"max({CHANGE_STRUCT_SQL}) AS decision"), expr("count(*) AS changes")
        )
        merged_df = self.state.beside_stored(
            SizedFrame(updates_df, batch.rows), version
        ).selectExpr(
            *EDGE_COLUMNS,
            f"greatest(decision, struct({stored_fields})) AS decision",
            "changes + coalesce(old_changes, 0) AS changes",
        )
        self.state.upsert(
            version,
            SizedFrame(
                merged_df.select(*EDGE_COLUMNS, "decision.*", "changes"), batch.rows
            ),
        )


class LiveDegrees(StreamJob):
    """Maintain the ``degrees`` table from each batch's net edge additions and removals."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.graph = IncrementalGraphTable(spark, f"{folder}/graph")
        self.degrees = VersionedTable(
            spark, f"{folder}/degrees", "id BIGINT, degree BIGINT", ["id"]
        )

    def start_from(self, edges_df: DataFrame) -> None:
        """Store the initial graph and its degrees, unless already initialized."""
        self.graph.start_from(edges_df)
        self.degrees.upsert(
            0, SizedFrame(degrees(self.graph.edges()), 2 * edges_df.count())
        )

    def apply(self, batch: SizedFrame, version: int) -> None:
        self.graph.merge(version, batch)
        deltas_df = self.graph.flips(version).selectExpr(
            *EDGE_COLUMNS, "if(present, 1, -1) AS step"
        )
        zero_deltas_df = filter_valid_changes(batch.df).selectExpr(
            *EDGE_COLUMNS, "0 AS step"
        )
        by_vertex = explode_endpoints(deltas_df.union(zero_deltas_df), "step").groupBy(
            "id"
        )
        self.degrees.add(
            version,
            SizedFrame(by_vertex.agg(expr("sum(step) AS degree")), 2 * batch.rows),
        )


class DailyChanges(StreamJob):
    """Maintain the ``days`` table: change and distinct vertex counts per UTC event date.

    A late-arriving change updates the row for its event date.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "event_day DATE, adds BIGINT, removes BIGINT, vertices BIGINT, late_changes BIGINT"
        self.days = VersionedTable(spark, f"{folder}/days", schema, ["event_day"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Epoch arithmetic makes both the date and the delay independent of the session time zone.
        event_micros = "unix_micros(event_ts)"
        epoch_day = f"({event_micros} - pmod({event_micros}, {_MICROS_PER_DAY})) DIV {_MICROS_PER_DAY}"
        is_late = f"unix_micros(arrived_ts) - {event_micros} > {_MICROS_PER_DAY}"
        facts_df = filter_valid_changes(stream).selectExpr(
            f"date_from_unix_date(int({epoch_day})) AS event_day",
            f"stack(3, kind, event_id, {is_late}, 'vertex', src, false, 'vertex', dst, false)"
            " AS (fact, id, late)",
        )
        return deduplicate_stream(facts_df)

    def apply(self, batch: SizedFrame, version: int) -> None:
        increments_df = batch.df.groupBy("event_day").agg(
            expr("count_if(fact = 'add') AS adds"),
            expr("count_if(fact = 'remove') AS removes"),
            expr("count_if(fact = 'vertex') AS vertices"),
            expr("count_if(late) AS late_changes"),
        )
        self.days.add(version, SizedFrame(increments_df, batch.rows))
