"""Load raw input into edge and quarantine tables, and update stored graphs incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from edgemate.functions.lines import EDGE, MATCHER_FORMAT, parse_lines
from edgemate.operators.changes import get_latest_changes
from edgemate.operators.edges import CANONICAL_EDGE_EXPRS, simple_edges
from edgemate.plans.concurrent import run_concurrently
from edgemate.plans.scratch import SizedFrame
from edgemate.sources.versioned import VersionedTable

EDGE_COLUMNS = ("src", "dst")
QUARANTINE_SCHEMA = "line_id BIGINT, graph_file STRING, raw_line STRING, reason STRING"


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines to quarantine, with ``status`` renamed to ``reason``."""
    return parsed.filter(MATCHER_FORMAT.is_bad).withColumnRenamed("status", "reason")


class LineLoader:
    """Loads edge file lines into a typed ``edges`` table, routing bad lines to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        edges_schema = "line_id BIGINT, graph_file STRING, src BIGINT, dst BIGINT"
        self.edges = VersionedTable(spark, f"{folder}/edges", edges_schema)
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", QUARANTINE_SCHEMA
        )

    def load(self, lines: DataFrame) -> DataFrame:
        """Overwrite both tables and return every line's ``status``, ``src`` and ``dst``."""
        parsed = parse_lines(lines)
        run_concurrently(
            lines.sparkSession,
            lambda: self.edges.replace(parsed.filter(f"status = '{EDGE}'")),
            lambda: self.quarantine.replace(bad_lines(parsed)),
        )
        return parsed.drop("raw_line")


class SimpleGraphTable:
    """Deduplicated ``edges``, with self-loops and rows missing an endpoint in ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        base_schema = "src BIGINT, dst BIGINT"
        self.edges = VersionedTable(
            spark, f"{folder}/edges", f"{base_schema}, copies BIGINT, both_ways BOOLEAN"
        )
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", f"{base_schema}, reason STRING"
        )

    def load(self, raw_edges: DataFrame) -> None:
        """Overwrite both tables."""
        edges = (
            raw_edges.filter("src <> dst")
            .selectExpr(*CANONICAL_EDGE_EXPRS, "src < dst AS forward")
            .groupBy(*EDGE_COLUMNS)
            .agg(
                expr("count(*) AS copies"),
                expr("min(forward) <> max(forward) AS both_ways"),
            )
        )
        reason = expr("if(src = dst, 'self_loop', 'missing_end')")
        invalid_edges = raw_edges.filter("(src <> dst) IS NOT TRUE").withColumn(
            "reason", reason
        )
        run_concurrently(
            raw_edges.sparkSession,
            lambda: self.edges.replace(edges),
            lambda: self.quarantine.replace(invalid_edges),
        )


class IncrementalGraphTable:
    """A stored graph updated by batches of change events, numbered from 1.

    A deleted edge is kept as a tombstone (``present`` is false), so that an older, late-arriving
    insert cannot restore it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = (
            "src BIGINT, dst BIGINT, present BOOLEAN, was_present BOOLEAN, "
            "event_ts TIMESTAMP, event_id BIGINT"
        )
        self.table = VersionedTable(spark, folder, schema, EDGE_COLUMNS)

    def start_from(self, raw_edges: DataFrame) -> None:
        """Write the initial graph snapshot unless one already exists."""
        state_exprs = (
            "true AS present",
            "false AS was_present",
            "NULL AS event_ts",
            "NULL AS event_id",
        )
        self.table.upsert(
            0,
            SizedFrame(
                simple_edges(raw_edges).selectExpr(*EDGE_COLUMNS, *state_exprs),
                raw_edges.count(),
            ),
        )

    def merge(self, batch_no: int, changes: SizedFrame) -> None:
        """Upsert each edge's latest change if newer than the stored row. Replays are idempotent."""
        latest = SizedFrame(
            get_latest_changes(changes.df).select(*EDGE_COLUMNS, "decision.*"),
            changes.rows,
        )
        newer_changes = self.table.beside_stored(latest, batch_no).filter(
            "old_event_id IS NULL OR (event_ts, event_id) > (old_event_ts, old_event_id)"
        )
        updates = newer_changes.withColumn("was_present", expr("old_present IS TRUE"))
        self.table.upsert(batch_no, SizedFrame(updates, changes.rows))

    def flips(self, batch_no: int) -> DataFrame:
        """Return the edges whose ``present`` flag changed in the given batch."""
        changed_edges = self.table.written_in(batch_no).filter("present <> was_present")
        return changed_edges.select(*EDGE_COLUMNS, "present")

    def edges(self) -> DataFrame:
        """Return the current edges, each with the id of its latest change as ``last_event_id``."""
        return (
            self.table.read()
            .filter("present")
            .selectExpr(*EDGE_COLUMNS, "event_id AS last_event_id")
        )
