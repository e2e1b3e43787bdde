"""Batch and streaming jobs that load and update persisted tables.

The streaming jobs replay their input table in several deliveries, stopping after each and resuming
from a checkpoint. They return the final contents of their output table. An interrupted job
resumes when it is called again with the same ``output_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from edgemate.jobs.graph_tables import (
    IncrementalGraphTable,
    LineLoader,
    SimpleGraphTable,
)
from edgemate.plans.scratch import SizedFrame
from edgemate.queries.common import (
    CHANGED_GRAPH_CTES,
    CHANGES_CTES,
    CLAIMS_CTES,
    CANONICAL_PAIR,
    resolve_output_folder,
    parsed_lines_sql,
    proposal_rounds_cte,
)
from edgemate.sources.tables import read_table
from edgemate.streaming.changes import DailyChanges, EdgeState, LiveDegrees
from edgemate.streaming.claims import VerifyClaims
from edgemate.streaming.ingest import IngestEdgeLines
from edgemate.streaming.matching import FirstFitMatching, MaintainedMatching
from edgemate.streaming.replay import replay, with_delivery

_ARRIVAL_MICROS_EXPR = "unix_micros(arrived_ts)"


def quarantine_edge_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load edge files, quarantining malformed lines, and return the status of every line."""
    loader = LineLoader(spark, resolve_output_folder(spark, output_dir))
    return loader.load(read_table(spark, data_dir, "edge_lines"))


QUARANTINE_EDGE_LINES_SQL = f"""
SELECT line_id, graph_file, status, src, dst FROM {parsed_lines_sql("edge_lines")}"""


def simple_graph_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate the social graph's edges and persist them as a table."""
    tables = SimpleGraphTable(spark, resolve_output_folder(spark, output_dir))
    tables.load(read_table(spark, data_dir, "social_edges"))
    return tables.edges.read()


SIMPLE_GRAPH_TABLE_SQL = f"""
SELECT {CANONICAL_PAIR}, count(*) AS copies, count(DISTINCT src) = 2 AS both_ways
FROM social_edges WHERE src <> dst GROUP BY 1, 2"""


def merge_edge_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist the social graph and merge change feed batches into it in arrival order."""
    folder = resolve_output_folder(spark, output_dir)
    feed = read_table(spark, data_dir, "edge_changes")
    graph = IncrementalGraphTable(spark, f"{folder}/graph")
    graph.start_from(read_table(spark, data_dir, "social_edges"))
    changes, num_deliveries = with_delivery(feed, folder, arrival=_ARRIVAL_MICROS_EXPR)
    for delivery in range(num_deliveries):
        batch = changes.filter(f"delivery = {delivery}")
        graph.merge(delivery + 1, SizedFrame(batch, batch.count()))
    return graph.edges()


MERGE_EDGE_CHANGES_SQL = f"WITH {CHANGED_GRAPH_CTES} SELECT * FROM current_edges"


def stream_ingest_edge_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest edge lines as they arrive and return running totals per file."""
    job = IngestEdgeLines(spark, resolve_output_folder(spark, output_dir))
    replay(job, read_table(spark, data_dir, "edge_lines"))
    return job.totals.read()


STREAM_INGEST_EDGE_LINES_SQL = f"""
SELECT graph_file, count(src) AS good_lines, count(*) FILTER (status = 'empty') AS empty_lines,
       count(*) - good_lines - empty_lines AS bad_lines,
       count(DISTINCT (least(src, dst), greatest(src, dst))) FILTER (src <> dst) AS edges
FROM {parsed_lines_sql("edge_lines")} GROUP BY graph_file"""


def stream_edge_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest state of each changed edge, handling late and duplicate events."""
    job = EdgeState(spark, resolve_output_folder(spark, output_dir))
    replay(job, read_table(spark, data_dir, "edge_changes"), _ARRIVAL_MICROS_EXPR)
    state = job.state.read()
    return state.selectExpr(
        "src", "dst", "present", "event_id AS last_event_id", "changes"
    )


STREAM_EDGE_STATE_SQL = f"WITH {CHANGES_CTES} SELECT * FROM decided"


def stream_degrees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the social graph's vertex degrees from the change feed."""
    job = LiveDegrees(spark, resolve_output_folder(spark, output_dir))
    job.start_from(read_table(spark, data_dir, "social_edges"))
    replay(job, read_table(spark, data_dir, "edge_changes"), _ARRIVAL_MICROS_EXPR)
    return job.degrees.read()


STREAM_DEGREES_SQL = f"""
WITH {CHANGED_GRAPH_CTES}
SELECT id, count(*) FILTER (present) AS degree FROM (
    SELECT unnest([src, dst]) AS id, true AS present FROM current_edges
    UNION ALL SELECT unnest([src, dst]), false FROM edges
    UNION ALL SELECT unnest([src, dst]), false FROM counted
) GROUP BY id"""


def stream_first_fit_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Permanently match each edge the feed adds if both endpoints are unmatched on arrival."""
    job = FirstFitMatching(spark, resolve_output_folder(spark, output_dir))
    replay(job, read_table(spark, data_dir, "edge_changes"), _ARRIVAL_MICROS_EXPR)
    return job.pairs()


_ADDED_EDGES_SQL = """
SELECT DISTINCT 0, src, dst, {'arrived': arrived_ts, 'event_id': event_id}
FROM edge_changes WHERE kind = 'add' AND src <> dst"""

STREAM_FIRST_FIT_MATCHING_SQL = f"""
WITH RECURSIVE {proposal_rounds_cte("scan", _ADDED_EDGES_SQL, "tag")}
SELECT tag.event_id AS event_id, src, dst FROM scan WHERE won"""


def stream_maintain_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a valid, maximal matching of the social graph as the change feed is applied."""
    job = MaintainedMatching(spark, resolve_output_folder(spark, output_dir))
    job.start_from(read_table(spark, data_dir, "social_edges"))
    replay(job, read_table(spark, data_dir, "edge_changes"), _ARRIVAL_MICROS_EXPR)
    return job.current()


def stream_verify_claims(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count validation errors for each claimed matching as its pairs arrive."""
    edges = read_table(spark, data_dir, "social_edges")
    job = VerifyClaims(spark, resolve_output_folder(spark, output_dir), edges)
    replay(job, read_table(spark, data_dir, "claimed_pairs"))
    return job.verdicts.read()


STREAM_VERIFY_CLAIMS_SQL = f"""
WITH {CLAIMS_CTES}
SELECT claim, size - pair_rows AS null_rows, pair_rows, duplicate_pairs, foreign_pairs,
       shared_vertices, null_rows + duplicate_pairs + foreign_pairs + shared_vertices = 0 AS valid
FROM fault_counts"""


def stream_daily_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate graph changes by day to help detect stale matchings."""
    job = DailyChanges(spark, resolve_output_folder(spark, output_dir))
    replay(job, read_table(spark, data_dir, "edge_changes"), _ARRIVAL_MICROS_EXPR)
    return job.days.read()


STREAM_DAILY_CHANGES_SQL = f"""
WITH {CHANGES_CTES}
SELECT make_timestamp(epoch_us(event_ts))::DATE AS event_day,
       count(*) FILTER (kind = 'add') AS adds, count(*) FILTER (kind = 'remove') AS removes,
       list_unique(list(src) || list(dst))::BIGINT AS vertices,
       count(*) FILTER (epoch_us(arrived_ts) - epoch_us(event_ts) > 86400000000) AS late_changes
FROM counted GROUP BY event_day"""
