"""Streaming ingestion of raw lines from edge files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from edgemate.functions.lines import EDGE, EMPTY, MATCHER_FORMAT, parse_lines
from edgemate.jobs.graph_tables import QUARANTINE_SCHEMA, bad_lines
from edgemate.operators.edges import simple_edges
from edgemate.plans.concurrent import run_concurrently
from edgemate.plans.joins import union_all
from edgemate.plans.scratch import SizedFrame
from edgemate.sources.versioned import VersionedTable
from edgemate.streaming.job import StreamJob


class IngestEdgeLines(StreamJob):
    """Ingest ``line_id, graph_file, raw_line`` rows into ``edges``, ``quarantine`` and ``totals``.

    Edges are deduplicated per graph. Malformed lines are quarantined without failing the job.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.edges = VersionedTable(
            spark,
            f"{folder}/edges",
            "graph_file STRING, src BIGINT, dst BIGINT",
            ["graph_file", "src", "dst"],
            append_only=True,
        )
        self.quarantine = VersionedTable(
            spark, f"{folder}/quarantine", QUARANTINE_SCHEMA
        )
        self.totals = VersionedTable(
            spark,
            f"{folder}/totals",
            "graph_file STRING, good_lines BIGINT, empty_lines BIGINT, bad_lines BIGINT, "
            "edges BIGINT",
            ["graph_file"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_lines(stream)

    def apply(self, batch: SizedFrame, version: int) -> None:
        edges = SizedFrame(simple_edges(batch.df, ["graph_file"]), batch.rows)
        run_concurrently(
            self.spark,
            lambda: self.edges.insert_new(version, edges),
            lambda: self.quarantine.upsert(version, bad_lines(batch.df)),
        )
        update_dfs = [
            batch.df.select("graph_file", "status"),
            self.edges.written_in(version),
        ]
        increments_df = (
            union_all(update_dfs, fill_missing=True)
            .groupBy("graph_file")
            .agg(
                expr(f"count_if(status = '{EDGE}') AS good_lines"),
                expr(f"count_if(status = '{EMPTY}') AS empty_lines"),
                expr(f"count_if({MATCHER_FORMAT.is_bad}) AS bad_lines"),
                expr("count(src) AS edges"),
            )
        )
        self.totals.add(version, SizedFrame(increments_df, batch.rows))
