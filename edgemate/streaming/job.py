"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from edgemate.plans.scratch import SizedFrame, scratch_scope, materialize


class StreamJob(ABC):
    """A streaming job that updates the tables under ``folder`` with exactly-once semantics.

    Spark replays an unfinished micro-batch after a restart, so writes must be idempotent. Batch n
    reads each table's snapshot before version n and writes version n, which is a no-op if already
    committed. Version 0 is reserved for the initial state.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: SizedFrame, version: int) -> None:
        """Update the tables with one micro-batch of prepared rows."""

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize to compute the batch exactly once, as stateful operators require, and count it.
        with scratch_scope(self.spark):
            self.apply(materialize(batch_df, self.spark), batch_id + 1)

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume from the checkpoint, passing ``trigger`` to ``writeStream.trigger``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(self._on_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears, however late it arrives.

    ``dropDuplicates`` would shuffle every copy of a hot row to one task, whereas partial
    aggregation combines them first. In a stream, ``current_timestamp`` is the batch timestamp and
    stays the same on replay.
    """
    timestamped_df = stream.withColumn("batch_ts", current_timestamp())
    flagged_df = timestamped_df.groupBy(*stream.columns).agg(
        expr("min(batch_ts) = max(batch_ts) AS in_one_batch")
    )
    return flagged_df.filter("in_one_batch").drop("in_one_batch")
