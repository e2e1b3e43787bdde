"""Checkpointed Luby matching that can be interrupted at any time and resumed by another application."""

import logging
import re
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from edgemate.functions.draws import DEFAULT_SEED
from edgemate.operators.graph import Graph, drop_matched
from edgemate.operators.luby import MAX_ROUNDS, select_luby_pairs
from edgemate.plans.scratch import SizedFrame, write_counted
from edgemate.sources import folders

log = logging.getLogger(__name__)

_EDGES_SCHEMA = "src BIGINT, dst BIGINT"
_PAIRS_SCHEMA = f"{_EDGES_SCHEMA}, matched_round INT, attempt INT"
_FINISHED_ROUND_PATTERN = re.compile(
    rf"(.*/round-(\d+)-attempt-(\d+)-\w+)/remaining/{folders.SUCCESS_MARKER}"
)


class FinishedRound(NamedTuple):
    round_no: int
    attempt: int
    folder: str


class ResumableLuby:
    """A checkpointed Luby matching run for one graph and seed.

    Each round writes its ``pairs`` and then the ``remaining`` edges to a new subdirectory. A round
    is committed only when the second write completes, so a partially written round is rerun.
    """

    def __init__(self, spark: SparkSession, folder: str, seed: int = DEFAULT_SEED):
        self.spark = spark
        self.folder = f"{folder}/seed-{seed}"
        self.seed = seed

    def finished_rounds(self) -> list[FinishedRound]:
        markers = folders.glob(
            self.spark, f"{self.folder}/*/remaining/{folders.SUCCESS_MARKER}"
        )
        matches = filter(None, map(_FINISHED_ROUND_PATTERN.fullmatch, markers))
        rounds = {int(m[2]): FinishedRound(int(m[2]), int(m[3]), m[1]) for m in matches}
        return sorted(rounds.values())

    def pairs(self) -> DataFrame:
        """Return the pairs from all committed rounds, with their ``matched_round`` and ``attempt``."""
        paths = (f"{checkpoint.folder}/pairs" for checkpoint in self.finished_rounds())
        return self.spark.read.schema(_PAIRS_SCHEMA).parquet(*paths)

    def run(self, edges: DataFrame, stop_after: int = MAX_ROUNDS) -> bool:
        """Run the remaining rounds up to ``stop_after``; return whether the matching is maximal."""
        if checkpoints := self.finished_rounds():
            round_no = checkpoints[-1].round_no
            attempt = checkpoints[-1].attempt + 1
            remaining = self.spark.read.schema(_EDGES_SCHEMA).parquet(
                f"{checkpoints[-1].folder}/remaining"
            )
            active_edges = SizedFrame(remaining, remaining.count())
            log.info("attempt %d resumes after round %d", attempt, round_no)
        else:
            round_no = 0
            attempt = 1
            active_edges = Graph.from_rows(edges).edges
        while active_edges.rows and round_no < stop_after:
            round_no += 1
            round_dir = (
                f"{self.folder}/round-{round_no:03d}-attempt-{attempt}-{uuid4().hex}"
            )
            metadata_exprs = (f"{round_no} AS matched_round", f"{attempt} AS attempt")
            matched = select_luby_pairs(
                active_edges.df, round_no, self.seed
            ).selectExpr("*", *metadata_exprs)
            pairs = self._keep(matched, f"{round_dir}/pairs")
            active_edges = self._keep(
                drop_matched(active_edges.df, pairs), f"{round_dir}/remaining"
            )
        return not active_edges.rows

    def _keep(self, df: DataFrame, path: str) -> SizedFrame:
        row_count = write_counted(df, path, folders.SUCCESS_MARKER_OPTIONS)["rows"]
        return SizedFrame(self.spark.read.schema(df.schema).parquet(path), row_count)
