"""The matching result type and the main loop shared by proposal-based algorithms."""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from edgemate.operators.graph import drop_matched
from edgemate.plans.joins import HotKeyCache, union_all
from edgemate.plans.scratch import (
    Releasable,
    SizedFrame,
    MaterializedFrame,
    materialize,
)

log = logging.getLogger(__name__)

# Selects a round's pairs, given the remaining edges and the round number.
RoundRule = Callable[[SizedFrame, int], MaterializedFrame]


@dataclass(frozen=True)
class Matching(Releasable):
    """The result of a run: its ``pairs`` and the ``remaining`` edges with two unmatched endpoints.

    ``steps`` holds the intermediate frames in scratch storage that back both.
    """

    pairs: DataFrame
    size: int
    rounds: int
    remaining: SizedFrame
    steps: tuple[SizedFrame, ...] = ()

    @property
    def converged(self) -> bool:
        """Whether the matching is maximal."""
        return self.remaining.rows == 0

    @property
    def sized(self) -> SizedFrame:
        return SizedFrame(self.pairs, self.size)

    def release(self) -> None:
        for step in self.steps:
            step.release()


def match_in_rounds(
    edges: SizedFrame,
    keys: Sequence[str],
    rule: RoundRule,
    max_rounds: float = math.inf,
    spare_edges: int = 0,
) -> Matching:
    """Match a simple graph by applying ``rule`` in rounds, recording each pair's ``matched_round``.

    The run ends after round ``max_rounds``, or when at most ``spare_edges`` edges remain.
    """
    empty_df = edges.df.limit(0).selectExpr(*keys, "src", "dst", "0 AS matched_round")
    remaining = SizedFrame(edges.df, edges.rows)
    matches = []
    hot_key_cache = HotKeyCache()
    while remaining.rows > spare_edges and len(matches) < max_rounds:
        with remaining:
            matches.append(rule(remaining, len(matches) + 1))
            unmatched_df = drop_matched(remaining.df, matches[-1], keys, hot_key_cache)
            remaining = (
                materialize(unmatched_df)
                if matches[-1].rows < remaining.rows
                else SizedFrame(edges.df.limit(0), 0)
            )
        log.info(
            "round %d matched %d pairs and left %d edges",
            len(matches),
            matches[-1].rows,
            remaining.rows,
        )
    round_dfs = (
        part.df.withColumn("matched_round", lit(round_no))
        for round_no, part in enumerate(matches, 1)
    )
    size = sum(part.rows for part in matches)
    return Matching(
        union_all([empty_df, *round_dfs]),
        size,
        len(matches),
        remaining,
        (*matches, remaining),
    )
