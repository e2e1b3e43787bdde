"""File-to-file matching: read edge files, compute matchings, write the pairs and report on each run.

Requests in a batch are validated sequentially but executed together: one scan, one run per
algorithm over all the graphs that need it, and one write.
"""

import logging
import time
from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from edgemate.functions.draws import DEFAULT_SEED
from edgemate.functions.lines import LineFormat
from edgemate.operators.edges import with_mates
from edgemate.operators.graph import Graph
from edgemate.operators.runs import ALGORITHMS, GREEDY, Run, run_algorithm
from edgemate.plans.concurrent import run_concurrently
from edgemate.plans.joins import union_all
from edgemate.sources import folders
from edgemate.sources.tables import create_local_df
from edgemate.sources.text import InputReport, ScanResult, scan_files, write_matchings

log = logging.getLogger(__name__)

WRITTEN = "written"
EMPTY = "empty"
OUTPUT_EXISTS = "output_exists"
INPUT_KEYS = ("input_no",)


@dataclass(frozen=True)
class MatchRequest:
    input_path: str
    output_path: str
    algorithm: str | None = None


@dataclass(frozen=True)
class MatchOptions:
    """Options for a batch. If ``default_algorithm`` is None, each request must specify one.

    ``min_partitions`` can increase the number of input scan tasks but never reduces it.
    """

    id_bits: int = 64
    default_algorithm: str | None = GREEDY
    skip_empty: bool = False
    single_file: bool = True
    seed: int = DEFAULT_SEED
    min_partitions: int | None = None


DEFAULT_OPTIONS = MatchOptions()


@dataclass(frozen=True)
class MatchReport:
    """Status and metrics for one request.

    Durations are measured from the start of the scan until the pairs are counted. ``batch_seconds``
    covers all requests processed together. ``seconds`` is the per-request duration and is only set
    for single-request batches.
    """

    input_path: str
    output_path: str
    algorithm: str | None
    status: str
    edge_rows: int | None = None
    size: int | None = None
    rounds: int | None = None
    seconds: float | None = None
    batch_seconds: float | None = None


@dataclass(frozen=True)
class MatchBatch:
    """Per-request reports, plus per-algorithm graphs and runs with rows keyed by ``input_no``."""

    reports: list[MatchReport]
    scan: ScanResult
    graphs: dict[str, Graph]
    runs: dict[str, Run]

    def mates(self, algorithm: str) -> DataFrame:
        """Return ``degree``, ``mate`` and ``matched_round`` for each vertex in an algorithm's run."""
        if algorithm not in self.runs:
            schema = (
                "input_no INT, id BIGINT, degree BIGINT, matched_round INT, mate BIGINT"
            )
            return create_local_df(self.scan.edges.sparkSession, [], schema)
        pairs = self.runs[algorithm].labelled_pairs(INPUT_KEYS)
        return with_mates(
            self.graphs[algorithm].row_degrees.df, pairs, INPUT_KEYS, "matched_round"
        )

    def report_table(self) -> DataFrame:
        return create_local_df(
            self.scan.edges.sparkSession,
            map(astuple, self.reports),
            "input_path STRING, output_path STRING, algorithm STRING, status STRING, "
            "edge_rows BIGINT, size BIGINT, rounds INT, seconds DOUBLE, batch_seconds DOUBLE",
        )


def match_files(
    spark: SparkSession,
    requests: Sequence[MatchRequest],
    options: MatchOptions = DEFAULT_OPTIONS,
) -> MatchBatch:
    """Process a batch of requests as if they ran sequentially.

    A failed request writes no output and does not block the others.
    """
    start_time = time.perf_counter()
    paths = (request.input_path for request in requests)
    scan = scan_files(spark, paths, LineFormat(options.id_bits), options.min_partitions)
    reports = _validate_requests(spark, requests, scan, options)
    accepted = [report for report in reports if report.status == WRITTEN]
    graphs, runs = {}, {}

    def run_matching(algorithm: str) -> None:
        edges = scan.edges_of(
            r.input_path for r in accepted if r.algorithm == algorithm
        )
        graphs[algorithm] = Graph.from_rows(edges, INPUT_KEYS)
        run = run_algorithm(graphs[algorithm], algorithm, options.seed)
        runs[algorithm] = replace(run, seconds=time.perf_counter() - start_time)

    def get_key(report: MatchReport) -> tuple[int, str]:
        return scan.inputs[report.input_path].input_no, report.algorithm

    if not accepted:
        return MatchBatch(reports, scan, graphs, runs)
    run_concurrently(
        spark,
        *(partial(run_matching, name) for name in {r.algorithm for r in accepted}),
    )
    keys = [*INPUT_KEYS, "algorithm"]
    pairs = union_all([run.labelled_pairs(INPUT_KEYS) for run in runs.values()])
    targets = {report.output_path: get_key(report) for report in accepted}
    stats_rows, _ = run_concurrently(
        spark,
        # Greedy selects all pairs in a single pass, so its matched_round is null.
        pairs.groupBy(*keys)
        .agg(count("*"), expr("coalesce(max(matched_round), 1)"))
        .collect,
        partial(write_matchings, pairs, keys, targets, options.single_file),
    )
    stats_by_key = {
        (input_no, algorithm): stats for input_no, algorithm, *stats in stats_rows
    }

    def add_metrics(report: MatchReport) -> MatchReport:
        batch_seconds = runs[report.algorithm].seconds
        seconds = batch_seconds if len(requests) == 1 else None
        size, rounds = stats_by_key.get(get_key(report), (0, 0))
        log.info("saved %d %s pairs in %s", size, report.algorithm, report.output_path)
        return replace(
            report,
            size=size,
            rounds=rounds,
            seconds=seconds,
            batch_seconds=batch_seconds,
        )

    reports = [
        add_metrics(report) if report.status == WRITTEN else report
        for report in reports
    ]
    return MatchBatch(reports, scan, graphs, runs)


def _validate_requests(
    spark: SparkSession,
    requests: Sequence[MatchRequest],
    scan: ScanResult,
    options: MatchOptions,
) -> list[MatchReport]:
    """Assign each request a status in order; an accepted request reserves its output directory."""
    reserved_dirs, reports = set(), []
    for request in requests:
        requested = request.algorithm
        algorithm = (
            options.default_algorithm if requested is None else requested.lower()
        )
        source = scan.inputs[request.input_path]
        output_dir = folders.qualify(spark, request.output_path)
        output_exists = output_dir in reserved_dirs or folders.exists(spark, output_dir)
        status = _get_request_status(source, algorithm, options, output_exists)
        report = MatchReport(request.input_path, request.output_path, algorithm, status)
        if status == WRITTEN:
            reserved_dirs.add(output_dir)
        else:
            log.warning("nothing written to %s: %s", request.output_path, status)
        if status in (WRITTEN, EMPTY):
            report = replace(report, edge_rows=source.edge_rows, size=0)
        reports.append(report)
    return reports


def _get_request_status(
    source: InputReport,
    algorithm: str | None,
    options: MatchOptions,
    output_exists: bool,
) -> str:
    skip_conditions = {
        "usage_error": algorithm is None,
        "missing_input": not source.found,
        "unknown_algorithm": algorithm not in ALGORITHMS,
        "malformed_input": source.bad_lines > 0,
        EMPTY: options.skip_empty and source.edge_rows == source.loop_rows,
        OUTPUT_EXISTS: output_exists,
    }
    return next(
        (status for status, applies in skip_conditions.items() if applies), WRITTEN
    )


def match_file(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    algorithm: str | None = None,
    options: MatchOptions = DEFAULT_OPTIONS,
) -> MatchReport:
    """Compute a matching for one edge file and write it to a new directory, raising on failure."""
    name = options.default_algorithm if algorithm is None else algorithm.lower()
    if name not in ALGORITHMS:
        raise ValueError(
            f"algorithm must be one of {sorted(ALGORITHMS)}, not {algorithm!r}"
        )
    batch = match_files(spark, [MatchRequest(input_path, output_path, name)], options)
    if error := batch.scan.inputs[input_path].error:
        raise error
    if batch.reports[0].status == OUTPUT_EXISTS:
        raise FileExistsError(f"{output_path} already exists")
    return batch.reports[0]
