"""Verify matching files against graph files. Requests in a batch share every pass over the data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from edgemate.functions.lines import VERIFIER_FORMAT
from edgemate.operators.edges import distinct_pairs, prefilter_edges_for_join
from edgemate.operators.verify import OK, duplicate_edges, overmatched_vertices
from edgemate.plans.joins import lookup, union_all
from edgemate.plans.scratch import SizedFrame
from edgemate.sources.tables import create_local_df
from edgemate.sources.text import ScanResult, scan_files

_INPUT_KEYS = ("input_no",)


@dataclass(frozen=True)
class VerificationResult:
    """``reason`` is the first failed check, or ``ok``, in which case ``size`` is the pair count."""

    reason: str
    size: int | None = None

    @property
    def valid(self) -> bool:
        return self.reason == OK


def verify_files(
    spark: SparkSession, requests: Sequence[tuple[str, str]]
) -> list[VerificationResult]:
    """Verify each (graph path, matching path) request. Maximality is not checked."""
    scan = scan_files(
        spark, (path for request in requests for path in request), VERIFIER_FORMAT
    )
    violations = _find_violations(scan, requests)

    def build_result(graph_path: str, matching_path: str) -> VerificationResult:
        graph = scan.inputs[graph_path]
        matching = scan.inputs[matching_path]
        checks = {
            "malformed_matching": matching.error,
            "duplicate_edge": ("duplicate_edge", matching.input_no, None) in violations,
            "unreadable_graph": graph.error,
            "not_in_graph": ("not_in_graph", matching.input_no, graph.input_no)
            in violations,
            "shared_vertex": ("shared_vertex", matching.input_no, None) in violations,
        }
        failures = (
            VerificationResult(reason) for reason, failed in checks.items() if failed
        )
        return next(failures, VerificationResult(OK, matching.edge_rows))

    return [build_result(*request) for request in requests]


def verify_file(
    spark: SparkSession, graph_path: str, matching_path: str
) -> VerificationResult:
    """Check that ``matching_path`` contains a valid matching of the graph in ``graph_path``."""
    return verify_files(spark, [(graph_path, matching_path)])[0]


def _find_violations(
    scan: ScanResult, requests: Sequence[tuple[str, str]]
) -> set[tuple]:
    """Return up to three (reason, matching input_no, graph input_no or None) tuples per request."""
    request_keys = {
        (scan.inputs[m].input_no, scan.inputs[g].input_no) for g, m in requests
    }
    requests_df = create_local_df(
        scan.edges.sparkSession, request_keys, "input_no INT, graph_no INT"
    )
    matching_paths = {path for _, path in requests}
    pairs = scan.edges_of(matching_paths)
    sized_pairs = SizedFrame(
        pairs, sum(scan.inputs[path].edge_rows for path in matching_paths)
    )
    graph_edges = prefilter_edges_for_join(
        scan.edges_of({path for path, _ in requests}), sized_pairs, _INPUT_KEYS
    )
    pairs_to_check = lookup(
        distinct_pairs(pairs, _INPUT_KEYS),
        SizedFrame(requests_df, len(request_keys)),
        _INPUT_KEYS,
    )
    join_keys = ["graph_no", "src", "dst"]
    pairs_not_in_graph = pairs_to_check.join(
        graph_edges.toDF(*join_keys), join_keys, "anti"
    )
    violations = [
        pairs_not_in_graph.selectExpr(
            "'not_in_graph' AS fault", "input_no", "graph_no"
        ),
        duplicate_edges(pairs, _INPUT_KEYS).selectExpr(
            "'duplicate_edge' AS fault", "input_no"
        ),
        overmatched_vertices(pairs, _INPUT_KEYS).selectExpr(
            "'shared_vertex' AS fault", "input_no"
        ),
    ]
    return {
        tuple(row)
        for row in union_all(violations, fill_missing=True).distinct().collect()
    }
