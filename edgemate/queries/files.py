"""Jobs that process edge files. Files stored as tables of lines are first restored to text."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from edgemate.functions.lines import VERIFIER_FORMAT
from edgemate.jobs import match_files, publish
from edgemate.jobs.match_files import MatchBatch, MatchOptions, MatchRequest
from edgemate.jobs.verify_files import verify_files
from edgemate.operators.edges import canonical_edges, vertices, with_mates
from edgemate.operators.runs import ALGORITHMS, GREEDY, LUBY
from edgemate.plans.concurrent import run_concurrently
from edgemate.plans.joins import lookup, union_all
from edgemate.plans.scratch import SizedFrame, create_scratch_folder
from edgemate.queries.common import (
    ENDPOINTS_NOT_NULL,
    GRAPH_KEYS,
    CANONICAL_PAIR,
    resolve_output_folder,
    parsed_lines_sql,
)
from edgemate.sources import folders, text
from edgemate.sources.tables import create_local_df, read_table


class _RestoredFiles(dict[str, str]):
    """Paths of files restored from a table, by name. Unknown names map to a nonexistent path."""

    def __init__(self, spark: SparkSession, data_dir: str, table: str, column: str):
        self._parent = create_scratch_folder(spark, table).path
        lines_df = read_table(spark, data_dir, table)
        super().__init__(text.export_lines(lines_df, column, self._parent))

    def __missing__(self, name: str) -> str:
        return folders.safe_child_path(self._parent, name)


_graph_files = partial(_RestoredFiles, table="edge_lines", column="graph_file")
_matching_files = partial(
    _RestoredFiles, table="matching_lines", column="matching_file"
)


def _restore_all_files(spark: SparkSession, data_dir: str) -> list[_RestoredFiles]:
    restore_fns = (_graph_files, _matching_files)
    return run_concurrently(
        spark, *(partial(restore, spark, data_dir) for restore in restore_fns)
    )


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every edge file that the matching jobs accept, logging rejected files."""
    paths = _graph_files(spark, data_dir)
    scan = text.scan_files(spark, paths.values())
    return scan.named(scan.edges, "graph_file", paths)


READ_EDGES_SQL = f"""
SELECT graph_file, src, dst FROM {parsed_lines_sql("edge_lines")}
QUALIFY bool_and(status IN ('edge', 'empty')) OVER (PARTITION BY graph_file) AND status = 'edge'"""


def read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pairs from every graph and matching file that the verifier accepts, smaller id first."""
    graphs, matchings = _restore_all_files(spark, data_dir)
    scan = text.scan_files(
        spark, [*graphs.values(), *matchings.values()], VERIFIER_FORMAT
    )
    pairs_df = canonical_edges(scan.edges, match_files.INPUT_KEYS)
    return union_all(
        [
            scan.named(pairs_df, "file_name", paths).selectExpr(
                f"'{role}' AS role", "*"
            )
            for role, paths in (("graph", graphs), ("matching", matchings))
        ]
    )


_VERIFIER_LINES_CTE = f"""
lines AS (
    SELECT 'graph' AS role, graph_file AS file_name, {CANONICAL_PAIR} FROM {parsed_lines_sql("edge_lines", True)}
    UNION ALL SELECT 'matching', matching_file, {CANONICAL_PAIR} FROM {parsed_lines_sql("matching_lines", True)}
)"""

READ_PAIRS_SQL = f"""
WITH {_VERIFIER_LINES_CTE}
SELECT * FROM lines QUALIFY bool_and(src IS NOT NULL) OVER (PARTITION BY role, file_name)"""


def write_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each claim as a single edge file in its own folder, then read the lines back."""
    pairs_df = read_table(spark, data_dir, "claimed_pairs")
    paths = text.folder_per_name(
        pairs_df, "claim", resolve_output_folder(spark, output_dir)
    )
    text.write_matchings(pairs_df, ["claim"], text.to_write_targets(paths))
    return text.read_saved_lines(spark, "claim", paths).toDF("claim", "saved_line")


WRITE_MATCHING_SQL = f"""
SELECT claim, src || ',' || dst AS saved_line FROM claimed_pairs WHERE {ENDPOINTS_NOT_NULL}"""


def _run_match_requests(
    spark: SparkSession,
    requests: list[MatchRequest],
    folder: str,
    options: MatchOptions,
) -> MatchBatch:
    """Run the match requests and write a JSON report to ``<folder>/report``."""
    batch = match_files.match_files(spark, requests, options)
    batch.report_table().coalesce(1).write.json(f"{folder}/report")
    return batch


def _match_every_file(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    algorithms: list[str],
    options: MatchOptions = match_files.DEFAULT_OPTIONS,
) -> tuple[_RestoredFiles, MatchBatch]:
    paths = _graph_files(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    requests = [
        MatchRequest(
            path, folders.safe_child_path(f"{folder}/{algorithm}", name), algorithm
        )
        for name, path in paths.items()
        for algorithm in algorithms
    ]
    return paths, _run_match_requests(spark, requests, folder, options)


def greedy_match_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each edge file's low-degree-first matching; return each vertex's degree and mate."""
    paths, batch = _match_every_file(spark, data_dir, output_dir, [GREEDY])
    mates_df = batch.scan.named(batch.mates(GREEDY), "graph_file", paths)
    return mates_df.select("graph_file", "id", "degree", "mate")


def luby_match_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each edge file's randomized Luby matching; return each vertex's mate and round."""
    paths, batch = _match_every_file(spark, data_dir, output_dir, [LUBY])
    mates_df = batch.scan.named(batch.mates(LUBY), "graph_file", paths)
    return mates_df.select("graph_file", "id", "mate", "matched_round")


def match_save_verify(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the greedy and Luby matchings of every edge file, then verify each output."""
    options = MatchOptions(single_file=False)
    paths, batch = _match_every_file(
        spark, data_dir, output_dir, list(ALGORITHMS), options
    )
    written = [
        report for report in batch.reports if report.status == match_files.WRITTEN
    ]
    results = verify_files(
        spark, [(report.input_path, report.output_path) for report in written]
    )
    outcomes = {
        report: "passed" if result.valid else "verify_failed"
        for report, result in zip(written, results, strict=True)
    }
    names_by_path = {path: name for name, path in paths.items()}
    outcomes_df = create_local_df(
        spark,
        [
            (
                names_by_path[r.input_path],
                r.algorithm,
                outcomes.get(r, "compute_failed"),
                r.size,
            )
            for r in batch.reports
        ],
        "graph_file STRING, algorithm STRING, outcome STRING, size BIGINT",
    )
    vertices_df = vertices(batch.scan.edges, match_files.INPUT_KEYS)
    counts_df = vertices_df.groupBy(*match_files.INPUT_KEYS).agg(
        expr("count(*) AS ids")
    )
    upper_bound_expr = "if(size IS NULL, NULL, coalesce(ids, 0) DIV 2) AS upper_bound"
    joined_df = outcomes_df.join(
        batch.scan.named(counts_df, "graph_file", paths), "graph_file", "left"
    )
    return joined_df.selectExpr(
        "graph_file", "algorithm", "outcome", upper_bound_expr, "size"
    )


def _run_compute_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None, options: MatchOptions
) -> DataFrame:
    paths = _graph_files(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    request_rows = sorted(read_table(spark, data_dir, "compute_requests").collect())
    requests = [
        MatchRequest(
            paths[graph_file],
            folders.safe_child_path(f"{folder}/matchings", name),
            algorithm,
        )
        for _, graph_file, name, algorithm in request_rows
    ]
    reports = _run_match_requests(spark, requests, folder, options).reports
    return create_local_df(
        spark,
        [
            (
                request.request_id,
                report.algorithm,
                report.status,
                report.edge_rows,
                report.size,
            )
            for request, report in zip(request_rows, reports, strict=True)
        ],
        "request_id BIGINT, algorithm STRING, status STRING, edge_rows BIGINT, size BIGINT",
    )


def compute_entry_32bit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run compute requests with 32-bit ids, defaulting to greedy; write empty matchings too."""
    return _run_compute_requests(spark, data_dir, output_dir, MatchOptions(id_bits=32))


def compute_entry_64bit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run compute requests with 64-bit ids and a required algorithm; warn on empty matchings."""
    options = MatchOptions(default_algorithm=None, skip_empty=True)
    return _run_compute_requests(spark, data_dir, output_dir, options)


def verify_matching_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run verify requests; return each matching file's first failed check, or its size if valid."""
    graphs, matchings = _restore_all_files(spark, data_dir)
    request_rows = read_table(spark, data_dir, "verify_requests").collect()
    # A table of lines cannot represent an empty file, so create one for each matching with no rows.
    for name in {request.matching_file for request in request_rows} - matchings.keys():
        folders.touch(spark, matchings[name])
    results = verify_files(
        spark,
        [(graphs[graph], matchings[matching]) for _, graph, matching in request_rows],
    )
    return create_local_df(
        spark,
        [
            (request.request_id, result.valid, result.reason, result.size)
            for request, result in zip(request_rows, results, strict=True)
        ],
        "request_id BIGINT, valid BOOLEAN, reason STRING, size BIGINT",
    )


VERIFY_MATCHING_FILES_SQL = f"""
WITH {_VERIFIER_LINES_CTE},
files AS (
    SELECT role, file_name, count(*) AS n, count(src) AS good, count(DISTINCT (src, dst)) AS pairs,
           list_unique(list(src) || list(dst)) AS ids
    FROM lines GROUP BY ALL
),
strays AS (
    SELECT request_id FROM verify_requests
    JOIN lines m ON m.role = 'matching' AND m.file_name = matching_file
    ANTI JOIN lines g
        ON g.role = 'graph' AND g.file_name = graph_file AND g.src = m.src AND g.dst = m.dst
)
SELECT request_id, reason = 'ok' AS valid, reason, if(reason = 'ok', n, NULL) AS size FROM (
    SELECT request_id, coalesce(m.n, 0) AS n,
        CASE WHEN m.good < m.n THEN 'malformed_matching'
             WHEN m.pairs < m.n THEN 'duplicate_edge'
             WHEN g.n IS NULL OR g.good < g.n THEN 'unreadable_graph'
             WHEN request_id IN (SELECT * FROM strays) THEN 'not_in_graph'
             WHEN m.ids < 2 * m.n THEN 'shared_vertex' ELSE 'ok' END AS reason
    FROM verify_requests
    LEFT JOIN files m ON m.role = 'matching' AND m.file_name = matching_file
    LEFT JOIN files g ON g.role = 'graph' AND g.file_name = graph_file
)"""


def greedy_batch_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish half of the suite's matchings, then resume in a second attempt for the rest."""
    edges_df, (key,) = read_table(spark, data_dir, "suite_edges"), GRAPH_KEYS
    paths = text.folder_per_name(
        edges_df, key, resolve_output_folder(spark, output_dir)
    )
    publish.publish_missing(edges_df, key, paths, limit=len(paths) // 2)
    resumed_names = publish.publish_missing(edges_df, key, paths)
    attempts_df = create_local_df(
        spark,
        [(name, 1 + (name in resumed_names)) for name in paths],
        f"{key} STRING, attempt INT",
    )
    vertices_df = lookup(
        vertices(edges_df, GRAPH_KEYS), SizedFrame(attempts_df, len(paths)), GRAPH_KEYS
    )
    return with_mates(
        vertices_df, publish.read_published(spark, key, paths), GRAPH_KEYS
    )


def profile_choose_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each suite graph, run a suitable algorithm, then verify and write the matching."""
    edges_df = read_table(spark, data_dir, "suite_edges")
    return publish.profile_choose_match(
        edges_df, *GRAPH_KEYS, resolve_output_folder(spark, output_dir)
    )
