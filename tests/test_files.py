"""Tests for edge file I/O and file-based jobs. Malformed lines and directories are synthetic."""

import gzip
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from edgemate import (
    Graph,
    MalformedFileError,
    MatchRequest,
    match_file,
    match_files,
    read_edges,
    read_pairs,
    verify_file,
    verify_files,
    write_matching,
)
from edgemate.cli import main, get_builtin_jobs
from edgemate.functions.lines import (
    MATCHER_FORMAT,
    VERIFIER_FORMAT,
    LineFormat,
    parse_lines,
)
from edgemate.jobs import publish
from edgemate.jobs.resume import ResumableLuby
from edgemate.plans.scratch import SizedFrame
from edgemate.sources import folders
from edgemate.sources.text import read_lines
from tests import brute, handmade

# Maps each line to its expected status under the matcher, 32-bit ID and verifier formats.
LINE_STATUS_CASES = {
    "1,2\r": ("edge", "edge", "edge"),
    "+7,-003": ("edge", "edge", "edge"),
    "\r": ("empty", "empty", "empty"),
    "5,6,7": ("field_count", "field_count", "edge"),
    "5,6,": ("field_count", "field_count", "edge"),
    "9": ("field_count", "field_count", "field_count"),
    "1,2147483648": ("edge", "out_of_range", "edge"),
    "1,9223372036854775808": ("out_of_range", "out_of_range", "out_of_range"),
    **dict.fromkeys(
        ["8,", "3, 4", "1.0,2", '"1","2"', "src,dst", "1,2\r\r"], ("not_integer",) * 3
    ),
}


@pytest.fixture
def file(tmp_path):
    def write(content, name="graph.csv"):
        (tmp_path / name).write_bytes(content)
        return str(tmp_path / name)

    return write


def list_data_files(folder):
    return sorted(Path(folder).glob("part-*"))


def read_output_lines(folder):
    (part_file,) = list_data_files(folder)
    return sorted(part_file.read_text().splitlines())


def get_modification_times(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


@pytest.mark.parametrize(
    ("column", "line_format"),
    list(enumerate([MATCHER_FORMAT, LineFormat(32), VERIFIER_FORMAT])),
)
def test_parse_lines_assigns_expected_status(frame, column, line_format):
    parsed_df = parse_lines(
        frame([(line,) for line in LINE_STATUS_CASES], "text STRING"),
        "text",
        line_format,
    )
    expected = {line: statuses[column] for line, statuses in LINE_STATUS_CASES.items()}
    assert dict(parsed_df.select("text", "status").collect()) == expected


def test_read_edges_and_read_pairs(spark, file):
    assert read_edges(spark, file(b"10,9\r\n\n+7,-3")).collect() == [(10, 9), (7, -3)]
    assert read_pairs(spark, file(b"10,9,x\n")).collect() == [(9, 10)]
    with pytest.raises(MalformedFileError):
        read_pairs(spark, file(b"1,2\n\n"))
    with pytest.raises(FileNotFoundError):
        read_edges(spark, file(b"") + ".absent")


def test_read_edges_rejects_leading_byte_order_mark(spark, file):
    with pytest.raises(MalformedFileError):
        read_edges(spark, file("\ufeff1,2\n".encode()))


def test_read_edges_supports_globs_and_compressed_files(spark, file, tmp_path):
    file(b"1,2\n", "a.csv")
    file(gzip.compress(b"3,4\n"), "b.csv.gz")
    edges = read_edges(spark, f"{tmp_path}/*.csv*", min_partitions=3)
    assert sorted(edges.collect()) == [(1, 2), (3, 4)]


def test_verifier_reads_hidden_files_and_rejects_uncommitted_output(
    spark, file, tmp_path
):
    graph = file(b"1,2\n2,3\n", "_g.csv")
    invalid_pairs = b"1,2\n8,9\n"
    (tmp_path / "crashed" / "_temporary").mkdir(parents=True)
    file(invalid_pairs, "crashed/_temporary/part-00000")
    reasons = {
        file(invalid_pairs, "_m.csv"): "not_in_graph",
        file(invalid_pairs, ".m.csv"): "not_in_graph",
        f"{tmp_path}/crashed": "malformed_matching",
        file(b"", "empty.csv"): "ok",
    }
    results = verify_files(spark, [(graph, matching) for matching in reasons])
    assert [result.reason for result in results] == list(reasons.values())
    assert match_file(spark, graph, f"{tmp_path}/out").size == 1


def test_min_partitions_increases_but_never_reduces_partition_count(
    spark, file, configure
):
    paths = {file(b"10,20\n" * 1000): 0}
    configure("spark.sql.files.maxPartitionBytes", 1500)
    for min_partitions, expected in ((None, 4), (1, 4), (30, 30)):
        lines, _ = read_lines(spark, paths, min_partitions)
        counts = lines.groupBy(spark_partition_id()).count().collect()
        assert len(counts) == expected and sum(count for _, count in counts) == 1000


def test_batch_duration_is_not_reported_as_per_graph_duration(spark, file, tmp_path):
    large_csv = "".join(f"{a},{b}\n" for a, b in brute.path(range(3000))).encode()
    inputs = [file(b"1,2\n", "tiny"), file(large_csv, "large")]
    requests = [MatchRequest(path, f"{path}.out", "luby") for path in inputs]
    reports = match_files(spark, requests).reports
    assert [report.seconds for report in reports] == [None, None]
    assert reports[0].batch_seconds == reports[1].batch_seconds > 0
    assert [r.rounds for r in reports] == [
        1,
        max(brute.luby(brute.path(range(3000))).values()),
    ]


@pytest.mark.parametrize(
    "job",
    [
        "luby_best_seed",
        "greedy_batch_resume",
        "profile_choose_match",
        "match_save_verify",
    ],
)
def test_jobs_without_single_file_guarantee_write_multiple_files(
    spark, configure, tmp_path, job
):
    edges = brute.path(range(80))[::2]
    lines = [(a, "g", f"{a},{b}") for a, b in edges]
    tables = {
        "social_edges": edges,
        "suite_edges": [("g", *e) for e in edges],
        "edge_lines": lines,
    }
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    get_builtin_jobs()[job](
        spark, handmade.write_tables(tmp_path, tables), f"{tmp_path}/out"
    )
    files_per_dir = Counter(
        path.parent for path in (tmp_path / "out").rglob("part-*.txt")
    )
    assert min(files_per_dir.values()) > 1


def test_write_matching_creates_single_file_in_new_directory(frame, tmp_path):
    pairs = frame([(2, 1), (-3, 4), (5, None)]).repartition(3)
    target = tmp_path / "deep" / "out"
    assert write_matching(pairs, str(target))
    with pytest.raises(FileExistsError):
        write_matching(frame([]), str(target))
    assert read_output_lines(target) == ["-3,4", "2,1"]
    assert list(target.parent.iterdir()) == [target]


def test_empty_matching_is_written_unless_skip_empty_is_set(frame, tmp_path):
    assert write_matching(frame([]), f"{tmp_path}/kept")
    assert not write_matching(frame([]), f"{tmp_path}/skipped", skip_empty=True)
    assert (
        read_output_lines(tmp_path / "kept") == []
        and not (tmp_path / "skipped").exists()
    )


def test_safe_child_path_prevents_traversal_and_collisions():
    names = [
        "",
        "%",
        ".",
        "..",
        "%2E",
        "../x",
        "/x",
        "_x",
        "a*",
        "A*",
        "a:b",
        "ü" * 300,
        "ü" * 301,
    ]
    children = [
        folders.safe_child_path("/out", name).removeprefix("/out/") for name in names
    ]
    assert len(set(children)) == len(names)
    assert all(
        c[0] not in "._" and len(c) <= 200 and not set(c) & set("/*:") for c in children
    )


@pytest.mark.parametrize("algorithm", [None, "Luby"])
def test_saved_matching_passes_verification(spark, file, tmp_path, algorithm):
    graph = file(b"2,1\n2,1\n3,3\n4,5\n")
    report = match_file(spark, graph, f"{tmp_path}/out", algorithm)
    assert (report.edge_rows, report.size) == (4, 2) and report.seconds > 0
    assert read_output_lines(tmp_path / "out") == ["1,2" if algorithm else "2,1", "4,5"]
    assert verify_file(spark, graph, f"{tmp_path}/out").size == 2


def test_failed_run_writes_no_output(spark, file, tmp_path):
    valid_path = file(b"1,2\n", "good")
    malformed_path = file(b"1,2\nx\n", "bad")
    mtimes_before = get_modification_times(tmp_path)
    with pytest.raises(MalformedFileError):
        match_file(spark, malformed_path, f"{tmp_path}/out")
    with pytest.raises(ValueError, match="exact"):
        match_file(spark, valid_path, f"{tmp_path}/out", "exact")
    with pytest.raises(FileExistsError):
        match_file(spark, valid_path, str(tmp_path))
    assert get_modification_times(tmp_path) == mtimes_before


def test_cli_subcommands(spark, file, tmp_path, capsys):
    graph = file(b"1,2\n2,3\n")
    output = f"{tmp_path}/out"
    with pytest.raises(SystemExit):
        main(["match", graph, output], spark)
    assert main(["match", graph, output, "LUBY", "--min-partitions", "3"], spark) == 0
    assert main(["compute", graph, output], spark) == 1
    assert main(["verify", graph, output], spark) == 0
    assert main(["verify", graph, graph], spark) == 1
    assert main(["jobs"]) == 0
    stdout = capsys.readouterr().out
    assert all(
        part in stdout for part in ("of size 1", "shared_vertex", "greedy_matching: ")
    )
    tables = handmade.write_tables(tmp_path, {"social_edges": [(2, 1), (1, 2)]})
    assert main(["run", "simple_graph_table", tables, f"{tmp_path}/job"], spark) == 0
    assert spark.read.parquet(f"{tmp_path}/job/result").collect() == [(1, 2, 2, True)]
    assert (tmp_path / "job" / "files" / "quarantine").exists()


def test_resumed_run_ignores_partially_written_round(spark, frame, tmp_path):
    rows = brute.random_rows(4, vertices=60, rows=200)
    assert not ResumableLuby(spark, str(tmp_path)).run(frame(rows), stop_after=1)
    partial_dir = tmp_path / "seed-42" / "round-002-attempt-1-torn"
    frame([(1, 2)]).write.parquet(str(partial_dir / "pairs"))
    (partial_dir / "remaining").mkdir()

    # The completed round's checkpoint has all the required state, so the input is not read again.
    resumed = ResumableLuby(spark, str(tmp_path))
    assert resumed.run(frame([]))
    expected = [
        (*pair, round_no, min(round_no, 2))
        for pair, round_no in brute.luby(rows).items()
    ]
    assert sorted(resumed.pairs().collect()) == sorted(expected)
    mtimes_before = get_modification_times(tmp_path)
    assert (
        resumed.run(frame(rows)) and get_modification_times(tmp_path) == mtimes_before
    )


def test_publish_missing_writes_only_missing_or_incomplete_outputs(frame, tmp_path):
    edges = frame(
        [("a", 1, 2), ("b", 3, 4), ("c", 5, 5)], "name STRING, src BIGINT, dst BIGINT"
    )
    paths = {name: f"{tmp_path}/{name}" for name in "cba"}
    assert publish.publish_missing(edges, "name", paths, limit=1) == ["a"]
    mtimes_before = get_modification_times(paths["a"])
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "part-00000.txt").write_text("3,")

    assert publish.publish_missing(edges, "name", paths) == ["b", "c"]
    assert [read_output_lines(paths[name]) for name in "abc"] == [["1,2"], ["3,4"], []]
    assert get_modification_times(paths["a"]) == mtimes_before
    assert [read_output_lines(backup) for backup in tmp_path.glob("_unfinished-*")] == [
        ["3,"]
    ]
    assert publish.publish_missing(edges, "name", paths) == []


@pytest.mark.parametrize(
    ("pairs", "fault"),
    [
        ([(1, 2)], "addable"),
        ([(1, 2), (2, 3)], "shared"),
        ([(1, 4), (2, 3)], "foreign"),
    ],
)
def test_publish_rejects_invalid_or_non_maximal_matching(frame, pairs, fault):
    graph = Graph.from_rows(frame(brute.path([1, 2, 3, 4])))
    with pytest.raises(RuntimeError, match=fault):
        publish.require_maximal_matching(graph, SizedFrame(frame(pairs), len(pairs)))
