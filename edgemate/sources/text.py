"""Edge file readers and writers that batch multiple files into a single scan or write."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import expr, lit

from edgemate.functions.lines import (
    MATCHER_FORMAT,
    PAIR_AS_LINE,
    VERIFIER_FORMAT,
    LineFormat,
    parse_lines,
)
from edgemate.operators.edges import canonical_edges, drop_null_endpoints
from edgemate.plans.concurrent import map_concurrently, run_concurrently
from edgemate.plans.joins import lookup
from edgemate.plans.scratch import SizedFrame, create_scratch_folder, materialize
from edgemate.session import clone_session
from edgemate.sources import folders
from edgemate.sources.tables import create_local_df

log = logging.getLogger(__name__)

# Spark's line reader silently strips a leading byte order mark (BOM). Detect it from the gap
# between file size and total line bytes: three, or two if there is no trailing newline.
_BOM_STRIPPED_EXPR = "max(file_size) - sum(line_bytes) IN (2, 3)"
_COMPRESSED_SUFFIXES = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".snappy",
    ".zst",
    ".zstd",
)
_HIDDEN_PREFIXES = (".", "_")
_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"


class MalformedFileError(ValueError):
    """Raised when an edge file contains a line that does not match the expected format."""


@dataclass(frozen=True)
class InputReport:
    """Scan status and row counts for one input path."""

    path: str
    input_no: int
    found: bool
    edge_rows: int = 0
    loop_rows: int = 0
    bad_lines: int = 0

    @property
    def error(self) -> Exception | None:
        if not self.found:
            return FileNotFoundError(
                f"{self.path} does not exist or holds no data file"
            )
        if self.bad_lines:
            return MalformedFileError(
                f"{self.path} has {self.bad_lines} malformed line(s)"
            )
        return None


@dataclass(frozen=True)
class ScanResult:
    """The ``input_no, src, dst`` rows of all valid inputs, and a report for each path."""

    edges: DataFrame
    inputs: dict[str, InputReport]

    def edges_of(self, paths: Iterable[str]) -> DataFrame:
        return _filter_by_inputs(
            self.edges, [self.inputs[path] for path in paths], "semi"
        )

    def named(self, df: DataFrame, column: str, paths: Mapping[str, str]) -> DataFrame:
        """Replace ``input_no`` in ``df`` with ``column``, set to the input's name in ``paths``."""
        names = [(self.inputs[path].input_no, name) for name, path in paths.items()]
        name_lookup = _create_local_lookup(
            df.sparkSession, names, f"input_no INT, {column} STRING"
        )
        other_columns = (col_name for col_name in df.columns if col_name != "input_no")
        return lookup(df, name_lookup, ["input_no"]).select(column, *other_columns)


def _create_local_lookup(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> SizedFrame:
    return SizedFrame(create_local_df(spark, rows, schema), len(rows))


def _filter_by_inputs(
    edges: DataFrame, reports: Sequence[InputReport], how: str
) -> DataFrame:
    input_ids = sorted({(report.input_no,) for report in reports})
    return lookup(
        edges,
        _create_local_lookup(edges.sparkSession, input_ids, "input_no INT"),
        ["input_no"],
        how,
    )


def _list_data_files(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Resolve a file, folder or glob to a mapping of Spark-readable paths to their data files.

    Spark skips files whose names start with a dot or underscore even when requested explicitly,
    so those are read from a copy. Hidden files inside a folder are treated as markers and skipped.
    """
    matches = folders.glob(spark, path)
    if path.rstrip("/").rpartition("/")[2].startswith(_HIDDEN_PREFIXES):
        sources = [_copy_hidden_file(spark, match) for match in matches]
    else:
        sources = [path] if matches else []
    listing = {
        source: _create_reader(spark).text(source).inputFiles() for source in sources
    }
    return {source: files for source, files in listing.items() if files}


def _copy_hidden_file(spark: SparkSession, path: str) -> str:
    if not folders.is_file(spark, path):
        return path
    copy_path = (
        f"{create_scratch_folder(spark, 'copy').path}/copy{path.rpartition('/')[2]}"
    )
    folders.copy_file(spark, path, copy_path)
    return copy_path


def _create_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(lineSep="\n", recursiveFileLookup=True)


def _session_for_min_partitions(
    spark: SparkSession, sources: Iterable[str], min_partitions: int
) -> SparkSession:
    """Clone the session, reducing the split size if needed to reach ``min_partitions``."""
    matches = [match for source in sources for match in folders.glob(spark, source)]
    input_bytes = sum(
        map_concurrently(spark, partial(folders.total_bytes, spark), matches)
    )
    max_split_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return clone_session(
        spark,
        {_SPLIT_BYTES: min(max_split_bytes, max(1, input_bytes // min_partitions))},
    )


def read_lines(
    spark: SparkSession, paths: Mapping[str, int], min_partitions: int | None = None
) -> tuple[DataFrame, set[str]]:
    """Read files, folders or globs; return their lines and the paths that contain data files.

    LF is the only line separator. Each line is tagged with its path's ``input_no`` and its file's
    ``file_no`` and ``file_size`` (null for compressed files). ``min_partitions`` can increase read
    parallelism for splittable files, but never reduces it.
    """
    listings = dict(
        zip(
            paths,
            map_concurrently(spark, partial(_list_data_files, spark), paths),
            strict=True,
        )
    )
    input_files = [
        (f, paths[path])
        for path, listing in listings.items()
        for f in chain(*listing.values())
    ]
    sources = list(dict.fromkeys(chain(*listings.values())))
    session = (
        _session_for_min_partitions(spark, sources, min_partitions)
        if min_partitions
        else spark
    )
    file_lookup = _create_local_lookup(
        session,
        [
            (f, input_no, file_no, not f.endswith(_COMPRESSED_SUFFIXES))
            for file_no, (f, input_no) in enumerate(input_files)
        ],
        "file STRING, input_no INT, file_no INT, plain BOOLEAN",
    )
    metadata_exprs = ("input_file_name() AS file", "_metadata.file_size")
    lines = (
        _create_reader(session)
        .text(sources)
        .selectExpr("value AS raw_line", *metadata_exprs)
    )
    columns = (
        "input_no",
        "file_no",
        "if(plain, file_size, NULL) AS file_size",
        "raw_line",
    )
    found_paths = {path for path, listing in listings.items() if listing}
    return lookup(lines, file_lookup, ["file"]).selectExpr(*columns), found_paths


def scan_files(
    spark: SparkSession,
    paths: Iterable[str],
    line_format: LineFormat = MATCHER_FORMAT,
    min_partitions: int | None = None,
) -> ScanResult:
    """Parse multiple inputs in one scan, logging and skipping any that are missing or malformed.

    A path with no data files, such as the output folder of a failed job, is treated as missing.
    """
    input_ids = {path: input_no for input_no, path in enumerate(dict.fromkeys(paths))}
    raw_lines, found_paths = read_lines(spark, input_ids, min_partitions)
    metric_exprs = (
        f"{line_format.is_bad} AS bad",
        "octet_length(raw_line) + 1 AS line_bytes",
    )
    columns = ("input_no", "file_no", "file_size", "src", "dst", *metric_exprs)
    parsed = materialize(
        parse_lines(raw_lines, "raw_line", line_format).selectExpr(*columns), spark
    ).df
    file_stats = parsed.groupBy("input_no", "file_no").agg(
        expr("count(src) AS edge_rows"),
        expr("count_if(src = dst) AS loop_rows"),
        expr(f"greatest(count_if(bad), int({_BOM_STRIPPED_EXPR})) AS bad_lines"),
    )
    input_stats = file_stats.groupBy("input_no").sum(
        "edge_rows", "loop_rows", "bad_lines"
    )
    counts = {input_no: totals for input_no, *totals in input_stats.collect()}
    reports = {
        path: InputReport(
            path, input_no, path in found_paths, *counts.get(input_no, ())
        )
        for path, input_no in input_ids.items()
    }
    failed = [report for report in reports.values() if report.error]
    for report in failed:
        log.error("cannot read edges: %s", report.error)
    edges = drop_null_endpoints(parsed).select("input_no", "src", "dst")
    return ScanResult(
        _filter_by_inputs(edges, failed, "anti") if failed else edges, reports
    )


def _read_strict(
    spark: SparkSession,
    path: str,
    line_format: LineFormat,
    min_partitions: int | None = None,
) -> DataFrame:
    scan = scan_files(spark, [path], line_format, min_partitions)
    if error := scan.inputs[path].error:
        raise error
    return scan.edges.drop("input_no")


def read_edges(
    spark: SparkSession, path: str, id_bits: int = 64, min_partitions: int | None = None
) -> DataFrame:
    """Read ``src, dst`` edges, failing on any non-empty line that is not two integers."""
    return _read_strict(spark, path, LineFormat(id_bits), min_partitions)


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read the first two integers of each line, smaller first. Fail on empty or malformed lines."""
    return canonical_edges(_read_strict(spark, path, VERIFIER_FORMAT))


def write_lines(
    lines: DataFrame,
    targets: Mapping[str, tuple],
    single_file: bool = True,
    skip_empty: bool = False,
) -> list[str]:
    """Write the ``value`` column to new folders and return the paths created.

    ``targets`` maps each folder to the key values (all other columns) of its rows. Output is first
    written to a sibling staging folder, so each target is published atomically.
    ``single_file`` writes each folder from a single task; disable it for very large outputs.
    """
    spark, created_paths = lines.sparkSession, []
    targets_by_parent = defaultdict(list)
    exists_flags = map_concurrently(spark, partial(folders.exists, spark), targets)
    for target, exists in zip(targets, exists_flags, strict=True):
        if exists:
            raise FileExistsError(f"{target} already exists")
        targets_by_parent[folders.qualify(spark, target).rpartition("/")[0]].append(
            target
        )
    key_types = {name: dtype for name, dtype in lines.dtypes if name != "value"}
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in (key_types | {"slot": "INT"}).items()
    )
    for parent, siblings in targets_by_parent.items():
        slot_rows = [(*targets[target], slot) for slot, target in enumerate(siblings)]
        routed_lines = lookup(
            lines, _create_local_lookup(spark, slot_rows, schema), list(key_types)
        ).select("slot", "value")
        writer = routed_lines.write
        if single_file:
            writer = routed_lines.repartition("slot").write.option(
                "maxRecordsPerFile", 0
            )
        with folders.TemporaryFolder(spark, parent, "_staging") as staging_dir:
            writer.partitionBy("slot").text(staging_dir)
            publish_tasks = (
                partial(
                    _publish, spark, f"{staging_dir}/slot={slot}", target, skip_empty
                )
                for slot, target in enumerate(siblings)
            )
            created_paths += compress(siblings, run_concurrently(spark, *publish_tasks))
    return created_paths


def _publish(spark: SparkSession, staged: str, target: str, skip_empty: bool) -> bool:
    if not folders.exists(spark, staged):
        if skip_empty:
            log.warning("nothing to write, so %s was not created", target)
            return False
        folders.touch(spark, f"{staged}/part-00000.txt")
    folders.touch(spark, f"{staged}/{folders.SUCCESS_MARKER}")
    folders.move(spark, staged, target)
    return True


def write_matchings(
    pairs: DataFrame,
    keys: Sequence[str],
    targets: Mapping[str, tuple],
    single_file: bool = True,
    skip_empty: bool = False,
) -> list[str]:
    """Write matchings as ``u,v`` lines; ``targets`` maps each new folder to its ``keys`` values."""
    lines = drop_null_endpoints(pairs).selectExpr(*keys, f"{PAIR_AS_LINE} AS value")
    return write_lines(lines, targets, single_file, skip_empty)


def write_matching(
    pairs: DataFrame, path: str, single_file: bool = True, skip_empty: bool = False
) -> bool:
    """Write one matching to a new folder and return whether the folder was created."""
    keyed_pairs = pairs.withColumn("list_no", lit(0))
    return bool(
        write_matchings(keyed_pairs, ["list_no"], {path: (0,)}, single_file, skip_empty)
    )


def folder_per_name(df: DataFrame, column: str, parent: str) -> dict[str, str]:
    """Map the sorted distinct values of ``column`` to subfolders. Collects them to the driver."""
    names = sorted(row[0] for row in df.select(column).distinct().collect())
    return {name: folders.safe_child_path(parent, name) for name in names}


def to_write_targets(paths: Mapping[str, str]) -> dict[str, tuple]:
    """Convert a name-to-folder mapping into the ``targets`` mapping that the writers expect."""
    return {path: (name,) for name, path in paths.items()}


def export_lines(lines: DataFrame, column: str, parent: str) -> dict[str, str]:
    """Export ``raw_line`` rows as text files and return the output folder for each file name."""
    paths = folder_per_name(lines, column, parent)
    write_lines(
        lines.selectExpr(column, "raw_line AS value"),
        to_write_targets(paths),
        single_file=False,
    )
    return paths


def read_saved_lines(
    spark: SparkSession, column: str, paths: Mapping[str, str]
) -> DataFrame:
    """Read ``raw_line`` rows from a name-to-folder mapping, adding the name as ``column``."""
    lines, _ = read_lines(
        spark, {path: input_no for input_no, path in enumerate(paths.values())}
    )
    name_lookup = _create_local_lookup(
        spark, list(enumerate(paths)), f"input_no INT, {column} STRING"
    )
    return lookup(lines, name_lookup, ["input_no"]).select(column, "raw_line")
