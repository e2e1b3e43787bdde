"""Command line: match an edge file, verify a matching file, or run a ready-made job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from edgemate.functions.draws import DEFAULT_SEED
from edgemate.jobs.match_files import WRITTEN, MatchOptions, match_file
from edgemate.jobs.verify_files import verify_file
from edgemate.operators.runs import ALGORITHMS, GREEDY
from edgemate.queries import claims, edges, files, learning, matching, stored, structure
from edgemate.session import build_session
from edgemate.sources.text import MalformedFileError


def get_builtin_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of ``edgemate.queries``, keyed by name."""
    return {
        name: function
        for module in (files, edges, matching, claims, structure, stored, learning)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="edgemate", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("input", help="file, folder or pattern of src,dst lines")
    common.add_argument("output", help="folder to create")
    common.add_argument("--seed", type=int, default=DEFAULT_SEED)
    common.add_argument("--id-bits", type=int, choices=(32, 64), default=64)
    common.add_argument(
        "--min-partitions", type=int, help="scan with at least so many tasks"
    )
    common.add_argument("--many-files", action="store_true", help="write in parallel")

    compute = subparsers.add_parser(
        "compute", parents=[common], help="match a file, save the pairs"
    )
    compute.add_argument(
        "algorithm", nargs="?", type=str.lower, choices=ALGORITHMS, default=GREEDY
    )
    compute.add_argument(
        "--skip-empty", action="store_true", help="make no folder for no pairs"
    )
    compute.set_defaults(action=_compute)

    match_help = "as compute, but the algorithm is required and no pairs make no folder"
    match = subparsers.add_parser("match", parents=[common], help=match_help)
    match.add_argument("algorithm", type=str.lower, choices=ALGORITHMS)
    match.set_defaults(action=_compute, skip_empty=True)

    verify = subparsers.add_parser(
        "verify", help="check a matching file against its graph file"
    )
    verify.add_argument("graph")
    verify.add_argument("matching")
    verify.set_defaults(action=_verify)

    run = subparsers.add_parser(
        "run", help="run a ready-made job on a folder of Parquet tables"
    )
    run.add_argument("job", choices=get_builtin_jobs(), metavar="job")
    run.add_argument("data_dir")
    run.add_argument(
        "output", help="folder for the job's 'result' rows and any 'files' it writes"
    )
    run.set_defaults(action=_run)

    subparsers.add_parser("jobs", help="list the ready-made jobs")
    return parser


def _compute(spark: SparkSession, given: argparse.Namespace) -> int:
    options = MatchOptions(
        id_bits=given.id_bits,
        skip_empty=given.skip_empty,
        single_file=not given.many_files,
        seed=given.seed,
    )
    try:
        report = match_file(spark, given.input, given.output, given.algorithm, options)
    except (FileExistsError, FileNotFoundError, MalformedFileError) as error:
        print(error, file=sys.stderr)
        return 1
    if report.status == WRITTEN:
        run_stats = f"{report.rounds} rounds, {report.seconds:.1f} s"
        print(f"{report.algorithm} matched {report.size} pairs ({run_stats})")
    else:
        print("nothing to match, so no folder was made", file=sys.stderr)
    return 0


def _verify(spark: SparkSession, given: argparse.Namespace) -> int:
    result = verify_file(spark, given.graph, given.matching)
    if not result.valid:
        print(f"not a matching of the graph: {result.reason}")
        return 1
    print(f"valid matching of size {result.size}")
    return 0


def _run(spark: SparkSession, given: argparse.Namespace) -> int:
    job = get_builtin_jobs()[given.job]
    if "output_dir" in inspect.signature(job).parameters:
        job = partial(job, output_dir=f"{given.output}/files")
    job(spark, given.data_dir).write.parquet(f"{given.output}/result")
    return 0


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in get_builtin_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("edgemate").setLevel(logging.INFO)
    return args.action(spark or build_session(), args)
