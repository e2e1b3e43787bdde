"""Publish matchings for a collection of graphs, with one output directory per graph."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from edgemate.functions.lines import parse_lines
from edgemate.operators.edges import canonical_edges
from edgemate.operators.graph import Graph, drop_matched
from edgemate.operators.profile import DENSE_DEGREE, LARGE_EDGES, advise
from edgemate.operators.runs import ALGORITHMS, GREEDY, Run, run_algorithm
from edgemate.operators.verify import overmatched_vertices
from edgemate.plans.concurrent import run_concurrently
from edgemate.plans.joins import lookup, union_all
from edgemate.plans.members import filter_keys
from edgemate.plans.scratch import SizedFrame, materialize
from edgemate.sources import folders
from edgemate.sources.tables import create_local_df
from edgemate.sources.text import (
    to_write_targets,
    folder_per_name,
    read_saved_lines,
    write_matchings,
)

log = logging.getLogger(__name__)


def publish_missing(
    edges: DataFrame, key: str, paths: Mapping[str, str], limit: int | None = None
) -> list[str]:
    """Publish a greedy matching for each graph whose directory in ``paths`` has no success marker.

    Publishes at most ``limit`` graphs in name order and returns their names. Completed outputs are
    left untouched. Partial output is moved to a hidden backup next to its replacement.
    """
    spark = edges.sparkSession
    names = sorted(
        name
        for name, path in paths.items()
        if not folders.has_success_marker(spark, path)
    )
    pending = {name: paths[name] for name in names[:limit]}
    if not pending:
        return []
    pending_keys = SizedFrame(
        create_local_df(spark, zip(pending), f"{key} STRING"), len(pending)
    )
    graph = Graph.from_rows(lookup(edges, pending_keys, [key], "semi"), [key])
    run = run_algorithm(graph, GREEDY)
    for path in pending.values():
        if folders.exists(spark, path):
            backup_path = folders.move_to_backup(spark, path)
            log.warning("%s was half-written and is kept as %s", path, backup_path)
    write_matchings(
        run.matching.pairs, [key], to_write_targets(pending), single_file=False
    )
    return list(pending)


def read_published(
    spark: SparkSession, key: str, paths: Mapping[str, str]
) -> DataFrame:
    """Read the published pairs from each graph's output directory."""
    return parse_lines(read_saved_lines(spark, key, paths)).select(key, "src", "dst")


def profile_choose_match(
    edges: DataFrame,
    key: str,
    folder: str,
    max_edges: int = LARGE_EDGES,
    dense_degree: int = DENSE_DEGREE,
) -> DataFrame:
    """Profile each graph, run the recommended algorithm, then verify and publish the matchings.

    Writes ``profiles`` and ``matchings/<name>`` under ``folder``, and returns each vertex's
    ``algorithm`` and ``mate``.
    """
    spark = edges.sparkSession
    graph = Graph.from_rows(edges, [key])
    profiles = materialize(advise(edges, graph, max_edges, dense_degree))

    def run_matching(algorithm: str) -> Run:
        selected = SizedFrame(
            profiles.df.filter(f"algorithm = '{algorithm}'"), profiles.rows
        )
        return run_algorithm(graph.only(selected), algorithm)

    paths, _, *runs = run_concurrently(
        spark,
        partial(folder_per_name, profiles.df, key, f"{folder}/matchings"),
        partial(profiles.df.write.parquet, f"{folder}/profiles"),
        *(partial(run_matching, algorithm) for algorithm in ALGORITHMS),
    )
    all_pairs = union_all([run.labelled_pairs([key]) for run in runs])
    pairs = materialize(all_pairs.select(key, "src", "dst"))
    require_maximal_matching(graph, pairs)
    write_matchings(pairs.df, [key], to_write_targets(paths), single_file=False)
    return lookup(graph.mates(pairs.df), profiles, [key]).select(
        key, "id", "algorithm", "mate"
    )


def require_maximal_matching(graph: Graph, pairs: SizedFrame) -> None:
    """Raise unless ``pairs`` is a valid and maximal matching of each graph."""
    keys = graph.keys
    join_keys = [*keys, "src", "dst"]
    canonical_pairs = canonical_edges(pairs.df, keys)
    pairs_in_graph = filter_keys(
        graph.edges.df, SizedFrame(canonical_pairs, pairs.rows), join_keys
    )
    checks = {
        "a shared vertex": overmatched_vertices(pairs.df, keys),
        "a foreign pair": canonical_pairs.join(pairs_in_graph, join_keys, "anti"),
        "an addable edge": drop_matched(graph.edges.df, pairs, keys),
    }
    violations = [
        df.selectExpr(*keys, f"'{reason}' AS fault") for reason, df in checks.items()
    ]
    if example := union_all(violations).agg(expr("min(struct(*))")).first()[0]:
        raise RuntimeError(f"not a maximal matching: {example.asDict()}")
