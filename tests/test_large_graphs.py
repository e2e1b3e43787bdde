"""Tests for the cost of operators on graphs that exceed the broadcast limit."""

import itertools
import re
import threading

import pyarrow.parquet as pq
import pytest

from edgemate import settings
from edgemate.jobs.publish import require_maximal_matching
from edgemate.models import clusters
from edgemate.operators import claims, edges, greedy, luby
from edgemate.operators.graph import Graph
from edgemate.plans import joins, members, scratch
from edgemate.plans.blocks import sort_globally
from edgemate.plans.scratch import SizedFrame, materialize
from edgemate.queries.matching import matching_summary
from edgemate.sources.versioned import scratch_table
from edgemate.streaming.claims import VerifyClaims
from edgemate.streaming.matching import MaintainedMatching
from tests import brute
from tests.outcomes import index_by_id, ends, group_by_column
from tests.test_plans import get_local_path, get_query_plan

SHUFFLE_JOIN_PATTERN = re.compile("SortMergeJoin|ShuffledHashJoin")


@pytest.fixture
def large(configure):
    """Lower the task and broadcast limits so a graph of a few hundred vertices exceeds them."""
    configure(settings.TASK_ROWS, 100)
    configure(settings.BROADCAST_ROWS, 40)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def rows_given(monkeypatch):
    """Spy on a function, recording the row count of its first argument on each call."""

    def spy_on(module, name):
        row_counts, original = [], getattr(module, name)

        def wrapper(df, *args, **kwargs):
            row_counts.append(df.count())
            return original(df, *args, **kwargs)

        monkeypatch.setattr(module, name, wrapper)
        return row_counts

    return spy_on


@pytest.fixture
def frames_written(monkeypatch):
    """Return a list that records every DataFrame written to scratch storage."""
    written_dfs = []
    original_write = scratch.write_counted

    def write_spy(df, *args, **metrics):
        written_dfs.append(df)
        return original_write(df, *args, **metrics)

    monkeypatch.setattr(scratch, "write_counted", write_spy)
    return written_dfs


@pytest.mark.parametrize("spacing", [1, 10**12])
def test_read_keys_prefilters_rows_before_shuffle(spark, large, rows_given, spacing):
    df = spark.range(5000).selectExpr(f"id * {spacing} AS id", "id AS value")
    keys_df = df.filter("value % 20 = 0")
    lookup_counts = rows_given(members, "lookup")
    prefilter_counts = rows_given(members, "_sifted")
    with scratch_table(spark, df.schema, ["id"]) as table:
        table.upsert(0, SizedFrame(df, 5000))
        assert (
            sorted(table.read_keys(SizedFrame(keys_df, 250), 1).collect())
            == keys_df.collect()
        )
    assert prefilter_counts == [5000] and sum(lookup_counts) < 500


def test_select_best_seed_prunes_losing_draws(frame, large, rows_given):
    input_edges = [*itertools.combinations(range(40), 2), *brute.path(range(39, 60))]
    offer_counts = rows_given(luby, "highest_offer")
    report, pairs = luby.select_best_seed(frame(input_edges), [1, 2])
    runs = {seed: brute.luby(input_edges, seed=seed) for seed in (1, 2)}
    best_seed = max(runs, key=lambda seed: len(runs[seed]))
    expected = [
        (seed, len(run), max(run.values()), seed == best_seed)
        for seed, run in runs.items()
    ]
    assert report.collect() == expected
    assert {(row.src, row.dst): row.matched_round for row in pairs.collect()} == runs[
        best_seed
    ]
    assert max(offer_counts) < len(input_edges)


def test_repair_matching_avoids_shuffle_join(frame, large, capsys):
    input_edges = brute.path(range(101))
    claimed_pairs = [("long", *pair) for pair in input_edges[:80:2]] + [
        ("void", None, 1)
    ]
    claims_df = frame(claimed_pairs, "claim STRING, src BIGINT, dst BIGINT")
    repaired_df = claims.repair_matching(
        claims.Claims(claims_df, Graph.from_rows(frame(input_edges)))
    )
    assert not SHUFFLE_JOIN_PATTERN.search(get_query_plan(repaired_df, capsys))
    rows_by_claim = group_by_column(repaired_df.collect(), "claim")
    for name, kept_count in (("long", 80), ("void", 0)):
        brute.check_maximal(set(input_edges), index_by_id(rows_by_claim[name]))
        assert len(rows_by_claim[name]) == 101
        assert (
            sum(row.kept_mate is not None for row in rows_by_claim[name]) == kept_count
        )


def test_large_batch_shuffles_only_affected_subgraph(spark, frame, large, rows_given):
    input_edges = brute.path(range(3000))
    job = MaintainedMatching(spark, scratch.create_scratch_folder(spark, "job").path)
    job.start_from(frame(input_edges[::2]))
    changes_df = frame(input_edges[:120]).selectExpr(
        "*",
        "src AS event_id",
        "timestamp_seconds(1) AS event_ts",
        "timestamp_seconds(2) AS arrived_ts",
        "if(src % 2 = 0, 'remove', 'add') AS kind",
    )
    join_counts = rows_given(joins, "_join")
    job.apply(materialize(changes_df), 1)
    brute.check_maximal(
        {*input_edges[1:120:2], *input_edges[120::2]},
        index_by_id(job.current().collect()),
    )
    assert max(join_counts) < 500


def test_label_propagation_filters_arcs_without_shuffle_join(
    frame, large, frames_written, capsys
):
    labels_df = frame(
        [(id, id // 100) for id in range(0, 200, 2)], "id BIGINT, cluster_id BIGINT"
    )
    graph = Graph.from_rows(frame(brute.path(range(200))[::2]))
    predictions_df = clusters.propagate_labels(graph, labels_df)
    assert dict(predictions_df.collect()) == {id: id // 100 for id in range(1, 200, 2)}
    (arcs_df,) = (df for df in frames_written if "neighbor" in df.columns)
    assert not SHUFFLE_JOIN_PATTERN.search(get_query_plan(arcs_df, capsys))


def test_stalled_graphs_are_scanned_concurrently(frame, configure, monkeypatch):
    configure(settings.TASK_ROWS, 100)
    path_edges = brute.path(range(600))
    threads = set()
    original_scan = greedy._scan_blocks

    def scan_spy(*args):
        threads.add(threading.current_thread())
        return original_scan(*args)

    monkeypatch.setattr(greedy, "_scan_blocks", scan_spy)
    df = frame(path_edges).selectExpr(
        "*", "0 AS priority", "explode(array('a', 'b')) AS name"
    )
    actual = group_by_column(
        greedy.priority_matching(df, keys=["name"]).pairs.collect(), "name"
    )
    assert [sorted(ends(actual[name])) for name in "ab"] == [path_edges[::2]] * 2
    assert len(threads - {threading.current_thread()}) >= 2


def test_claimed_pairs_are_looked_up_without_shuffling_the_graph(
    spark, frame, large, rows_given
):
    input_edges = brute.path(range(3000))
    job = VerifyClaims(
        spark, scratch.create_scratch_folder(spark, "job").path, frame(input_edges)
    )
    claimed_df = frame([*input_edges[:200:2], (5000, 5001)])
    totals_df = claimed_df.selectExpr(
        "'a' AS claim", "'pair' AS kind", "*", "1L AS total"
    )
    join_counts = rows_given(joins, "_join")
    job.apply(materialize(totals_df), 1)
    assert job.faults.read().collect() == [("a", "foreign_pairs", 5000, 5001)]
    assert max(join_counts) < 500


def test_large_blocklist_is_applied_without_shuffle_join(spark, frame, large, capsys):
    input_edges = [*brute.path(range(300)), (1, 2), (None, 4)]
    remaining_df = edges.remove_vertices(frame(input_edges), spark.range(0, 300, 3))
    assert not SHUFFLE_JOIN_PATTERN.search(get_query_plan(remaining_df, capsys))
    assert sorted(ends(remaining_df.collect())) == [(1, 2), *input_edges[1:299:3]]


def make_grid_edges(side):
    horizontal_edges = [(v, v + 1) for v in range(side * side) if (v + 1) % side]
    return horizontal_edges + [(v, v + side) for v in range(side * (side - 1))]


def test_greedy_skips_degree_lookup_for_edges_pruned_by_initial_matches(
    frame, large, rows_given
):
    leaf_edges = [(hub, 100 + 4 * hub + leaf) for hub in range(50) for leaf in range(4)]
    input_edges = [
        *itertools.combinations(range(50), 2),
        *leaf_edges,
        *brute.cycle(range(400, 407)),
    ]
    join_counts = rows_given(greedy, "join_vertices")
    pairs = greedy.greedy_matching(frame(input_edges)).pairs.collect()
    assert sorted(ends(pairs)) == sorted(brute.greedy(input_edges))
    assert sum(join_counts) < len(input_edges) / 4


def test_matching_summary_builds_graph_once_for_both_algorithms(
    spark, handmade_dir, rows_given
):
    input_counts = rows_given(Graph, "from_rows")
    rows = (
        matching_summary(spark, handmade_dir).select("algorithm", "converged").collect()
    )
    assert rows == [("greedy", True), ("luby", True)] and len(input_counts) == 1


def test_augmentable_pairs_deduplicates_rows_shared_across_claims(frame, rows_written):
    path_edges = [
        edge
        for start in range(0, 80, 4)
        for edge in brute.path(range(start, start + 4))
    ]
    input_edges = [*path_edges, (1, -5), *brute.cycle([100, 101, -7])]
    shared_pairs = [*path_edges[1::3], (100, 101)]
    names = [f"c{i:02}" for i in range(66)]
    extra_pairs = [
        ("c63", 5, 4),
        ("c64", 2, 1),
        ("c64", 1, 50),
        ("c65", 9, 9),
        ("c65", None, 9),
    ]
    claimed_pairs = [
        (name, *pair) for name in names for pair in shared_pairs
    ] + extra_pairs
    claims_df = frame(claimed_pairs, "claim STRING, src BIGINT, dst BIGINT")
    actual = claims.augmentable_pairs(
        claims.Claims(claims_df, Graph.from_rows(frame(input_edges)))
    ).collect()
    expected = [
        (name, a, b, 1 + (a == 1), 1) for name in names for a, b in path_edges[1::3]
    ]
    assert sorted(actual) == [row for row in expected if row[:2] != ("c63", 5)]
    assert max(rows_written) < len(claimed_pairs) / 10


def test_selected_graphs_reuse_cached_degrees(frame, frames_written, capsys):
    graphs = Graph.from_rows(
        frame([(1, 2), (2, 3)]).selectExpr("*", "src AS name"), ["name"]
    )
    assert graphs.degrees.rows == 4
    frames_written.clear()
    selected = graphs.only(SizedFrame(frame([(2,)], "name BIGINT"), 1))
    assert sorted(selected.degrees.df.collect()) == [(2, 2, 1), (2, 3, 1)]
    assert not any("Aggregate" in get_query_plan(df, capsys) for df in frames_written)


def test_publish_validation_shuffles_few_unmatched_edges(frame, large, rows_given):
    input_edges = brute.simple(itertools.combinations(range(100), 2)) - {(0, 3)}
    graph = Graph.from_rows(frame(input_edges))
    pairs = brute.path(range(100))[::2]
    lookup_counts = rows_given(members, "lookup")
    require_maximal_matching(graph, SizedFrame(frame(pairs), 50))
    assert 50 <= sum(lookup_counts) < 500
    with pytest.raises(RuntimeError, match="a foreign pair"):
        require_maximal_matching(
            graph, SizedFrame(frame([(3, 0), (1, 2), *pairs[2:]]), 50)
        )


def test_global_sort_does_not_duplicate_sort_columns(frame, capsys):
    sorted_df = sort_globally(frame([(2, 1), (1, 1), (1, 2)]), ["src", "-dst"])
    assert "rangepartitioning(src#" in get_query_plan(sorted_df, capsys)
    assert sorted_df.collect() == [(1, 2), (1, 1), (2, 1)]


def test_materialize_dictionary_encodes_only_string_columns(spark):
    materialized = materialize(
        spark.range(1000, numPartitions=1).selectExpr("'graph' AS name", "id % 2 AS id")
    )
    (row_group,) = (
        pq.read_metadata(file).row_group(0)
        for file in get_local_path(materialized).glob("*.parquet")
    )
    assert [row_group.column(i).has_dictionary_page for i in (0, 1)] == [True, False]
