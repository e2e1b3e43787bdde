"""Tests for tables and streaming jobs under replays, late-arriving events and simulated crashes."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from edgemate import settings
from edgemate.jobs.graph_tables import (
    IncrementalGraphTable,
    LineLoader,
    SimpleGraphTable,
)
from edgemate.plans.scratch import SizedFrame
from edgemate.sources import versioned
from edgemate.sources.tables import SCHEMAS
from edgemate.sources.versioned import VersionedTable
from edgemate.streaming.changes import DailyChanges, EdgeState, LiveDegrees
from edgemate.streaming.claims import VerifyClaims
from edgemate.streaming.ingest import IngestEdgeLines
from edgemate.streaming.matching import FirstFitMatching, MaintainedMatching
from tests import brute
from tests.outcomes import index_by_id, ends

EDGE_CHANGES_SCHEMA = SCHEMAS["edge_changes"]
START_TIME = datetime(2025, 3, 1, tzinfo=UTC)


def make_change_event(event_id, kind, src, dst, day=0, arrived=0):
    return (
        event_id,
        START_TIME + timedelta(day),
        START_TIME + timedelta(max(day, arrived)),
        kind,
        src,
        dst,
    )


FIRST_BATCH = [
    make_change_event(1, "add", 1, 2),
    make_change_event(2, "remove", 4, 3, day=1),
]
SECOND_BATCH = [
    FIRST_BATCH[0],
    make_change_event(3, "add", 3, 4, arrived=2),
    make_change_event(4, "add", 2, 5, day=2),
]


@pytest.fixture
def counters(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), "src BIGINT, dst BIGINT", ["src"])


@pytest.fixture
def crash_and_resume(spark, frame, tmp_path, monkeypatch):
    """Run a job on two batches, crash after the second batch's first upsert, then restart it."""

    def run(job, schema, first_batch, second_batch):
        landing_dir = f"{tmp_path}/landing"
        original_upsert = VersionedTable.upsert
        frame(first_batch, schema).write.parquet(landing_dir)
        stream_df = spark.readStream.schema(schema).parquet(landing_dir)
        job.catch_up(stream_df)
        frame(second_batch, schema).write.mode("append").parquet(landing_dir)

        def upsert_and_crash(*args):
            original_upsert(*args)
            raise RuntimeError("made-up crash")

        with monkeypatch.context() as patch:
            patch.setattr(VersionedTable, "upsert", upsert_and_crash)
            with pytest.raises(StreamingQueryException, match="made-up"):
                job.catch_up(stream_df)
        job.catch_up(stream_df)
        return job

    return run


def test_version_writes_are_idempotent_and_partial_writes_are_ignored(
    counters, frame, tmp_path
):
    counters.add(1, SizedFrame(frame([(1, 10), (2, 20)]), 2))
    counters.add(1, SizedFrame(frame([(1, 10), (2, 20)]), 2))
    partial_dir = tmp_path / "0000000002-0000000002-torn"
    partial_dir.mkdir()
    (partial_dir / "part-00000.parquet").write_bytes(b"PAR1")
    assert sorted(counters.read().collect()) == [(1, 10), (2, 20)]
    counters.add(2, SizedFrame(frame([(2, 5), (3, 1)]), 2))
    assert sorted(counters.read().collect()) == [(1, 10), (2, 25), (3, 1)]
    assert sorted(counters.read(before=2).collect()) == [(1, 10), (2, 20)]


def test_compaction_keeps_every_version_readable(counters, frame, monkeypatch):
    monkeypatch.setattr(versioned, "_MERGE_EVERY", 2)
    for version in range(6):
        counters.upsert(version, frame([(version % 3, version)]))
    assert sorted(counters.read().collect()) == [(0, 3), (1, 4), (2, 5)]
    assert len({file.rpartition("/")[0] for file in counters.read().inputFiles()}) == 3
    assert sorted(counters.read(before=4).collect()) == [(0, 3), (1, 1), (2, 2)]
    assert counters.written_in(4).collect() == [(1, 4)]


def test_small_batch_lookup_prunes_table_files(spark, counters, frame, configure):
    configure(settings.TASK_ROWS, 100)
    counters.upsert(
        0, SizedFrame(spark.range(800).selectExpr("id AS src", "1 AS dst"), 800)
    )
    batch = SizedFrame(frame([(5, 10), (900, 10)], "src INT, dst INT"), 2)
    assert len(counters.read().inputFiles()) == 8
    assert 1 <= len(counters.beside_stored(batch, 1).inputFiles()) <= 2
    counters.add(1, batch)
    assert sorted(counters.read().filter("dst > 1").collect()) == [(5, 11), (900, 10)]


def test_rerun_overwrites_simple_graph_and_quarantine(spark, frame, tmp_path):
    tables = SimpleGraphTable(spark, str(tmp_path))
    tables.load(frame([(8, 9), (7, 7)]))
    tables.load(frame([(2, 1), (2, 1), (3, 3), (None, 4)]))
    assert tables.edges.read().collect() == [(1, 2, 2, False)]
    quarantined_rows = set(tables.quarantine.read().collect())
    assert quarantined_rows == {(3, 3, "self_loop"), (None, 4, "missing_end")}


def test_malformed_lines_are_quarantined_unchanged(spark, frame, tmp_path):
    loader = LineLoader(spark, str(tmp_path))
    loader.load(
        frame([(1, "g", "2,1"), (2, "g", " x\r"), (3, "g", "")], SCHEMAS["edge_lines"])
    )
    assert loader.edges.read().collect() == [(1, "g", 2, 1)]
    assert loader.quarantine.read().collect() == [(2, "g", " x\r", "field_count")]


def test_late_add_event_does_not_restore_removed_edge(spark, frame, tmp_path):
    graph = IncrementalGraphTable(spark, str(tmp_path))
    graph.start_from(frame([(3, 4), (7, 6)]))
    for batch_id, batch in [
        (1, FIRST_BATCH),
        (2, SECOND_BATCH),
        (2, SECOND_BATCH),
        (3, FIRST_BATCH),
    ]:
        graph.merge(batch_id, SizedFrame(frame(batch, EDGE_CHANGES_SCHEMA), len(batch)))
    assert sorted(graph.edges().collect()) == [(1, 2, 1), (2, 5, 4), (6, 7, None)]


def test_edge_state_recovers_after_crash(spark, tmp_path, crash_and_resume):
    job = crash_and_resume(
        EdgeState(spark, str(tmp_path)), EDGE_CHANGES_SCHEMA, FIRST_BATCH, SECOND_BATCH
    )
    rows = job.state.read().select("src", "dst", "present", "changes").collect()
    assert sorted(rows) == [(1, 2, True, 1), (2, 5, True, 1), (3, 4, False, 2)]


def test_late_event_updates_daily_counts_after_crash(spark, tmp_path, crash_and_resume):
    job = crash_and_resume(
        DailyChanges(spark, str(tmp_path)),
        EDGE_CHANGES_SCHEMA,
        FIRST_BATCH,
        SECOND_BATCH,
    )
    daily_counts = [
        (day.day, *counts) for day, *counts in sorted(job.days.read().collect())
    ]
    assert daily_counts == [(1, 2, 0, 4, 1), (2, 0, 1, 2, 0), (3, 1, 0, 2, 0)]


def test_live_degrees_recover_after_crash(spark, frame, tmp_path, crash_and_resume):
    job = LiveDegrees(spark, str(tmp_path))
    job.start_from(frame([(3, 4), (2, 1)]))
    crash_and_resume(job, EDGE_CHANGES_SCHEMA, FIRST_BATCH, SECOND_BATCH)
    assert dict(job.degrees.read().collect()) == {1: 1, 2: 2, 3: 0, 4: 0, 5: 1}


def test_first_fit_matching_recovers_after_crash(spark, tmp_path, crash_and_resume):
    job = crash_and_resume(
        FirstFitMatching(spark, str(tmp_path)),
        EDGE_CHANGES_SCHEMA,
        FIRST_BATCH,
        SECOND_BATCH,
    )
    assert sorted(job.pairs().collect()) == [(1, 1, 2), (3, 3, 4)]


def test_pairs_stay_matched_unless_their_edge_is_removed(
    spark, frame, tmp_path, crash_and_resume
):
    job = MaintainedMatching(spark, str(tmp_path))
    job.start_from(frame([(3, 4), (4, 6), (6, 7), (6, 8), (7, 8)]))
    assert (3, 4) in job.mates.read().collect()
    crash_and_resume(
        job,
        EDGE_CHANGES_SCHEMA,
        FIRST_BATCH,
        [*SECOND_BATCH, make_change_event(5, "remove", 2, 1, day=2)],
    )
    previous_pairs = set()
    for version in range(3):
        edges = set(ends(job.graph.table.read(version + 1).filter("present").collect()))
        mates = index_by_id(job.mates.read(version + 1).collect())
        pairs = brute.check_maximal(edges, mates, vertices=mates)
        assert pairs >= previous_pairs & edges
        previous_pairs = pairs
    assert (2, 5) in previous_pairs


def test_ingest_recovers_after_crash(spark, tmp_path, crash_and_resume):
    job = IngestEdgeLines(spark, str(tmp_path))
    second_batch = [(3, "g", "02,1"), (4, "g", "x"), (5, "h", "1,2")]
    crash_and_resume(
        job, SCHEMAS["edge_lines"], [(1, "g", "1,2"), (2, "g", "")], second_batch
    )
    assert sorted(job.totals.read().collect()) == [("g", 2, 1, 1, 1), ("h", 1, 0, 0, 1)]
    assert sorted(job.edges.read().collect()) == [("g", 1, 2), ("h", 1, 2)]
    assert job.quarantine.read().collect() == [(4, "g", "x", "field_count")]


def test_claim_violations_are_deduplicated_across_batches(
    spark, frame, tmp_path, crash_and_resume
):
    job = VerifyClaims(spark, str(tmp_path), frame([(1, 2), (3, 4)]))
    first_batch = [("a", 1, 2), ("a", 8, 9), ("a", 8, 9), ("b", 4, 3)]
    second_batch = [("a", 2, 1), ("a", 9, 8), ("a", 5, None)]
    crash_and_resume(job, SCHEMAS["claimed_pairs"], first_batch, second_batch)
    assert sorted(job.verdicts.read().collect()) == [
        ("a", 1, 5, 2, 1, 4, False),
        ("b", 0, 1, 0, 0, 0, True),
    ]
