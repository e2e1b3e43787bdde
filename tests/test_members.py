"""Test that filtering by a large key set returns the same rows as a join with minimal shuffling."""

import pytest

from edgemate import settings
from edgemate.operators.graph import drop_matched
from edgemate.plans.members import filter_vertices
from edgemate.plans.scratch import SizedFrame
from tests import brute
from tests.test_plans import get_query_plan

KEYED_EDGE_SCHEMA = "name STRING, src BIGINT, dst BIGINT"


@pytest.mark.parametrize("how", ["semi", "anti"])
@pytest.mark.parametrize("spacing", [7, 10**15 + 1])
def test_filter_vertices_is_exact_for_dense_and_sparse_ids(
    frame, configure, how, spacing
):
    configure(settings.BROADCAST_ROWS, 100)
    ids = [
        None,
        brute.LOWEST,
        brute.HIGHEST,
        *range(-700 * spacing, 700 * spacing, spacing),
    ]
    key_rows = [("a", id) for i, id in enumerate(ids) if i % 5 < 3] + [
        ("b", 0),
        ("b", 0),
    ]
    rows = [
        (name, *edge) for name in "ab" for edge in zip(ids, ids[1:], strict=False)
    ] * 2
    valid_keys = {key for key in key_rows if None not in key}
    required_matches = 2 if how == "semi" else 0
    expected = [
        row
        for row in rows
        if sum((row[0], id) in valid_keys for id in row[1:]) == required_matches
    ]
    lookup_table = SizedFrame(frame(key_rows, "name STRING, id BIGINT"), len(key_rows))
    actual = filter_vertices(
        frame(rows, KEYED_EDGE_SCHEMA), lookup_table, ["name"], how
    ).collect()
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_drop_matched_avoids_shuffle_join_for_large_matching(spark, configure, capsys):
    configure(settings.BROADCAST_ROWS, 100)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    edges_df = spark.range(9000).selectExpr("id AS src", "id + 1 AS dst")
    remaining_df = drop_matched(
        edges_df, SizedFrame(edges_df.filter("src % 4 = 0"), 2250)
    )
    plan = get_query_plan(remaining_df, capsys)
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert sorted(row.src for row in remaining_df.collect()) == [
        *range(2, 9000, 4),
        8999,
    ]
