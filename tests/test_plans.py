"""Scalability tests for bounded task sizes, broadcast limits and durable intermediate results."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from edgemate import settings
from edgemate.operators import edges
from edgemate.plans.blocks import map_blocks, number_rows
from edgemate.plans.concurrent import run_concurrently
from edgemate.plans.joins import join_vertices, with_group_aggregates
from edgemate.plans.scratch import (
    CHECKPOINT_DIR,
    SizedFrame,
    scratch_scope,
    materialize,
)

NUM_ROWS = 90_000


@pytest.fixture
def skewed(spark, configure):
    """Return edges where half are duplicates of one row, with AQE off to preserve partitioning."""
    configure("spark.sql.adaptive.enabled", "false")
    endpoint_exprs = (
        "if(id % 2 = 0, 7, id % 3000) AS src",
        "if(id % 2 = 0, 8, id % 2999) AS dst",
    )
    return spark.range(NUM_ROWS, numPartitions=32).selectExpr(*endpoint_exprs)


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def get_max_partition_row_count(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def get_local_path(materialized):
    return Path(urlparse(materialized.folder.path).path)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_broadcast_join(
    spark, skewed, cluster_sized, configure, capsys, how
):
    lookup_table = SizedFrame(spark.range(2000).selectExpr("id", "-id AS value"), 2000)
    salted_df = join_vertices(skewed, lookup_table, how=how)
    configure(settings.BROADCAST_ROWS, 2000)
    broadcast_df = join_vertices(skewed, lookup_table, how=how)
    assert "SortMergeJoin" in get_query_plan(salted_df, capsys)
    assert "SortMergeJoin" not in get_query_plan(broadcast_df, capsys)
    order = [("src", "ascending"), ("dst", "ascending")]
    actual, expected = (
        df.toArrow().sort_by(order).to_pydict() for df in (salted_df, broadcast_df)
    )
    assert actual == expected


def test_hot_key_is_spread_across_partitions(spark, skewed, cluster_sized):
    joined_df = join_vertices(skewed, SizedFrame(spark.range(3000), 3000))
    assert get_max_partition_row_count(joined_df) < NUM_ROWS / 3


def test_null_keys_are_preserved_and_spread_across_partitions(
    spark, skewed, cluster_sized
):
    df = skewed.selectExpr("nullif(src, 7) AS src")
    joined_df = join_vertices(
        df, SizedFrame(spark.range(3000), 3000), how="left", ends=["src"]
    )
    assert (
        joined_df.count() == NUM_ROWS
        and get_max_partition_row_count(joined_df) < NUM_ROWS / 3
    )


def test_skewed_group_aggregates_are_merged_across_partitions(skewed):
    aggregates = {"size": ("sum", "1"), "lowest": ("min", "dst")}
    materialized = with_group_aggregates(
        skewed, ["src"], aggregates, keep="lowest < 100"
    )
    agg_df = skewed.groupBy("src").agg(
        count("*").alias("size"), F.min("dst").alias("lowest")
    )
    expected_df = skewed.join(agg_df, "src").filter("lowest < 100")
    assert sorted(materialized.df.collect()) == sorted(expected_df.collect())
    files = get_local_path(materialized).glob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < NUM_ROWS / 3


def test_duplicate_rows_are_numbered_across_partitions(skewed):
    numbered_df = number_rows(skewed, ["src", "dst"], "number").df
    table = numbered_df.toArrow().sort_by("number")
    assert table["number"].to_pylist() == list(range(1, NUM_ROWS + 1))
    assert table["src"].to_pylist() == sorted(table["src"].to_pylist())
    split_counts_df = (
        skewed.sparkSession.read.parquet(*numbered_df.inputFiles())
        .groupBy("_split")
        .count()
    )
    assert split_counts_df.agg(F.max("count")).first()[0] < NUM_ROWS / 3


def test_map_blocks_respects_max_block_size(spark):
    df = spark.range(25_000, numPartitions=1)
    sizes_df = map_blocks(
        df, lambda block: pa.table({"id": [len(block)]}), df.schema, 12_000
    )
    assert [row.id for row in sizes_df.collect()] == [12_000, 12_000, 1_000]


def test_materialize_writes_to_session_checkpoint_dir(session, tmp_path):
    isolated_session = session.newSession()
    isolated_session.conf.set(
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"
    )
    isolated_session.conf.set(CHECKPOINT_DIR, str(tmp_path))
    materialized = materialize(isolated_session.range(5), total="sum(id)")
    assert (materialized.rows, materialized.metrics["total"]) == (5, 10)
    assert get_local_path(materialized).is_relative_to(tmp_path)
    materialized.release()
    assert tmp_path.exists() and not get_local_path(materialized).exists()


def test_scratch_scope_releases_only_its_own_data(spark):
    unscoped = materialize(spark.range(1))
    with scratch_scope(spark):
        (scoped,) = run_concurrently(spark, lambda: materialize(spark.range(1)))
        assert get_local_path(scoped).exists()
    assert get_local_path(unscoped).exists() and not get_local_path(scoped).exists()
