"""Parquet input tables in a data directory, and small DataFrames built from job arguments."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "edge_lines": "line_id BIGINT, graph_file STRING, raw_line STRING",
    "matching_lines": "line_id BIGINT, matching_file STRING, raw_line STRING",
    "compute_requests": "request_id BIGINT, graph_file STRING, output_dir STRING, algorithm STRING",
    "verify_requests": "request_id BIGINT, graph_file STRING, matching_file STRING",
    "social_edges": "src BIGINT, dst BIGINT",
    "suite_edges": "graph_name STRING, src BIGINT, dst BIGINT",
    "priority_edges": "src BIGINT, dst BIGINT, priority DOUBLE",
    "claimed_pairs": "claim STRING, src BIGINT, dst BIGINT",
    "edge_changes": (
        "event_id BIGINT, event_ts TIMESTAMP, arrived_ts TIMESTAMP, kind STRING, "
        "src BIGINT, dst BIGINT"
    ),
    "vertex_clusters": "id BIGINT, cluster_id BIGINT",
    "blocked_vertices": "id BIGINT",
    "orders": "o_orderkey BIGINT, o_custkey BIGINT",
    "lineitem": "l_orderkey BIGINT, l_partkey BIGINT, l_quantity DOUBLE",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side values, such as paths or run reports.

    Using Arrow produces a relation of known size that needs no Python workers.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
