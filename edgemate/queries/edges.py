"""Single-step transformations on edge tables: cleaning, degrees, priorities and proposals."""

from pyspark.sql import DataFrame, SparkSession

from edgemate.operators import edges, proposals
from edgemate.queries.common import (
    ENDPOINTS_NOT_NULL,
    GRAPH_KEYS,
    CANONICAL_PAIR,
    SOCIAL_CTES,
    SUITE_CTES,
)
from edgemate.sources.tables import read_table


def canonical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the social graph's edges with non-null endpoints, smaller id first."""
    return edges.canonical_edges(read_table(spark, data_dir, "social_edges"))


CANONICAL_EDGES_SQL = (
    f"SELECT {CANONICAL_PAIR} FROM social_edges WHERE {ENDPOINTS_NOT_NULL}"
)


def vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the social graph's distinct vertices, ignoring rows with a null endpoint."""
    return edges.vertices(read_table(spark, data_dir, "social_edges"))


VERTICES_SQL = f"WITH {SOCIAL_CTES} SELECT id FROM row_degrees"


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each vertex of the social graph occurs as an endpoint."""
    return edges.degrees(read_table(spark, data_dir, "social_edges"))


DEGREES_SQL = f"WITH {SOCIAL_CTES} SELECT id, degree FROM row_degrees"


def max_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum vertex degree of each suite graph."""
    return edges.max_degree(read_table(spark, data_dir, "suite_edges"), GRAPH_KEYS)


MAX_DEGREE_SQL = f"""
WITH {SUITE_CTES}
SELECT graph_name, coalesce(max(degree), 0) AS max_degree
FROM graphs LEFT JOIN row_degrees USING (graph_name) GROUP BY graph_name"""


def degree_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row of the social graph its minimum endpoint degree as a priority."""
    return edges.degree_priority(read_table(spark, data_dir, "social_edges"))


DEGREE_PRIORITY_SQL = f"""
WITH {SOCIAL_CTES}
SELECT src, dst, least(a.degree, b.degree) AS priority
FROM social_rows JOIN row_degrees a ON a.id = src JOIN row_degrees b ON b.id = dst"""


def random_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign social graph edges two rounds of uniform random priorities, stable across retries."""
    return edges.random_priority(
        read_table(spark, data_dir, "social_edges"), rounds=(1, 2)
    )


def order_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the rows of ``priority_edges`` by ascending priority."""
    return edges.order_edges(read_table(spark, data_dir, "priority_edges"))


def remove_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the social graph that have no blocked endpoint."""
    blocked_df = read_table(spark, data_dir, "blocked_vertices")
    return edges.remove_vertices(
        read_table(spark, data_dir, "social_edges"), blocked_df
    )


REMOVE_VERTICES_SQL = f"""
WITH {SOCIAL_CTES}
SELECT src, dst FROM social_rows
ANTI JOIN blocked_vertices a ON a.id = src ANTI JOIN blocked_vertices b ON b.id = dst"""


def best_neighbor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbor on each vertex's highest-priority edge in ``priority_edges``."""
    return proposals.best_neighbor(read_table(spark, data_dir, "priority_edges"))


BEST_NEIGHBOR_SQL = """
SELECT * FROM (
    SELECT unnest([src, dst]) AS id, unnest([dst, src]) AS neighbor, priority
    FROM priority_edges WHERE src <> dst AND NOT isnan(priority)
) QUALIFY row_number() OVER (PARTITION BY id ORDER BY priority DESC, neighbor DESC) = 1"""


def mutual_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of vertices in ``priority_edges`` that are each other's best neighbor."""
    return proposals.mutual_pairs(best_neighbor(spark, data_dir), (), "priority")


MUTUAL_PAIRS_SQL = f"""
WITH best AS ({BEST_NEIGHBOR_SQL})
SELECT a.id AS src, b.id AS dst, a.priority
FROM best a JOIN best b ON a.neighbor = b.id AND b.neighbor = a.id WHERE a.id < b.id"""
