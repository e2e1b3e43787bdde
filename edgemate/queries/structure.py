"""Queries that profile a graph before matching: size, degrees, components and bipartiteness."""

from pyspark.sql import DataFrame, SparkSession

from edgemate.operators import components, estimate, profile, sketches, sparsify
from edgemate.queries.common import (
    ENDPOINTS_NOT_NULL,
    GRAPH_KEYS,
    SOCIAL_CTES,
    SUITE_CTES,
    connected_components_cte,
    load_suite_graphs,
)
from edgemate.sources.tables import read_table

_DOUBLE_COVER_SQL = """
SELECT graph_name, 2 * id::HUGEINT + side, 2 * neighbor::HUGEINT + 1 - side
FROM (SELECT *, unnest([0, 1]) AS side FROM arcs)"""

_SIDES_CTES = f"""{SUITE_CTES}, {connected_components_cte(_DOUBLE_COVER_SQL)},
sides AS (
    SELECT a.g AS graph_name, (a.node // 2)::BIGINT AS id,
           (least(a.label, b.label) // 2)::BIGINT AS component,
           if(a.label <> b.label, (a.label > b.label)::INT, NULL) AS side
    FROM reach a JOIN reach b ON a.g = b.g AND a.node + 1 = b.node WHERE a.node % 2 = 0
)"""


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size and density statistics for each suite graph."""
    return profile.graph_profile(read_table(spark, data_dir, "suite_edges"), GRAPH_KEYS)


GRAPH_PROFILE_SQL = f"""
WITH {SUITE_CTES}
SELECT *, 2 * edges / nullif(vertices, 0) AS mean_degree,
       2 * edges / nullif(vertices * (vertices - 1), 0) AS density
FROM (
    SELECT graph_name, count(*) FILTER (NOT ({ENDPOINTS_NOT_NULL})) AS null_rows,
           count(*) FILTER ({ENDPOINTS_NOT_NULL}) AS edge_rows, count(*) FILTER (src = dst) AS loop_rows,
           (SELECT count(*) FROM row_degrees d WHERE d.graph_name = s.graph_name) AS vertices,
           (SELECT count(*) FROM edges e WHERE e.graph_name = s.graph_name) AS edges
    FROM suite_edges s GROUP BY graph_name
)"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree histogram of the social graph."""
    return profile.degree_distribution(read_table(spark, data_dir, "social_edges"))


DEGREE_DISTRIBUTION_SQL = f"""
WITH {SOCIAL_CTES} SELECT degree, count(*) AS vertices FROM row_degrees GROUP BY degree"""


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the social graph's connected components, which can be matched independently."""
    return components.connected_components(read_table(spark, data_dir, "social_edges"))


CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE {SOCIAL_CTES},
{connected_components_cte("SELECT 0, unnest([src, dst]), unnest([dst, src]) FROM social_pairs")}
SELECT node AS id, label AS component, count(*) OVER (PARTITION BY label) AS component_size
FROM reach"""


def bipartite_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bipartition of every bipartite component in the suite."""
    return components.bipartite_sides(
        read_table(spark, data_dir, "suite_edges"), GRAPH_KEYS
    )


BIPARTITE_SIDES_SQL = f"WITH RECURSIVE {_SIDES_CTES} SELECT * FROM sides"


def is_bipartite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each suite graph is bipartite."""
    return components.is_bipartite(
        read_table(spark, data_dir, "suite_edges"), GRAPH_KEYS
    )


IS_BIPARTITE_SQL = f"""
WITH RECURSIVE {_SIDES_CTES}
SELECT graph_name, count(id) = count(side) AS bipartite
FROM graphs LEFT JOIN sides USING (graph_name) GROUP BY graph_name"""


def component_matching_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute upper bounds on each suite graph's matching size.

    The bounds help distinguish a poor matching from an unbalanced graph.
    """
    return components.component_matching_bound(
        read_table(spark, data_dir, "suite_edges"), GRAPH_KEYS
    )


COMPONENT_MATCHING_BOUND_SQL = f"""
WITH RECURSIVE {_SIDES_CTES},
pieces AS (SELECT graph_name, component, count(*) AS n, sum(side) AS far FROM sides GROUP BY ALL)
SELECT graph_name, count(n) AS components, count(far) AS bipartite_components,
       coalesce(sum(n), 0)::BIGINT // 2 AS half_bound,
       coalesce(sum(least(far, n - far, n // 2)), 0)::BIGINT AS component_bound
FROM graphs LEFT JOIN pieces USING (graph_name) GROUP BY graph_name"""


def recommend_algorithm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommended algorithm for each suite graph, with the reason."""
    return profile.recommend_algorithm(
        read_table(spark, data_dir, "suite_edges"), GRAPH_KEYS
    )


RECOMMEND_ALGORITHM_SQL = f"""
WITH {SUITE_CTES}
SELECT graph_name, if(reason IN ('large', 'dense'), 'luby', 'greedy') AS algorithm, reason FROM (
    SELECT graph_name,
        CASE WHEN count(id) > 2 * 25000000 THEN 'large'
             WHEN count(id) = 0 OR count(id) < 32 * count(DISTINCT id) THEN 'sparse'
             WHEN bipartite THEN 'bipartite' ELSE 'dense' END AS reason
    FROM ({IS_BIPARTITE_SQL}) LEFT JOIN arcs USING (graph_name) GROUP BY graph_name, bipartite
)"""


def approx_graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each suite graph's size and density in a single pass."""
    return sketches.approx_graph_profile(
        read_table(spark, data_dir, "suite_edges"), GRAPH_KEYS
    )


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate degree quantiles for each suite graph."""
    return sketches.approx_degree_quantiles(
        read_table(spark, data_dir, "suite_edges"), GRAPH_KEYS
    )


def approx_hub_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the social graph's heavy hitters: vertices with at least 0.1% of all edge endpoints."""
    return sketches.approx_hub_vertices(read_table(spark, data_dir, "social_edges"))


def estimate_matching_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of each suite graph's Luby matching."""
    return estimate.estimate_matching_size(
        read_table(spark, data_dir, "suite_edges"), GRAPH_KEYS
    )


def sparsify_for_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select four neighbours per suite vertex, with minimal loss of matching size."""
    return sparsify.sparsify_for_matching(load_suite_graphs(spark, data_dir))
