"""Queries that compute matchings for the graphs in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from edgemate.functions.lines import MATCHER_FORMAT, parse_lines
from edgemate.jobs.resume import ResumableLuby
from edgemate.operators import greedy, luby, maximum, peeling, runs, staged
from edgemate.operators.assignment import assign_items
from edgemate.operators.baskets import match_within_baskets
from edgemate.plans.joins import lookup, union_all
from edgemate.plans.scratch import SizedFrame, materialize
from edgemate.queries.common import (
    GRAPH_KEYS,
    CANONICAL_PAIR,
    SOCIAL_CTES,
    SUITE_CTES,
    random_priority_sql,
    resolve_output_folder,
    parsed_lines_sql,
    proposal_rounds_cte,
    luby_rounds_cte,
    load_social_graph,
    load_suite_graphs,
)
from edgemate.sources.tables import read_table
from edgemate.sources.text import write_matching

_SOCIAL_ANCHOR_SQL = "SELECT 0, src, dst, 0 FROM edges"
_SUITE_ANCHOR_SQL = "SELECT graph_name, src, dst, 0 FROM edges"
_LOW_DEGREE_ORDER = f"tag, {random_priority_sql('42', '0')}, src, dst"


def greedy_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the social graph greedily, lowest degree first, preserving input edge orientation."""
    return greedy.greedy_matching(
        load_social_graph(spark, data_dir), keep_orientation=True
    ).pairs


_SOCIAL_GREEDY_CTE = proposal_rounds_cte(
    "greedy",
    """SELECT 0, src, dst, least(a.degree, b.degree)
    FROM edges JOIN row_degrees a ON a.id = src JOIN row_degrees b ON b.id = dst""",
    _LOW_DEGREE_ORDER,
)

GREEDY_MATCHING_SQL = f"""
WITH RECURSIVE {SOCIAL_CTES}, {_SOCIAL_GREEDY_CTE}
SELECT min(s.src) AS src, arg_min(s.dst, s.src) AS dst, tag AS priority
FROM greedy m JOIN social_rows s ON least(s.src, s.dst) = m.src AND greatest(s.src, s.dst) = m.dst
WHERE won GROUP BY m.src, m.dst, tag"""


def priority_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ``priority_edges`` greedily in ascending order of the supplied priorities."""
    return greedy.priority_matching(read_table(spark, data_dir, "priority_edges")).pairs


_MIN_PRIORITIES_SQL = f"""
SELECT 0, {CANONICAL_PAIR}, min(priority) FROM priority_edges
WHERE src <> dst AND NOT isnan(priority) GROUP BY 2, 3"""

PRIORITY_MATCHING_SQL = f"""
WITH RECURSIVE {proposal_rounds_cte("scan", _MIN_PRIORITIES_SQL, "tag, src, dst")}
SELECT src, dst, tag AS priority FROM scan WHERE won"""


def first_fit_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline first-fit matching of each well-formed edge file, in line order."""
    keys = ["graph_file"]
    lines = parse_lines(read_table(spark, data_dir, "edge_lines"))
    malformed_files = materialize(
        lines.filter(MATCHER_FORMAT.is_bad).select(*keys).distinct()
    )
    edges = lookup(
        lines.select("line_id", *keys, "src", "dst"), malformed_files, keys, "anti"
    )
    return greedy.ordered_matching(edges, ["line_id"], keys, "line_id").pairs.select(
        *edges.columns
    )


_ORDERED_LINES_SQL = """
SELECT graph_file, src, dst, line_id FROM lines
QUALIFY bool_and(status IN ('edge', 'empty')) OVER (PARTITION BY graph_file) AND src <> dst"""

FIRST_FIT_MATCHING_SQL = f"""
WITH RECURSIVE lines AS {parsed_lines_sql("edge_lines")},
{proposal_rounds_cte("scan", _ORDERED_LINES_SQL, "tag")}
SELECT tag AS line_id, g AS graph_file, src, dst FROM scan WHERE won"""


def luby_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each suite graph's Luby matching, with the round in which each pair was matched."""
    return luby.luby_matching(load_suite_graphs(spark, data_dir)).pairs


LUBY_MATCHING_SQL = f"""
WITH RECURSIVE {SUITE_CTES}, {luby_rounds_cte(_SUITE_ANCHOR_SQL)}
SELECT g AS graph_name, src, dst, r AS matched_round FROM luby WHERE won"""


def luby_round_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-round convergence metrics for Luby matching on each suite graph."""
    graphs = load_suite_graphs(spark, data_dir)
    return luby.build_round_trace(graphs, luby.luby_matching(graphs))


LUBY_ROUND_TRACE_SQL = f"""
WITH RECURSIVE {SUITE_CTES}, {luby_rounds_cte(_SUITE_ANCHOR_SQL)},
states AS (
    SELECT g, r, count(*) FILTER (won) // 2 AS pairs, count(*) FILTER (NOT won) // 2 AS edges_left,
           count(DISTINCT id) FILTER (NOT won) AS vertices_left
    FROM (SELECT *, unnest([src, dst]) AS id FROM luby) GROUP BY ALL
)
SELECT a.g AS graph_name, b.r AS round_no, a.edges_left AS edges_before,
       a.vertices_left AS vertices_before, b.pairs, b.edges_left AS edges_after
FROM states a JOIN states b ON a.g = b.g AND a.r + 1 = b.r"""


def luby_round_limit(
    spark: SparkSession, data_dir: str, max_rounds: int = 3
) -> DataFrame:
    """Run Luby matching on the social graph for at most ``max_rounds`` rounds.

    Returns the matched pairs, plus the remaining edges with a null ``matched_round``.
    """
    result = luby.luby_matching(load_social_graph(spark, data_dir), max_rounds)
    return union_all([result.pairs, result.remaining.df], fill_missing=True)


LUBY_ROUND_LIMIT_SQL = f"""
WITH RECURSIVE {SOCIAL_CTES}, {luby_rounds_cte(_SOCIAL_ANCHOR_SQL, max_rounds=3)}
SELECT src, dst, if(won, r, NULL) AS matched_round FROM luby WHERE won OR r = 3"""


def luby_resume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stop a Luby run on the social graph after two rounds, then resume it from its checkpoint."""
    edges = read_table(spark, data_dir, "social_edges")
    folder = resolve_output_folder(spark, output_dir)
    ResumableLuby(spark, folder).run(edges, stop_after=2)
    resumed_job = ResumableLuby(spark, folder)
    resumed_job.run(edges)
    return resumed_job.pairs()


LUBY_RESUME_SQL = f"""
WITH RECURSIVE {SOCIAL_CTES}, {luby_rounds_cte(_SOCIAL_ANCHOR_SQL)}
SELECT src, dst, r AS matched_round, if(r <= 2, 1, 2) AS attempt FROM luby WHERE won"""


def luby_best_seed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match the social graph with seeds 1 to 5, report each run and write the largest matching."""
    report, pairs = luby.select_best_seed(
        read_table(spark, data_dir, "social_edges"), range(1, 6)
    )
    write_matching(
        pairs, f"{resolve_output_folder(spark, output_dir)}/best", single_file=False
    )
    return report


LUBY_BEST_SEED_SQL = f"""
WITH RECURSIVE {SOCIAL_CTES},
{luby_rounds_cte("SELECT unnest([1, 2, 3, 4, 5]), src, dst, 0 FROM edges", seed="g")}
SELECT seed, count(src) AS size, coalesce(max(r), 0) AS rounds,
       row_number() OVER (ORDER BY count(src) DESC, seed) = 1 AS best
FROM (SELECT unnest([1, 2, 3, 4, 5]) AS seed) LEFT JOIN luby ON g = seed AND won GROUP BY seed"""


def luby_then_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Luby until 20% of the social graph remains, then finish greedily, lowest degree first."""
    return staged.luby_then_greedy(load_social_graph(spark, data_dir))


def compare_algorithms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return Luby and greedy metrics per suite graph. The saved ``results`` also have timings."""
    results = runs.compare_algorithms(
        read_table(spark, data_dir, "suite_edges"), GRAPH_KEYS
    )
    path = f"{resolve_output_folder(spark, output_dir)}/results"
    results.write.parquet(path)
    return spark.read.schema(results.schema).parquet(path).drop("batch_seconds")


_SUITE_DEGREE_PRIORITIES_SQL = """
SELECT e.graph_name, src, dst, least(a.degree, b.degree) FROM edges e
JOIN row_degrees a ON a.graph_name = e.graph_name AND a.id = src
JOIN row_degrees b ON b.graph_name = e.graph_name AND b.id = dst"""

COMPARE_ALGORITHMS_SQL = f"""
WITH RECURSIVE {SUITE_CTES}, {luby_rounds_cte(_SUITE_ANCHOR_SQL)},
{proposal_rounds_cte("greedy", _SUITE_DEGREE_PRIORITIES_SQL, _LOW_DEGREE_ORDER)},
sizes AS (
    SELECT graph_name, count(src) AS edge_rows
    FROM graphs LEFT JOIN suite_rows USING (graph_name) GROUP BY ALL
)
SELECT graph_name, 'luby' AS algorithm, edge_rows, count(*) FILTER (won) AS size,
       coalesce(max(r), 0) AS rounds, count(*) FILTER (r = 50 AND NOT won) = 0 AS converged
FROM sizes LEFT JOIN luby ON g = graph_name GROUP BY graph_name, edge_rows
UNION ALL
SELECT graph_name, 'greedy', edge_rows, count(*) FILTER (won), NULL, true
FROM sizes LEFT JOIN greedy ON g = graph_name GROUP BY graph_name, edge_rows"""


def matching_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each algorithm's matching size, rounds and run time on the social graph.

    The run time includes the input scan.
    """
    edges = read_table(spark, data_dir, "social_edges")
    return runs.matching_summary(*runs.run_all_algorithms(edges))


def matching_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each algorithm's result with each suite graph's maximum matching, to within 1%."""
    return runs.matching_accuracy(
        read_table(spark, data_dir, "suite_edges"), GRAPH_KEYS
    )


def match_unblocked_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the social graph lowest degree first, excluding blocked vertices."""
    blocked = read_table(spark, data_dir, "blocked_vertices")
    return staged.match_unblocked_vertices(
        read_table(spark, data_dir, "social_edges"), blocked
    )


def cluster_first_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the social graph, preferring mates from the same cluster where available."""
    clusters = read_table(spark, data_dir, "vertex_clusters")
    return staged.cluster_first_matching(
        read_table(spark, data_dir, "social_edges"), clusters
    )


def leaf_peeling_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the social graph's pairs matched by leaf peeling, and the remaining core."""
    graph = load_social_graph(spark, data_dir)
    return peeling.mates_and_core(graph, peeling.leaf_peeling_matching(graph))


def residual_degree_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the social graph lowest degree first, recomputing degrees after each round."""
    graph = load_social_graph(spark, data_dir)
    return graph.mates(peeling.residual_degree_matching(graph).pairs, "matched_round")


def maximum_bipartite_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a maximum matching per bipartite suite component, certified by a vertex cover."""
    return maximum.maximum_bipartite_matching(load_suite_graphs(spark, data_dir))


def near_maximum_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a matching of the social graph that is at least 97% of the maximum size."""
    graph = load_social_graph(spark, data_dir)
    return graph.mates(maximum.near_maximum_matching(graph).pairs)


def _read_bulk_line_items(
    spark: SparkSession, data_dir: str, least_quantity: int
) -> DataFrame:
    line_items = read_table(spark, data_dir, "lineitem")
    return line_items.filter(
        f"l_quantity >= {least_quantity} AND NOT isnan(l_quantity)"
    )


def pair_bulk_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair parts from the same order, each with quantity >= 41, using every part at most once."""
    bulk_items = _read_bulk_line_items(spark, data_dir, 41)
    return match_within_baskets(
        bulk_items.selectExpr("l_orderkey AS basket", "l_partkey AS id")
    )


_COPURCHASED_PARTS_SQL = """
SELECT DISTINCT 0, a.l_partkey, b.l_partkey, 0
FROM bulk a JOIN bulk b ON a.l_orderkey = b.l_orderkey AND a.l_partkey < b.l_partkey"""

PAIR_BULK_PARTS_SQL = f"""
WITH RECURSIVE bulk AS (SELECT * FROM lineitem WHERE l_quantity >= 41 AND NOT isnan(l_quantity)),
{luby_rounds_cte(_COPURCHASED_PARTS_SQL)}
SELECT src, dst, r AS matched_round FROM luby WHERE won"""


def assign_parts_to_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign parts one-to-one to customers who ordered them with quantity >= 46."""
    orders = read_table(spark, data_dir, "orders").toDF("orderkey", "custkey")
    bulk_items = _read_bulk_line_items(spark, data_dir, 46).toDF(
        "orderkey", "partkey", "quantity"
    )
    purchases = lookup(bulk_items, SizedFrame(orders, orders.count()), ["orderkey"])
    return assign_items(purchases, "custkey", "partkey")
