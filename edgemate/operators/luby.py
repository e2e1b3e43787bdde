"""Maximal matching by rounds of random proposals (Luby, 1986)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from edgemate.functions.draws import (
    DEFAULT_SEED,
    portable_digest_sql,
    portable_random_sql,
)
from edgemate.operators.edges import explode_endpoints
from edgemate.operators.graph import Graph, as_graph
from edgemate.operators.proposals import highest_offer, mutual_pairs
from edgemate.operators.rounds import Matching, RoundRule, match_in_rounds
from edgemate.plans.blocks import fits_one_task
from edgemate.plans.concurrent import map_concurrently
from edgemate.plans.joins import join_vertices, union_all
from edgemate.plans.members import filter_vertices
from edgemate.plans.scratch import SizedFrame, MaterializedFrame, materialize
from edgemate.sources.tables import create_local_df

MAX_ROUNDS = 50
# Digests that start with this hex digit or higher are the top quarter of random priorities.
_HIGH_PRIORITY_HEX_DIGIT = "c"
# At or above this mean degree, most endpoints belong to a vertex with a high-priority edge.
_DENSE_DEGREE_THRESHOLD = 6
_ENDPOINT_SAMPLE_SIZE = 200_000


def select_luby_pairs(
    edges: DataFrame, round_no: int, seed: int | str, keys: Sequence[str] = ()
) -> DataFrame:
    """Select the edges whose random priority for this round is the highest at both endpoints."""
    return mutual_pairs(_build_proposals(edges, round_no, seed, keys), keys)


def _build_proposals(
    edges: DataFrame, round_no: int, seed: int | str, keys: Sequence[str]
) -> DataFrame:
    prioritized_edges = edges.withColumn(
        "draw", expr(portable_random_sql(seed, round_no))
    )
    return highest_offer(explode_endpoints(prioritized_edges, *keys, "draw"), keys)


def _select_luby_pairs_pruned(
    edges: DataFrame, round_no: int, seed: int | str, keys: Sequence[str]
) -> MaterializedFrame:
    """Return the same pairs as ``select_luby_pairs`` with a smaller shuffle.

    Low-priority edges are only considered for vertices that have no high-priority edge.
    """
    high_priority_edges = edges.filter(
        f"{portable_digest_sql(seed, round_no)} >= '{_HIGH_PRIORITY_HEX_DIGIT}'"
    )
    with materialize(
        _build_proposals(high_priority_edges, round_no, seed, keys)
    ) as high_proposals:
        remaining_endpoints = filter_vertices(
            explode_endpoints(edges, *keys), high_proposals, keys, "anti", ["id"]
        )
        priority_expr = portable_random_sql(
            seed, round_no, "least(id, neighbor)", "greatest(id, neighbor)"
        )
        low_proposals = highest_offer(
            remaining_endpoints.withColumn("draw", expr(priority_expr)), keys
        )
        return materialize(
            mutual_pairs(high_proposals.df.unionByName(low_proposals), keys)
        )


def _is_dense(edges: SizedFrame, keys: Sequence[str]) -> bool:
    """Check whether hash-sampled vertices have a high mean degree. Only affects plan selection."""
    vertex_key = ", ".join([*keys, "id"])
    sample_modulus = 1 + 2 * edges.rows // _ENDPOINT_SAMPLE_SIZE
    sampled_endpoints = explode_endpoints(edges.df, *keys).filter(
        f"pmod(hash(id), {sample_modulus}) = 0"
    )
    is_dense_expr = f"count(*) >= {_DENSE_DEGREE_THRESHOLD} * approx_count_distinct(xxhash64({vertex_key}))"
    return sampled_endpoints.selectExpr(is_dense_expr).first()[0]


def make_luby_rule(keys: Sequence[str], seed: int | str = DEFAULT_SEED) -> RoundRule:
    """Build a ``select_luby_pairs`` rule for edges ``src < dst``; ``seed`` may name a key column."""

    def select_pairs(remaining: SizedFrame, round_no: int) -> MaterializedFrame:
        if not fits_one_task(remaining) and _is_dense(remaining, keys):
            return _select_luby_pairs_pruned(remaining.df, round_no, seed, keys)
        return materialize(select_luby_pairs(remaining.df, round_no, seed, keys))

    return select_pairs


def luby_matching(
    edges: DataFrame | Graph,
    max_rounds: float = MAX_ROUNDS,
    seed: int = DEFAULT_SEED,
    spare_edges: int = 0,
) -> Matching:
    """Return pairs ``src < dst`` and their ``matched_round``, deterministic for a graph and seed.

    A round removes at least half of the edges on average, so the number of rounds is logarithmic.
    The run stops before converging at ``max_rounds`` or once at most ``spare_edges`` edges remain.
    """
    graph = as_graph(edges)
    rule = make_luby_rule(graph.keys, seed)
    return match_in_rounds(
        graph.edges, graph.keys, rule, max_rounds=max_rounds, spare_edges=spare_edges
    )


def build_round_trace(graph: Graph, matching: Matching) -> DataFrame:
    """Return edge, vertex and pair counts per graph for each ``round_no`` that started with edges.

    An edge is removed when its first endpoint is matched, and a vertex is removed with its last
    edge. The history can therefore be derived from the pairs, without tracking it during the run.
    """
    keys = graph.keys
    sentinel_round = matching.rounds + 1
    matched_vertices = explode_endpoints(matching.pairs, *keys, "matched_round").drop(
        "neighbor"
    )
    edge_removals = join_vertices(
        graph.edges.df, SizedFrame(matched_vertices, 2 * matching.size), keys, "left"
    ).selectExpr(
        *keys,
        "src",
        "dst",
        f"least(src_matched_round, dst_matched_round, {sentinel_round}) AS round_no",
    )
    # The edges of a round are counted under a null id, in the same pass as the vertices.
    stack_expr = "stack(3, src, 0, dst, 0, NULL, round_no) AS (id, edges_of)"
    removals = (
        edge_removals.selectExpr(*keys, "round_no", stack_expr)
        .groupBy(*keys, "id", "edges_of")
        .agg(expr("max(round_no) AS round_no"), expr("count_if(id IS NULL) AS edges"))
    )
    matched_pairs = matching.pairs.selectExpr(*keys, "matched_round AS round_no", "src")
    agg_exprs = ("sum(edges) AS edges", "count(id) AS vertices", "count(src) AS pairs")
    remaining_rounds_window = (
        f"OVER (PARTITION BY {', '.join(keys) or 'NULL'} ORDER BY round_no DESC)"
    )
    return (
        union_all([removals, matched_pairs], fill_missing=True)
        .groupBy(*keys, "round_no")
        .agg(*map(expr, agg_exprs))
        .selectExpr(
            *keys,
            "round_no",
            f"sum(edges) {remaining_rounds_window} AS edges_before",
            f"sum(vertices) {remaining_rounds_window} AS vertices_before",
            "pairs",
            f"sum(edges) {remaining_rounds_window} - edges AS edges_after",
        )
        .filter(f"round_no < {sentinel_round}")
    )


def select_best_seed(
    edges: DataFrame, seeds: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Match one graph with several seeds concurrently, sharing one materialized copy of its edges.

    Returns the report (``seed``, ``size``, ``rounds``, ``best``) and the pairs of the largest
    matching. Ties are broken by the smallest seed.
    """
    graph, seeds = as_graph(edges), sorted(set(seeds))
    matchings = map_concurrently(
        graph.spark, lambda seed: luby_matching(graph, seed=seed), seeds
    )
    runs = dict(zip(seeds, matchings, strict=True))
    best_seed = max(seeds, key=lambda seed: runs[seed].size)
    report = create_local_df(
        graph.spark,
        [(seed, run.size, run.rounds, seed == best_seed) for seed, run in runs.items()],
        "seed INT, size BIGINT, rounds INT, best BOOLEAN",
    )
    for seed in runs.keys() - {best_seed}:
        runs[seed].release()
    return report, runs[best_seed].pairs
