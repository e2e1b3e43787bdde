"""Projections, aggregates and set operations on edge tables.

An edge table stores undirected edges in the columns ``src`` and ``dst``. It may hold multiple
graphs, identified by the non-null ``keys`` columns. Rows with a null endpoint are ignored throughout.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, expr, lit

from edgemate import settings
from edgemate.functions.draws import DEFAULT_SEED, uniform_random_sql
from edgemate.plans.blocks import number_rows
from edgemate.plans.joins import join_vertices, union_all
from edgemate.plans.members import filter_vertices
from edgemate.plans.scratch import SizedFrame, materialize

HAS_BOTH_ENDS = "src IS NOT NULL AND dst IS NOT NULL"
CANONICAL_EDGE_EXPRS = ("least(src, dst) AS src", "greatest(src, dst) AS dst")
# A pair list counts as short if its size is at most this fraction of the broadcast row limit.
_SHORT_LIST_FRACTION = 1 / 8


def drop_null_endpoints(edges: DataFrame) -> DataFrame:
    """Drop rows where ``src`` or ``dst`` is null."""
    return edges.filter(HAS_BOTH_ENDS)


def filter_rankable_edges(
    edges: DataFrame, priority_col: str = "priority"
) -> DataFrame:
    """Keep rows with non-null endpoints and a priority that is neither null nor NaN."""
    not_null = f"{HAS_BOTH_ENDS} AND {priority_col} IS NOT NULL"
    is_float = dict(edges.dtypes)[priority_col] in ("float", "double")
    return edges.filter(
        f"{not_null} AND NOT isnan({priority_col})" if is_float else not_null
    )


def canonical_edges(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Normalize edges to ``src <= dst``, keeping duplicates and self-loops."""
    return drop_null_endpoints(edges).selectExpr(*keys, *CANONICAL_EDGE_EXPRS)


def distinct_pairs(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicate unordered pairs, keeping self-loops."""
    return canonical_edges(edges, keys).distinct()


def simple_edges(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicate unordered pairs and drop self-loops."""
    return (
        edges.filter("src <> dst").selectExpr(*keys, *CANONICAL_EDGE_EXPRS).distinct()
    )


def pair_counts(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Count ``copies`` per unordered pair. Rows with a null endpoint are grouped as (null, null)."""
    endpoint_exprs = (
        f"if({HAS_BOTH_ENDS}, {endpoint}, NULL) AS {endpoint}"
        for endpoint in ("src", "dst")
    )
    pairs = edges.selectExpr(*keys, *endpoint_exprs).selectExpr(
        *keys, *CANONICAL_EDGE_EXPRS
    )
    return pairs.groupBy(*keys, "src", "dst").agg(expr("count(*) AS copies"))


def explode_endpoints(
    edges: DataFrame, *carried: str, other: str = "neighbor"
) -> DataFrame:
    """Emit one row per endpoint: the ``carried`` columns, its ``id`` and the ``other`` endpoint."""
    return edges.selectExpr(*carried, f"stack(2, src, dst, dst, src) AS (id, {other})")


def vertices(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the distinct endpoint ids."""
    return (
        explode_endpoints(drop_null_endpoints(edges), *keys)
        .select(*keys, "id")
        .distinct()
    )


def degrees(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute each vertex's degree. Duplicate edges are counted, and a self-loop counts twice."""
    endpoints = drop_null_endpoints(edges).selectExpr(
        *keys, "explode(array(src, dst)) AS id"
    )
    return endpoints.groupBy(*keys, "id").agg(expr("count(*) AS degree"))


def fill_missing_graph_counts(
    counts: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Fill in zeros for the graphs in ``source_df`` that are missing from ``counts``."""
    if keys:
        counts = source_df.select(*keys).distinct().join(counts, list(keys), "left")
    return counts.fillna(0)


def max_degree(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each graph's maximum degree, or 0 if it has no row with both endpoints."""
    max_degrees = (
        degrees(edges, keys).groupBy(*keys).agg(expr("max(degree) AS max_degree"))
    )
    return fill_missing_graph_counts(max_degrees, edges, keys)


def degree_priority(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Set each edge's ``priority`` to the minimum degree of its endpoints."""
    valid_edges = drop_null_endpoints(edges).select(*keys, "src", "dst")
    joined = join_vertices(valid_edges, materialize(degrees(valid_edges, keys)), keys)
    return joined.selectExpr(
        *valid_edges.columns, "least(src_degree, dst_degree) AS priority"
    )


def random_priority(
    edges: DataFrame,
    rounds: Sequence[int] = (1,),
    seed: int = DEFAULT_SEED,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Assign a reproducible uniform ``priority`` in [0, 1) per distinct edge and ``round_no``."""
    per_round = simple_edges(edges, keys).withColumn(
        "round_no", explode(lit(list(rounds)))
    )
    return per_round.withColumn(
        "priority", expr(uniform_random_sql(seed, "round_no", "src", "dst"))
    )


def order_edges(
    edges: DataFrame, priority_col: str = "priority", limit: int | None = None
) -> DataFrame:
    """Assign a one-based ``edge_no`` by ascending priority, keeping the first ``limit`` rows if set."""
    rankable_edges = filter_rankable_edges(edges, priority_col)
    sort_cols = [priority_col, "src", "dst"]
    if limit is not None:
        rankable_edges = rankable_edges.orderBy(*sort_cols).limit(limit)
    return number_rows(rankable_edges, sort_cols, "edge_no").df


def remove_vertices(
    edges: DataFrame, ids: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Drop the edges incident to any ``id`` in ``ids``."""
    excluded_ids = materialize(ids.select(*keys, "id").dropna().distinct())
    return filter_vertices(drop_null_endpoints(edges), excluded_ids, keys, "anti")


def matched_vertices(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per distinct ``id`` and ``mate`` in a pair list, without validating it."""
    return explode_endpoints(drop_null_endpoints(pairs), *keys, other="mate").distinct()


def with_mates(
    vertices_df: DataFrame, pairs: DataFrame, keys: Sequence[str] = (), *carried: str
) -> DataFrame:
    """Add each vertex's ``mate`` in a matching and its pair's ``carried`` columns; null if unmatched."""
    # Sorting is cheapest on the first join key, so put the high-cardinality column first.
    joined = vertices_df.join(
        explode_endpoints(pairs, *keys, *carried, other="mate"), ["id", *keys], "left"
    )
    return joined.select(*dict.fromkeys([*keys, *joined.columns]))


def merge_matchings(*matchings: DataFrame, distinct: bool = True) -> DataFrame:
    """Union pair lists, optionally deduplicating them. Conflicts are not resolved."""
    merged = union_all([canonical_edges(matching) for matching in matchings])
    return merged.distinct() if distinct else merged


def aggregate_pair_lists(pairs: DataFrame, list_key: str) -> DataFrame:
    """Count each pair's total ``copies`` and the number of ``lists`` that contain it."""
    per_list = (
        canonical_edges(pairs, [list_key]).groupBy(list_key, "src", "dst").count()
    )
    return per_list.groupBy("src", "dst").agg(
        expr("sum(count) AS copies"), expr("count(*) AS lists")
    )


def prefilter_edges_for_join(
    edges: DataFrame, pairs: DataFrame | SizedFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return distinct edges per graph (identified by ``keys``), keeping at least those in ``pairs``.

    If ``pairs`` is short, a broadcast semi join drops all other edges, so that checking the pairs
    does not shuffle the whole graph.
    """
    sized_pairs = (
        pairs if isinstance(pairs, SizedFrame) else SizedFrame(pairs, pairs.count())
    )
    candidates = canonical_edges(edges, keys)
    if sized_pairs.rows <= _SHORT_LIST_FRACTION * settings.broadcast_rows(
        edges.sparkSession
    ):
        candidates = candidates.join(
            broadcast(canonical_edges(sized_pairs.df)), ["src", "dst"], "semi"
        )
    return candidates.select(*keys, "src", "dst").distinct()


def common_edges(
    pairs: DataFrame, edges: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct pairs of each list (identified by ``keys``) that exist in a single graph."""
    graph_edges = prefilter_edges_for_join(edges, pairs)
    common = distinct_pairs(pairs, keys).join(graph_edges, ["src", "dst"], "semi")
    return common.select(*keys, "src", "dst")
