"""Approximate statistics for exploring graphs that are expensive to profile exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, percentile_approx

from edgemate.operators.edges import HAS_BOTH_ENDS, drop_null_endpoints, degrees

PERCENTILES = (10, 25, 50, 75, 90, 99)

# 2^14 registers give a standard error of about 0.8 percent.
_REGISTER_BITS = 14
_RANK_ACCURACY = 10_000


def approx_graph_profile(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return exact ``edge_rows`` and estimates of ``vertices``, ``edges`` and ``mean_degree``.

    Runs in a single pass and shuffles only HyperLogLog sketches.
    """

    def build_sketch_expr(value: str, condition: str) -> str:
        return f"hll_sketch_agg(if({condition}, {value}, NULL), {_REGISTER_BITS})"

    vertex_sketch = f"hll_union({build_sketch_expr('src', HAS_BOTH_ENDS)}, {build_sketch_expr('dst', HAS_BOTH_ENDS)})"
    edge_sketch = build_sketch_expr(
        "xxhash64(least(src, dst), greatest(src, dst))", "src <> dst"
    )
    counts = edges.groupBy(*keys).agg(
        expr(f"count_if({HAS_BOTH_ENDS}) AS edge_rows"),
        expr(f"hll_sketch_estimate({vertex_sketch}) AS vertices"),
        expr(f"hll_sketch_estimate({edge_sketch}) AS edges"),
    )
    return counts.withColumn("mean_degree", expr("try_divide(2 * edges, vertices)"))


def approx_degree_quantiles(
    edges: DataFrame, keys: Sequence[str] = (), percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate the ``degree`` per graph and percentile ``pct``, within 0.01 percent rank error."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles_col = percentile_approx("degree", fractions, _RANK_ACCURACY).alias(
        "degree"
    )
    quantile_arrays = (
        degrees(edges, keys)
        .groupBy(*keys)
        .agg(lit(list(percentiles)).alias("pct"), quantiles_col)
    )
    return quantile_arrays.selectExpr(*keys, "inline(arrays_zip(pct, degree))")


def approx_hub_vertices(edges: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Find vertices with at least a ``min_support`` fraction of all endpoints.

    A frequent-items sketch yields at most ``2 / min_support`` candidates with no false negatives.
    A second pass computes ``degree_estimate`` for only those, so the full vertex set is never
    shuffled. Candidates with at least three quarters of ``min_support`` are also reported.
    """
    endpoints = drop_null_endpoints(edges).selectExpr("explode(array(src, dst)) AS id")
    candidates = endpoints.freqItems(["id"], min_support / 2).first()[0]
    # Group all other vertices under a null id, so the window has one row per candidate plus one.
    candidate_id_expr = (
        f"if(id IN ({', '.join(map(str, candidates)) or 'NULL'}), id, NULL) AS id"
    )
    return (
        endpoints.groupBy(expr(candidate_id_expr))
        .agg(expr("count(*) AS degree_estimate"))
        .withColumn("all_ends", expr("sum(degree_estimate) OVER ()"))
        .filter(
            f"id IS NOT NULL AND degree_estimate >= {0.75 * min_support}D * all_ends"
        )
        .drop("all_ends")
    )
