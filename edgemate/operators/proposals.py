"""One round of proposals: each vertex selects an edge, and mutually selected edges are matched."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from edgemate.operators.edges import explode_endpoints, filter_rankable_edges


def select_best_candidate(
    candidates: DataFrame,
    priority: str = "priority",
    highest: bool = True,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Select the best (``id``, ``neighbor``, priority) row for each vertex.

    Uses an aggregate rather than a window, so a hub's candidates are reduced before the shuffle.
    Ties are broken by the largest neighbour id, or by the smallest if ``highest`` is false.
    """
    agg_func = "max" if highest else "min"
    best = candidates.groupBy(*keys, "id").agg(
        expr(f"{agg_func}(struct({priority}, neighbor)) AS best")
    )
    return best.select(*keys, "id", "best.neighbor", f"best.{priority}")


def best_neighbor(
    edges: DataFrame,
    priority: str = "priority",
    highest: bool = True,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return each vertex's proposal: the ``neighbor`` and priority of its best edge."""
    valid_edges = filter_rankable_edges(edges, priority).filter("src <> dst")
    return select_best_candidate(
        explode_endpoints(valid_edges, *keys, priority), priority, highest, keys
    )


def mutual_pairs(
    proposals: DataFrame, keys: Sequence[str] = (), *carried: str
) -> DataFrame:
    """Return the pairs whose vertices proposed to each other. These always form a matching."""
    endpoint_exprs = ("least(id, neighbor) AS src", "greatest(id, neighbor) AS dst")
    return (
        proposals.selectExpr(*keys, *endpoint_exprs, *carried)
        .groupBy(*keys, "src", "dst")
        .agg(expr("count(*) AS votes"), *(expr(f"max({c}) AS {c}") for c in carried))
        .filter("votes = 2")
        .drop("votes")
    )


def select_locally_dominant_edges(
    edges: DataFrame, rank_expr: str, keys: Sequence[str], *, highest: bool
) -> DataFrame:
    """Select the edges of a simple graph that rank best at both endpoints by SQL ``rank_expr``."""
    ranked = edges.selectExpr(*keys, "src", "dst", f"{rank_expr} AS rank")
    return mutual_pairs(
        select_best_candidate(
            explode_endpoints(ranked, *keys, "rank"), "rank", highest, keys
        ),
        keys,
    )


def highest_offer(candidates: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Select each vertex's neighbour with the highest ``draw``, which must fit in 60 bits.

    Like ``select_best_candidate``, but packs the priority and the tie-breaking neighbour id into
    one fixed-width decimal, which allows a hash aggregate without a sort.
    """
    rank_expr = f"CAST(draw AS DECIMAL(19, 0)) * {2**64}BD + neighbor"
    return candidates.groupBy(*keys, "id").agg(
        expr(f"max_by(neighbor, {rank_expr}) AS neighbor")
    )


def resolve_bid_conflicts(
    bids: DataFrame, keys: Sequence[str], wanted: tuple[str, str], rank_expr: str
) -> DataFrame:
    """Keep the bids that rank lowest for both of their ``wanted`` ids, so no id is assigned twice."""
    fields = [column for column in bids.columns if column not in keys]
    bid_expr = f"struct({rank_expr} AS rank, {', '.join(fields)}) AS bid"
    return (
        bids.selectExpr(
            *keys, bid_expr, f"explode(array({', '.join(wanted)})) AS wanted"
        )
        .groupBy(*keys, "wanted")
        .agg(expr("min(bid) AS bid"))
        .select(*keys, "bid.*")
        .groupBy(*keys, *fields)
        .count()
        .filter("count = 2")
        .drop("count")
    )
