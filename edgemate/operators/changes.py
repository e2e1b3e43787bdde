"""Incremental updates to a graph and its matching from a feed of edge additions and removals.

Each change has ``event_id, event_ts, kind, src, dst``. For each unordered pair, only the latest
change by ``(event_ts, event_id)`` applies, so out-of-order or duplicate delivery has no effect.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from edgemate.operators.edges import CANONICAL_EDGE_EXPRS
from edgemate.operators.graph import Graph
from edgemate.operators.staged import extend_matching
from edgemate.plans.joins import broadcast_if_small
from edgemate.plans.scratch import SizedFrame, materialize

# Structs compare field by field, so max() over this struct selects the latest change.
CHANGE_STRUCT_SQL = "struct(event_ts, event_id, kind = 'add' AS present)"


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Keep timestamped add and remove events, drop self-loops, and normalize to ``src < dst``."""
    valid_changes = changes.filter(
        "kind IN ('add', 'remove') AND event_ts IS NOT NULL AND src <> dst"
    )
    other_cols = (column for column in changes.columns if column not in ("src", "dst"))
    return valid_changes.selectExpr(*other_cols, *CANONICAL_EDGE_EXPRS)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each edge as a ``decision`` struct."""
    latest_change = expr(f"max({CHANGE_STRUCT_SQL}) AS decision")
    return filter_valid_changes(changes).groupBy("src", "dst").agg(latest_change)


def rematch_after_changes(
    graph: Graph, pairs: SizedFrame, changes: DataFrame
) -> DataFrame:
    """Apply ``changes`` to ``graph`` and extend the matching until it is maximal.

    Existing pairs are retained unless their edge was removed. Returns each non-isolated vertex of
    the updated graph, with its ``kept_mate`` and its new ``mate``.
    """
    edge_keys = ["src", "dst"]
    latest = materialize(get_latest_changes(changes))
    change_lookup = broadcast_if_small(latest)
    unchanged_edges = graph.edges.df.join(change_lookup, edge_keys, "anti")
    updated_graph = graph.subgraph(
        unchanged_edges.union(latest.df.filter("decision.present").select(*edge_keys))
    )
    retained = pairs.df.join(
        change_lookup.filter("NOT decision.present"), edge_keys, "anti"
    )
    mates = updated_graph.mates(
        extend_matching(updated_graph, SizedFrame(retained, pairs.rows)).df, "kept"
    )
    return mates.selectExpr("id", "if(kept, mate, NULL) AS kept_mate", "mate")
