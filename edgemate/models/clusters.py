"""Semi-supervised prediction of missing community labels using label propagation."""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from edgemate.operators.edges import explode_endpoints
from edgemate.operators.graph import Graph
from edgemate.operators.staged import get_min_cluster_ids
from edgemate.plans.joins import join_vertices
from edgemate.plans.members import filter_keys
from edgemate.plans.scratch import SizedFrame, MaterializedFrame, materialize

log = logging.getLogger(__name__)

# Down-weight votes from high-degree vertices, which are adjacent to many communities.
_VOTE_WEIGHT_SQL = "pow(degree, -0.25)"
_IS_VALIDATION_VERTEX = "pmod(xxhash64(id), 4) = 0"
# Propagation must beat the majority-vote baseline by this many standard deviations to replace it.
_Z_SCORE_THRESHOLD = 3
_VERTEX_KEYS = ["trial", "id"]


def propagate_labels(graph: Graph, labels: DataFrame) -> DataFrame:
    """Return a ``predicted_cluster`` for each vertex without a ``cluster_id`` in ``labels``.

    Labelled neighbours vote in the first round. In the second, newly predicted vertices also vote,
    weighted by confidence. A validation run with a quarter of the labels held out shares the same
    passes. Unless propagation is significantly better in validation, it is only used for vertices
    with no labelled neighbour; the rest get their labelled neighbours' unweighted majority vote.
    """
    is_held_out = f"trial AND {_IS_VALIDATION_VERTEX}"
    vertices = materialize(
        graph.degrees.df.join(labels, "id", "left")
        .selectExpr("*", "explode(array(false, true)) AS trial")
        .selectExpr(
            *_VERTEX_KEYS,
            f"{_VOTE_WEIGHT_SQL} AS weight",
            f"if({is_held_out}, NULL, cluster_id) AS label",
            f"if({is_held_out}, cluster_id, NULL) AS truth",
        ),
        known="count(label)",
    )
    labelled_df = vertices.df.filter("label IS NOT NULL").select(
        *_VERTEX_KEYS, "label", "weight"
    )
    unlabelled_df = vertices.df.filter("label IS NULL").drop("label")
    unlabelled = SizedFrame(unlabelled_df, vertices.rows - vertices.metrics["known"])
    all_arcs = explode_endpoints(graph.edges.df).selectExpr(
        "*", "explode(array(false, true)) AS trial"
    )
    arcs = materialize(filter_keys(all_arcs, unlabelled, _VERTEX_KEYS)).df

    votes = _aggregate_votes(arcs, SizedFrame(labelled_df, vertices.metrics["known"]))
    first_round = materialize(unlabelled_df.join(votes, _VERTEX_KEYS, "left"))
    pseudo_labels = first_round.df.filter("leader IS NOT NULL").selectExpr(
        *_VERTEX_KEYS, "leader AS label", "weight * share AS weight"
    )
    second_round = _aggregate_votes(
        arcs, SizedFrame(labelled_df.unionByName(pseudo_labels), vertices.rows)
    )
    predictions = materialize(
        first_round.df.drop("leader").join(
            second_round.select(*_VERTEX_KEYS, "leader"), _VERTEX_KEYS, "left"
        ),
        wins="count_if(leader = truth AND majority <> truth)",
        losses="count_if(leader <> truth AND majority = truth)",
    )
    label_expr = (
        "leader"
        if _is_propagation_better(predictions)
        else "coalesce(majority, leader)"
    )
    return predictions.df.filter("NOT trial").selectExpr(
        "id", f"{label_expr} AS predicted_cluster"
    )


def _aggregate_votes(arcs: DataFrame, voters: SizedFrame) -> DataFrame:
    """Return each vertex's top label by weight, its weight ``share``, and the top label by count."""
    return (
        join_vertices(arcs, voters, ["trial"], ends=["neighbor"])
        .groupBy(*_VERTEX_KEYS, expr("neighbor_label AS label"))
        # Use fixed-point weights so the sum does not depend on row order.
        .agg(
            expr("sum(ceil(1e6 * neighbor_weight)) AS weight"),
            expr("count(*) AS voters"),
        )
        .groupBy(*_VERTEX_KEYS)
        .agg(
            expr("min(struct(-weight, label)).label AS leader"),
            expr("max(weight) / sum(weight) AS share"),
            expr("min(struct(-voters, label)).label AS majority"),
        )
    )


def _is_propagation_better(predictions: MaterializedFrame) -> bool:
    wins = predictions.metrics["wins"]
    losses = predictions.metrics["losses"]
    log.info(
        "on hidden labels, propagation beat the majority %d times and lost %d",
        wins,
        losses,
    )
    return wins - losses > _Z_SCORE_THRESHOLD * math.sqrt(wins + losses)


def predict_vertex_clusters(
    edges: DataFrame, clusters: DataFrame, hold_out_every: int = 5
) -> tuple[DataFrame, float | None]:
    """Predict cluster labels, holding out the labels of ids divisible by ``hold_out_every``.

    Returns ``id, held_out, predicted_cluster`` for every vertex without a training label, and the
    holdout accuracy (``None`` if the holdout set is empty).
    """
    labels = get_min_cluster_ids(clusters)
    is_held_out = f"id % {hold_out_every} = 0"
    predictions = propagate_labels(
        Graph.from_rows(edges), labels.filter(f"NOT {is_held_out}")
    )
    scored = materialize(
        predictions.join(labels.filter(is_held_out), "id", "left"),
        tested="count(cluster_id)",
        right="count_if(cluster_id = predicted_cluster)",
    )
    n_tested = scored.metrics["tested"]
    n_correct = scored.metrics["right"]
    log.info("predicted %d of %d held-out labels", n_correct, n_tested)
    result = scored.df.selectExpr(
        "id", "cluster_id IS NOT NULL AS held_out", "predicted_cluster"
    )
    return result, n_correct / n_tested if n_tested else None
