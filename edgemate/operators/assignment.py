"""Bipartite matching between two entity types whose keys may overlap."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from edgemate.operators.greedy import ordered_matching
from edgemate.plans.joins import join_vertices
from edgemate.plans.scratch import SizedFrame, materialize


def assign_items(links: DataFrame, assignee_col: str, item_col: str) -> DataFrame:
    """Greedily match assignees to linked items one-to-one, starting with the lowest degrees.

    Returns one row per assignee, with its number of ``choices`` and its item (null if unmatched).
    The two key columns must have the same type. Vertices get surrogate ids, since encoding the side
    in the key could overflow.
    """
    distinct_links = materialize(
        links.select(assignee_col, item_col).dropna().distinct()
    )
    vertices = materialize(
        distinct_links.df.selectExpr(
            f"stack(2, '{assignee_col}', {assignee_col}, '{item_col}', {item_col}) AS (side, id)"
        )
        .groupBy("side", "id")
        .agg(expr("count(*) AS choices"))
        .withColumn("vertex", monotonically_increasing_id())
    )
    vertices_by_side = {
        side: vertices.df.filter(f"side = '{side}'").drop("side")
        for side in (assignee_col, item_col)
    }
    edges = distinct_links.df
    for side, side_vertices in vertices_by_side.items():
        edges = join_vertices(
            edges, SizedFrame(side_vertices, vertices.rows), ends=[side]
        )
    edges = edges.withColumnsRenamed(
        {f"{assignee_col}_vertex": "src", f"{item_col}_vertex": "dst"}
    )
    degrees = f"{assignee_col}_choices, {item_col}_choices"
    sort_keys = [
        f"least({degrees})",
        f"greatest({degrees})",
        f"xxhash64({assignee_col}, {item_col})",
        assignee_col,
        item_col,
    ]
    matching = ordered_matching(
        SizedFrame(edges, distinct_links.rows), sort_keys, (), assignee_col, item_col
    )
    assignees = vertices_by_side[assignee_col].selectExpr(
        f"id AS {assignee_col}", "choices"
    )
    return assignees.join(
        matching.pairs.select(assignee_col, item_col), assignee_col, "left"
    )
