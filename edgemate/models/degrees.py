"""Model fitting and selection for a graph's degree distribution."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from edgemate.operators.edges import degrees, simple_edges

# The two maximized likelihoods are equal when sigma * (alpha - 1) has this value.
_EQUAL_LIKELIHOOD_THRESHOLD = math.sqrt(math.e / (2 * math.pi))


def fit_degree_model(edges: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Fit a log-normal (``mu``, ``sigma``) and a power law (``alpha``); report the ``better_fit``.

    Both are continuous maximum-likelihood fits to the distinct neighbour counts, with the minimum
    degree as the power law's lower bound. Graphs whose degrees are all equal are omitted.
    """
    moments = (
        degrees(simple_edges(edges, keys), keys)
        .groupBy(*keys)
        .agg(
            expr("count(*) AS vertices"),
            expr("avg(ln(degree)) AS mu"),
            expr("stddev_pop(ln(degree)) AS sigma"),
            expr("min(degree) AS smallest"),
            expr("max(degree) AS largest"),
        )
    )
    better_fit_expr = f"if(sigma * (alpha - 1) < {_EQUAL_LIKELIHOOD_THRESHOLD}D, 'log_normal', 'power_law')"
    return (
        moments.filter("smallest < largest")
        .selectExpr(
            *keys, "vertices", "mu", "sigma", "1 + 1 / (mu - ln(smallest)) AS alpha"
        )
        .withColumn("better_fit", expr(better_fit_expr))
    )
