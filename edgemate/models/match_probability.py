"""Vertex match probability as a function of degree."""

from pyspark.sql import DataFrame

from edgemate.functions.fitting import fit_chance_by_degree
from edgemate.operators.claims import Claims, coverage


def fit_match_probability(claims: Claims) -> DataFrame:
    """Fit a logistic regression on ln(degree) per claim, returning ``intercept`` and ``slope``.

    Both are null if the classes are separable, since no finite optimum exists. Vertices are
    pre-aggregated to one row per degree. A graph with E edges has at most 2 * sqrt(E) distinct
    degrees, so each claim's fit is a small task.
    """
    histograms = coverage(claims, "degree").withColumnRenamed("band", "degree")
    schema = "claim STRING, matched BIGINT, intercept DOUBLE, slope DOUBLE"
    return histograms.groupBy("claim").applyInArrow(fit_chance_by_degree, schema)
