"""Shared classifier utilities: holdout split, bounded training sample and calibration."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr

from edgemate import settings
from edgemate.llm import arrays
from edgemate.llm.frames import select_id_and_text
from edgemate.plans.scratch import MaterializedFrame, materialize

_NEWTON_STEPS = 100


def held_out() -> Column:
    """Return a predicate for the third of ids held out for evaluation. Null ids never match."""
    return expr("crc32(binary(string(doc_id))) % 3 <=> 1")


def get_training_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for the rows outside the holdout set."""
    return labels.filter(~held_out()).select("doc_id", col(column).alias("label"))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> MaterializedFrame:
    """Sample up to ``max_rows`` rows by id hash, returning ``draw``, ``label`` and ``text``.

    Null ids and labels other than 0 and 1 are ignored. Duplicate ids resolve to the majority
    label (1 on a tie) and the lexicographically smallest text.
    """
    votes = labels.filter("doc_id IS NOT NULL AND label IN (0, 1)").groupBy("doc_id")
    votes = votes.agg(expr("avg(label) >= 0.5 AS label"))
    matched = votes.join(
        select_id_and_text(docs).select("doc_id").distinct(), "doc_id", "semi"
    )
    hashed = matched.selectExpr("*", "xxhash64(bigint(doc_id)) AS draw")
    sampled = broadcast(hashed.orderBy("draw").limit(max_rows))
    rows = select_id_and_text(docs).join(sampled, "doc_id")
    repartitioned = rows.repartition(
        settings.shuffle_partitions(docs.sparkSession), "draw"
    )
    texts = repartitioned.groupBy("draw", "label").agg(F.min("text").alias("text"))
    return materialize(texts, positives="count_if(label)")


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def calibrate(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray, pull: float
) -> np.ndarray:
    """Fit logistic regression weights with an L2 penalty of strength ``pull`` toward ``prior``.

    The penalty keeps the fit stable on small or linearly separable samples.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = np.logaddexp(0, logits).sum() - labels @ logits
        return log_loss + pull / 2 * np.sum((weights - prior) ** 2)

    weights = prior.astype(float)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        hessian = features.T * (probs * (1 - probs)) @ features + pull * np.eye(
            len(prior)
        )
        step = np.linalg.solve(
            hessian, features.T @ (labels - probs) - pull * (weights - prior)
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF over size-bounded text slices, treating nulls as empty."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            slices = arrays.iter_text_slices([pa.record_batch({"text": texts})])
            yield pa.concat_arrays(func(text_slice) for _, text_slice in slices)

    return arrow_udf(run, return_type)(
        (col(text) if isinstance(text, str) else text).cast("string")
    )
