"""A quality classifier: naive Bayes SVM (NBSVM) over hashed n-grams.

Each n-gram's indicator is scaled by its log-count ratio between the classes (Wang and Manning,
2012), and a linear model with hinge loss is fitted to these vectors by dual coordinate descent
(Hsieh et al., 2008). Features are word and word-shape n-grams; shapes generalize to languages and
low-quality text with unseen vocabulary. Scoring is a single pass without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from edgemate.llm import arrays
from edgemate.llm.labelled import (
    calibrate,
    sample_labelled_docs,
    sigmoid,
    apply_text_udf,
)
from edgemate.plans.scratch import materialize

FEATURE_BITS = 20
WORD_GRAMS = (1, 2)
SHAPE_GRAMS = (1, 2, 3, 4)

_NUM_FEATURES = 1 << FEATURE_BITS
_MAX_EPOCHS = 50
_TOLERANCE = 0.05
# Hold out every nth example from an initial fit to calibrate its margins.
_CALIBRATION_STRIDE = 4

# Map bytes to character classes: lowercase or non-ASCII to "a", uppercase to "A", digits to "0".
_BYTE_SHAPES = np.arange(256, dtype=np.uint64)
_BYTE_SHAPES[ord("a") : ord("z") + 1] = _BYTE_SHAPES[128:] = ord("a")
_BYTE_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPES[ord("0") : ord("9") + 1] = ord("0")


def ngram_features(texts: pa.Array) -> pa.Array:
    """Return the distinct hashed n-gram feature indices for each text.

    A word's shape encodes its first and last byte classes and whether it repeats the previous word.
    """
    words = arrays.Words.split(texts)
    hashes = words.hashes()
    doc_indices = arrays.offsets_to_parent_indices(words.offsets)
    is_repeat = np.ones(len(hashes), np.uint64)
    is_repeat[arrays.run_offsets(doc_indices, hashes)[:-1]] = 0
    shapes = (
        _BYTE_SHAPES[words.data[words.starts]] << 8
        | _BYTE_SHAPES[words.data[words.ends - 1]]
    )
    pair_chunks = []
    for tokens, widths in (
        (hashes, WORD_GRAMS),
        (arrays.mix64(shapes << 1 | is_repeat), SHAPE_GRAMS),
    ):
        for width in widths:
            feature_indices = (
                arrays.rolling_hash(tokens, width) >> 64 - FEATURE_BITS
            ).view(np.int64)
            start_docs = doc_indices[: len(feature_indices)]
            pair_chunks.append(
                (start_docs << FEATURE_BITS | feature_indices)[
                    start_docs == doc_indices[width - 1 :]
                ]
            )
    pairs = arrays.distinct(np.concatenate(pair_chunks))
    offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) << FEATURE_BITS)
    return arrays.list_array((pairs & _NUM_FEATURES - 1).astype(np.int32), offsets)


def log_count_ratios(
    features: pa.Array, labels: np.ndarray, smoothing: float = 1.0
) -> np.ndarray:
    """Return each feature's smoothed log-count ratio of label 1 to label 0, or zero if unseen."""
    counts = [
        np.bincount(features.filter(class_mask).flatten(), minlength=_NUM_FEATURES)
        for class_mask in (labels, ~labels)
    ]
    seen = counts[0] + counts[1] > 0
    ratios = np.zeros(_NUM_FEATURES, np.float32)
    pos_counts, neg_counts = (class_counts[seen] + smoothing for class_counts in counts)
    ratios[seen] = np.log(pos_counts / pos_counts.sum()) - np.log(
        neg_counts / neg_counts.sum()
    )
    return ratios


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, size: int, cost: float
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to minimise ``(|w|^2 + b^2) / 2 + cost * (sum of hinge losses)``.

    Each row is a sparse vector of distinct indices and their values. Each step solves exactly for
    one row's dual variable, until no projected gradient exceeds the tolerance.
    """
    weights = np.zeros(size)
    bias = 0.0
    duals = [0.0] * len(rows)
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    signs = signs.tolist()
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)).tolist():
            (indices, values), sign, dual = rows[i], signs[i], duals[i]
            gradient = sign * (weights.take(indices) @ values + bias) - 1
            duals[i] = min(max(dual - gradient / hessian_diag[i], 0.0), cost)
            if step := (duals[i] - dual) * sign:
                weights[indices] += step * values
                bias = bias + step
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < _TOLERANCE:
            break
    return weights, float(bias)


@dataclass(frozen=True)
class QualityModel:
    """An NBSVM that scores untruncated texts. Null, empty and blank texts use only the bias.

    Scores depend only on the text, so identical texts get the same score.
    """

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0

    @classmethod
    def from_examples(
        cls, features: pa.Array, labels: np.ndarray, cost: float
    ) -> "QualityModel":
        """Fit and calibrate a model on ``ngram_features`` output and boolean labels."""
        is_holdout = np.arange(len(labels)) % _CALIBRATION_STRIDE == 0
        initial_model = cls._separate(
            features.filter(~is_holdout), labels[~is_holdout], cost, 1.0
        )
        margins = initial_model.margins(features.filter(is_holdout))[:, None]
        (slope,) = calibrate(
            margins, labels[is_holdout].astype(float), np.ones(1), pull=0.1
        )
        return cls._separate(features, labels, cost, max(float(slope), 1.0))

    @classmethod
    def _separate(
        cls, features: pa.Array, labels: np.ndarray, cost: float, slope: float
    ) -> "QualityModel":
        ratios = log_count_ratios(features, labels)
        rows = []
        for doc_features in features:
            indices = doc_features.values.to_numpy()
            rows.append(
                (indices, ratios[indices] / (np.linalg.norm(ratios[indices]) or 1))
            )
        weights, bias = dual_coordinate_descent(
            rows, 2.0 * labels - 1, _NUM_FEATURES, cost
        )
        return cls(ratios, weights.astype(np.float32), bias, slope)

    def margins(self, features: pa.Array) -> np.ndarray:
        """Return the signed margin of each scaled, L2-normalized feature vector."""
        indices = features.flatten().to_numpy()
        doc_indices = arrays.offsets_to_parent_indices(arrays.list_offsets(features))
        scaled = self.ratios[indices]
        dot_products = np.bincount(
            doc_indices, scaled * self.weights[indices], len(features)
        )
        norms = np.sqrt(np.bincount(doc_indices, scaled * scaled, len(features)))
        return dot_products / np.where(norms, norms, 1) + self.bias

    def score(self, text: Column | str = "text") -> Column:
        """Return the estimated probability of label 1, with 0.5 at the decision boundary."""
        return apply_text_udf(self._scores, "double", text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid(self.slope * self.margins(ngram_features(texts))))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    max_rows: int = 10_000,
    max_features: int = 12_000_000,
) -> QualityModel:
    """Fit a model to a sample of at most ``max_rows`` texts and ``max_features`` total n-grams.

    ``labels`` has ``doc_id`` and ``label`` columns. With no training examples, every score is 0.5.
    """
    with sample_labelled_docs(docs, labels, max_rows) as sample:
        ngrams = apply_text_udf(ngram_features, "array<int>", "text").alias("features")
        examples = materialize(sample.df.select("draw", "label", ngrams))
    with examples:
        sizes = (
            examples.df.selectExpr("draw", "size(features) AS size")
            .toArrow()
            .sort_by("draw")
        )
        draws_within_limit = sizes["draw"].filter(
            np.cumsum(sizes["size"].to_numpy()) <= max_features
        )
        max_draw = draws_within_limit[-1].as_py() if draws_within_limit else None
        rows = examples.df.filter(col("draw") <= max_draw).toArrow().sort_by("draw")
    features = rows["features"].combine_chunks()
    return QualityModel.from_examples(features, rows["label"].to_numpy(), cost)
