"""Tests for the Naive Bayes SVM (NBSVM): solver optimality, sample limits and unseen texts."""

import numpy as np
import pyarrow as pa
import pytest

from edgemate.llm import quality
from edgemate.llm.labelled import sample_labelled_docs
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text

LABELS_SCHEMA = "doc_id BIGINT, label INT"


def make_document_text(doc_id):
    """Generate prose for two thirds of the ids and synthetic low-quality text for the rest."""
    words = generate_text(doc_id, 20 + doc_id % 40).split()
    low_quality = {
        0: " | ".join(words),
        3: " ".join(word for word in words[:6] for _ in range(7)),
    }
    return low_quality.get(doc_id % 6, " ".join(words))


def test_log_count_ratios_use_smoothed_frequencies():
    features = pa.array([[1, 2], [1], [2, 3]], pa.list_(pa.int32()))
    ratios = quality.log_count_ratios(features, np.array([True, True, False]))
    positive_freqs = np.array([3, 2, 1]) / 6
    negative_freqs = np.array([1, 2, 2]) / 5
    assert ratios[:5] == pytest.approx(
        [0, *np.log(positive_freqs / negative_freqs), 0], abs=1e-6
    )


def test_dual_coordinate_descent_minimises_hinge_objective(monkeypatch):
    monkeypatch.setattr(quality, "_TOLERANCE", 1e-9)
    monkeypatch.setattr(quality, "_MAX_EPOCHS", 5000)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 3))
    labels = np.sign(points @ [1, -2, 0] + 0.5 + rng.normal(size=60))
    rows = [(np.arange(3), point) for point in points]
    solution = np.append(*quality.dual_coordinate_descent(rows, labels, 3, cost=0.5))

    def objective(model):
        losses = np.maximum(0, 1 - labels * (points @ model[:3] + model[3]))
        return model @ model / 2 + 0.5 * losses.sum()

    perturbed = (
        solution + rng.normal(size=(2000, 4)) * np.logspace(-4, 0, 2000)[:, None]
    )
    assert objective(solution) <= min(map(objective, perturbed)) + 1e-7


def test_ngram_features_are_independent_of_batching():
    texts = [text or "" for _, text in EDGE_CASE_ROWS] + ["one", "one two"]
    unbatched = [
        quality.ngram_features(pa.array([text])).to_pylist()[0] for text in texts
    ]
    assert quality.ngram_features(pa.array(texts)).to_pylist() == unbatched


def test_classifies_unseen_texts_and_scores_edge_cases(documents, frame):
    docs_df = documents(
        [*EDGE_CASE_ROWS, *((n, make_document_text(n)) for n in range(240))]
    )
    labels_df = frame([(n, int(n % 3 > 0)) for n in range(150)], LABELS_SCHEMA)
    model = quality.fit_quality(docs_df, labels_df, max_rows=100)
    scores = docs_df.select("doc_id", model.score()).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) + 240 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert all(
        (score >= 0.5) == (n % 3 > 0) for n, score in scores if n in range(150, 240)
    )


def test_scores_are_one_half_when_no_example_fits_max_features(documents, frame):
    docs_df = documents([(1, "some words"), (2, None)])
    model = quality.fit_quality(docs_df, frame([(1, 1)], LABELS_SCHEMA), max_features=1)
    assert docs_df.select(model.score()).collect() == [(0.5,), (0.5,)]


def test_sample_respects_row_limit_and_handles_conflicting_or_invalid_labels(
    documents, frame
):
    docs_df = documents(
        [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    labels = [
        (1, 1),
        (1, 0),
        (2, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (5, 1),
        (None, 1),
    ]
    sample_df = sample_labelled_docs(
        docs_df, frame(labels, LABELS_SCHEMA), 10
    ).df.select("label", "text")
    assert sorted(sample_df.collect()) == [(False, None), (True, "a")]
    assert sample_labelled_docs(docs_df, frame(labels, LABELS_SCHEMA), 1).rows == 1
