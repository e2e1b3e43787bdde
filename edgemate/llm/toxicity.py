"""Toxicity scoring based on clauses matched by a weighted finite-state grammar.

The lexicon maps words to classes, and the composed transducers in ``clause_grammar`` map those to
weighted clauses. For example, "you are an idiot" gets a high weight, while "you are not an idiot"
and "she said that he is an idiot" get low weights. The score increases with total clause weight and
decreases with text length. Scoring runs in a single pass with no shuffle.
"""

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from edgemate.llm import arrays
from edgemate.llm.clause_grammar import CLAUSES, Symbol, clause_grammar
from edgemate.llm.labelled import (
    calibrate,
    sample_labelled_docs,
    sigmoid,
    apply_text_udf,
)
from edgemate.llm.lexicon import Lexicon, Tokens, fit_insult_lexicon
from edgemate.llm.transducers import Transducer

THRESHOLD = 0.7
# With the prior weights, one targeted insult flags a paragraph but one untargeted insult does not.
_PRIOR_WEIGHTS = (-4.0, 6.0, -1.5)
_PRIOR_STRENGTH = 0.02
_PARAGRAPH_TOKENS = 250


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier for English by default, or for any language after ``fit_toxicity``.

    Texts are not truncated. Null or empty text matches no clauses and gets a low score. Scores
    depend only on the text, so identical texts get identical scores.
    """

    lexicon: Lexicon = field(default_factory=Lexicon.of)
    grammar: Transducer = field(default_factory=clause_grammar)
    weights: tuple[float, ...] = _PRIOR_WEIGHTS

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the text is toxic."""
        return apply_text_udf(self._scores, "double", text)

    def evidence(self, text: Column | str = "text") -> Column:
        """Return the feature vector for ``weights``: 1, log clause weight and log length."""
        return apply_text_udf(self._evidence_lists, "array<double>", text)

    def clauses(self, text: Column | str = "text") -> Column:
        """Return each matched clause's ``kind``, last ``word`` and ``weight`` to explain a score."""
        return_type = "array<struct<kind: string, word: string, weight: double>>"
        return apply_text_udf(self._clause_lists, return_type, text)

    def _match(self, tokens: Tokens) -> tuple[np.ndarray, list[int], np.ndarray]:
        """Return the last token index, symbol and weight of each matched clause.

        The grammar resets at sentence boundaries and every match requires an insult or a harm verb,
        so sentences with neither are skipped.
        """
        symbols, strengths = self.lexicon.classify(tokens)
        breaks = np.flatnonzero(symbols == Symbol.BREAK) + 1
        boundaries = arrays.distinct(np.concatenate([breaks, tokens.offsets]))
        triggers = np.flatnonzero((symbols == Symbol.INSULT) | (symbols == Symbol.HARM))
        end_indices, kinds, weights = [], [], []
        for sentence in arrays.distinct(
            np.searchsorted(boundaries, triggers, "right")
        ).tolist():
            start, stop = boundaries[sentence - 1 : sentence + 1].tolist()
            path = self.grammar.run(symbols[start:stop].tolist())
            for token_index, (output_symbol, weight) in enumerate(path, start):
                if output_symbol in CLAUSES:
                    end_indices.append(token_index)
                    kinds.append(output_symbol)
                    weights.append(weight * strengths[token_index])
        return np.array(end_indices, np.int64), kinds, np.array(weights, float)

    def _evidence(self, texts: pa.Array) -> np.ndarray:
        tokens = Tokens.split(texts)
        end_indices, _, weights = self._match(tokens)
        text_indices = np.searchsorted(tokens.offsets, end_indices, "right") - 1
        totals = np.bincount(text_indices, weights, len(texts))
        lengths = np.diff(tokens.offsets) / _PARAGRAPH_TOKENS
        return np.column_stack(
            [np.ones(len(texts)), np.log1p(totals), np.log1p(lengths)]
        )

    def _evidence_lists(self, texts: pa.Array) -> pa.Array:
        return pa.array(list(self._evidence(texts)))

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(sigmoid((self._evidence(texts) * self.weights).sum(axis=1)))

    def _clause_lists(self, texts: pa.Array) -> pa.Array:
        tokens = Tokens.split(texts)
        end_indices, kinds, weights = self._match(tokens)
        kind_names = pa.array([CLAUSES[kind] for kind in kinds], pa.string())
        fields = [
            kind_names,
            tokens.spellings.take(tokens.places[end_indices]),
            weights,
        ]
        clauses = pa.StructArray.from_arrays(fields, ["kind", "word", "weight"])
        return arrays.list_array(clauses, np.searchsorted(end_indices, tokens.offsets))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    base_model: ToxicityModel | None = None,
    max_rows: int = 20_000,
) -> ToxicityModel:
    """Extend a model's insult lexicon and fit its weights on up to ``max_rows`` labelled texts.

    ``labels`` must have ``doc_id`` and ``label`` columns. The base model is returned unchanged
    unless the sample contains both classes.
    """
    base_model = base_model or ToxicityModel()
    with sample_labelled_docs(docs, labels, max_rows) as sample:
        if not 0 < sample.metrics["positives"] < sample.rows:
            return base_model
        model = replace(
            base_model,
            lexicon=base_model.lexicon.with_insults(fit_insult_lexicon(sample.df)),
        )
        rows = sample.df.select(
            "draw", "label", model.evidence().alias("evidence")
        ).toArrow()
    rows = rows.sort_by("draw")
    features = (
        rows["evidence"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    targets = rows["label"].to_numpy().astype(float)
    weights = calibrate(
        features, targets, np.array(base_model.weights), _PRIOR_STRENGTH
    )
    return replace(model, weights=tuple(weights.tolist()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return rows whose text scores below ``threshold``, unmodified and without deduplication."""
    return docs.filter(model.score(col("text")) < threshold)
