"""Tests for the clause grammar and toxicity model fitting. All toxic text is synthetic."""

import math
from itertools import product

import pytest

from edgemate.llm.clause_grammar import Symbol, clause_grammar
from edgemate.llm.toxicity import THRESHOLD, ToxicityModel, drop_toxic, fit_toxicity
from edgemate.llm.transducers import Transducer
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text

LABELS_SCHEMA = "doc_id BIGINT, label INT"
# Maps input text to the expected (kind, weight) of each clause.
CLAUSES = {
    "You are such an IDIOT.": [("insult", 2.5)],
    "You’re a stupid moron…": [("insult", 2.5), ("insult", 3.125)],
    "The idiotic plan failed.": [("insult", 1)],
    "You are not an idiot.": [("insult", 0.25)],
    "I don't think you are stupid": [("insult", 0.25)],
    "No, you are an idiot": [("insult", 2.5)],
    "She said that he is an idiot.": [("insult", 0.5)],
    "The sign read “you idiot”, you moron": [("insult", 0.5), ("insult", 2.5)],
    "He said so. You are an idiot": [("insult", 2.5)],
    "I will hurt you": [("threat", 3)],
    "Kill yourself!": [("threat", 3)],
    "I would never hurt you": [("threat", 0.3)],
    'He shouted "I will kill you" and left': [("threat", 0.6)],
    "The frost will kill the tomatoes.": [],
    "Did the fall hurt you?": [],
}


def test_composition_equals_running_transducers_sequentially():
    first = Transducer.from_rule(
        lambda state, x: ((state + x) % 3, (state + x) % 2, 1 + x), 0, 3
    )
    second = Transducer.from_rule(lambda state, x: (x, state + x, 0.5 + state), 0, 3)
    for symbols in product(range(3), repeat=5):
        outputs, weights = zip(*first.run(symbols), strict=True)
        chained = [
            (out, w * v)
            for (out, w), v in zip(second.run(outputs), weights, strict=True)
        ]
        assert list(first.compose(second).run(symbols)) == chained


def test_break_symbol_resets_grammar_to_initial_state():
    assert {arcs[Symbol.BREAK][0] for arcs in clause_grammar().arcs} == {0}


def test_toxicity_is_scored_at_clause_level(documents):
    model = ToxicityModel()
    rows = (
        documents(enumerate(CLAUSES))
        .select("text", model.clauses(), model.score())
        .collect()
    )
    actual = {
        text: [(c.kind, round(c.weight, 6)) for c in clauses]
        for text, clauses, _ in rows
    }
    assert actual == CLAUSES
    for text, _, score in rows:
        assert (score >= THRESHOLD) == any(weight > 1 for _, weight in CLAUSES[text])


def test_drop_toxic_keeps_edge_cases_and_drops_long_text_with_toxic_ending(documents):
    toxic_text = generate_text("calm", 30_000) + ". You are an idiot" * 8
    docs = documents([*EDGE_CASE_ROWS, (1, toxic_text)])
    assert drop_toxic(docs, ToxicityModel()).collect() == docs.collect()[:-1]


def test_fit_learns_toxic_words_and_stems_in_unknown_language(documents, frame):
    def make_text(n):
        abuse = (
            f" grumf{'aeiou'[n % 5]}{n} {generate_text(-n, 9)} Skorp"
            if n % 4 == 0
            else ""
        )
        return generate_text(n, 20 + n % 50) + abuse

    labels = [
        *((n, int(n % 4 == 0)) for n in range(120)),
        (None, 1),
        (3, None),
        (5, 0),
        (999, 1),
    ]
    docs = documents([*EDGE_CASE_ROWS, *((n, make_text(n)) for n in range(200))])
    model = fit_toxicity(docs, frame(labels, LABELS_SCHEMA))
    assert {"grumf*", "skorp"} <= model.lexicon.entries.keys()
    scores = docs.select("doc_id", model.score()).collect()
    assert all(0 <= score <= 1 and math.isfinite(score) for _, score in scores)
    assert sorted(n for n, score in scores if score >= THRESHOLD) == list(
        range(0, 200, 4)
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_fit_returns_default_model_without_both_classes(documents, frame, labels):
    assert (
        fit_toxicity(documents([(1, "text")]), frame(labels, LABELS_SCHEMA))
        == ToxicityModel()
    )
