"""Pattern grammar for abusive clauses, built from five weighted transducers over word classes.

The first two detect a clause and tag its last word. The other three scale each tag's weight based
on the preceding context in the sentence. All reset to their initial state after a sentence break.
"""

from enum import IntEnum, auto
from functools import reduce

from edgemate.llm.transducers import Arc, Transducer


class Symbol(IntEnum):
    WORD = 0
    BREAK = auto()
    OPEN_QUOTE = auto()
    CLOSE_QUOTE = auto()
    LINK = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORT = auto()
    INTENT = auto()
    HARM = auto()
    INSULT = auto()
    INSULT_CLAUSE = auto()
    THREAT_CLAUSE = auto()


CLAUSES = {Symbol.INSULT_CLAUSE: "insult", Symbol.THREAT_CLAUSE: "threat"}

# English terms for each word class. Words are split on apostrophes, so "don't" becomes "don" and
# "t". A trailing * is a wildcard that matches any suffix.
ENGLISH_LEXICON = {
    Symbol.LINK: (
        "a all am an and are aren be complete do does doesn don ever i is isn just look m re "
        "really s so such the think to total utter very was we were"
    ),
    Symbol.TARGET: "he her him she them they u you your yourself yourselves",
    Symbol.NEGATION: "hardly neither never no nobody nor not t",
    Symbol.REPORT: (
        "according alleged called claimed claims quoted reported said says shouted told wrote"
    ),
    Symbol.INTENT: "go going gonna ll must shall should wanna want will won would",
    Symbol.HARM: "beat burn destroy hurt kill murder punch shoot stab strangle",
    Symbol.INSULT: "asshole* bastard* cretin* dumbass* idiot* imbecil* moron* scumbag* stupid",
}

THREAT_WEIGHT = 3.0
REPEATED_INSULT_FACTOR = 1.25
TARGETED_FACTOR = 2.5
NEGATED_FACTOR = 0.1
REPORTED_FACTOR = 0.2


def _threat_transition(state: str, symbol: int) -> Arc:
    """An intent or an imperative, a verb of harm, and its victim: "I will hurt you"."""
    if symbol in (Symbol.BREAK, Symbol.OPEN_QUOTE, Symbol.INTENT):
        return "intent", symbol, 1
    if symbol in (Symbol.LINK, Symbol.NEGATION):
        return state, symbol, 1
    if (state, symbol) == ("intent", Symbol.HARM):
        return "harm", symbol, 1
    if (state, symbol) == ("harm", Symbol.TARGET):
        return "idle", Symbol.THREAT_CLAUSE, THREAT_WEIGHT
    return "idle", symbol, 1


def _insult_transition(piled_up: bool, symbol: int) -> Arc:
    """Match an insult, upweighting consecutive ones, as in "stupid, stupid idiot"."""
    if symbol == Symbol.INSULT:
        return True, Symbol.INSULT_CLAUSE, REPEATED_INSULT_FACTOR if piled_up else 1
    return piled_up and symbol == Symbol.LINK, symbol, 1


def _target_transition(aimed: bool, symbol: int) -> Arc:
    """Upweight insults that target a person, as in "you are such an idiot"."""
    continues_scope = symbol in (Symbol.LINK, Symbol.NEGATION, Symbol.INSULT_CLAUSE)
    weight = TARGETED_FACTOR if aimed and symbol == Symbol.INSULT_CLAUSE else 1
    return symbol == Symbol.TARGET or (aimed and continues_scope), symbol, weight


def _negation_transition(negated: bool, symbol: int) -> Arc:
    """Downweight negated clauses, as in "he is not an idiot".

    The negation scope ends at the first word that is not part of a clause.
    """
    continues_scope = symbol in (
        Symbol.LINK,
        Symbol.TARGET,
        Symbol.INTENT,
        Symbol.HARM,
        *CLAUSES,
    )
    weight = NEGATED_FACTOR if negated and symbol in CLAUSES else 1
    return symbol == Symbol.NEGATION or (negated and continues_scope), symbol, weight


def _reported_speech_transition(reported: bool, symbol: int) -> Arc:
    """Downweight clauses in quotes or after a reporting verb, as in "she said he is an idiot"."""
    opens_scope = symbol in (Symbol.REPORT, Symbol.OPEN_QUOTE)
    continues_scope = symbol not in (Symbol.BREAK, Symbol.CLOSE_QUOTE)
    weight = REPORTED_FACTOR if reported and symbol in CLAUSES else 1
    return opens_scope or (reported and continues_scope), symbol, weight


def clause_grammar() -> Transducer:
    """Compose the five rule transducers into a single transducer."""
    rules = (
        (_threat_transition, "intent"),
        (_insult_transition, False),
        (_target_transition, False),
        (_negation_transition, False),
        (_reported_speech_transition, False),
    )
    transducers = (
        Transducer.from_rule(rule, start, len(Symbol)) for rule, start in rules
    )
    return reduce(Transducer.compose, transducers)
