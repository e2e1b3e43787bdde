"""Small synthetic corpora for the tests."""

import random

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"
# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "variant",
    "node",
    "hash",
    "spans",
    "carried_2",
    "length",
    "a.b",
    "Word`s",
]


def generate_text(seed, num_words):
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(str(seed))
    syllables = [
        "an",
        "ber",
        "ci",
        "dö",
        "el",
        "fa",
        "gui",
        "ho",
        "Ix",
        "ña",
        "tion",
        "ul",
    ]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def replace_words(text, *positions):
    """Replace the words at the given positions with new ones."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}of{'x'.join(map(str, positions))}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "Two  WORDS\r\n",
    "I'll say it's 3.14, isn't it?!  Yes ,\n\n\n  no.\t\tmaybe  ",
    "ÀÉÎ àéî ǅ İß Σίσυφος ΟΔΟΣ é ́x 数据 😀👍🏽   a  b  　 c\u0085 d \x1c \x00",
    "à  b Å \n c é. <|endoftext|> .'s a.'t ,,,",
    "x" * 3000,
    " " * 700 + "end",
    generate_text("long", 30_000),
]
# Every edge-case text, a duplicate row, an id with two texts, null ids and the minimum id.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS, 1000),
    (1004, "one"),
    (1005, "another text under the same id"),
    (None, "a text without an id"),
    (None, None),
    (-(2**63), "the smallest id"),
]


def rank(doc_id):
    """Return the sort key for a document id, with nulls last."""
    return 2**63 - 1 if doc_id is None else doc_id
