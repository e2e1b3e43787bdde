"""Tokenization, a lexicon of word classes, and learning insult terms from labelled data.

A term is a word, or a stem followed by a ``*`` wildcard. No fixed list covers abuse in every
language and community, so terms that explain the toxic labels are added to the English lexicon.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from edgemate.llm import arrays
from edgemate.llm.clause_grammar import ENGLISH_LEXICON, Symbol

STEM_LENGTHS = range(4, 9)

# Punctuation emitted as separate tokens. A comma counts as an ordinary word, so it ends a clause.
_PUNCTUATION_SYMBOLS = {
    ".": Symbol.BREAK,
    "<": Symbol.OPEN_QUOTE,
    ">": Symbol.CLOSE_QUOTE,
    ",": Symbol.WORD,
}
_PUNCTUATION_VARIANTS = {".": ".!?;\n…", ",": ",:—", ">": '"“”„«»'}
_IS_PUNCTUATION = arrays.build_byte_lookup("".join(_PUNCTUATION_SYMBOLS))
_IS_LETTER = np.array([value > 127 or chr(value).isalnum() for value in range(256)])
_ASCII_TRANSLATION_TABLE = np.where(_IS_LETTER, np.arange(256), ord(" ")).astype(
    np.uint8
)
for _mark, _spellings in _PUNCTUATION_VARIANTS.items():
    _ASCII_TRANSLATION_TABLE[list(_spellings.encode("ascii", "ignore"))] = ord(_mark)

_MAX_CANDIDATES = 4000
# Pseudocount of non-toxic documents added to every term to suppress noise from rare terms.
_CLEAN_PRIOR = 5.0
_EM_ITERATIONS = 200
_MIN_PROBABILITY = 0.02


@dataclass(frozen=True)
class Tokens:
    """Lowercased words and punctuation for a batch of texts. ``places`` indexes ``spellings``."""

    spellings: pa.Array
    places: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Tokens":
        raw, offsets = arrays.buffers(texts)
        data = _ASCII_TRANSLATION_TABLE[raw]
        _normalize_unicode_punctuation(data)
        quotes = np.flatnonzero(data[:-1] == ord(">"))
        data[quotes[_IS_LETTER[data[quotes + 1]]]] = ord("<")
        punctuation = np.flatnonzero(_IS_PUNCTUATION[data])
        words = arrays.Words.from_mask(
            data, offsets, data != ord(" "), np.append(punctuation, punctuation + 1)
        )
        encoded = words.values().dictionary_encode()
        spellings = pc.utf8_lower(encoded.dictionary.view(pa.string()))
        return cls(spellings, encoded.indices.to_numpy(), words.offsets)

    def terms(self) -> Iterator[pa.Array]:
        """Yield the stems by increasing length (null if a word is too short), then ``spellings``."""
        lengths = pc.utf8_length(self.spellings)
        for size in STEM_LENGTHS:
            wildcard = pc.if_else(pc.greater_equal(lengths, size), "*", None)
            stems = pc.utf8_slice_codeunits(self.spellings, 0, size)
            yield pc.binary_join_element_wise(stems, wildcard, "")
        yield self.spellings

    def term_uses(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the term vocabulary, plus the text index and term index of each occurrence.

        Within a text, a stem counts once per distinct matching word, regardless of repeats.
        """
        encoded = pa.concat_arrays(self.terms()).dictionary_encode()
        term_lookup = (
            encoded.indices.fill_null(-1)
            .to_numpy()
            .reshape(len(STEM_LENGTHS) + 1, -1)
            .T
        )
        packed_pairs = arrays.distinct(
            arrays.offsets_to_parent_indices(self.offsets) << 32 | self.places
        )
        text_indices, spelling_indices = np.divmod(packed_pairs, 1 << 32)
        terms = term_lookup[spelling_indices]
        return (
            encoded.dictionary,
            np.repeat(text_indices, (terms >= 0).sum(axis=1)),
            terms[terms >= 0],
        )


def _normalize_unicode_punctuation(data: np.ndarray) -> None:
    """Replace U+0080 to U+00BF and U+2000 to U+203F with spaces and ASCII punctuation, in place."""
    for prefix, size in ((b"\xc2", 2), (b"\xe2\x80", 3)):
        starts = np.flatnonzero(data[: len(data) - size + 1] == prefix[0])
        starts = starts[data[starts + size - 2] == prefix[-1]]
        replacements = np.full(256, ord(" "), np.uint8)
        for mark, variants in _PUNCTUATION_VARIANTS.items():
            encoded = (variant.encode() for variant in variants)
            replacements[[utf8[-1] for utf8 in encoded if utf8[:-1] == prefix]] = ord(
                mark
            )
        data[starts + size - 1] = replacements[data[starts + size - 1]]
        data[starts] = data[starts + size - 2] = ord(" ")


@dataclass(frozen=True)
class Lexicon:
    """Maps each term to its word class and strength. The longest matching term takes precedence."""

    entries: dict[str, tuple[int, float]]

    @classmethod
    def of(cls, classes: Mapping[Symbol, str] = ENGLISH_LEXICON) -> "Lexicon":
        """Build a lexicon from the space-separated terms of each class, all with strength 1.0."""
        terms = {
            term: symbol for symbol, words in classes.items() for term in words.split()
        }
        return cls(
            {
                term: (int(symbol), 1.0)
                for term, symbol in (terms | _PUNCTUATION_SYMBOLS).items()
            }
        )

    def with_insults(self, strengths: Mapping[str, float]) -> "Lexicon":
        """Return a copy with insult terms added, except those the grammar needs in another class."""
        insults = {
            term: (int(Symbol.INSULT), strength) for term, strength in strengths.items()
        }
        reserved = {
            term: entry
            for term, entry in self.entries.items()
            if entry[0] != Symbol.INSULT
        }
        return Lexicon(self.entries | insults | reserved)

    def classify(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and strength of each token."""
        vocabulary = pa.array(self.entries, pa.string())
        entry_indices = np.full(len(tokens.spellings), -1)
        for terms in tokens.terms():
            matches = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
            entry_indices = np.where(matches >= 0, matches, entry_indices)
        symbols, strengths = zip(
            *self.entries.values(), (Symbol.WORD, 1.0), strict=True
        )
        entry_indices = entry_indices[tokens.places]
        return (
            np.array(symbols, np.int8)[entry_indices],
            np.array(strengths)[entry_indices],
        )


def fit_insult_lexicon(sample: DataFrame) -> dict[str, float]:
    """Learn insult terms and their strengths from a bounded sample of ``label`` and ``text``.

    Terms are selected by a noisy-OR model, where each occurrence makes a text toxic with some
    probability. That probability converges to zero for terms that only co-occur with real abuse.
    Each remaining term's strength is derived from the fraction of its occurrences in toxic texts.
    """
    rows = sample.select("label", "text")
    counts = rows.mapInArrow(_count_terms, "term STRING, toxic BIGINT, total BIGINT")
    candidates = (
        counts.groupBy("term")
        .agg(expr("sum(toxic) AS toxic"), expr("sum(total) AS total"))
        .filter("toxic > 1 AND 2 * toxic > total")
        .withColumn("strength", expr("pow(toxic / (total + 1), 2)"))
        .orderBy(expr("toxic * strength * strength").desc(), "term")
    )
    candidates = _drop_redundant_stems(candidates.limit(_MAX_CANDIDATES).toArrow())
    if not candidates:
        return {}
    find_candidates = partial(_find_terms, wanted=candidates["term"].combine_chunks())
    matches = (
        rows.filter("label")
        .mapInArrow(find_candidates, "terms ARRAY<SMALLINT>")
        .toArrow()
    )
    probs = _fit_noisy_or(
        matches["terms"].combine_chunks(), candidates["total"].to_numpy()
    )
    selected = candidates.filter(probs >= _MIN_PROBABILITY)
    return {row["term"]: row["strength"] for row in selected.to_pylist()}


def _drop_redundant_stems(candidates: pa.Table) -> pa.Table:
    """Drop stems with the same toxic count as a longer matching term, e.g. "path*" vs "pathetic"."""
    toxic_counts = {row["term"]: row["toxic"] for row in candidates.to_pylist()}
    stems = (
        (term.rstrip("*")[:size] + "*", term)
        for term in toxic_counts
        for size in STEM_LENGTHS
    )
    redundant = {
        stem
        for stem, term in stems
        if stem != term and toxic_counts.get(stem) == toxic_counts[term]
    }
    return candidates.filter(
        np.array([term not in redundant for term in toxic_counts], bool)
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in arrays.iter_text_slices(batches, 2 * arrays.SLICE_BYTES):
        terms, text_indices, term_indices = Tokens.split(texts).term_uses()
        is_toxic = rows["label"].to_numpy(zero_copy_only=False)[text_indices]
        counts = (
            np.bincount(indices, minlength=len(terms))
            for indices in (term_indices[is_toxic], term_indices)
        )
        yield pa.record_batch([terms, *counts], ["term", "toxic", "total"])


def _find_terms(
    batches: Iterator[pa.RecordBatch], wanted: pa.Array
) -> Iterator[pa.RecordBatch]:
    for _, texts in arrays.iter_text_slices(batches):
        terms, text_indices, term_indices = Tokens.split(texts).term_uses()
        matches = pc.index_in(terms, wanted).fill_null(-1).to_numpy()[term_indices]
        offsets = np.searchsorted(text_indices[matches >= 0], np.arange(len(texts) + 1))
        matches_by_text = arrays.list_array(
            matches[matches >= 0].astype(np.int16), offsets
        )
        yield pa.record_batch({"terms": matches_by_text})


def _fit_noisy_or(toxic_texts: pa.Array, totals: np.ndarray) -> np.ndarray:
    """Estimate each term's noisy-OR probability by expectation maximisation."""
    terms = toxic_texts.flatten().to_numpy()
    text_indices = arrays.offsets_to_parent_indices(arrays.list_offsets(toxic_texts))
    probs = np.full(len(totals), 0.5)
    for _ in range(_EM_ITERATIONS):
        text_probs = -np.expm1(np.bincount(text_indices, np.log1p(-probs)[terms]))
        expected_counts = np.bincount(
            terms, probs[terms] / text_probs[text_indices], len(totals)
        )
        probs = expected_counts / (totals + _CLEAN_PRIOR)
    return probs
