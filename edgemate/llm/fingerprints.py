"""Column functions for document fingerprinting with polynomial prefix hashes.

A text's prefix hashes give the hash of any span in constant time, so spans can be compared without
scanning them and the length of a match can be found by binary search. Four 32-bit prime moduli make
accidental collisions negligible, but the hashes are not secure against crafted collisions.

Positions are 0-based, and positions and lengths are in code points. Null text is treated as empty.
Rows are processed independently, with no shuffle. A task needs 100 bytes of memory per code point
of its longest row.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, lit

from edgemate.llm import arrays

# The four largest primes below 2**32, each with an arbitrary base larger than any code point.
PRIMES = (4294967291, 4294967279, 4294967231, 4294967197)
BASES = (2654435761, 2246822519, 3266489917, 668265263)

_MODULI = np.array(PRIMES, np.uint64)[:, None]
_INVERSES = tuple(
    pow(base, -1, prime) for base, prime in zip(BASES, PRIMES, strict=True)
)


def _build_power_table(bases: tuple[int, ...], size: int) -> np.ndarray:
    table = np.ones((len(bases), size), np.uint32)
    filled = 1
    while filled < size:
        count = min(filled, size - filled)
        for row, base, prime in zip(table, bases, PRIMES, strict=True):
            row[filled : filled + count] = (
                row[:count] * np.uint64(pow(base, filled, prime)) % prime
            )
        filled += count
    return table


class PowerTables:
    """Precomputed powers of the bases and their inverses, for up to ``size`` code points."""

    def __init__(self, size: int):
        self.rising = _build_power_table(BASES, size + 1)
        self.falling = _build_power_table(_INVERSES, size + 1)


class PrefixHashes:
    """Modular prefix hashes over a batch of concatenated texts.

    The hash of a span is the sum of ``(code point + 1) * base ** position`` over its code points.
    """

    def __init__(self, texts: pa.Array, powers: PowerTables):
        texts = texts.fill_null("")
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self._starts = arrays.sizes_to_offsets(self.lengths)[:-1]
        self._falling = powers.falling
        utf32_bytes = arrays.buffers(texts)[0].tobytes().decode().encode("utf-32-le")
        values = np.frombuffer(utf32_bytes, "<u4") + np.uint64(1)
        self._prefixes = np.zeros((len(PRIMES), len(values) + 1), np.uint32)
        for prefixes, base_powers, prime in zip(
            self._prefixes, powers.rising, PRIMES, strict=True
        ):
            terms = _mod_in_place(values * base_powers[: len(values)], prime)
            prefixes[1:] = _mod_in_place(np.cumsum(terms, out=terms), prime)

    def span_hashes(self, starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
        """Hash one span of each text, returning one row per prime. Spans must be in bounds."""
        offsets = self._starts + starts
        shifted = (
            self._prefixes[:, offsets + lengths] + _MODULI - self._prefixes[:, offsets]
        )
        return shifted % _MODULI * self._falling[:, offsets] % _MODULI

    def fingerprints(self) -> list[str]:
        text_hashes = self.span_hashes(0, self.lengths).T.astype(">u4")
        return [hashes.tobytes().hex() for hashes in text_hashes]

    def extension(
        self,
        starts: np.ndarray,
        other: "PrefixHashes",
        other_starts: np.ndarray,
        backward: bool = False,
    ) -> np.ndarray:
        """Return each text pair's match length from the given positions, forward or ``backward``."""
        max_lengths = (
            (starts, other_starts)
            if backward
            else (self.lengths - starts, other.lengths - other_starts)
        )
        low = np.zeros_like(self.lengths)
        high = np.minimum(*max_lengths)
        while (low < high).any():
            middle = (low + high + 1) // 2
            shift = middle * backward
            hashes = self.span_hashes(starts - shift, middle)
            equal = (hashes == other.span_hashes(other_starts - shift, middle)).all(
                axis=0
            )
            low = np.where(equal, middle, low)
            high = np.where(equal, high, middle - 1)
        return low

    def likeness(self, other: "PrefixHashes") -> np.ndarray:
        starts = np.zeros_like(self.lengths)
        prefix_len = self.extension(starts, other, starts)
        suffix_len = self.extension(self.lengths, other, other.lengths, backward=True)
        min_len, max_len = np.sort([self.lengths, other.lengths], axis=0)
        return np.where(
            max_len,
            np.minimum(prefix_len + suffix_len, min_len) / np.maximum(max_len, 1),
            1.0,
        )


def _mod_in_place(values: np.ndarray, prime: int) -> np.ndarray:
    """Compute ``values % prime`` in place. NumPy vectorizes division by a constant but not modulo."""
    values -= values // np.uint64(prime) * np.uint64(prime)
    return values


def _apply_prefix_hash_udf(
    func: Callable[..., pa.Array], return_type: str, text_cols: list, int_cols=()
) -> Column:
    """Apply ``func`` to the prefix hashes of ``text_cols`` and to ``int_cols``, chunk by chunk."""
    num_text_cols = len(text_cols)

    def run(*columns: pa.Array) -> pa.Array:
        sizes = np.max(
            [arrays.estimate_row_sizes(column) for column in columns[:num_text_cols]],
            axis=0,
        )
        chunks = list(arrays.chunk_by_size(sizes, arrays.SLICE_BYTES // 4))
        powers = PowerTables(
            max(int(sizes[start:stop].sum()) for start, stop in chunks)
        )
        return pa.concat_arrays(
            func(
                *(
                    PrefixHashes(column[start:stop], powers)
                    for column in columns[:num_text_cols]
                ),
                *(column[start:stop].to_numpy() for column in columns[num_text_cols:]),
            )
            for start, stop in chunks
        )

    string_cols = (_to_column(col).cast("string") for col in text_cols)
    long_cols = (coalesce(_to_column(col).cast("long"), lit(-1)) for col in int_cols)
    return arrow_udf(run, return_type)(*string_cols, *long_cols)


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fingerprint(text: Column | str) -> Column:
    """Return the hash of the full text as 32 hex digits. Equal texts have equal fingerprints."""
    return _apply_prefix_hash_udf(
        lambda hashes: pa.array(hashes.fingerprints(), pa.string()), "string", [text]
    )


def compare_texts(text: Column | str, *others: Column | str) -> Column:
    """Return an array of ``(fingerprint, likeness)`` structs for ``text``, then each of ``others``.

    ``likeness`` is the similarity to ``text``: the fraction of the longer text covered by the
    pair's common prefix and suffix. It ranges from 0 to 1 and is 1 if and only if they are equal.
    """

    def compute_similarities(
        hashes: PrefixHashes, *other_hashes: PrefixHashes
    ) -> pa.Array:
        fingerprints = np.column_stack(
            [h.fingerprints() for h in (hashes, *other_hashes)]
        )
        similarities = np.column_stack(
            [np.ones(len(fingerprints)), *map(hashes.likeness, other_hashes)]
        )
        fields = [
            pa.array(fingerprints.ravel().tolist(), pa.string()),
            similarities.ravel(),
        ]
        entries = pa.StructArray.from_arrays(fields, ["fingerprint", "likeness"])
        return arrays.list_array(
            entries, np.arange(len(fingerprints) + 1) * fingerprints.shape[1]
        )

    return_type = "array<struct<fingerprint: string, likeness: double>>"
    return _apply_prefix_hash_udf(compute_similarities, return_type, [text, *others])


def spans_equal(
    text: Column | str,
    start: Column | str,
    other: Column | str,
    other_start: Column | str,
    length: Column | str,
) -> Column:
    """Return whether two spans of ``length`` are equal, or null if either is out of bounds."""

    def compare_spans(
        hashes: PrefixHashes, other_hashes: PrefixHashes, starts, other_starts, size
    ) -> pa.Array:
        max_size = np.minimum(
            hashes.lengths - starts, other_hashes.lengths - other_starts
        )
        valid = (
            (np.minimum(starts, other_starts) >= 0) & (size >= 0) & (size <= max_size)
        )
        starts = starts * valid
        other_starts = other_starts * valid
        size = size * valid
        equal = hashes.span_hashes(starts, size) == other_hashes.span_hashes(
            other_starts, size
        )
        return pa.array(equal.all(axis=0), mask=~valid)

    return _apply_prefix_hash_udf(
        compare_spans, "boolean", [text, other], [start, other_start, length]
    )


def common_extension(
    text: Column | str,
    start: Column | str,
    other: Column | str,
    other_start: Column | str,
    backward: bool = False,
) -> Column:
    """Return the number of code points that match from the given positions, forward or ``backward``.

    The result is null unless each position is between 0 and the length of its text, inclusive.
    """

    def compute_extension(
        hashes: PrefixHashes, other_hashes: PrefixHashes, starts, other_starts
    ) -> pa.Array:
        valid = (
            (np.minimum(starts, other_starts) >= 0)
            & (starts <= hashes.lengths)
            & (other_starts <= other_hashes.lengths)
        )
        return pa.array(
            hashes.extension(
                starts * valid, other_hashes, other_starts * valid, backward
            ),
            mask=~valid,
        )

    return _apply_prefix_hash_udf(
        compute_extension, "long", [text, other], [start, other_start]
    )
