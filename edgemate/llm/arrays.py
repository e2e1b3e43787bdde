"""Vectorized NumPy and Arrow helpers for processing batches of texts without per-word loops."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from edgemate.functions.kernels import label_components

WHITE_SPACE = " \t\n\v\f\r"
SLICE_BYTES = 1 << 20

# Fixed per-row overhead, so that slices of empty texts are also bounded in size.
_ROW_BYTES = 256
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_SHORT_WORD_BYTES = 32


def build_byte_lookup(members: str | bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table marking the byte values in ``members``."""
    values = members.encode() if isinstance(members, str) else members
    return np.isin(np.arange(256), list(values))


IS_SPACE = build_byte_lookup(WHITE_SPACE)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct integers. Faster than ``np.unique`` on large arrays."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into ``(start, stop)`` chunks that exceed ``limit`` by less than their last row."""
    return pairwise(run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist())


def estimate_row_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Yield ``(other_columns, texts)`` slices with about ``target_bytes`` bytes of text each."""
    for batch in batches:
        # Workers are reused, so Arrow's allocator would otherwise retain earlier tasks' peak memory.
        pa.default_memory_pool().release_unused()
        other_columns = batch.drop_columns(["text"])
        for start, stop in chunk_by_size(
            estimate_row_sizes(batch["text"]), target_bytes
        ):
            yield other_columns[start:stop], batch["text"][start:stop].fill_null("")


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer columns ``keys`` so that no group spans two batches."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = run_offsets(*(combined[key].to_numpy() for key in keys))[
            -2:
        ][0]
        if last_group_start:
            yield combined[:last_group_start]
        pending = combined[last_group_start:]
    if pending:
        yield pending


def spanning_forest_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce an edge list to at most one edge per node, preserving its connected components."""
    nodes, codes = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots = nodes[label_components(codes[: len(src)], codes[len(src) :], len(nodes))]
    return pa.record_batch({"src": roots, "dst": nodes}).filter(roots != nodes)


def with_columns(record_batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    return pa.record_batch(
        dict(zip(record_batch.schema.names, record_batch.columns, strict=True))
        | columns
    )


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and offsets of a string or binary array that has no nulls."""
    _, offsets, data = (large_array := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_array) + 1, 8 * large_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of each segment of ``values``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    arrow_buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, arrow_buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return offsets into ``lists.flatten()``, treating null lists as empty."""
    return sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def to_python_list(values: pa.Array) -> list:
    """Convert to a list of Python strings or bytes. Several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _reduce_windows(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def rolling_hash(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-dependent hash of each full sliding window of ``width`` values."""
    return _reduce_windows(
        hashes, width, lambda left, right: mix64(left * _HASH_MULTIPLIER + right)
    )


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    return _reduce_windows(values, width, np.minimum)


@dataclass(frozen=True)
class Words:
    """Words of a batch of texts as byte spans of ``data``, grouped into texts by ``offsets``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        data, text_offsets = buffers(texts)
        return cls.from_mask(data, text_offsets, ~IS_SPACE[data])

    @classmethod
    def from_mask(
        cls,
        data: np.ndarray,
        text_offsets: np.ndarray,
        word_mask: np.ndarray,
        split_points: np.ndarray | None = None,
    ) -> "Words":
        """Build words from runs of bytes in ``word_mask``, also splitting before ``split_points``."""
        prev_in_word = np.insert(word_mask, 0, False)
        next_in_word = np.append(word_mask, False)
        is_boundary = prev_in_word != next_in_word
        is_boundary[text_offsets] = True
        if split_points is not None:
            is_boundary[split_points] = True
        starts = np.flatnonzero(is_boundary & next_in_word)
        ends = np.flatnonzero(is_boundary & prev_in_word)
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def values(self) -> pa.Array:
        """Return the words as a binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return binary_array(self.data, boundaries).take(
            np.arange(0, len(boundaries) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        hashes = sizes.astype(np.uint64) * _HASH_MULTIPLIER
        pending = np.arange(len(sizes))
        for offset in range(0, _MAX_SHORT_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            block = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and text index of each ``width``-word n-gram within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )


class WordList:
    """Append-only list of byte strings with a hash index for vectorized lookups."""

    def __init__(self):
        self.words = pa.array([], pa.binary())
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)

    def extend(self, words: pa.Array) -> None:
        hashes, order = self._sorted_hashes(words)
        insert_positions = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_positions, hashes)
        self._places = np.insert(
            self._places, insert_positions, len(self.words) + order
        )
        self.words = pa.concat_arrays([self.words, words])

    def find(self, words: pa.Array) -> np.ndarray:
        """Return the index of each word, or -1 if it is not found.

        Matches are verified bytewise, so a hash collision can only cause a false negative.
        """
        indices = np.full(len(words), -1)
        if not self.words:
            return indices
        hashes, order = self._sorted_hashes(words)
        indices[order] = self._places.take(
            np.searchsorted(self._hashes, hashes), mode="clip"
        )
        return np.where(pc.equal(self.words.take(indices), words), indices, -1)

    @staticmethod
    def _sorted_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = buffers(words)
        hashes = Words(
            data, offsets[:-1], offsets[1:], np.array([0, len(words)])
        ).hashes()
        order = np.argsort(hashes)
        return hashes[order], order
