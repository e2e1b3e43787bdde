"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language
Modeling", 2024). Pieces are hash-partitioned into shards of bounded size, giving each shard the
same length distribution, and the shards are packed in parallel using only the piece lengths.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from edgemate.llm import arrays
from edgemate.llm.frames import select_id_and_text
from edgemate.llm.tokenizing import Encoder, broadcast_tokenizer
from edgemate.plans.scratch import materialize

SEQUENCE_TOKENS = 2048
_PIECES_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_PLACEMENT_COLUMNS = ("sequence_id", "offset")


class OpenBins:
    """Bins indexed by free space, with a range-maximum segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        node = self._leaves + free_space
        while node and self._largest[node] < free_space:
            self._largest[node] = free_space
            node //= 2

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length``, returning its id and free space, or None if none fits."""
        largest, node = self._largest, 1
        if largest[node] < length:
            return None
        while node < self._leaves:
            node = 2 * node + (largest[2 * node] < length)
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            largest[node] = 0
            while (node := node // 2) and largest[node] == free_space:
                largest[node] = max(largest[2 * node], largest[2 * node + 1])
        return bin_id, free_space


def best_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """Pack positive lengths in input order and return the bin id and offset of each."""
    bins = OpenBins(capacity)
    num_bins = 0
    placements = []
    for length in lengths:
        bin_id, free_space = bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        placements.append((bin_id, capacity - free_space))
        bins.put(bin_id, free_space - length)
    return placements


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it every ``capacity`` tokens.

    Each row has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32 bytes). A null or empty text yields one piece
    containing only the end id. Rows with a null or duplicate id get their own pieces.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    tokenize = partial(
        _tokenize_and_split, tokenizer=tokenizer, capacity=capacity, end_id=end_id
    )
    return select_id_and_text(docs).mapInArrow(tokenize, _PIECES_SCHEMA)


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder.of(tokenizer)
    for rows, texts in arrays.iter_text_slices(batches, 2 * arrays.SLICE_BYTES):
        ids, offsets = encoder.encode(texts, end_id)
        counts = -(-np.diff(offsets) // capacity)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        piece_indices = arrays.concat_ranges(0, counts)
        piece_offsets = np.append(
            offsets[text_indices] + piece_indices * capacity, len(ids)
        )
        yield arrays.with_columns(
            rows.take(text_indices),
            piece=piece_indices.astype(np.int32),
            start=piece_indices * capacity,
            length=np.diff(piece_offsets),
            ids=arrays.binary_array(ids, piece_offsets),
        )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = 100_000
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset`` based on its ``length``.

    No sequence exceeds ``capacity``; a length outside 1 to ``capacity`` raises ``ValueError``.
    Equal lengths are placed in input order. Each shard of about ``shard_pieces`` rows leaves at
    most one sequence half empty or more, so sharding adds negligible padding.
    """
    aliases = {f"carried_{i}": name for i, name in enumerate(pieces.columns)}
    numbered = pieces.selectExpr("*", "bigint(length)", "monotonically_increasing_id()")
    numbered = materialize(
        numbered.toDF(*aliases, "size", "number"),
        misfits=f"count_if((size BETWEEN 1 AND {capacity}) IS NOT TRUE)",
    )
    if numbered.metrics["misfits"]:
        raise ValueError(f"every length must lie between 1 and {capacity}")
    num_shards = max(1, math.ceil(numbered.rows / shard_pieces))

    def pack_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("size", "descending"), ("number", "ascending")])
        bin_ids, offsets = np.array(
            best_fit(rows["size"].to_numpy().tolist(), capacity), np.int64
        ).T
        sequence_ids = bin_ids * num_shards + rows["shard"].to_numpy()
        return pa.table(
            {"number": rows["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    sharded = numbered.df.selectExpr(
        "number", "size", f"pmod(xxhash64(number), {num_shards}) AS shard"
    )
    schema = "number BIGINT, sequence_id BIGINT, offset BIGINT"
    packed = numbered.df.join(
        sharded.groupBy("shard").applyInArrow(pack_shard, schema), "number"
    )
    passthrough_cols = {
        alias: name
        for alias, name in aliases.items()
        if name.lower() not in _PLACEMENT_COLUMNS
    }
    return packed.select(*passthrough_cols, *_PLACEMENT_COLUMNS).toDF(
        *passthrough_cols.values(), *_PLACEMENT_COLUMNS
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed ``tokenize_into_pieces`` output into one row per sequence.

    Each row has ``sequence_id``, ``ids``, ``doc_ids`` and ``offsets``.
    """
    parts = expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, binary(''), (joined, part) -> concat(joined, part)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
