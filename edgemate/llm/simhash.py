"""SimHash near-duplicate detection using a byte-position inverted index and a count filter.

Fingerprints that differ in at most k bits share at least 8 - k of their eight bytes. The index
maps each (position, byte) to a posting list of fingerprints. Scanning the lists counts the matching
bytes per pair; pairs with at least 8 - k become candidates and are verified by Hamming distance.

A single index has only 2,048 posting lists, so scanning it would be quadratic in the corpus size.
It is therefore sharded: a shard holds the fingerprints that agree on the bits of a ``mask``, and
the masks are chosen so that every linked pair shares a shard. Oversized shards are split under the
same guarantee, which bounds the work per task without losing a link.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from edgemate.llm import arrays
from edgemate.llm.frames import (
    ROW_KEY_COLUMNS,
    NO_ID,
    Corpus,
    find_component_representatives,
    min_key_aggregates,
)
from edgemate.plans.blocks import build_keyed_schema
from edgemate.plans.joins import lookup, union_all
from edgemate.plans.scratch import SizedFrame, MaterializedFrame, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_ROWS = 512

_SEED = 42
_FINGERPRINT_BYTES = 8
_PAIR_BATCH_SIZE = 500_000
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def simhash_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row.

    Fingerprints (see ``compute_simhashes``) are linked if they differ in at most ``max_distance``
    bits, and ``component_id`` is the smallest id in the connected component. Null, empty and blank
    texts have fingerprint zero and are linked like any other. Rows that share an id are
    fingerprinted independently, and ``component_id`` is null only if all ids in the component are.
    """
    return _find_duplicate_components(
        Corpus.of(docs), shingle_words, max_distance
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(node), 16, '0')) AS fingerprint",
        f"if(leader_id = {NO_ID}, doc_id, leader_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Exactly one unchanged row, with the smallest id, of each component of near duplicates."""
    corpus = Corpus.of(docs)
    members = _find_duplicate_components(corpus, shingle_words, max_distance)
    duplicates = members.filter("id <> leader_id OR variant <> leader_variant")
    return corpus.without(materialize(duplicates.select(*ROW_KEY_COLUMNS)))


def compute_simhashes(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> np.ndarray:
    """Compute each text's SimHash: a bit is set if over half its shingle hashes (XXH64) set it.

    Shingles are lowercased word n-grams joined by spaces; a shorter text is a single shingle.
    """
    words = arrays.Words.split(pc.ascii_lower(texts))
    all_words = arrays.list_array(words.values(), np.array([0, len(words.starts)]))
    joined = pc.binary_join(all_words, b" ")[0].as_py()
    byte_offsets = arrays.sizes_to_offsets(words.ends - words.starts + 1)
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    doc_indices = np.repeat(np.arange(len(shingle_counts)), shingle_counts)
    starts = arrays.concat_ranges(words.offsets[:-1], shingle_counts)
    stops = np.minimum(starts + shingle_words, words.offsets[1:][doc_indices])
    spans = zip(
        memoryview(byte_offsets[starts]),
        memoryview(byte_offsets[stops] - 1),
        strict=True,
    )
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[start:end], _SEED) for start, end in spans), "<u8"
    )
    bit_counts = [
        np.bincount(
            doc_indices * 256 + column, minlength=256 * len(shingle_counts)
        ).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for column in hashes.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _add_fingerprints(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for rows, texts in arrays.iter_text_slices(batches):
        yield arrays.with_columns(rows, node=compute_simhashes(texts, shingle_words))


def _find_duplicate_components(
    corpus: Corpus, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, fingerprint (as ``node``) and component representative.

    Identical fingerprints share one node.
    """
    schema = build_keyed_schema(
        corpus.rows, [*ROW_KEY_COLUMNS, "doc_id"], "node BIGINT"
    )
    texts = corpus.rows.select(*ROW_KEY_COLUMNS, "doc_id", "text")
    fingerprints = materialize(
        texts.mapInArrow(
            partial(_add_fingerprints, shingle_words=shingle_words), schema
        )
    )
    distinct_fingerprints = fingerprints.df.groupBy("node").agg(
        *min_key_aggregates(), expr("count(*) AS copies")
    )
    with (
        materialize(distinct_fingerprints) as nodes,
        find_near_duplicate_links(nodes.df, max_distance) as links,
        find_component_representatives(links, nodes.df) as representatives,
    ):
        joined = lookup(nodes.df, representatives, ["node"], "left")
        groups = materialize(
            _fill_missing_representatives(
                joined.filter("copies > 1 OR leader_id IS NOT NULL"), "node"
            )
        )
    return _fill_missing_representatives(
        lookup(fingerprints.df, groups, ["node"], "left"), *fingerprints.df.columns
    )


def _fill_missing_representatives(df: DataFrame, *columns: str) -> DataFrame:
    """Default a missing representative to the row's own key."""
    return df.selectExpr(
        *columns, *(f"coalesce(leader_{k}, {k}) AS leader_{k}" for k in ROW_KEY_COLUMNS)
    )


def find_near_duplicate_links(
    nodes: DataFrame, max_distance: int, shard_rows: int = SHARD_ROWS
) -> MaterializedFrame:
    """Return ``src``, ``dst`` links connecting distinct ``node`` values within ``max_distance``.

    Links implied by others in the same task are omitted, so there are few per fingerprint.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"max_distance must lie between 0 and {_FINGERPRINT_BYTES - 1}"
        )
    shard_keys = ["mask", "key"]
    entries = _explode_shard_keys(
        nodes.select("node", lit(_build_initial_masks(max_distance)).alias("masks"))
    )
    final_entries: list[DataFrame] = []
    intermediates: list[SizedFrame] = []
    while True:
        oversized = materialize(
            _find_oversized_shards(entries, max_distance, shard_rows)
        )
        intermediates.append(oversized)
        if not oversized.rows:
            break
        final_entries.append(lookup(entries, oversized, shard_keys, "anti"))
        intermediates.append(
            materialize(
                _explode_shard_keys(lookup(entries, oversized, shard_keys)).distinct()
            )
        )
        entries = intermediates[-1].df
    shards = (
        union_all([*final_entries, entries])
        .repartition(*shard_keys)
        .sortWithinPartitions(*shard_keys)
    )
    search = partial(_search_shards, max_distance=max_distance)
    links = materialize(shards.mapInArrow(search, "src BIGINT, dst BIGINT").distinct())
    for intermediate in intermediates:
        intermediate.release()
    return links


def _build_initial_masks(max_distance: int) -> np.ndarray:
    """Build masks over each fingerprint half, omitting ``max_distance // 2`` bytes.

    A linked pair differs in at most that many bytes in one of the two halves.
    """
    masks = [
        sum(0xFF << 8 * position for position in positions)
        for half in (
            range(_FINGERPRINT_BYTES // 2),
            range(_FINGERPRINT_BYTES // 2, _FINGERPRINT_BYTES),
        )
        for positions in combinations(half, len(half) - max_distance // 2)
    ]
    return np.array(masks, np.uint64).view(np.int64)


def _explode_shard_keys(df: DataFrame) -> DataFrame:
    exploded = df.selectExpr("node", "explode(masks) AS mask")
    return exploded.selectExpr("mask", "node & mask AS key", "node")


def _find_oversized_shards(
    entries: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Return the oversized shards, each with the ``masks`` used to split it.

    The bits that vary within a shard are assigned round-robin to k + 1 groups. By the pigeonhole
    principle, a linked pair agrees on at least one group.
    """
    n_groups = max_distance + 1
    in_group = f"getbit(varying, b) = 1 AND bit_count(shiftrightunsigned(varying, b)) % {n_groups} = h"
    bits = f"filter(sequence(0, 63), b -> {in_group})"
    mask = f"aggregate({bits}, ~varying, (fixed, b) -> fixed | shiftleft(1L, b))"
    return (
        entries.groupBy("mask", "key")
        .agg(expr("count(*) AS size"), expr("bit_or(node) ^ bit_and(node) AS varying"))
        .filter(col("size") > max(shard_rows, 2**max_distance))
        .selectExpr(
            "mask",
            "key",
            f"transform(sequence(0, {max_distance}), h -> {mask}) AS masks",
        )
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_group(batches, "mask", "key"):
        masks = batch["mask"].to_numpy()
        nodes = batch["node"].to_numpy()
        offsets = arrays.run_offsets(masks, batch["key"].to_numpy())
        shard_ids = arrays.offsets_to_parent_indices(offsets)
        for start, stop in arrays.chunk_by_size(
            np.diff(offsets) ** 2, _PAIR_BATCH_SIZE
        ):
            chunk = slice(offsets[start], offsets[stop])
            src, dst = _count_filter(
                nodes[chunk],
                masks[chunk],
                shard_ids[chunk],
                _FINGERPRINT_BYTES - max_distance,
            )
            within_distance = (
                np.bitwise_count((src ^ dst).view(np.uint64)) <= max_distance
            )
            yield arrays.spanning_forest_edges(
                src[within_distance], dst[within_distance]
            )


def _count_filter(
    nodes: np.ndarray, masks: np.ndarray, shard_ids: np.ndarray, min_shared_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs in each shard that match in at least ``min_shared_bytes`` byte positions."""
    node_bytes = nodes.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)
    is_fixed = masks.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES) == 0xFF
    # Count shard-wide bytes without indexing them, leaving at least one match to find in the index.
    precounted = is_fixed & (is_fixed.cumsum(axis=1) < min_shared_bytes)
    matches = []
    for position in range(_FINGERPRINT_BYTES):
        row_indices = np.flatnonzero(~precounted[:, position])
        index_keys = shard_ids[row_indices] * 256 + node_bytes[row_indices, position]
        order = np.argsort(index_keys, kind="stable")
        postings = row_indices[order]
        offsets = arrays.run_offsets(index_keys[order])
        next_indices = np.arange(1, len(postings) + 1)
        candidate_counts = (
            offsets[1:][arrays.offsets_to_parent_indices(offsets)] - next_indices
        )
        candidates = postings[arrays.concat_ranges(next_indices, candidate_counts)]
        matches.append(np.repeat(postings, candidate_counts) * len(nodes) + candidates)
    pairs = np.sort(np.concatenate(matches))
    pair_offsets = arrays.run_offsets(pairs)
    left, right = np.divmod(pairs[pair_offsets[:-1]], len(nodes))
    meets_threshold = (
        np.diff(pair_offsets) + precounted.sum(axis=1)[left] >= min_shared_bytes
    )
    return nodes[left[meets_threshold]], nodes[right[meets_threshold]]
