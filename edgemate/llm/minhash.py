"""MinHash LSH banding for shingle sets, with exact Jaccard verification of candidate pairs."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from edgemate.llm import arrays
from edgemate.plans.joins import join_vertices, lookup, union_all
from edgemate.plans.scratch import SizedFrame, MaterializedFrame, materialize

BLOCK_ROWS = 512
_LINKS_SCHEMA = "src BIGINT, dst BIGINT"
_SUB_BUCKET_KEYS = ("band", "shingle")
_TILE_KEYS = ("band", "low_block", "high_block")
_COLUMN_BATCH_SIZE = 4096
_SHINGLE_BATCH_SIZE = 200_000


@dataclass(frozen=True)
class Banding:
    """LSH parameters: ``bands`` keys per set, each combining ``rows`` MinHash values."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int = 64) -> "Banding":
        """Return the most selective banding that achieves ``recall`` for pairs at ``threshold``."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            match_prob = threshold**rows
            bands = (
                1
                if match_prob >= recall
                else math.ceil(math.log1p(-recall) / math.log1p(-match_prob))
            )
            if bands * rows <= max_hashes:
                return cls(bands, rows)
        raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}")

    def collision_chance(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a row of band keys for each non-empty segment of 64-bit shingle hashes."""
        hashes32, keys = shingles.astype(np.uint32), []
        seeds = arrays.mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
        for band in seeds.reshape(self.bands, self.rows):
            key = np.full(len(offsets) - 1, band[0])
            for multiplier, shift in band.view(np.uint32).reshape(-1, 2):
                permuted = hashes32 * (multiplier | 1) + shift
                key = arrays.mix64(key ^ np.minimum.reduceat(permuted, offsets[:-1]))
            keys.append(key)
        return np.column_stack(keys)


def find_similarity_links(
    members: DataFrame,
    shingles: SizedFrame,
    threshold: float,
    block_rows: int = BLOCK_ROWS,
) -> MaterializedFrame:
    """Return links connecting all nodes in a bucket with Jaccard similarity >= ``threshold``.

    ``members`` has distinct rows of ``band``, ``node`` and the bucket's ``pivot``, which may be any
    of its nodes. ``shingles`` maps each node ``id`` to its sorted ``shingles``, encoded as bytes.

    Each node is compared with the pivot, which resolves a bucket of near-duplicates in linear time.
    Unmatched nodes are compared with their other candidates in tiles, each a pair of blocks of
    about ``block_rows`` rows.
    """
    non_pivots = members.filter("node <> pivot")
    pivot_pairs = non_pivots.selectExpr("pivot AS src", "node AS dst").distinct()
    filter_similar = partial(_filter_similar_pairs, threshold=threshold)
    with materialize(
        join_vertices(pivot_pairs, shingles).mapInArrow(filter_similar, _LINKS_SCHEMA)
    ) as pivot_links:
        matched = pivot_links.df.selectExpr(
            "src AS pivot", "dst AS node", "true AS near"
        )
        flagged = lookup(
            non_pivots, SizedFrame(matched, pivot_links.rows), ["pivot", "node"], "left"
        ).drop("pivot")
        with _build_candidate_tiles(
            flagged, shingles, threshold, block_rows
        ) as candidates:
            tiles = lookup(candidates.df, shingles, ["id"])
            # Use a total ordering so that task retries produce the same links.
            tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(
                *_TILE_KEYS, "id"
            )
            tile_links = tiles.mapInArrow(
                partial(_find_links_in_tiles, threshold=threshold), _LINKS_SCHEMA
            )
            return materialize(pivot_links.df.unionByName(tile_links).distinct())


def _build_candidate_tiles(
    members: DataFrame, shingles: SizedFrame, threshold: float, block_rows: int
) -> MaterializedFrame:
    """Build tiles covering every similar pair in a bucket, unless both nodes match the pivot.

    A common passage can skew a bucket with otherwise unrelated paragraphs. Skewed buckets are split
    into one sub-bucket per rare shingle, which prunes most members without losing a similar pair.
    A skewed bucket stays unsplit only if its sub-buckets overlap too much to reduce the cost.
    """
    sizes = _find_unresolved_groups(members, ["band"], block_rows)
    with materialize(sizes, crowded="count_if(far_blocks > 1)") as buckets:
        unresolved = lookup(members, buckets, ["band"])
        if not buckets.metrics["crowded"]:
            return materialize(_replicate_to_tiles(unresolved))
        skewed = unresolved.filter("far_blocks > 1").select(*members.columns)
        with _select_prefix_shingles(skewed, shingles, threshold) as prefix_shingles:
            entries = skewed.join(prefix_shingles.df, "node")
            with (
                materialize(
                    _deduplicate_sub_buckets(entries, block_rows)
                ) as sub_buckets,
                materialize(
                    _select_unsplit_buckets(buckets, sub_buckets.df)
                ) as unsplit,
            ):
                split = lookup(
                    lookup(entries, unsplit, ["band"], "anti"),
                    sub_buckets,
                    _SUB_BUCKET_KEYS,
                )
                groups = (
                    unresolved.filter("far_blocks = 1"),
                    lookup(unresolved, unsplit, ["band"], "semi"),
                    split.withColumn("band", xxhash64(*_SUB_BUCKET_KEYS)),
                )
                return materialize(
                    union_all([_replicate_to_tiles(group) for group in groups])
                )


def _find_unresolved_groups(
    members: DataFrame, keys: Sequence[str], block_rows: int, *extra_aggs: Column
) -> DataFrame:
    """Return the sizes of multi-member groups where some member does not match the pivot."""
    sizes = members.groupBy(*keys).agg(
        expr(f"ceil(count_if(near IS NULL) / {block_rows}) AS far_blocks"),
        expr(f"ceil(count(near) / {block_rows}) AS near_blocks"),
        expr("count(*) AS size"),
        *extra_aggs,
    )
    return sizes.filter("far_blocks > 0 AND size > 1")


def _select_prefix_shingles(
    members: DataFrame, shingles: SizedFrame, threshold: float
) -> MaterializedFrame:
    """Select ``node`` and ``shingle`` rows such that any two similar nodes share a shingle.

    This is prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). Each set's shingles are ranked by
    descending frequency. Similar sets share at least a ``threshold`` fraction of each set, so their
    rarest shared shingle has a relative rank of at least ``threshold`` in both.
    """
    with materialize(members.selectExpr("node AS id").distinct()) as nodes:
        sets = lookup(shingles.df, nodes, ["id"], "semi")
        exploded = sets.mapInArrow(
            _explode_shingle_sets, "node BIGINT, size INT, shingle BIGINT"
        )
        with materialize(
            exploded.groupBy("shingle").count().filter("count > 1")
        ) as shared:
            rank = expr(
                "row_number() OVER (PARTITION BY node ORDER BY count DESC, shingle)"
            )
            ranked = lookup(exploded, shared, ["shingle"]).withColumn(
                "depth", rank / col("size")
            )
            return materialize(
                ranked.filter(col("depth") >= threshold).select("node", "shingle")
            )


def _deduplicate_sub_buckets(entries: DataFrame, block_rows: int) -> DataFrame:
    """Return the unresolved sub-buckets, deduplicated by member set within each bucket."""
    sub_buckets = _find_unresolved_groups(
        entries, _SUB_BUCKET_KEYS, block_rows, expr("bit_xor(xxhash64(node)) AS roster")
    )
    by_member_set = sub_buckets.groupBy(*sub_buckets.drop("shingle").columns)
    return by_member_set.agg(expr("min(shingle) AS shingle")).drop("roster")


def _select_unsplit_buckets(buckets: SizedFrame, sub_buckets: DataFrame) -> DataFrame:
    """Return each ``band`` for which splitting would not reduce the number of tile rows."""
    costs = sub_buckets.groupBy("band").agg(expr("sum(size * far_blocks) AS cost"))
    return (
        lookup(costs, buckets, ["band"])
        .filter("cost >= size * far_blocks")
        .select("band")
    )


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to its block's tiles, skipping those where both blocks match the pivot."""
    block = "if(near, far_blocks + pmod(node, near_blocks), pmod(node, far_blocks)) AS block"
    partners = (
        "explode(sequence(0, far_blocks + if(near, 0, near_blocks) - 1)) AS partner"
    )
    return members.selectExpr("band", "node", block, partners).selectExpr(
        "band",
        "least(block, partner) AS low_block",
        "greatest(block, partner) AS high_block",
        "node AS id",
    )


def _decode_shingle_sets(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(encoded, "<u8") for encoded in arrays.to_python_list(column)]


def _explode_shingle_sets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, sets = batch["id"].to_numpy(), _decode_shingle_sets(batch["shingles"])
        sizes = np.array([len(shingles) for shingles in sets], np.int32)
        for start, stop in arrays.chunk_by_size(sizes, _SHINGLE_BATCH_SIZE):
            row_indices = np.repeat(np.arange(start, stop), sizes[start:stop])
            values = np.concatenate(sets[start:stop]).view(np.int64)
            yield pa.record_batch(
                {
                    "node": nodes[row_indices],
                    "size": sizes[row_indices],
                    "shingle": values,
                }
            )


def _filter_similar_pairs(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    def jaccard(left: np.ndarray, right: np.ndarray) -> float:
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap / (len(left) + len(right) - overlap)

    for pairs in batches:
        similarity = map(
            jaccard,
            _decode_shingle_sets(pairs["src_shingles"]),
            _decode_shingle_sets(pairs["dst_shingles"]),
        )
        yield pairs.select(["src", "dst"]).filter(
            np.fromiter(similarity, float) >= threshold
        )


def _pairwise_jaccard(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise Jaccard similarity from the incidence matrix of shared shingles."""
    sizes = np.array([len(shingles) for shingles in sets])
    _, columns, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[columns] > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    columns = (np.cumsum(counts > 1) - 1)[columns[is_shared]]
    overlap = np.zeros((len(sets), len(sets)))
    width = np.count_nonzero(counts > 1)
    for start in range(0, width, _COLUMN_BATCH_SIZE):
        incidence = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, width - start)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + _COLUMN_BATCH_SIZE)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        overlap += incidence @ incidence.T
    return overlap / (sizes[:, None] + sizes - overlap)


def _find_links_in_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for rows in arrays.rebatch_by_group(batches, *_TILE_KEYS):
        nodes = rows["id"].to_numpy()
        sets = _decode_shingle_sets(rows["shingles"])
        links = []
        for start, stop in pairwise(
            arrays.run_offsets(*(rows[key].to_numpy() for key in _TILE_KEYS))
        ):
            is_similar = np.triu(_pairwise_jaccard(sets[start:stop]) >= threshold, 1)
            links.append(nodes[start + np.argwhere(is_similar)])
        yield arrays.spanning_forest_edges(*np.concatenate(links).T)
