"""Cross-document deduplication of boilerplate lines such as menus, footers and licence notices.

Distinct line hashes are partitioned into shards. Each shard is a minimal perfect hash that indexes
three arrays: a fingerprint to reject unknown lines, the line's document frequency, and the id of
the document that retains it. Documents probe these arrays; line text is never joined or shuffled.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr

from edgemate import settings
from edgemate.llm import arrays
from edgemate.llm.frames import ROW_KEY_COLUMNS, Corpus, join_collected_sets
from edgemate.llm.perfect_hash import PerfectHash
from edgemate.plans.blocks import build_keyed_schema
from edgemate.plans.joins import lookup
from edgemate.plans.scratch import MaterializedFrame, materialize

_SHARD_SCHEMA = (
    "shard INT, level_bits ARRAY<BIGINT>, words BINARY, "
    "fingerprints BINARY, counts BINARY, keepers BINARY"
)
_SHARD_BYTES_SQL = (
    "length(words) + length(fingerprints) + length(counts) + length(keepers)"
)
_MAX_COUNT = 2**32 - 1


@dataclass(frozen=True)
class _Lines:
    """Lines from a batch of texts. ``places`` indexes the lines long enough to have ``hashes``."""

    values: pa.Array
    offsets: np.ndarray
    places: np.ndarray
    hashes: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, min_chars: int) -> "_Lines":
        lines = pc.split_pattern(texts, "\n")
        keys = pc.ascii_lower(pc.ascii_trim(lines.flatten(), arrays.WHITE_SPACE))
        line_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
        long_keys = arrays.to_python_list(keys.take(line_indices).cast(pa.binary()))
        hashes = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, long_keys)), "<u8")
        return cls(
            lines.flatten(),
            arrays.list_offsets(lines),
            line_indices,
            hashes.reshape(-1, 2),
        )

    @property
    def owners(self) -> np.ndarray:
        """The index of the source text for each hashed line."""
        return arrays.offsets_to_parent_indices(self.offsets)[self.places]


class _Shard:
    """An index shard, deserialized from its row for probing."""

    def __init__(self, row: dict):
        self._hash = PerfectHash(row["level_bits"], np.frombuffer(row["words"], "<u8"))
        self._fingerprints = np.frombuffer(row["fingerprints"], "<u8")
        self._counts = np.frombuffer(row["counts"], "<u4")
        self._keepers = np.frombuffer(row["keepers"], "<i8")

    def drops(
        self, hashes: np.ndarray, ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a mask of the lines to drop, given each line's hash and document id."""
        slots = self._hash.slots(hashes)
        is_indexed = (slots >= 0) & (self._fingerprints[slots] == hashes[:, 1])
        return (
            is_indexed
            & (self._counts[slots] >= min_documents)
            & (self._keepers[slots] != ids)
        )


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    shard_keys: int = 100_000,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Deduplicate lines across documents, adding ``n_lines`` (original count) and ``n_dropped``.

    A line's key is the line with whitespace trimmed and ASCII letters lowercased. If a key has at
    least ``min_chars`` code points and occurs under at least ``min_documents`` distinct ids, its
    lines are retained only for the largest id. A null or empty text counts as one empty line and
    is returned empty. Rows with the same id, including all null ids, count as one document.

    The index (about 20 bytes per repeated line) is broadcast if it fits in ``broadcast_bytes``.
    Otherwise it stays partitioned and the hashes are shuffled to it, with the same result.
    """
    corpus = Corpus.of(docs)
    schema = build_keyed_schema(
        corpus.rows, ROW_KEY_COLUMNS, "line INT, high BIGINT, low BIGINT"
    )
    hash_lines = partial(_hash_lines, min_chars=min_chars)
    with materialize(corpus.texts().mapInArrow(hash_lines, schema)) as probes:
        index, num_shards = _build_index(probes.df, shard_keys)
        with index:
            if (index.metrics["bytes"] or 0) <= broadcast_bytes:
                rows, find_dropped = corpus.rows, _make_broadcast_probe(
                    index, num_shards, min_documents
                )
            else:
                sharded = _with_shard(probes.df, num_shards)
                dropped_lines = _probe_partitioned_index(
                    corpus, index, sharded, min_documents
                )
                rows, find_dropped = (
                    join_collected_sets(corpus.rows, dropped_lines),
                    _get_dropped_line_indices,
                )
    passthrough_cols = [name for name in corpus.rows.columns if name != "text"]
    schema = build_keyed_schema(
        rows, passthrough_cols, "text STRING, n_lines BIGINT, n_dropped BIGINT"
    )
    drop_lines = partial(
        _drop_lines,
        carried=passthrough_cols,
        min_chars=min_chars,
        find_dropped=find_dropped,
    )
    return corpus.restore(rows.mapInArrow(drop_lines, schema), "n_lines", "n_dropped")


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    for keys, texts in arrays.iter_text_slices(batches):
        lines = _Lines.split(texts, min_chars)
        text_indices, (high, low) = lines.owners, lines.hashes.view(np.int64).T
        line_numbers = (lines.places - lines.offsets[text_indices]).astype(np.int32)
        yield arrays.with_columns(
            keys.take(text_indices), line=line_numbers, high=high, low=low
        )


def _extract_hashes(rows: pa.Table) -> np.ndarray:
    return np.column_stack([rows["high"], rows["low"]]).view(np.uint64)


def _with_shard(hashes: DataFrame, num_shards: int) -> DataFrame:
    return hashes.withColumn("shard", expr(f"int(pmod(high, {num_shards}))"))


def _build_index(probes: DataFrame, shard_keys: int) -> tuple[MaterializedFrame, int]:
    """Return the index, with one row per non-empty shard, and the total number of shards.

    Lines unique to one document are not indexed, since a lookup miss already means they are kept.
    """
    doc_counts = probes.groupBy("high", "low").agg(
        expr(f"least(count(DISTINCT id), {_MAX_COUNT}) AS documents"),
        expr("max(id) AS keeper"),
    )
    with materialize(doc_counts.filter("documents > 1")) as lines:
        num_shards = max(1, math.ceil(lines.rows / shard_keys))
        by_shard = _with_shard(lines.df, num_shards).groupBy("shard")
        return (
            materialize(
                by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA),
                bytes=f"sum({_SHARD_BYTES_SQL})",
            ),
            num_shards,
        )


def _build_shard(lines: pa.Table) -> pa.Table:
    hashes = _extract_hashes(lines)
    perfect_hash = PerfectHash.build(hashes)
    by_slot = np.argsort(perfect_hash.slots(hashes))
    return pa.table(
        {
            "shard": lines["shard"][:1],
            "level_bits": [perfect_hash.level_bits],
            "words": [perfect_hash.words.tobytes()],
            "fingerprints": [hashes[by_slot, 1].astype("<u8").tobytes()],
            "counts": [lines["documents"].to_numpy()[by_slot].astype("<u4").tobytes()],
            "keepers": [lines["keeper"].to_numpy()[by_slot].astype("<i8").tobytes()],
        }
    )


def _make_broadcast_probe(
    index: MaterializedFrame, num_shards: int, min_documents: int
) -> Callable:
    """Broadcast the full index and return a function that probes it for lines to drop."""
    broadcast_index = index.df.sparkSession.sparkContext.broadcast(
        index.df.toArrow().to_pylist()
    )
    shard_cache: dict[int, _Shard] = {}

    def find_dropped(rows: pa.RecordBatch, lines: _Lines) -> np.ndarray:
        if not shard_cache:
            shard_cache.update(
                {row["shard"]: _Shard(row) for row in broadcast_index.value}
            )
        ids = rows["id"].to_numpy()[lines.owners]
        drop_mask = np.zeros(len(lines.places), bool)
        shard_ids = lines.hashes[:, 0].view(np.int64) % num_shards
        for shard_id in shard_cache.keys() & set(shard_ids.tolist()):
            in_shard = shard_ids == shard_id
            drop_mask[in_shard] = shard_cache[shard_id].drops(
                lines.hashes[in_shard], ids[in_shard], min_documents
            )
        return lines.places[drop_mask]

    return find_dropped


def _probe_partitioned_index(
    corpus: Corpus, index: MaterializedFrame, probes: DataFrame, min_documents: int
) -> MaterializedFrame:
    """Return the ``dropped`` line numbers for each document.

    To handle skew, probes are salted and each shard is replicated once per task-sized group.
    """

    def probe_shard(shard_probes: pa.Table, shard: pa.Table) -> pa.Table:
        result = shard_probes.select([*ROW_KEY_COLUMNS, "line"])
        if not shard_probes or not shard:
            return result[:0]
        hashes = _extract_hashes(shard_probes)
        ids = shard_probes["id"].to_numpy()
        return result.filter(
            _Shard(shard.to_pylist()[0]).drops(hashes, ids, min_documents)
        )

    num_replicas = expr(
        f"int(ceil(count(*) / {settings.task_rows(probes.sparkSession)})) AS ways"
    )
    with materialize(probes.groupBy("shard").agg(num_replicas)) as replica_counts:
        salt = expr("pmod(hash(id, variant, line, spark_partition_id()), ways)")
        salted_probes = lookup(probes, replica_counts, ["shard"]).withColumn(
            "replica", salt
        )
        replicas = lookup(index.df, replica_counts, ["shard"]).selectExpr(
            *index.df.columns, "explode(sequence(0, ways - 1)) AS replica"
        )
        grouped = salted_probes.drop("ways").groupBy("shard", "replica")
        grouped = grouped.cogroup(replicas.groupBy("shard", "replica"))
        dropped_lines = grouped.applyInArrow(
            probe_shard, build_keyed_schema(probes, ROW_KEY_COLUMNS, "line INT")
        )
        return corpus.gather(dropped_lines, "dropped", collect_set("line"))


def _get_dropped_line_indices(rows: pa.RecordBatch, lines: _Lines) -> np.ndarray:
    text_indices = arrays.offsets_to_parent_indices(
        arrays.list_offsets(rows["dropped"])
    )
    return lines.offsets[text_indices] + rows["dropped"].flatten().to_numpy()


def _drop_lines(
    batches: Iterator[pa.RecordBatch],
    carried: list[str],
    min_chars: int,
    find_dropped: Callable,
) -> Iterator[pa.RecordBatch]:
    for rows, texts in arrays.iter_text_slices(batches, 4 * arrays.SLICE_BYTES):
        lines = _Lines.split(texts, min_chars)
        keep_mask = np.ones(len(lines.values), bool)
        keep_mask[find_dropped(rows, lines)] = False
        offsets = arrays.sizes_to_offsets(keep_mask)[lines.offsets]
        retained_lines = arrays.list_array(lines.values.filter(keep_mask), offsets)
        yield arrays.with_columns(
            rows.select(carried),
            text=pc.binary_join(retained_lines, pa.scalar("\n", texts.type)),
            n_lines=np.diff(lines.offsets),
            n_dropped=np.diff(lines.offsets - offsets),
        )
