"""Cross-document passage deduplication using MinHash LSH banding of paragraphs.

Paragraphs get band keys tuned for high recall. Those that collide are verified by exact Jaccard
similarity, and only the first document in each connected component keeps its paragraphs.

Paragraph similarity misses passages copied into the middle of a paragraph or across a line break,
so every sliding window of ``min_words`` words is banded too. Windows must match exactly, so a
single band with one MinHash value gives full recall. Adjacent windows usually share that value,
and each such run is shuffled as a single row.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_set, expr, sort_array

from edgemate.llm import arrays
from edgemate.llm.frames import (
    ROW_KEY_COLUMNS,
    Corpus,
    join_collected_sets,
    find_component_representatives,
    short_lived_shuffles,
)
from edgemate.llm.minhash import Banding, find_similarity_links
from edgemate.plans.blocks import build_keyed_schema
from edgemate.plans.concurrent import run_concurrently
from edgemate.plans.joins import (
    lookup,
    sample_for_skew,
    union_all,
    with_group_aggregates,
)
from edgemate.plans.scratch import SizedFrame, MaterializedFrame, materialize

# A unit is a paragraph or a run of windows, covering the word range [start, end).
_UNIT_SCHEMA = "start INT, end INT, paragraph BOOLEAN, band BIGINT, digest BIGINT"
_SPAN_COLUMNS = [*ROW_KEY_COLUMNS, "start", "end"]
_SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"
_FIRST_ID_AGGREGATE = {"first_id": ("min", "id")}
_BYTES_PER_ROW = 100


@dataclass(frozen=True)
class PassageRules:
    """Configuration for duplicate passage detection.

    A paragraph is a line of at least ``min_words`` words. Two are linked if the Jaccard similarity
    of their shingle sets reaches ``threshold``; each such pair is found with probability at least
    ``recall``.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.995

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.min_words:
            raise ValueError("shingle_words must lie between 1 and min_words")

    @property
    def banding(self) -> Banding:
        return Banding.tuned(self.threshold, self.recall)

    @property
    def anchor_words(self) -> int:
        """Shingle length for windows. Shorter shingles give longer runs but more false positives."""
        return max(1, 2 * self.min_words // 5)


class _HashedTexts:
    """Words and their hashes for a batch of texts. Word positions are relative to the batch."""

    def __init__(self, texts: pa.Array, rules: PassageRules):
        self.rules = rules
        self.words = arrays.Words.split(pc.ascii_lower(texts))
        self.hashes = self.words.hashes()
        self.shingles = arrays.rolling_hash(self.hashes, rules.shingle_words)
        anchor_hashes = arrays.rolling_hash(self.hashes, rules.anchor_words)
        self.window_bands = arrays.rolling_min(
            anchor_hashes, rules.min_words - rules.anchor_words + 1
        )

    def paragraphs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end positions of lines with at least ``min_words`` words."""
        line_breaks = np.searchsorted(
            self.words.starts, np.flatnonzero(self.words.data == ord("\n"))
        )
        boundaries = arrays.distinct(np.concatenate([line_breaks, self.words.offsets]))
        is_paragraph = np.diff(boundaries) >= self.rules.min_words
        return boundaries[:-1][is_paragraph], boundaries[1:][is_paragraph]

    def window_runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end positions of each run of windows sharing a band key."""
        starts, doc_indices = self.words.windows(self.rules.min_words)
        boundaries = arrays.run_offsets(doc_indices, self.window_bands[starts])
        return (
            starts[boundaries[:-1]],
            starts[boundaries[1:] - 1] + self.rules.min_words,
        )

    def digests(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        view = memoryview(self.hashes)
        spans = zip(starts.tolist(), ends.tolist(), strict=True)
        return np.array(
            [xxhash.xxh3_64_intdigest(view[a:b]) for a, b in spans], np.uint64
        )

    def units(
        self,
        keys: pa.RecordBatch,
        spans: tuple[np.ndarray, np.ndarray],
        bands: np.ndarray,
        digests: np.ndarray,
        is_paragraph: bool,
    ) -> pa.RecordBatch:
        doc_indices = np.searchsorted(self.words.offsets, spans[0], "right") - 1
        start, end = (
            (positions - self.words.offsets[doc_indices]).astype(np.int32)
            for positions in spans
        )
        return arrays.with_columns(
            keys.select(ROW_KEY_COLUMNS).take(doc_indices),
            start=start,
            end=end,
            paragraph=np.full(len(doc_indices), is_paragraph),
            band=bands.view(np.int64),
            digest=digests.view(np.int64),
        )


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules | None = None
) -> DataFrame:
    """Remove passages found in earlier documents; add ``n_removed_words`` and ``removed_spans``.

    Words are split on whitespace, ASCII-lowercased and compared by 64-bit hash. A paragraph is
    removed if its component contains one with a smaller document id, as are any ``min_words``
    consecutive words that occur under a smaller id. Spans are zero-based, half-open word ranges.

    Texts with no removals are unchanged, including all null, empty and short texts. Fully removed
    texts become empty. Repeats within one id are kept, so rows that share an id do not affect each
    other.
    """
    corpus = Corpus.of(docs)
    return corpus.restore(
        _deduplicate_passages(corpus, rules), "n_removed_words", "removed_spans"
    )


def drop_repeated_passages(
    docs: DataFrame, rules: PassageRules | None = None
) -> DataFrame:
    """Like ``remove_repeated_passages``, but omit the added columns and fully removed documents."""
    corpus = Corpus.of(docs)
    return corpus.restore(
        _deduplicate_passages(corpus, rules).filter("n_removed_words = 0 OR text <> ''")
    )


def _deduplicate_passages(corpus: Corpus, rules: PassageRules | None) -> DataFrame:
    rules = rules or PassageRules()
    with (
        short_lived_shuffles(corpus.rows.sparkSession),
        _find_band_collisions(corpus, rules) as collisions,
    ):
        removals = _find_spans_to_remove(corpus, collisions.df, rules)
    passthrough_columns = [name for name in corpus.rows.columns if name != "text"]
    added_fields = f"text STRING, n_removed_words BIGINT, removed_spans {_SPANS_TYPE}"
    schema = build_keyed_schema(corpus.rows, passthrough_columns, added_fields)
    return join_collected_sets(corpus.rows, removals).mapInArrow(
        partial(_apply_removals, carried=passthrough_columns), schema
    )


def _compute_band_keys(
    batches: Iterator[pa.RecordBatch], rules: PassageRules
) -> Iterator[pa.RecordBatch]:
    for keys, texts in arrays.iter_text_slices(batches):
        hashed = _HashedTexts(texts, rules)
        runs = hashed.window_runs()
        yield hashed.units(
            keys, runs, hashed.window_bands[runs[0]], hashed.digests(*runs), False
        )
        starts, ends = hashed.paragraphs()
        shingle_counts = ends - starts - rules.shingle_words + 1
        shingles = hashed.shingles[arrays.concat_ranges(starts, shingle_counts)]
        bands = rules.banding.keys(
            shingles, arrays.sizes_to_offsets(shingle_counts)
        ).ravel()
        paragraph_indices = np.repeat(np.arange(len(starts)), rules.banding.bands)
        digests = hashed.digests(starts, ends)[paragraph_indices]
        yield hashed.units(
            keys,
            (starts[paragraph_indices], ends[paragraph_indices]),
            bands,
            digests,
            True,
        )


def _find_band_collisions(corpus: Corpus, rules: PassageRules) -> MaterializedFrame:
    """Return the units that share a band key with another unit.

    ``first_id`` is the smallest document id with identical words. A unit is ``contested`` if its
    bucket also contains different content, against which it must be verified.
    """

    def compute_units(texts: DataFrame) -> DataFrame:
        return texts.mapInArrow(
            partial(_compute_band_keys, rules=rules),
            build_keyed_schema(texts, ROW_KEY_COLUMNS, _UNIT_SCHEMA),
        )

    bucket_aggs = {
        "size": ("sum", "1"),
        "low": ("min", "digest"),
        "high": ("max", "digest"),
    }
    skew_sample = compute_units(sample_for_skew(corpus.texts()))
    with with_group_aggregates(
        compute_units(corpus.texts()), ["band"], bucket_aggs, "size > 1", skew_sample
    ) as colliding:
        flagged = colliding.df.withColumn("contested", expr("low < high")).drop(
            *bucket_aggs
        )
        candidate_filter = "contested OR id > first_id"
        return with_group_aggregates(
            SizedFrame(flagged, colliding.rows),
            ["band", "digest"],
            _FIRST_ID_AGGREGATE,
            candidate_filter,
        )


def _find_spans_to_remove(
    corpus: Corpus, collisions: DataFrame, rules: PassageRules
) -> MaterializedFrame:
    """Return each document's ``spans`` to remove. Only a unit's first occurrence is verified."""
    candidates = collisions.filter("id = first_id AND contested")
    schema = build_keyed_schema(
        corpus.rows, ROW_KEY_COLUMNS, f"{_UNIT_SCHEMA}, shingles BINARY"
    )
    with _collect_merged_spans(corpus, candidates) as candidate_spans:
        candidate_docs = join_collected_sets(corpus.texts(), candidate_spans, "inner")
        details = materialize(
            candidate_docs.mapInArrow(
                partial(_extract_unit_details, rules=rules), schema
            ),
            paragraphs="count(shingles)",
            bytes="coalesce(sum(length(shingles)), 0)",
        )
    with details:
        windows, paragraphs = run_concurrently(
            collisions.sparkSession,
            partial(_find_duplicate_windows, details),
            partial(_find_duplicate_paragraphs, collisions, details, rules.threshold),
        )
    with windows, paragraphs:
        duplicate_dfs = (collisions.filter("id > first_id"), windows.df, paragraphs.df)
        return _collect_merged_spans(
            corpus, union_all([df.select(*_SPAN_COLUMNS) for df in duplicate_dfs])
        )


def _extract_unit_details(
    batches: Iterator[pa.RecordBatch], rules: PassageRules
) -> Iterator[pa.RecordBatch]:
    """Yield the individual windows, and the paragraphs with their shingles, within ``spans``."""
    for rows, texts in arrays.iter_text_slices(batches):
        hashed, spans = _HashedTexts(texts, rules), rows["spans"].flatten()
        doc_offsets = hashed.words.offsets[
            arrays.offsets_to_parent_indices(arrays.list_offsets(rows["spans"]))
        ]
        span_starts, span_ends = (
            doc_offsets + spans.field(name).to_numpy() for name in ("start", "end")
        )
        window_starts = arrays.concat_ranges(
            span_starts, span_ends - span_starts - rules.min_words + 1
        )
        digests = arrays.rolling_hash(hashed.hashes, rules.min_words)[window_starts]
        window_spans = (window_starts, window_starts + rules.min_words)
        windows = hashed.units(
            rows, window_spans, hashed.window_bands[window_starts], digests, False
        )
        yield arrays.with_columns(
            windows, shingles=pa.nulls(len(window_starts), pa.binary())
        )

        starts, ends = hashed.paragraphs()
        span_indices = np.searchsorted(span_starts, starts, "right") - 1
        in_span = (span_indices >= 0) & (ends <= span_ends[span_indices])
        starts, ends = starts[in_span], ends[in_span]
        digests, stops = hashed.digests(starts, ends), ends - rules.shingle_words + 1
        shingle_sets = (
            arrays.distinct(hashed.shingles[a:b])
            for a, b in zip(starts, stops, strict=True)
        )
        shingles = pa.array(
            [shingle_set.tobytes() for shingle_set in shingle_sets], pa.binary()
        )
        paragraphs = hashed.units(
            rows, (starts, ends), np.zeros_like(digests), digests, True
        )
        yield arrays.with_columns(paragraphs, shingles=shingles)


def _find_duplicate_windows(details: MaterializedFrame) -> MaterializedFrame:
    """Return the windows that also occur in a document with a smaller id."""
    windows = details.df.filter("NOT paragraph").select(
        *_SPAN_COLUMNS, "band", "digest"
    )
    return with_group_aggregates(
        SizedFrame(windows, details.rows),
        ["band", "digest"],
        _FIRST_ID_AGGREGATE,
        "id > first_id",
    )


def _find_duplicate_paragraphs(
    collisions: DataFrame, details: MaterializedFrame, threshold: float
) -> MaterializedFrame:
    """Return the paragraphs whose near-duplicate component contains a smaller document id.

    A bucket's pivot is its most frequent paragraph, which is the most likely source of the others.
    """
    candidates = collisions.filter("paragraph AND contested").withColumnRenamed(
        "digest", "node"
    )
    shingle_sets = details.df.filter("paragraph").selectExpr("digest AS id", "shingles")
    effective_rows = (
        details.metrics["paragraphs"] + details.metrics["bytes"] // _BYTES_PER_ROW
    )
    with (
        materialize(shingle_sets.distinct()) as shingles,
        materialize(candidates.groupBy("band", "node").count()) as node_counts,
        with_group_aggregates(
            node_counts, ["band"], {"top": ("max", "struct(count, node)")}
        ) as buckets,
    ):
        members = buckets.df.selectExpr("band", "node", "top.node AS pivot")
        links = find_similarity_links(
            members, SizedFrame(shingles.df, effective_rows), threshold
        )
    with links, find_component_representatives(links, candidates) as representatives:
        return materialize(
            lookup(candidates, representatives, ["node"])
            .filter("id > leader_id")
            .select(*_SPAN_COLUMNS)
        )


def _collect_merged_spans(corpus: Corpus, units: DataFrame) -> MaterializedFrame:
    """Collect each document's units into ``spans``, merging overlapping or adjacent ranges."""
    packed = expr("shiftleft(bigint(start), 32) | end").alias("span")
    merged = arrow_udf(_merge_sorted_spans, _SPANS_TYPE)(
        sort_array(collect_set("span"))
    )
    return corpus.gather(units.select(*ROW_KEY_COLUMNS, packed), "spans", merged)


def _merge_sorted_spans(lists: pa.Array) -> pa.Array:
    offsets = arrays.list_offsets(lists)
    starts, ends = np.divmod(lists.flatten().to_numpy(), 1 << 32)
    # Offset each document past the previous one so a single running maximum covers the batch.
    shift = arrays.offsets_to_parent_indices(offsets) << 32
    max_ends = np.maximum.accumulate(ends + shift)
    boundaries = np.flatnonzero(
        np.concatenate([[True], (starts + shift)[1:] > max_ends[:-1], [True]])
    )
    merged = [starts[boundaries[:-1]], (max_ends - shift)[boundaries[1:] - 1]]
    spans = pa.StructArray.from_arrays(
        [positions.astype(np.int32) for positions in merged], ["start", "end"]
    )
    return arrays.list_array(spans, np.searchsorted(boundaries, offsets))


def _apply_removals(
    batches: Iterator[pa.RecordBatch], carried: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in arrays.chunk_by_size(
            arrays.estimate_row_sizes(batch["text"]), arrays.SLICE_BYTES
        ):
            rows = batch[start:stop]
            texts = rows["text"]
            spans = rows["spans"].flatten()
            offsets = arrays.list_offsets(rows["spans"])
            has_removals = rows["spans"].is_valid()
            cleaned = _remove_spans(
                texts.filter(has_removals), rows["spans"].drop_null().to_pylist()
            )
            span_lengths = (
                spans.field("end").to_numpy() - spans.field("start").to_numpy()
            )
            yield arrays.with_columns(
                rows.select(carried),
                text=pc.replace_with_mask(
                    texts, has_removals, pa.array(cleaned, texts.type)
                ),
                n_removed_words=np.diff(arrays.sizes_to_offsets(span_lengths)[offsets]),
                removed_spans=arrays.list_array(spans, offsets),
            )


def _remove_spans(texts: pa.Array, spans: list[list[dict]]) -> Iterator[bytes]:
    """Remove word spans, keeping the whitespace from whichever side has more line breaks."""
    words = arrays.Words.split(texts)
    data = words.data.tobytes()
    text_offsets = arrays.buffers(texts)[1]
    for doc_index, doc_spans in enumerate(spans):
        doc_start, doc_end = words.offsets[doc_index : doc_index + 2]
        parts, cursor = [], text_offsets[doc_index]
        for span in doc_spans:
            start = doc_start + span["start"]
            end = doc_start + span["end"]
            next_offset = (
                words.starts[end] if end < doc_end else text_offsets[doc_index + 1]
            )
            if start > doc_start:
                parts.append(data[cursor : words.ends[start - 1]])
            if start > doc_start and end < doc_end:
                before = data[words.ends[start - 1] : words.starts[start]]
                after = data[words.ends[end - 1] : next_offset]
                parts.append(
                    max(before, after, key=lambda whitespace: whitespace.count(b"\n"))
                )
            cursor = next_offset
        yield b"".join([*parts, data[cursor : text_offsets[doc_index + 1]]])
