"""Distributed byte-level BPE that encodes each distinct word in the corpus only once.

1. Split texts into pre-tokens ("words"), deduplicate them with a shuffle, and encode each one.
2. Join the token ids back. Word frequencies are heavily skewed, so this uses a hybrid join: the
   most frequent words are broadcast, and only the rest are exploded with positions and shuffled.
3. Reassemble each document by position from its frequent words and the ids of its rare words.

Decoding looks up each id in a broadcast table of token bytes.
"""

import base64
import heapq
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_set, expr, struct

from edgemate.llm import arrays
from edgemate.llm.frames import ROW_KEY_COLUMNS, Corpus, short_lived_shuffles
from edgemate.llm.pretokens import find_words
from edgemate.llm.tokenizing import split_at_word_boundaries
from edgemate.plans.blocks import build_keyed_schema
from edgemate.plans.scratch import materialize

# Pre-tokenization pattern used to train the byte-level vocabularies of about 50,000 tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BROADCAST_WORDS = 250_000

# Fast path: detects segments that are guaranteed to be a single pre-token, without a Python call.
_SINGLE_WORD_PATTERN = r"^(?: ?[A-Za-zÀ-ÖØ-öø-ÿ]+|[.,])$"
_MAX_BROADCAST_WORD_LENGTH = 32
_SLICE_WORDS = 200_000
_RARE_WORD_CODE = 0


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word as token ids by merging adjacent pairs in rank order, leftmost first on ties.

    A heap of candidate merges keeps this O(n log n) for a word of n bytes.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    token_ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    pairs = ((ranks.get(word[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1))
    merges = sorted(pair for pair in pairs if pair[0] is not None)
    while merges:
        _, start, middle, end = heapq.heappop(merges)
        if token_ends[start] != middle or token_ends[middle] != end:
            continue
        token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := ranks.get(word[prev_starts[start] : end])) is not None:
            heapq.heappush(merges, (rank, prev_starts[start], start, end))
        if (
            end < size
            and (rank := ranks.get(word[start : token_ends[end]])) is not None
        ):
            heapq.heappush(merges, (rank, start, end, token_ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(token_ends) if end]


@dataclass(frozen=True)
class BytePairCodec:
    """Rank-based BPE encoder and decoder, equivalent to ``tiktoken`` without special tokens."""

    ranks: Broadcast
    token_bytes: Broadcast
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> "BytePairCodec":
        """Load a vocabulary file with one Base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(f"{path} lacks a rank for some single byte")
        tokens = {rank: token for token, rank in ranks.items()}
        token_bytes = pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())
        return cls(*map(spark.sparkContext.broadcast, (ranks, token_bytes)), pattern)

    def encode(
        self, docs: DataFrame, max_broadcast_words: int = BROADCAST_WORDS
    ) -> DataFrame:
        """Return ``doc_id`` and token ``ids`` for each row. Null or empty text gives an empty list.

        ``max_broadcast_words`` does not affect the result. It limits the broadcast size (at most
        160 bytes per word) and, in turn, bounds skew: the share of the corpus that any one short
        word in the shuffle join can account for.
        """
        return self._encode(docs, max_broadcast_words, decode=False)

    def decode(self, ids: Column | str) -> Column:
        """Decode token id lists to bytes. Null lists are treated as empty; unknown ids raise."""
        token_bytes = self.token_bytes

        def run(id_lists: pa.Array) -> pa.Array:
            chunks = arrays.chunk_by_size(
                np.diff(arrays.list_offsets(id_lists)), arrays.SLICE_BYTES
            )
            return pa.concat_arrays(
                _join_tokens(id_lists[start:stop], token_bytes)
                for start, stop in chunks
            )

        return arrow_udf(run, "binary")(ids)

    def round_trip(
        self, docs: DataFrame, max_broadcast_words: int = BROADCAST_WORDS
    ) -> DataFrame:
        """Encode and add a ``decoded`` column, using one Python worker per task instead of two."""
        return self._encode(docs, max_broadcast_words, decode=True)

    def _encode(
        self, docs: DataFrame, max_broadcast_words: int, decode: bool
    ) -> DataFrame:
        spark, corpus = docs.sparkSession, Corpus.of(docs)
        with short_lived_shuffles(spark):
            with materialize(self._distinct_words(corpus.texts())) as words:
                frequent = spark.sparkContext.broadcast(
                    _collect_frequent_words(words.df, max_broadcast_words)
                )
                explode = partial(
                    _explode_rare_words, pattern=self.pattern, frequent=frequent
                )
                schema = build_keyed_schema(
                    corpus.rows, ROW_KEY_COLUMNS, "position INT, word BINARY"
                )
                exploded_df = corpus.texts().mapInArrow(explode, schema)
                rare_words = materialize(
                    exploded_df.join(words.df, "word").drop("word", "count")
                )
            with rare_words:
                rare_ids_agg = collect_set(struct("position", "ids"))
                rare_ids_by_doc = corpus.gather(rare_words.df, "patches", rare_ids_agg)
        encode_words = partial(
            _encode_word_codes, pattern=self.pattern, frequent=frequent
        )
        schema = build_keyed_schema(
            corpus.rows, [*ROW_KEY_COLUMNS, "doc_id"], "n_words BIGINT, outline BINARY"
        )
        word_codes_df = corpus.rows.select(
            *ROW_KEY_COLUMNS, "doc_id", "text"
        ).mapInArrow(encode_words, schema)
        joined_df = word_codes_df.join(
            rare_ids_by_doc.df, ROW_KEY_COLUMNS, "left"
        ).drop(*ROW_KEY_COLUMNS)
        token_bytes, extra_fields = (
            (self.token_bytes, ", decoded BINARY") if decode else (None, "")
        )
        reassemble = partial(
            _assemble_token_ids, frequent=frequent, token_bytes=token_bytes
        )
        return joined_df.mapInArrow(
            reassemble, f"doc_id BIGINT, ids ARRAY<INT>{extra_fields}"
        )

    def _distinct_words(self, texts_df: DataFrame) -> DataFrame:
        """Return each distinct ``word`` with its ``count`` and its token ``ids`` packed as bytes."""
        count_words = partial(_count_words, pattern=self.pattern)
        counts_df = texts_df.select("text").mapInArrow(
            count_words, "word BINARY, n BIGINT"
        )
        words_df = counts_df.groupBy("word").agg(expr("sum(n) AS count"))
        apply_merges = partial(_merge_words, ranks=self.ranks)
        return words_df.mapInArrow(
            apply_merges, "word BINARY, count BIGINT, ids BINARY"
        )


def _collect_frequent_words(words_df: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` short words and their token ids, most frequent first.

    The frequency threshold comes from a histogram of word counts, which has fewer than sqrt(2n)
    rows for n words. A plain top-k would send ``limit`` rows from every partition to one task.
    """
    short_words_df = words_df.filter(f"length(word) <= {_MAX_BROADCAST_WORD_LENGTH}")
    histogram_df = short_words_df.groupBy("count").agg(expr("count(*) AS words"))
    within_limit = expr(f"sum(words) OVER (ORDER BY count DESC) <= {limit}")
    min_count = (
        histogram_df.withColumn("fits", within_limit)
        .filter("fits")
        .agg(F.min("count"))
        .first()[0]
    )
    top_words = short_words_df.filter(col("count") >= min_count).toArrow()
    return top_words.sort_by([("count", "descending")]).drop_columns("count")


def _split(texts: pa.Array, pattern: str) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Pre-tokenize texts into a word array, each occurrence's index in it, and per-text offsets."""
    unsplit = (texts, np.arange(len(texts) + 1))
    segments, offsets = (
        split_at_word_boundaries(texts) if pattern == SPLIT_PATTERN else unsplit
    )
    encoded = segments.dictionary_encode()
    dictionary = encoded.dictionary
    segment_indices = encoded.indices.to_numpy()
    is_single_word = pc.match_substring_regex(
        dictionary, _SINGLE_WORD_PATTERN
    ).to_numpy(zero_copy_only=False)
    is_single_word &= pattern == SPLIT_PATTERN
    matches = find_words(
        pattern, arrays.to_python_list(dictionary.filter(~is_single_word))
    )
    sizes = np.ones(len(dictionary), np.int64)
    starts = np.cumsum(is_single_word) - 1
    sizes[~is_single_word] = [len(segment_words) for segment_words in matches]
    starts[~is_single_word] = (
        is_single_word.sum() + arrays.sizes_to_offsets(sizes[~is_single_word])[:-1]
    )
    matched_words = pa.array(list(chain.from_iterable(matches)), dictionary.type)
    words = pa.concat_arrays([dictionary.filter(is_single_word), matched_words]).cast(
        pa.binary()
    )
    word_indices = arrays.concat_ranges(starts[segment_indices], sizes[segment_indices])
    return words, word_indices, arrays.sizes_to_offsets(sizes[segment_indices])[offsets]


def _count_words(
    batches: Iterator[pa.RecordBatch], pattern: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = []
        for _, texts in arrays.iter_text_slices([batch], 2 * arrays.SLICE_BYTES):
            words, word_indices, _ = _split(texts, pattern)
            counts.append(
                pa.table(
                    {
                        "word": words,
                        "n": np.bincount(word_indices, minlength=len(words)),
                    }
                )
            )
        totals = (
            pa.concat_tables(counts).group_by("word", False).aggregate([("n", "sum")])
        )
        yield from totals.rename_columns({"n_sum": "n"}).to_batches()


def _merge_words(
    batches: Iterator[pa.RecordBatch], ranks: Broadcast
) -> Iterator[pa.RecordBatch]:
    rank_table = ranks.value
    for batch in batches:
        ids = [
            array("i", merge_bytes(w, rank_table)).tobytes()
            for w in arrays.to_python_list(batch["word"])
        ]
        yield arrays.with_columns(batch, ids=pa.array(ids, pa.binary()))


def _dictionary_encode_slices(
    batches: Iterator[pa.RecordBatch], pattern: str, frequent: Broadcast
) -> Iterator[
    tuple[pa.RecordBatch, tuple[pa.Array, np.ndarray, np.ndarray], np.ndarray]
]:
    """Yield each slice's non-text columns, ``_split`` result, and per-word dictionary codes.

    A code is the word's 1-based index in the frequent-word table, or ``_RARE_WORD_CODE`` if absent.
    """
    frequent_words = arrays.WordList()
    frequent_words.extend(frequent.value["word"].combine_chunks())
    for keys, texts in arrays.iter_text_slices(batches):
        words, word_indices, offsets = _split(texts, pattern)
        yield keys, (words, word_indices, offsets), (
            frequent_words.find(words) + 1
        ).astype("<u4")[word_indices]


def _explode_rare_words(
    batches: Iterator[pa.RecordBatch], pattern: str, frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    for keys, (words, word_indices, offsets), codes in _dictionary_encode_slices(
        batches, pattern, frequent
    ):
        rare_indices = np.flatnonzero(codes == _RARE_WORD_CODE)
        row_indices = np.searchsorted(offsets, rare_indices, "right") - 1
        positions = (rare_indices - offsets[row_indices]).astype(np.int32)
        yield arrays.with_columns(
            keys.take(row_indices),
            position=positions,
            word=words.take(word_indices[rare_indices]),
        )


def _encode_word_codes(
    batches: Iterator[pa.RecordBatch], pattern: str, frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Encode each text as compressed word codes, reducing its shuffle size to a third."""
    compress = zstandard.ZstdCompressor(1).compress
    for keys, (_, _, offsets), codes in _dictionary_encode_slices(
        batches, pattern, frequent
    ):
        # Store the byte planes from low to high, so the high bytes form long runs of zeros.
        byte_planes = codes.view(np.uint8).reshape(-1, 4)
        compressed = [
            compress(doc_planes.T.tobytes())
            for doc_planes in np.split(byte_planes, offsets[1:-1])
        ]
        yield arrays.with_columns(keys, n_words=np.diff(offsets), outline=compressed)


def _assemble_token_ids(
    batches: Iterator[pa.RecordBatch],
    frequent: Broadcast,
    token_bytes: Broadcast | None,
) -> Iterator[pa.RecordBatch]:
    decompress = zstandard.ZstdDecompressor().decompress
    frequent_ids = pa.concat_arrays(
        [pa.array([b""]), frequent.value["ids"].combine_chunks()]
    )
    for batch in batches:
        for start, stop in arrays.chunk_by_size(
            batch["n_words"].to_numpy(), _SLICE_WORDS
        ):
            chunk = batch[start:stop]
            decompressed = map(decompress, arrays.to_python_list(chunk["outline"]))
            byte_planes = np.hstack(
                [np.frombuffer(buf, np.uint8).reshape(4, -1) for buf in decompressed]
            )
            codes = byte_planes.T.flatten().view("<u4")
            offsets = arrays.sizes_to_offsets(chunk["n_words"])
            rare_words = chunk["patches"].flatten()
            row_indices = arrays.offsets_to_parent_indices(
                arrays.list_offsets(chunk["patches"])
            )
            rare_indices = (
                offsets[row_indices] + rare_words.field("position").to_numpy()
            )
            codes[rare_indices] = len(frequent_ids) + np.arange(len(rare_words))
            ids_by_code = pa.concat_arrays([frequent_ids, rare_words.field("ids")])
            data, byte_offsets = arrays.buffers(ids_by_code.take(codes))
            ids = arrays.list_array(data.view(np.int32), byte_offsets[offsets] // 4)
            decoded = {"decoded": _join_tokens(ids, token_bytes)} if token_bytes else {}
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids} | decoded)


def _join_tokens(id_lists: pa.Array, token_bytes: Broadcast) -> pa.Array:
    tokens = token_bytes.value.take(id_lists.flatten())
    if tokens.null_count:
        raise ValueError("an id is null or has no token")
    data, byte_offsets = arrays.buffers(tokens)
    return arrays.binary_array(data, byte_offsets[arrays.list_offsets(id_lists)])
