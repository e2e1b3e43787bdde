"""Parallel reads and writes of a tokenized corpus stored as a folder of seekable files.

The folder contains token files (see ``seekable``) and a Parquet ``manifest`` table with one row per
file. Each task attempt uses unique file names and only the committed attempt is recorded in the
manifest, so orphaned files from a lost executor are never read. Tasks access the folder through
PyArrow, which supports shared mounts, HDFS, S3, GCS and Azure.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from edgemate import settings
from edgemate.llm import arrays
from edgemate.llm.frames import select_id_and_text
from edgemate.llm.seekable import TokenFileReader, TokenFileWriter
from edgemate.llm.tokenizing import Encoder, broadcast_tokenizer
from edgemate.plans.blocks import sort_globally
from edgemate.sources import folders

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "min_doc_id": pa.int64(),
        "max_doc_id": pa.int64(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_DOCUMENTS_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"
# Limits the size of a file's seek table, which the writer and every reader hold in memory.
_MAX_DOCUMENTS_PER_FILE = 500_000


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    file_tokens: int = 1 << 27,
) -> None:
    """Tokenize each text, append ``end_id``, and write to a new folder in ``doc_id`` order.

    Files roll over at the first document boundary at or after ``file_tokens`` tokens. Null or empty
    text is encoded as just ``end_id``. Every row is written: duplicate ids are ordered by text hash,
    and null ids sort last. Empty input produces a folder with an empty manifest.
    """
    spark = docs.sparkSession
    if folders.exists(spark, folder):
        raise FileExistsError(folder)
    write_partition = partial(
        _write_partition,
        folder=folders.qualify(spark, folder),
        tokenizer=broadcast_tokenizer(spark, tokenizer_path),
        end_id=end_id,
        file_tokens=file_tokens,
    )
    folders.mkdirs(spark, folder)
    sorted_docs = sort_globally(
        select_id_and_text(docs), ["doc_id IS NULL", "doc_id", "xxhash64(text)"]
    )
    file_stats = sorted_docs.mapInArrow(
        write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
    )
    # The unpartitioned window is small: one row per file, not per document.
    manifest = file_stats.selectExpr(
        "*", "sum(n_tokens) OVER (ORDER BY file) - n_tokens AS start"
    )
    manifest.write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read documents as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` holds packed little-endian uint32 values. If ``doc_ids`` is given, files are pruned by
    id range and only the matching frames are read. Raises ``CorruptTokenFileError`` if the data
    being read is corrupt.
    """
    wanted = None if doc_ids is None else np.sort(np.fromiter(doc_ids, np.int64))
    read_files = partial(
        _read_files, folder=folders.qualify(spark, folder), wanted=wanted
    )
    manifest = spark.read.parquet(f"{folder}/manifest")
    return manifest.repartition(settings.shuffle_partitions(spark)).mapInArrow(
        read_files, _DOCUMENTS_SCHEMA
    )


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe=":/@"))


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    for rows, texts in arrays.iter_text_slices(batches, 2 * arrays.SLICE_BYTES):
        token_ids, offsets = encoder.encode(texts, end_id)
        yield from zip(
            rows["doc_id"].to_pylist(), np.split(token_ids, offsets[1:-1]), strict=True
        )


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    tokenizer: Broadcast,
    end_id: int,
    file_tokens: int,
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    encoder = Encoder.of(tokenizer)
    id_bytes = 2 if max(encoder.largest_id, end_id) < 1 << 16 else 4
    documents = _encode_documents(batches, encoder, end_id)
    for file_index, first_document in enumerate(documents):
        file_name = f"tokens-{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid4().hex}.zst"
        with fs.open_output_stream(
            f"{path}/{file_name}", None, arrays.SLICE_BYTES
        ) as stream:
            writer = TokenFileWriter(stream, id_bytes)
            for document in chain([first_document], documents):
                writer.add(*document)
                if (
                    writer.n_tokens >= file_tokens
                    or len(writer.doc_ids) >= _MAX_DOCUMENTS_PER_FILE
                ):
                    break
            writer.finish()
        id_range = pc.min_max(pa.array(writer.doc_ids, pa.int64())).as_py()
        row = (
            file_name,
            id_range["min"],
            id_range["max"],
            len(writer.doc_ids),
            writer.n_tokens,
        )
        yield pa.record_batch([[value] for value in row], _MANIFEST_SCHEMA)


def _may_contain_ids(entry: dict, wanted: np.ndarray | None) -> bool:
    if wanted is None or entry["min_doc_id"] is None:
        return wanted is None
    range_start = wanted.searchsorted(entry["min_doc_id"])
    return range_start < wanted.searchsorted(entry["max_doc_id"], "right")


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, wanted: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        if _may_contain_ids(entry, wanted):
            with fs.open_input_file(f"{path}/{entry['file']}") as stream:
                yield from _read_documents(
                    TokenFileReader(stream), entry["start"], wanted
                )


def _read_documents(
    reader: TokenFileReader, file_start: int, wanted: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    doc_indices = np.arange(len(reader.doc_ids))
    if wanted is not None:
        doc_indices = np.flatnonzero(pc.is_in(reader.doc_ids, pa.array(wanted)))
    token_counts = np.diff(reader.token_offsets)
    for start, stop in arrays.chunk_by_size(
        token_counts[doc_indices], arrays.SLICE_BYTES
    ):
        batch_indices = doc_indices[start:stop]
        token_ids = np.concatenate(list(reader.read(batch_indices)), dtype="<u4")
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids.take(batch_indices),
                "start": file_start + reader.token_offsets[batch_indices],
                "n_tokens": token_counts[batch_indices],
                "ids": arrays.binary_array(
                    token_ids, arrays.sizes_to_offsets(token_counts[batch_indices])
                ),
            }
        )
