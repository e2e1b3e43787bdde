"""The token file format: one Zstandard frame per document, in the Zstandard seekable layout.

    frame ...       a document's token ids as little-endian unsigned integers of two or four bytes
    id frame        skippable: the token id width, then each document's id and null flag
    seek table      skippable: per-frame compressed size, uncompressed size and checksum; a footer

``zstd -d`` decompresses a whole file into a raw stream of token ids. For random access, a reader
loads the two trailing frames and then decompresses only the requested documents.
"""

import struct
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from edgemate.llm.arrays import sizes_to_offsets, run_offsets

# Magic numbers and layouts of the seekable format; the id frame takes an unused skippable magic.
_ID_FRAME_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _HEADER_BYTES = "<II", 8
_FOOTER, _FOOTER_BYTES = "<IBI", 9
_SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?")])


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated, corrupt or in an unsupported format."""


def _checksum(data) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(payload)) + payload


class TokenFileWriter:
    """Appends documents to a stream. The file is readable once ``finish`` has been called."""

    def __init__(self, stream: BinaryIO, id_bytes: int, level: int = 3):
        self._stream, self._id_bytes = stream, id_bytes
        self._compressor = zstandard.ZstdCompressor(level)
        self._entries: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        uncompressed = token_ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write_frame(self._compressor.compress(uncompressed), uncompressed)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(token_ids)

    def finish(self) -> None:
        documents = np.array(
            [(doc_id or 0, doc_id is None) for doc_id in self.doc_ids], _DOCUMENT_DTYPE
        )
        metadata = bytes([self._id_bytes]) + documents.tobytes()
        payload = metadata + _checksum(metadata).to_bytes(4, "little")
        self._write_frame(_pack_skippable_frame(_ID_FRAME_MAGIC, payload), b"")
        seek_table = np.array(self._entries, _SEEK_ENTRY_DTYPE).tobytes()
        footer = struct.pack(_FOOTER, len(self._entries), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._stream.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, seek_table + footer)
        )

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._stream.write(frame)
        self._entries.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class TokenFileReader:
    """Provides random access to the documents in a seekable stream by zero-based index.

    ``doc_ids`` holds the document ids and ``token_offsets`` their starting token offsets.
    """

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        file_size = stream.seek(0, 2)
        footer = self._read(file_size - _FOOTER_BYTES, _FOOTER_BYTES)
        n_frames, flags, magic = struct.unpack(_FOOTER, footer)
        if magic != _FOOTER_MAGIC or flags != _HAS_CHECKSUMS or not n_frames:
            raise CorruptTokenFileError("the file does not end in a seek table")
        table_start = file_size - _FOOTER_BYTES - n_frames * _SEEK_ENTRY_DTYPE.itemsize
        self._entries = np.frombuffer(
            self._read(table_start, n_frames * _SEEK_ENTRY_DTYPE.itemsize),
            _SEEK_ENTRY_DTYPE,
        )
        self._positions = sizes_to_offsets(self._entries["stored"])
        if self._positions[-1] + _HEADER_BYTES != table_start:
            raise CorruptTokenFileError(
                "the seek table does not add up to the file's size"
            )
        payload = self._frames(n_frames - 1, n_frames - 1)[_HEADER_BYTES:]
        metadata = payload[:-4]
        if _checksum(metadata) != int.from_bytes(payload[-4:], "little"):
            raise CorruptTokenFileError("the list of documents fails its checksum")
        self._id_bytes = metadata[0]
        documents = np.frombuffer(metadata[1:], _DOCUMENT_DTYPE)
        self.doc_ids = pa.array(
            documents["doc_id"].copy(), mask=documents["is_null"].copy()
        )
        self.token_offsets = sizes_to_offsets(
            self._entries["plain"][:-1] // self._id_bytes
        )

    def read(self, doc_indices: Sequence[int]) -> Iterator[np.ndarray]:
        """Yield checksum-verified token ids per document. Adjacent frames share a single read."""
        doc_indices = np.asarray(doc_indices, np.int64)
        for start, stop in pairwise(
            run_offsets(doc_indices - np.arange(len(doc_indices)))
        ):
            first = doc_indices[start]
            last = doc_indices[stop - 1]
            compressed = memoryview(self._frames(first, last))
            frame_offsets = self._positions[first : last + 2] - self._positions[first]
            for frame_index, (begin, end) in enumerate(
                pairwise(frame_offsets.tolist()), first
            ):
                yield self._decoded(frame_index, compressed[begin:end])

    def _decoded(self, frame_index: int, frame: memoryview) -> np.ndarray:
        try:
            uncompressed = self._decompressor.decompress(frame)
        except zstandard.ZstdError as error:
            raise CorruptTokenFileError(
                f"frame {frame_index} cannot be decompressed"
            ) from error
        if _checksum(uncompressed) != self._entries["checksum"][frame_index]:
            raise CorruptTokenFileError(f"frame {frame_index} fails its checksum")
        return np.frombuffer(uncompressed, f"<u{self._id_bytes}")

    def _frames(self, first: int, last: int) -> bytes:
        start, stop = self._positions[[first, last + 1]].tolist()
        return self._read(start, stop - start)

    def _read(self, position: int, size: int) -> bytes:
        if position < 0:
            raise CorruptTokenFileError("the file is too short")
        self._stream.seek(position)
        return self._stream.read(size)
