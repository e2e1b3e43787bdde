"""Tests for the word-by-word encoder and seekable token files. File corruption is simulated."""

import io
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from edgemate.llm.seekable import (
    CorruptTokenFileError,
    TokenFileReader,
    TokenFileWriter,
)
from edgemate.llm.token_files import read_token_files, write_token_files
from edgemate.llm.tokenizing import Encoder, get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, rank

VOCABULARY_FILE = "byte_bpe_50k.json"
ROWS = [*EDGE_CASE_ROWS, *((n * 7 % 100, generate_text(n, n)) for n in range(100))]
FRAMES = [np.arange(size) * 31 % 50_000 for size in (1, 900, 5, 40_000)]
tricky_texts = st.lists(st.text("aB'st.,1 \n\t\x1c\x85\xa0à́Σ 　😀", max_size=14))


@pytest.fixture(
    scope="module", params=[VOCABULARY_FILE, "word_bpe_49k.json", "prefix space"]
)
def tokenizer_and_encoder(request):
    is_file = request.param.endswith(".json")
    tokenizer = Tokenizer.from_file(
        get_tokenizer_path(request.param if is_file else VOCABULARY_FILE)
    )
    if not is_file:
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    return tokenizer, Encoder(tokenizer.to_str())


@settings(max_examples=300, deadline=None, database=None)
@given(tricky_texts)
def test_word_by_word_encoding_matches_full_text_encoding(tokenizer_and_encoder, texts):
    tokenizer, encoder = tokenizer_and_encoder
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    actual = [ids[offsets[n] : offsets[n + 1]].tolist() for n in range(len(texts))]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]


class CountingStream(io.BytesIO):
    bytes_read = 0

    def read(self, size):
        self.bytes_read += size
        return super().read(size)


def build_token_file(id_bytes=2):
    writer = TokenFileWriter(stream := io.BytesIO(), id_bytes)
    for doc_id, ids in zip((-5, 0, 9, None), FRAMES, strict=True):
        writer.add(doc_id, ids)
    writer.finish()
    return stream.getvalue()


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_standard_zstd_reader_returns_raw_token_ids(id_bytes):
    file_bytes = build_token_file(id_bytes)
    reader = zstandard.ZstdDecompressor().stream_reader(
        file_bytes, read_across_frames=True
    )
    assert reader.read() == np.concatenate(FRAMES).astype(f"<u{id_bytes}").tobytes()


def test_random_access_reads_only_requested_documents():
    reader = TokenFileReader(stream := CountingStream(build_token_file()))
    assert reader.doc_ids.to_pylist() == [-5, 0, 9, None]
    assert [ids.tolist() for ids in reader.read([2, 0])] == [FRAMES[2].tolist(), [0]]
    assert stream.bytes_read < 200 < len(build_token_file()) // 100


def test_corrupt_frame_is_detected_and_other_documents_stay_readable():
    corrupted = bytearray(build_token_file())
    corrupted[500] ^= 1
    reader = TokenFileReader(io.BytesIO(corrupted))
    with pytest.raises(CorruptTokenFileError, match="frame 1"):
        list(reader.read([0, 1]))
    assert next(reader.read([3])).tolist() == FRAMES[3].tolist()


@pytest.mark.parametrize(
    "damage",
    [
        lambda b: b[:-1],
        lambda b: b[1:],
        lambda b: b"",
        lambda b: b[:-90] + b"?" + b[-89:],
    ],
)
def test_rejects_truncated_file_or_corrupt_footer(damage):
    with pytest.raises(CorruptTokenFileError):
        TokenFileReader(io.BytesIO(damage(build_token_file())))


def test_corpus_round_trips_in_order_across_multiple_files(
    spark, documents, configure, library_ids, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    folder = tmp_path / "a folder"
    write_token_files(
        documents(ROWS),
        str(folder),
        get_tokenizer_path(VOCABULARY_FILE),
        file_tokens=1000,
    )
    files = sorted(folder.glob("*.zst"))
    assert len(files) > 8
    # Simulate a partial file left behind by a failed task attempt.
    (folder / "tokens-00000000-000000-lost.zst").write_bytes(b"half a file")

    rows = sorted(
        read_token_files(spark, str(folder)).collect(), key=lambda row: row.start
    )
    assert [row.doc_id for row in rows] == sorted(
        (doc_id for doc_id, _ in ROWS), key=rank
    )
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([row.n_tokens for row in rows[:-1]]),
    ]
    encoded = zip(
        ROWS, library_ids(VOCABULARY_FILE, [text for _, text in ROWS]), strict=True
    )
    expected = [
        (row[0], len(ids), zlib.crc32(np.array(ids, "<u4"))) for row, ids in encoded
    ]
    assert Counter((r.doc_id, r.n_tokens, zlib.crc32(r.ids)) for r in rows) == Counter(
        expected
    )

    files[0].write_bytes(b"not opened, since it holds no wanted id")
    filtered_rows = read_token_files(spark, str(folder), [1004, 77, 555]).collect()
    assert sorted(filtered_rows) == [row for row in rows if row.doc_id in (77, 1004)]


def test_rejects_existing_output_directory(documents, tmp_path):
    with pytest.raises(FileExistsError):
        write_token_files(
            documents([]), str(tmp_path), get_tokenizer_path(VOCABULARY_FILE)
        )
