"""Tokenization using a ``tokenizers`` file, with a per-worker cache of encoded words."""

import json
import os
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer

from edgemate.llm import arrays

# Configs that are safe for per-word encoding: no token spans a ``split_at_word_boundaries``
# boundary or depends on text beyond one.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_WORD_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# Final UTF-8 bytes of whitespace characters: ASCII, U+0085, U+00A0 and those from U+1680 up.
_MAY_END_SPACE = arrays.IS_SPACE | arrays.build_byte_lookup(
    bytes([*range(0x1C, 0x20), *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])
)
_LATIN_LEAD_BYTE = 0xC3
_IS_LETTER = arrays.build_byte_lookup(bytes([*range(65, 91), *range(97, 123)]))
_IS_PERIOD_OR_COMMA = arrays.build_byte_lookup(".,")

# Safe as a delimiter: ``split_at_word_boundaries`` splits this string, so no piece can contain it.
_SEPARATOR = "q.Q"
_JOINED_PIECES = 256
_CACHE_BYTES = 32 << 20


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file so that it only needs to exist on the driver."""
    return spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )


def split_at_word_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into roughly word-sized pieces and return the pieces and per-text offsets.

    Splits occur before ASCII whitespace that is known to follow a non-whitespace character, and
    between an ASCII letter and a period or comma.
    """
    data, offsets = arrays.buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(arrays.IS_SPACE[data[2:]]) + 2
    is_boundary[spaces] = ~_MAY_END_SPACE[data[spaces - 1]] | (
        data[spaces - 2] == _LATIN_LEAD_BYTE
    )
    punctuation = np.flatnonzero(_IS_PERIOD_OR_COMMA[data[1:]]) + 1
    is_boundary[punctuation] = _IS_LETTER[data[punctuation - 1]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _get_component_steps(component, sequence_field: str) -> list[dict]:
    config = json.loads(component.__getstate__()) if component is not None else {}
    return config.get(sequence_field, [config] if config else [])


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    def matches_any(step: dict, configs: tuple[dict, ...]) -> bool:
        return any(config.items() <= step.items() for config in configs)

    pre_tokenizers = _get_component_steps(tokenizer.pre_tokenizer, "pretokenizers")
    normalizers = _get_component_steps(tokenizer.normalizer, "normalizers")
    return (
        any(matches_any(step, _WORD_SPLITTERS) for step in pre_tokenizers[:1])
        and all(matches_any(step, _WORD_NORMALIZERS) for step in normalizers)
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


class Encoder:
    """Caching encoder that produces the same ids as tokenizing each text whole.

    Special tokens are not added, and any that appear in the input are encoded as plain text. The
    word cache is bounded and never evicts, since frequent words are among the first seen.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        self._separator_id = None
        if _supports_per_word_encoding(self._tokenizer):
            self._tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
            self._separator_id = self._tokenizer.token_to_id(_SEPARATOR)
        self._pieces = arrays.WordList()
        self._piece_ids = pa.array([], pa.binary())

    @classmethod
    def of(cls, broadcast: Broadcast) -> "Encoder":
        """Return the encoder for a ``broadcast_tokenizer`` result, cached on this worker's copy."""
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = cls(broadcast.value["definition"])
        return broadcast.value["encoder"]

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        if self._separator_id is None:
            encoded = pa.array(
                (self._ids(text).tobytes() for text in texts.tolist()), pa.binary()
            )
            piece_offsets = np.arange(len(texts) + 1)
        else:
            pieces, piece_offsets = split_at_word_boundaries(texts)
            encoded = self._look_up(pieces)
        data, byte_offsets = arrays.buffers(encoded)
        offsets = byte_offsets[piece_offsets] // 4
        return np.insert(data.view("<u4"), offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4")

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return each piece's token ids as packed bytes, encoding only cache misses."""
        dict_array = pieces.view(pa.binary()).dictionary_encode()
        cache_indices = self._pieces.find(dict_array.dictionary)
        new_pieces = dict_array.dictionary.filter(cache_indices < 0)
        new_ids = self._encode_pieces(new_pieces.view(pa.string()))
        combined_ids = pa.concat_arrays(
            [self._piece_ids.take(cache_indices[cache_indices >= 0]), new_ids]
        )
        if self._pieces.words.nbytes + self._piece_ids.nbytes < _CACHE_BYTES:
            self._pieces.extend(new_pieces)
            self._piece_ids = pa.concat_arrays([self._piece_ids, new_ids])
        positions = np.empty_like(cache_indices)
        positions[np.argsort(cache_indices < 0, kind="stable")] = np.arange(
            len(cache_indices)
        )
        return combined_ids.take(positions[dict_array.indices.to_numpy()])

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces in batches, since per-call overhead exceeds the cost of a short word."""
        delimited = arrays.to_python_list(
            pc.binary_join_element_wise(pieces, _SEPARATOR, "")
        )
        encoded_batches = (
            self._ids("".join(batch)) for batch in batched(delimited, _JOINED_PIECES)
        )
        ids = np.concatenate([np.empty(0, "<u4"), *encoded_batches])
        ends = np.flatnonzero(ids == self._separator_id)
        return arrays.binary_array(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )
