"""Regex pre-tokenization consistent with the Unicode version that ``tiktoken`` was built with.

``regex`` recognizes thousands of letters and digits that are unassigned in older Unicode tables.
Treating them as letters would produce different words, and so different token ids, than at serving.
"""

import regex
import tiktoken

# A noncharacter, which stays unassigned in every version of Unicode.
_UNASSIGNED_CODE_POINT = 0x10FFFF


def find_words(pattern: str, texts: list[str]) -> list[list[str]]:
    """Return all matches of ``pattern`` in each text, in order."""
    find_matches = regex.compile(pattern).finditer
    placeholders = _build_placeholder_table(set().union(*texts))
    masked_texts = (
        (text.translate(placeholders) for text in texts) if placeholders else texts
    )
    return [
        [text[match.start() : match.end()] for match in find_matches(masked_text)]
        for text, masked_text in zip(texts, masked_texts, strict=True)
    ]


def _build_placeholder_table(characters: set[str]) -> dict[int, int]:
    """Build a ``str.translate`` table that masks characters ``tiktoken`` treats as unassigned."""
    single_bytes = {bytes([value]): value for value in range(256)}
    encoding = tiktoken.Encoding(
        "unassigned",
        pat_str=r"\P{Assigned}",
        mergeable_ranks=single_bytes,
        special_tokens={},
    )
    unassigned = bytes(encoding.encode_ordinary("".join(characters))).decode()
    return dict.fromkeys(map(ord, unassigned), _UNASSIGNED_CODE_POINT)
