"""Slow, brute-force reference implementations of the operators, using all-pairs comparison."""

import re
import string
from collections import defaultdict
from itertools import combinations

import xxhash

from tests import brute
from tests.llm.corpora import rank

WHITESPACE = " \t\n\v\f\r"


def lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text):
    return re.findall(f"[^{WHITESPACE}]+", lower(text))


def shingles(items, width):
    return [tuple(items[i : i + width]) for i in range(len(items) - width + 1)]


def jaccard(left, right):
    return len(left & right) / len(left | right)


def connected_components(nodes, is_linked):
    """Map each node to the smallest node in its connected component."""
    labels = brute.bipartite_sides(
        [pair for pair in combinations(nodes, 2) if is_linked(*pair)]
    )
    return {node: labels.get(node, (node,))[0] for node in nodes}


def remove_common_lines(rows, min_chars, min_documents):
    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[lower(line.strip(WHITESPACE))].add(rank(doc_id))

    def should_keep(doc_id, key):
        is_common = len(key) >= min_chars and len(docs_by_line[key]) >= min_documents
        return not is_common or rank(doc_id) == max(docs_by_line[key])

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line for line in lines if should_keep(doc_id, lower(line.strip(WHITESPACE)))
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def simhash(text):
    tokens = words(text)
    ngrams = shingles(tokens, 3) or [tokens] * bool(tokens)
    hashes = [xxhash.xxh64_intdigest(" ".join(ngram).encode(), 42) for ngram in ngrams]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_duplicate_word_positions(rows, min_words):
    """Return the word positions that substring deduplication must remove from each row."""
    first_doc_by_window, paragraphs = {}, []
    for row_index, (doc_id, text) in sorted(
        enumerate(rows), key=lambda row: rank(row[1][0])
    ):
        for window in shingles(words(text), min_words):
            first_doc_by_window.setdefault(window, rank(doc_id))
        pos = 0
        for line in map(words, (text or "").split("\n")):
            if len(line) >= min_words:
                paragraphs.append(
                    (row_index, range(pos, pos + len(line)), set(shingles(line, 5)))
                )
            pos += len(line)
    removed = [set() for _ in rows]
    for row_positions, (doc_id, text) in zip(removed, rows, strict=True):
        for pos, window in enumerate(shingles(words(text), min_words)):
            if first_doc_by_window[window] < rank(doc_id):
                row_positions.update(range(pos, pos + min_words))
    roots = connected_components(
        range(len(paragraphs)),
        lambda a, b: jaccard(paragraphs[a][2], paragraphs[b][2]) >= 0.8,
    )
    for (row_index, positions, _), root in zip(paragraphs, roots.values(), strict=True):
        if rank(rows[paragraphs[root][0]][0]) < rank(rows[row_index][0]):
            removed[row_index].update(positions)
    return removed


def best_fit_remaining_capacities(lengths, capacity):
    """Yield the free space in each item's best-fit bin before placement, scanning all bins."""
    free_spaces = []
    for length in lengths:
        space = min(
            (space for space in free_spaces if space >= length), default=capacity
        )
        if space < capacity:
            free_spaces.remove(space)
        free_spaces.append(space - length)
        yield space
