"""Unoptimized reference implementations of the operators in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import xxhash

from tests.llm.corpora import Document


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def sliding_windows(items: list, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def repeated_window_positions(words: list[str], width: int) -> set[int]:
    """Return the word positions covered by any window that occurs more than once."""
    windows = sliding_windows(words, width)
    counts = Counter(windows)
    return {
        i + n
        for i, window in enumerate(windows)
        if counts[window] > 1
        for n in range(width)
    }


def longest_repeat_length(words: list[str]) -> int:
    return next(
        size
        for size in range(len(words) + 1)
        if not repeated_window_positions(words, size + 1)
    )


def deduplicate_words(rows: list[Document], width: int) -> list[list[str]]:
    """Return each document's words, dropping windows found in a document with a smaller ID."""
    ranked = [
        (math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_rank = defaultdict(lambda: math.inf)
    for rank, words in ranked:
        for window in sliding_windows(words, width):
            min_rank[window] = min(min_rank[window], rank)
    deduplicated = []
    for rank, words in ranked:
        duplicate_starts = [
            i
            for i, ngram in enumerate(sliding_windows(words, width))
            if min_rank[ngram] < rank
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        deduplicated.append([word for i, word in enumerate(words) if i not in removed])
    return deduplicated


def deduplicate_lines(texts_in_order: list[str], width: int) -> list[str]:
    """Remove previously seen windows of non-blank lines from each text."""
    seen, deduplicated = set(), []
    for text in texts_in_order:
        lines, removed = text.split("\n"), set()
        stripped = [line.strip(" \t\r\x0b\x0c") for line in lines]
        non_blank = [(i, line) for i, line in enumerate(stripped) if line]
        for window in sliding_windows(non_blank, width):
            line_numbers, contents = zip(*window)
            if contents in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(contents)
        deduplicated.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed)
        )
    return deduplicated


def simhash(text: str | None) -> int:
    """Compute the unsigned SimHash fingerprint over three-word shingles."""
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = sliding_windows(words, min(3, len(words))) if words else []
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def smallest_reachable(nodes: list, edges: list[tuple]) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def best_fit_fills(lengths: list[int], capacity: int) -> list[int]:
    """Pack chunks one at a time with best-fit decreasing and return the sorted sequence sizes."""
    sequence_sizes: list[int] = []
    for length in sorted(lengths, reverse=True):
        if candidates := [size for size in sequence_sizes if size + length <= capacity]:
            sequence_sizes[sequence_sizes.index(max(candidates))] += length
        else:
            sequence_sizes.append(length)
    return sorted(sequence_sizes)
