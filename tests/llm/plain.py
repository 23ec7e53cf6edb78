"""Brute-force reference implementations of the corpus operators, written for clarity rather than speed."""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Sequence

import xxhash


def components(
    nodes: Sequence[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict:
    """Map each node to the set of nodes in its connected component."""
    node_groups: dict = {}
    for node in nodes:
        merged = frozenset([node]).union(
            *{group for other, group in node_groups.items() if has_edge(node, other)}
        )
        node_groups |= dict.fromkeys(merged, merged)
    return node_groups


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_words, 0) + 1) if words else []
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + shingle_words]), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def simhash_groups(rows: Sequence[tuple], radius: int = 4) -> list[tuple]:
    """Return each row's document id, its fingerprint and the smallest id in its connected component."""
    hashed = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    groups = components(
        list({fp for _, fp in hashed}), lambda a, b: (a ^ b).bit_count() <= radius
    )
    min_ids = {
        groups[fp]: doc_id
        for doc_id, fp in sorted(
            (row for row in hashed if row[0] is not None), reverse=True
        )
    }
    return [(doc_id, fp, min_ids.get(groups[fp])) for doc_id, fp in hashed]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_repeated_word_indices(
    texts: Sequence[str | None], window: int
) -> list[set[int]]:
    """Return each text's word indices covered by a previously seen window. Texts must be in corpus order."""
    seen, repeated_indices = set(), []
    for words in map(words_of, texts):
        repeated_indices.append(set())
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                repeated_indices[-1].update(range(start, start + window))
            seen.add(ngram)
    return repeated_indices
