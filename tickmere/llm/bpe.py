"""Byte-level BPE vocabulary with vectorized merging of pre-tokens."""

from __future__ import annotations

import heapq
import json
from collections.abc import Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from tickmere.llm import arrays

ID_TYPE = np.dtype("<u4")
# Pre-tokens are bucketed by length, padded to these widths and merged in batches. Longer ones are merged individually.
_ROW_WIDTHS = (8, 12, 16, 32, 64)
_MIN_SEGMENT_LENGTH = 4096


def _byte_level_alphabet() -> dict[int, int]:
    """Map the code points (256 and up) that tokenizer files use for non-printable bytes back to those bytes."""
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {256 + i: byte for i, byte in enumerate(unprintable)}


class Vocabulary:
    """BPE tokens, ranked merges and special tokens. Size depends only on the tokenizer, not on the corpus."""

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        specials: Mapping[bytes, int],
    ) -> None:
        self.specials = dict(specials)
        id_to_token = {
            token_id: token for token, token_id in [*ids.items(), *specials.items()]
        }
        self.tokens = pa.array(
            [id_to_token.get(i, b"") for i in range(max(id_to_token) + 2)],
            pa.large_binary(),
        )
        self.lookahead = compute_lookahead_bytes(merges)
        self._stretch = _MIN_SEGMENT_LENGTH + max(map(len, ids))
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int64)
        self._pairs = pd.Index(
            [ids[left] << 32 | ids[right] for left, right in merges], dtype=np.int64
        )
        self._merged = np.array([ids[left + right] for left, right in merges], np.int64)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Load a ``tokenizers`` JSON file. Raise ``ValueError`` unless it is plain byte-level BPE."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        pre_tokenizer = spec["pre_tokenizer"] or {}
        added_tokens = spec["added_tokens"]
        options = [
            spec["normalizer"],
            pre_tokenizer.get("add_prefix_space"),
            not pre_tokenizer.get("use_regex", True),
        ]
        options += map(
            model.get,
            (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ),
        )
        options += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ]
        if (
            model.get("type") != "BPE"
            or pre_tokenizer.get("type") != "ByteLevel"
            or any(options)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        byte_decoder = _byte_level_alphabet()
        token_bytes = {
            token: token.translate(byte_decoder).encode("latin-1")
            for token in model["vocab"]
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            {
                token_bytes[token]: token_id
                for token, token_id in model["vocab"].items()
            },
            [(token_bytes[left], token_bytes[right]) for left, right in pairs],
            {token["content"].encode(): token["id"] for token in added_tokens},
        )

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Decode token ids into concatenated bytes and per-token offsets. Unknown ids decode to empty bytes."""
        return arrays.flatten_bytes(
            self.tokens.take(np.minimum(ids, len(self.tokens) - 1))
        )

    def merge(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokens and return the concatenated token ids and each pre-token's offsets."""
        data, offsets = arrays.flatten_bytes(pretokens)
        lengths = np.diff(offsets)
        # Each token's id is stored at the position of its first byte; its remaining positions hold -1.
        symbols = self._byte_ids[data]
        for prev_width, width in zip((1, *_ROW_WIDTHS), _ROW_WIDTHS):
            bucket = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            if len(bucket):
                positions = arrays.concat_ranges(offsets[bucket], lengths[bucket])
                symbols[positions] = self._merge_rows(
                    symbols[positions], lengths[bucket], width
                )
        for i in np.flatnonzero(lengths > _ROW_WIDTHS[-1]):
            self._merge_long(symbols[offsets[i] : offsets[i + 1]])
        for special, token_id in self.specials.items():
            positions = offsets[:-1][lengths == len(special), None] + np.arange(
                len(special)
            )
            positions = positions[
                (data[positions] == np.frombuffer(special, np.uint8)).all(axis=1)
            ]
            symbols[positions] = [token_id] + [-1] * (len(special) - 1)
        is_token_start = symbols >= 0
        return (
            symbols[is_token_start].astype(ID_TYPE),
            arrays.lengths_to_offsets(is_token_start)[offsets],
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or the maximum uint32 value if the pair has no merge."""
        return self._pairs.get_indexer(left << 32 | right).astype(np.uint32)

    def _merge_rows(
        self, byte_ids: np.ndarray, lengths: np.ndarray, width: int
    ) -> np.ndarray:
        """Repeatedly apply the lowest-rank merge in every active row. Rows are linked lists terminated by -1."""
        width += 1
        valid_mask = (np.arange(width) < lengths[:, None]).ravel()
        symbols = np.full(len(valid_mask), -1, np.int64)
        symbols[valid_mask] = byte_ids
        next_pos = np.arange(1, len(symbols) + 1)
        prev_pos = next_pos - 2
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        active_rows = np.arange(len(lengths))
        while len(active_rows):
            best = active_rows * width + ranks.reshape(-1, width).take(
                active_rows, axis=0
            ).argmin(axis=1)
            can_merge = ranks[best] < len(self._merged)
            active_rows = active_rows[can_merge]
            best = best[can_merge]
            removed, left = next_pos[best], prev_pos[best]
            right = next_pos[removed]
            merged = self._merged[ranks[best]]
            symbols[best], symbols[removed], ranks[removed] = (
                merged,
                -1,
                len(self._merged),
            )
            next_pos[best], prev_pos[right] = right, best
            ranks[best], ranks[left] = self._ranks(merged, symbols[right]), self._ranks(
                symbols[left], merged
            )
        return symbols[valid_mask]

    def _merge_long(self, symbols: np.ndarray) -> None:
        """Merge a long pre-token in place, one segment at a time, committing only tokens before the lookahead."""
        while len(symbols) > self._stretch + self.lookahead:
            merged = np.array(
                self._merge_alone(symbols[: self._stretch + self.lookahead])
            )
            stable_end = np.flatnonzero(merged[: self._stretch] >= 0)[-1]
            symbols[:stable_end], symbols = merged[:stable_end], symbols[stable_end:]
        symbols[:] = self._merge_alone(symbols)

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs)}

    def _merge_alone(self, byte_ids: np.ndarray) -> list[int]:
        """Merge a single sequence, using a heap to select the lowest-rank pair."""
        symbols = [*byte_ids.tolist(), -1]
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(byte_ids)))
        heap: list[tuple[int, int, int]] = []

        def get_pair(pos: int) -> int:
            return (
                symbols[pos] << 32 | symbols[next_pos[pos]] if symbols[pos] >= 0 else -1
            )

        def push_candidate(pos: int) -> None:
            if (pair := get_pair(pos)) in self._rank_of:
                heapq.heappush(heap, (self._rank_of[pair], pos, pair))

        for pos in range(len(byte_ids) - 1):
            push_candidate(pos)
        while heap:
            rank, pos, pair = heapq.heappop(heap)
            if get_pair(pos) == pair:
                removed = next_pos[pos]
                symbols[pos], symbols[removed] = int(self._merged[rank]), -1
                next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
                push_candidate(pos)
                push_candidate(prev_pos[pos])
        return symbols[:-1]


def compute_lookahead_bytes(merges: Sequence[tuple[bytes, bytes]]) -> int:
    """Return an upper bound on the number of trailing bytes whose tokenization can change when text is appended.

    Consider applying the merges in rank order to a text and to an extension of it. Their common token prefix
    shrinks only when a merge joins its last token to the next one, and then by that last token's length. From then
    on, the token after the prefix starts with the removed token. Shrinking it again therefore requires a later
    merge whose right side was built from the removed token, so the maximum-weight chain of such merges bounds the
    total number of bytes removed.
    """
    left_part_by_token: dict[bytes, bytes] = {}
    lookahead_by_token: dict[bytes, int] = {}
    for left, right in merges:
        if left + right in left_part_by_token or any(
            len(part) > 1 and part not in left_part_by_token for part in (left, right)
        ):
            raise ValueError(
                "every token must be made by one merge, and before it is used in another"
            )
        chain_bytes, prefix = 0, right
        while prefix:
            chain_bytes = max(chain_bytes, lookahead_by_token.get(prefix, 0))
            prefix = left_part_by_token.get(prefix)
        lookahead_by_token[left] = max(
            lookahead_by_token.get(left, 0), chain_bytes + len(left)
        )
        left_part_by_token[left + right] = left
    return max(lookahead_by_token.values(), default=0)
