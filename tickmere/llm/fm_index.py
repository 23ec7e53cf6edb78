"""Compressed FM-index over passages of symbols, with search vectorized across query passages.

The index stores neither the text nor its suffix array. It holds only the Burrows-Wheeler transform (BWT) in a
bit-packed wavelet tree, longest common prefix (LCP) lengths capped at the search depth, and one text position for
each repeated substring of that length.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickmere.llm import arrays

_LOW_BIT_MASKS = np.array([(1 << num_bits) - 1 for num_bits in range(65)], np.uint64)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit blocks, padded so that the position one past the end is addressable."""
    data = np.packbits(bits, bitorder="little")
    return np.pad(data, (0, (len(bits) // 64 + 1) * 8 - len(data))).view("<u8")


def _lowest_bit(blocks: np.ndarray) -> np.ndarray:
    return np.bitwise_count(~blocks & (blocks - np.uint64(1)))


def _highest_bit(blocks: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        blocks = blocks | blocks >> np.uint64(shift)
    return np.bitwise_count(blocks >> np.uint64(1))


class WaveletTree:
    """Pointerless wavelet tree (wavelet matrix), with one bit vector with rank support per level.

    Levels process symbol bits from least to most significant, so the leaves are sorted by symbol.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols >> level & 1).astype(bool)
            blocks = _pack_bits(bits)
            block_ranks = arrays.lengths_to_offsets(np.bitwise_count(blocks))
            self._levels.append(
                (blocks, block_ranks, len(symbols) - int(block_ranks[-1]))
            )
            symbols = np.concatenate(
                [np.compress(~bits, symbols), np.compress(bits, symbols)]
            )

    def last_to_first(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: the number of smaller entries plus the symbol's occurrences before the row."""
        for level, (blocks, block_ranks, zeros) in enumerate(self._levels):
            block = rows >> 6
            ones = block_ranks.take(block) + np.bitwise_count(
                blocks.take(block) & _LOW_BIT_MASKS.take(rows & 63)
            )
            rows = rows - ones
            rows += (symbols >> level & 1) * (zeros + ones - rows)
        return rows


class _BitVector:
    """Bit vector with constant-time lookup of the previous or next set bit."""

    def __init__(self, bits: np.ndarray) -> None:
        self._blocks = _pack_bits(bits)
        indices = np.arange(len(self._blocks), dtype=np.int32)
        nonzero = self._blocks != 0
        self._filled_before = np.roll(
            np.maximum.accumulate(np.where(nonzero, indices, 0)), 1
        )
        self._filled_after = np.roll(
            np.minimum.accumulate(np.where(nonzero, indices, indices[-1])[::-1])[::-1],
            -1,
        )

    def at_or_before(self, positions: np.ndarray) -> np.ndarray:
        masked = self._blocks[positions >> 6] & _LOW_BIT_MASKS[(positions & 63) + 1]
        block = np.where(masked, positions >> 6, self._filled_before[positions >> 6])
        return block * 64 + _highest_bit(np.where(masked, masked, self._blocks[block]))

    def at_or_after(self, positions: np.ndarray) -> np.ndarray:
        masked = self._blocks[positions >> 6] & ~_LOW_BIT_MASKS[positions & 63]
        block = np.where(masked, positions >> 6, self._filled_after[positions >> 6])
        return block * 64 + _lowest_bit(np.where(masked, masked, self._blocks[block]))


def _build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by their first ``depth`` symbols. Each pass packs as many ranks as fit into a 63-bit sort key."""
    ranks, sorted_depth = text.astype(np.int64), 1
    while True:
        bits = max(1, int(ranks.max()).bit_length())
        ranks_per_key = min(63 // bits, -(-depth // sorted_depth))
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            next_ranks = ranks[i * sorted_depth :]
            keys <<= bits
            keys[: len(next_ranks)] |= next_ranks
        order = np.argsort(keys)
        sorted_depth = sorted_depth * ranks_per_key
        if sorted_depth >= depth:
            return order
        ranks[order] = arrays.lengths_to_offsets(np.diff(keys[order]) != 0)


class FmIndex:
    """FM-index for patterns of up to ``depth`` symbols. Symbols are positive, and 0 terminates each passage."""

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self._depth = depth
        self._size = len(text)
        self._largest = int(text.max())
        suffix_array = _build_suffix_array(text, depth)
        self._transform = WaveletTree(text[suffix_array - 1])

        prefixes = sliding_window_view(np.pad(text, (0, depth)), depth + 1)[
            suffix_array
        ]
        mismatches = prefixes[1:] != prefixes[:-1]
        mismatches[:, depth] = True
        self._common = np.pad(mismatches.argmax(axis=1), 1, constant_values=-1).astype(
            np.min_scalar_type(-depth - 1)
        )
        # For each prefix length, mark the rows whose prefix differs from the previous row's.
        self._changes = _BitVector(
            (self._common < np.arange(depth, dtype=self._common.dtype)[:, None]).ravel()
        )

        group_offsets = np.flatnonzero(self._common < depth)
        is_repeated = np.diff(group_offsets) > 1
        self._sampled_rows = group_offsets[:-1][is_repeated].astype(np.int32)
        self._sampled_positions = np.minimum.reduceat(suffix_array, group_offsets[:-1])[
            is_repeated
        ].astype(np.int32)

    def matching_statistics(
        self, queries: np.ndarray, occurrences: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and first BWT row of the longest match starting at each position in ``queries``.

        A match has at most ``depth`` symbols and occurs in the text at least ``occurrences`` times. Each passage
        is matched by backward search. A match that cannot be extended left is truncated on the right until its row
        interval widens (Ohlebusch, Gog and Kügel, 2010), so a passage takes at most two steps per symbol.
        """
        lengths, first_rows = np.zeros((2, len(queries)), np.int64)
        positions = np.flatnonzero(queries == 0) - 1
        intervals = np.tile([[0], [self._size]], len(positions))
        match_len = np.zeros(len(positions), np.int64)
        while len(active := np.flatnonzero(queries[positions])):
            positions = positions[active]
            intervals = intervals.take(active, axis=1)
            match_len = match_len[active]
            symbols = queries[positions].astype(np.int64)
            extended = self._transform.last_to_first(symbols, intervals)
            can_extend = (extended[1] - extended[0] >= occurrences) & (
                symbols <= self._largest
            )
            lengths[positions], first_rows[positions] = (
                can_extend * (match_len + 1),
                can_extend * extended[0],
            )
            positions = positions - (can_extend | (match_len == 0))

            truncated = np.flatnonzero(~can_extend | (match_len + 1 == self._depth))
            parent_lcp = np.maximum(self._common[intervals].max(axis=0), 0)
            match_len = np.where(
                can_extend, np.minimum(match_len + 1, self._depth - 1), parent_lcp
            )
            intervals = np.where(can_extend, extended, intervals)
            level_offset = match_len[truncated] * (self._size + 1)
            intervals[0, truncated] = (
                self._changes.at_or_before(level_offset + intervals[0, truncated])
                - level_offset
            )
            intervals[1, truncated] = (
                self._changes.at_or_after(level_offset + intervals[1, truncated])
                - level_offset
            )
        return lengths, first_rows

    def earliest(self, first_rows: np.ndarray) -> np.ndarray:
        """Return the text position of the first occurrence of each repeated full-depth match."""
        return self._sampled_positions[np.searchsorted(self._sampled_rows, first_rows)]
