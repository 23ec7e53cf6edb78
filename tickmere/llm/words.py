"""Split a batch of texts into words without allocating a Python object per word."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickmere.llm import arrays

SPACE = 0x20
_BYTES = [bytes([value]) for value in range(256)]

# Translation tables that map each byte to itself, to lower case, or to a space if it is a word delimiter.
CASE_SENSITIVE = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
LOWER_CASE = CASE_SENSITIVE.lower()
ALPHANUMERIC = b"".join(
    byte if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
).lower()


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Text ``t`` spans the word indices ``text_edges[t]`` to ``text_edges[t + 1]`` (exclusive). Word ``w`` is at
    ``source[starts[w]:ends[w]]``, where ``source`` is the concatenated texts, each followed by a space.
    """

    def __init__(
        self, texts: pa.Array, translation_table: bytes = CASE_SENSITIVE
    ) -> None:
        space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
        padded = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), empty, space
        )
        self.source, self.source_edges = arrays.flatten_bytes(padded)
        self._spelled = np.frombuffer(
            self.source.tobytes().translate(translation_table), np.uint8
        )
        self.starts, self.ends = arrays.find_true_runs(self._spelled != SPACE)
        self.text_edges = np.searchsorted(self.starts, self.source_edges)
        self.counts = np.diff(self.text_edges)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def joined(self) -> np.ndarray:
        """The normalized bytes of all words, each followed by one space."""
        keep_mask = self._spelled != SPACE
        keep_mask[self.ends] = True
        return self._spelled[keep_mask]

    @cached_property
    def edges(self) -> np.ndarray:
        """The byte offsets of the words in :attr:`joined`."""
        return arrays.lengths_to_offsets(self.ends - self.starts + 1)

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow array, each with its trailing space."""
        return arrays.binary_array(self.joined, self.edges)

    def phrases(self, start_indices: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """Return each span of words joined by single spaces. Every span must contain at least one word."""
        joined = self.joined.tobytes()
        starts = self.edges[start_indices].tolist()
        ends = (self.edges[start_indices + lengths] - 1).tolist()
        return [joined[start:end] for start, end in zip(starts, ends)]


def quick_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each word's length and its first and last eight bytes. Use only where collisions are acceptable."""
    lengths = np.diff(offsets)
    head = arrays.load_uint64_le(data, offsets[:-1], lengths)
    tail = arrays.load_uint64_le(
        data, np.maximum(offsets[1:] - 8, offsets[:-1]), lengths
    )
    return arrays.mix64(arrays.mix64(head) + tail + lengths.view(np.uint64))
