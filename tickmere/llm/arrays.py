"""Helpers for ragged arrays: many short sequences stored as one flat array plus offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The odd 64-bit multiplier nearest to 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the end offset of the last sequence."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array that has no nulls. The bytes are not copied."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(offsets: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array of structs from offsets and flat field arrays."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs)


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode an array, returning the distinct values and each element's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def load_uint64_le(
    data: np.ndarray, starts: np.ndarray, byte_counts: np.ndarray | int
) -> np.ndarray:
    """Read up to eight bytes at each start offset as a little-endian uint64. Bytes past the end read as zero."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return (
        windows[np.minimum(starts, len(data))]
        & _LOW_BYTE_MASKS[np.clip(byte_counts, 0, 8)]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function to uint64 values. The high bits of the result can be used as a hash."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    values *= GOLDEN_RATIO_64
    return values
