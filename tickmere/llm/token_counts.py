"""Exact token counting with a two-tier cache of token counts per pre-token, without shuffling pre-tokens.

The first tier is a broadcast table of frequent pre-tokens. Misses fall back to a cache that each Python worker
keeps between tasks, and only pre-tokens that miss both are encoded. Caching affects speed, never the counts.
"""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickmere.llm import arrays, frames, pretokens
from tickmere.llm.bpe import Vocabulary

_KEY_BYTES = 15
_CACHE_BITS = 21
_SAMPLE_TASKS = 4


class TokenCountCache:
    """A hash table of ``2 ** bits`` slots, 17 bytes each, mapping short pre-tokens to their token counts.

    Each slot stores the full pre-token, so hits are exact. On a collision, the new entry evicts the existing one.
    """

    def __init__(self, bits: int) -> None:
        self._shift = np.uint64(64 - bits)
        self._keys = np.zeros((1 << bits, 2), np.uint64)
        self._lengths = np.zeros(1 << bits, np.uint8)

    @staticmethod
    def keys_of(values: pa.Array) -> np.ndarray:
        """Pack each pre-token's bytes and size into two uint64s. Oversized pre-tokens get zeros and always miss."""
        data, offsets = arrays.flatten_bytes(values)
        sizes = np.diff(offsets)
        sizes[sizes > _KEY_BYTES] = 0
        high_bits = arrays.load_uint64_le(
            data, offsets[:-1] + 8, sizes - 8
        ) | sizes.view(np.uint64) << np.uint64(56)
        return np.column_stack(
            [arrays.load_uint64_le(data, offsets[:-1], sizes), high_bits]
        )

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the token count for each key, or 0 on a cache miss."""
        slots = self._slots(keys)
        matches = self._keys.take(slots, axis=0) == keys
        return (self._lengths[slots] * (matches[:, 0] & matches[:, 1])).astype(np.int64)

    def put(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Store entries. If several keys hash to the same slot, only the first is stored."""
        cacheable_idx = np.flatnonzero(keys[:, 1])
        slots, first_idx = np.unique(
            self._slots(keys[cacheable_idx]), return_index=True
        )
        self._keys[slots], self._lengths[slots] = (
            keys[cacheable_idx[first_idx]],
            counts[cacheable_idx[first_idx]],
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            arrays.mix64(arrays.mix64(keys[:, 0]) + keys[:, 1]) >> self._shift
        ).view(np.int64)


@functools.lru_cache(maxsize=1)
def _get_worker_cache(job_id: uuid.UUID) -> TokenCountCache:
    """Return this Python worker's cache. Each job gets a new one because its vocabulary may differ."""
    return TokenCountCache(_CACHE_BITS)


def _index_pretokens(
    texts: pa.Array, vocabulary: Vocabulary
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the pre-tokens, returning the distinct values, the indices and each text's offset."""
    data, text_offsets = arrays.flatten_bytes(texts)
    offsets = pretokens.split(data.tobytes(), text_offsets, vocabulary.specials)
    return *arrays.distinct(arrays.binary_array(data, offsets)), np.searchsorted(
        offsets, text_offsets
    )


def _top_by_frequency(partial_counts: list[pa.Table], limit: int) -> pa.Table:
    totals = (
        pa.concat_tables(partial_counts)
        .group_by("pretoken", use_threads=False)
        .aggregate([("uses", "sum")])
    )
    return (
        totals.rename_columns({"uses_sum": "uses"})
        .sort_by([("uses", "descending")])
        .slice(0, limit)
    )


def build_frequent_pretoken_cache(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    sample_rows: int = 4000,
    bits: int = 18,
) -> TokenCountCache:
    """Build the first-tier cache from the most frequent pre-tokens in about ``sample_rows`` random texts.

    It uses ``17 * 2 ** bits`` bytes (4.5 MB by default) regardless of corpus size, and can be reused for any corpus
    with the same vocabulary.
    """
    max_entries = 1 << bits - 1

    def count_pretokens(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        top_counts: list[pa.Table] = []
        for batch in batches:
            unique_pretokens, inverse_idx, _ = _index_pretokens(
                batch["text"], vocabulary
            )
            top_counts = [
                _top_by_frequency(
                    [
                        *top_counts,
                        pa.table(
                            {
                                "pretoken": unique_pretokens,
                                "uses": np.bincount(inverse_idx),
                            }
                        ),
                    ],
                    max_entries,
                )
            ]
        return (
            [table["pretoken"].combine_chunks(), table["uses"].combine_chunks()]
            for table in top_counts
        )

    sample = docs.select(text).sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    texts = sample.repartition(_SAMPLE_TASKS).select(
        frames.normalize_text_column(text).alias("text")
    )
    partial_counts = frames.map_text_batches(
        texts, count_pretokens, "pretoken binary, uses long"
    ).toArrow()
    frequent = _top_by_frequency([partial_counts], max_entries)[
        "pretoken"
    ].combine_chunks()
    cache = TokenCountCache(bits)
    cache.put(cache.keys_of(frequent), np.diff(vocabulary.merge(frequent)[1]))
    return cache


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    frequent: TokenCountCache | None = None,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``. Pass the ``frequent`` cache from an earlier run to scan the corpus only once.

    Both counts are 0 for null or empty text, and a special token's string counts as one token. Rows are counted
    independently and without truncation, so null and duplicate keys need no special handling. Empty input returns
    no rows. Existing columns with the output names are overwritten.
    """
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(
        frequent or build_frequent_pretoken_cache(docs, vocabulary, text)
    )
    job_id = uuid.uuid4()

    def count_batch(batch: pa.RecordBatch) -> list:
        unique_pretokens, inverse_idx, text_offsets = _index_pretokens(
            batch["text"], vocabulary
        )
        keys = TokenCountCache.keys_of(unique_pretokens)
        worker_cache = _get_worker_cache(job_id)
        counts = broadcast_cache.value.get(keys)
        misses = np.flatnonzero(counts == 0)
        counts[misses] = worker_cache.get(keys[misses])
        misses = np.flatnonzero(counts == 0)
        counts[misses] = np.diff(vocabulary.merge(unique_pretokens.take(misses))[1])
        worker_cache.put(keys[misses], counts[misses])
        return [
            np.diff(arrays.flatten_bytes(batch["text"])[1]),
            np.diff(arrays.lengths_to_offsets(counts[inverse_idx])[text_offsets]),
        ]

    return frames.with_computed_columns(
        frames.spread(docs),
        count_batch,
        "n_bytes long, n_tokens long",
        text=frames.normalize_text_column(text),
    )
