"""Exact nearest neighbours of binary codes by incremental multi-index hashing (Norouzi, Punjani and Fleet).

Each code is split into ``m`` segments, with one hash table per segment. A search probes the tables in turn at segment
radius 0, then 1, and so on. After probe step ``s`` it has seen every code within ``s`` bits, because an unseen code
exceeds the probed radius in every segment. The search stops once its ``k``-th verified distance is at most ``s``.

Codes are hash-partitioned into shards of bounded size, queries run against each shard in blocks, and the exact
per-shard results are merged.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmere.llm import arrays
from tickmere.llm.tiles import search_in_tiles
from tickmere.storage import materialize

_PROBE_BATCH_SIZE = 1 << 19
_MIN_SHARDS = 4
_NO_RESULT = np.iinfo(np.int64).max


def sign_code(vector: Column | str) -> Column:
    """Encode a vector as a binary code with a bit set for each positive component. Null or empty input gives null."""
    vector = F.col(vector) if isinstance(vector, str) else vector

    def encode_byte(start: Column) -> Column:
        bits = [
            F.when(
                F.nanvl(F.get(vector, start + bit), F.lit(0)) > 0, 128 >> bit
            ).otherwise(0)
            for bit in range(8)
        ]
        return F.lpad(F.hex(sum(bits[1:], bits[0])), 2, "0")

    hex_bytes = F.transform(
        F.sequence(F.lit(0), F.size(vector) - 1, F.lit(8)), encode_byte
    )
    return F.when(F.size(vector) > 0, F.unhex(F.array_join(hex_bytes, "")))


class MultiIndex:
    """Per-segment hash tables over a byte matrix with one code per row. Each segment has about log2(rows) bits."""

    def __init__(self, codes: np.ndarray) -> None:
        self._bits = 8 * codes.shape[1]
        self._size = len(codes)
        self._cuts = np.array_split(
            np.arange(self._bits),
            math.ceil(self._bits / max(4, len(codes).bit_length())),
        )
        self._segments = self._segments_of(codes)
        self._buckets = [
            (
                np.argsort(values, kind="stable"),
                arrays.lengths_to_offsets(
                    np.bincount(values, minlength=1 << len(bits))
                ),
            )
            for values, bits in zip(self._segments, self._cuts)
        ]

    def _segments_of(self, codes: np.ndarray) -> np.ndarray:
        segments = np.zeros((len(self._cuts), len(codes)), np.int32)
        for values, bits in zip(segments, self._cuts):
            for bit in bits.tolist():
                values <<= 1
                values |= codes[:, bit // 8] >> bit % 8 & 1
        return segments

    def _probe(
        self, table: int, values: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (value index, row index) pairs whose segments differ in exactly ``radius`` bits."""
        rows, offsets = self._buckets[table]
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(len(offsets) - 1)) == radius
        )
        for block in arrays.chunk_slices(
            np.full(len(values), len(flip_masks)), _PROBE_BATCH_SIZE
        ):
            buckets = (values[block, None] ^ flip_masks).ravel()
            sizes = offsets[buckets + 1] - offsets[buckets]
            for chunk in arrays.chunk_slices(sizes, _PROBE_BATCH_SIZE):
                value_idx = block.start + (
                    chunk.start + arrays.owners(sizes[chunk])
                ) // len(flip_masks)
                yield value_idx, rows[
                    arrays.concat_ranges(offsets[buckets[chunk]], sizes[chunk])
                ]

    def nearest(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and distances of each query's ``k`` nearest codes, breaking ties by row order."""
        query_segments = self._segments_of(queries)
        num_tables = len(self._cuts)
        k = min(k, self._size)
        # Pack distance and row index into one integer so that sorting the results also breaks ties.
        top_k = np.full((len(queries), k), _NO_RESULT)
        active = np.arange(len(queries))
        for step in itertools.count():
            if not len(active):
                break
            radius, table = divmod(step, num_tables)
            for active_idx, rows in self._probe(
                table, query_segments[table, active], radius
            ):
                query_idx = active[active_idx]
                distances = np.bitwise_count(
                    self._segments.take(rows, axis=1)
                    ^ query_segments.take(query_idx, axis=1)
                )
                results = distances.sum(axis=0, dtype=np.int64) << 32 | rows
                better_idx = np.flatnonzero(results < top_k[query_idx, -1])
                first_step = (
                    distances[:, better_idx].astype(np.int64) * num_tables
                    + np.arange(num_tables)[:, None]
                ).min(axis=0)
                new_idx = better_idx[first_step == step]
                _merge_top_k(top_k, query_idx[new_idx], results[new_idx])
            active = active[top_k[active, -1] >> 32 > step]
        return top_k & 0xFFFFFFFF, top_k >> 32


def _merge_top_k(top_k: np.ndarray, query_idx: np.ndarray, results: np.ndarray) -> None:
    """Merge new results into each query's sorted row of ``top_k``, in place."""
    updated_idx, new_counts = np.unique(query_idx, return_counts=True)
    k = top_k.shape[1]
    candidates = np.concatenate([top_k[updated_idx].ravel(), results])
    ranked = candidates[
        np.lexsort((candidates, np.concatenate([np.repeat(updated_idx, k), query_idx])))
    ]
    top_k[updated_idx] = ranked[
        arrays.lengths_to_offsets(new_counts + k)[:-1, None] + np.arange(k)
    ]


def _to_byte_matrix(codes: pa.Array) -> np.ndarray:
    return arrays.flatten_bytes(codes)[0].reshape(len(codes), -1)


def _top_k_per_group(
    df: DataFrame, group_col: str, order_cols: list[str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group. Each task applies the limit before the shuffle, which prevents skew."""
    rank = F.row_number().over(
        Window.partitionBy(group_col).orderBy(*map(F.asc_nulls_last, order_cols))
    )
    return df.withColumn("rank", rank).filter(F.col("rank") <= k)


def find_nearest_codes(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    key: str = "vec_id",
    code: str = "code",
    shard_rows: int = 1 << 20,
    block_rows: int = 1 << 15,
) -> DataFrame:
    """Find the ``k`` corpus rows nearest to each query by Hamming distance.

    Returns ``query_id``, ``rank``, the key and ``distance``. Both inputs must have the key and a binary code column;
    other columns are ignored. Ties are broken by ascending key, nulls last. Self-matches are not excluded.

    Null and empty codes are dropped from both inputs, and only codes of equal length are compared, so a query may
    have fewer than ``k`` results. Duplicate corpus rows are ranked separately, and duplicate queries each get a copy
    of the results. An empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    corpus, queries = (
        df.select(F.col(key).alias("key"), F.col(code).alias("code")).filter(
            F.length("code") > 0
        )
        for df in (corpus, queries)
    )
    # Among rows with the same code, only the first k can appear in any query's results.
    candidates = _top_k_per_group(corpus, "code", ["key"], k).withColumn(
        "stored", F.lit(True)
    )
    query_codes = queries.select("code", F.lit(False).alias("stored")).distinct()
    routing_cols = {
        "cell": F.length("code"),
        "node": F.xxhash64("code", "rank"),
        "asks": ~F.col("stored"),
    }
    combined = (
        materialize(candidates.unionByName(query_codes, allowMissingColumns=True))
        .withColumns(routing_cols)
        .drop("rank")
    )

    def search_shard(shard: pa.RecordBatch, block: pa.RecordBatch) -> list:
        if not len(shard) or not len(block):
            return [[], [], []]
        shard = shard.take(pc.sort_indices(shard["key"]))
        neighbour_idx, distances = MultiIndex(_to_byte_matrix(shard["code"])).nearest(
            _to_byte_matrix(block["code"]), k
        )
        query_idx = np.repeat(np.arange(len(block)), neighbour_idx.shape[1])
        return [
            block["code"].take(query_idx),
            shard["key"].take(neighbour_idx.ravel()),
            distances.ravel(),
        ]

    shard_rows = min(shard_rows, combined.count() // _MIN_SHARDS + 1)
    shard_results = search_in_tiles(
        combined,
        search_shard,
        f"code binary, key {corpus.dtypes[0][1]}, distance int",
        shard_rows,
        block_rows,
    )
    top_k = materialize(_top_k_per_group(shard_results, "code", ["distance", "key"], k))
    results = queries.withColumnRenamed("key", "query_id").join(top_k, "code")
    return results.select("query_id", "rank", F.col("key").alias(key), "distance")
