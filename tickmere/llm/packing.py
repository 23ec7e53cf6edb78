"""Pack documents into fixed-length training sequences, balancing compute cost as far as document lengths allow.

With attention masked at document boundaries, a sequence's cost is the sum of its segments' costs, each with a linear
and a quadratic term in the segment length. Unbalanced sequences leave devices waiting for the slowest one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmere.llm import arrays, frames
from tickmere.llm.bpe import ID_TYPE, Vocabulary
from tickmere.llm.transducer import encode_texts

_PIECE_SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, cost double"
_TOKENS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class CostModel:
    """The compute cost of a segment, in units of one token's pass through the dense layers.

    For ``n`` tokens, a transformer layer of width ``d`` spends about ``24 d^2 n`` operations on dense layers and
    ``4 d n^2`` on attention. The defaults use that ratio for a width of 768.
    """

    linear: float = 1.0
    quadratic: float = 1 / (6 * 768)

    def __call__(self, length: int | np.ndarray) -> float | np.ndarray:
        return self.linear * length + self.quadratic * length * length


def pack_sequences(
    sizes: list[int], capacity: int, cost_model: CostModel
) -> np.ndarray:
    """Pack documents into the fewest sequences, returning rows of (sequence, offset, document, start, length).

    The longest pending document is assigned to the lowest-cost sequence with enough free space. If there is none,
    the document is split to fill the sequence with the most free space, and the remainder is requeued.
    """
    pending = [(-size, doc_idx, 0) for doc_idx, size in enumerate(sizes) if size]
    heapq.heapify(pending)
    cost_heap = [
        (0.0, seq_idx, capacity) for seq_idx in range(-(-sum(sizes) // capacity))
    ]
    space_heap: list[tuple[int, float, int]] = []
    segments = []
    while pending:
        neg_size, doc_idx, start = heapq.heappop(pending)
        length = min(-neg_size, capacity)
        while space_heap and -space_heap[0][0] >= length:
            neg_free_space, seq_cost, seq_idx = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (seq_cost, seq_idx, -neg_free_space))
        while cost_heap and cost_heap[0][2] < length:
            seq_cost, seq_idx, free_space = heapq.heappop(cost_heap)
            heapq.heappush(space_heap, (-free_space, seq_cost, seq_idx))
        if cost_heap:
            seq_cost, seq_idx, free_space = heapq.heappop(cost_heap)
        else:
            neg_free_space, seq_cost, seq_idx = heapq.heappop(space_heap)
            length = free_space = -neg_free_space
        segments.append((seq_idx, capacity - free_space, doc_idx, start, length))
        if length < free_space:
            heapq.heappush(
                cost_heap, (seq_cost + cost_model(length), seq_idx, free_space - length)
            )
        if length < -neg_size:
            heapq.heappush(pending, (neg_size + length, doc_idx, start + length))
    return np.array(sorted(segments), np.int64).reshape(-1, 5)


def _iter_token_pools(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    end_id: int,
    pool_tokens: int,
) -> Iterator[list[tuple[pa.Array, np.ndarray, np.ndarray]]]:
    """Tokenize a partition's documents and yield their keys, token ids and sizes in pools of about ``pool_tokens``."""
    pool, pool_size = [], 0
    for batch in batches:
        ids, offsets = encode_texts(batch["text"], vocabulary)
        pool.append(
            (batch["key"], np.insert(ids, offsets[1:], end_id), np.diff(offsets) + 1)
        )
        # The per-document memory overhead of packing is roughly equivalent to 100 token ids.
        pool_size += len(ids) + 100 * len(batch)
        if pool_size >= pool_tokens:
            yield pool
            pool, pool_size = [], 0
    if pool:
        yield pool


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    end_id: int,
    cost_model: CostModel = CostModel(),
    key: str = "doc_id",
    text: str = "text",
    pool_tokens: int = 1 << 22,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and assign every token to exactly one segment of one sequence.

    Returns one row per segment: the key, ``start`` and ``length`` within the document's tokens, the token ``ids``
    (four little-endian bytes each), ``doc_tokens``, ``sequence_id``, the ``offset`` in that sequence, and ``cost``.

    Packing needs no shuffle, so hot keys or sources cannot cause skew. Each task packs its rows in pools of about
    ``pool_tokens``, leaving less than one sequence of padding per pool. A single task emits all of a sequence's
    segments, contiguously and in order, so a task retry replaces whole sequences. Sequence ids are unique but not
    consecutive, and depend on the input partitioning.

    Null or empty text is encoded as ``end_id`` alone. Every row is packed, including those with null or duplicate
    keys. Long texts fill whole sequences first, equal-length documents are assigned in read order, and cost ties go
    to the first sequence. An empty input returns no rows. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        base_sequence_id = TaskContext.get().partitionId() << 32
        for pool in _iter_token_pools(batches, vocabulary, end_id, pool_tokens):
            keys, ids, sizes = zip(*pool)
            keys = pa.concat_arrays(keys)
            ids = np.concatenate(ids)
            sizes = np.concatenate(sizes)
            segments = pack_sequences(sizes.tolist(), capacity, cost_model)
            doc_offsets = arrays.lengths_to_offsets(sizes)
            for chunk in arrays.chunk_slices(segments[:, -1], _TOKENS_PER_BATCH):
                seq_idx, offset, doc_idx, start, length = segments[chunk].T
                id_bytes = ids[
                    arrays.concat_ranges(doc_offsets[doc_idx] + start, length)
                ].view(np.uint8)
                packed_ids = arrays.binary_array(
                    id_bytes, arrays.lengths_to_offsets(length) * ID_TYPE.itemsize
                )
                position_cols = [base_sequence_id + seq_idx, offset]
                yield [
                    keys.take(doc_idx),
                    start,
                    length,
                    packed_ids,
                    sizes[doc_idx],
                    *position_cols,
                    cost_model(length),
                ]
            base_sequence_id += int(segments[-1, 0]) + 1

    partitioned_docs = frames.spread(docs)
    texts = partitioned_docs.select(
        F.col(key).alias("key"), frames.normalize_text_column(text).alias("text")
    )
    if partitioned_docs is not docs:
        # Row order after a shuffle is nondeterministic, so sort to make task retries build the same sequences.
        texts = texts.sortWithinPartitions("key", "text")
    return frames.map_text_batches(
        texts, pack_partition, f"key {texts.dtypes[0][1]}, {_PIECE_SCHEMA}"
    ).withColumnRenamed("key", key)


def assemble(
    segments: DataFrame, capacity: int, pad_id: int, key: str = "doc_id"
) -> DataFrame:
    """Aggregate the output of :func:`pack` into one row per training sequence.

    Returns ``sequence_id``, ``ids``, ``n_tokens`` (excluding padding), ``cost``, and the segments' ``keys`` and
    ``offsets``, which mark the attention boundaries. The ids are padded to ``capacity`` unless their count is a power
    of two, which is a batch shape of its own. A sequence has at most ``capacity`` segments, so there are no hot keys.
    """
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", F.col(key).alias("key"), "ids"))
    )
    totals = [F.sum("length").alias("n_tokens"), F.sum("cost").alias("cost")]
    sequences = segments.groupBy("sequence_id").agg(
        sorted_segments.alias("pieces"), *totals
    )

    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(
            F.lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length.cast("int")
        )
    )
    token_ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, segment: F.concat(acc, segment["ids"])
    )
    boundary_cols = [
        F.col("pieces.key").alias("keys"),
        F.col("pieces.offset").alias("offsets"),
    ]
    return sequences.select(
        "sequence_id",
        F.concat(token_ids, padding).alias("ids"),
        "n_tokens",
        "cost",
        *boundary_cols,
    )
