"""Test that packing places each token exactly once, with contiguous pieces, little padding and balanced costs."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import corpus
from tickmere.llm import frames, packing, queries
from tickmere.llm.bpe import ID_TYPE


def reference_pack_sequences(
    sizes: list[int], capacity: int, cost_model: packing.CostModel
) -> list[list[int]]:
    """Pack documents by brute force, scanning all sequences for each piece."""
    n_sequences = -(-sum(sizes) // capacity)
    used = [0] * n_sequences
    costs = [0.0] * n_sequences
    pieces = []
    pending = [(size, doc_index, 0) for doc_index, size in enumerate(sizes) if size]
    while pending:
        pending.sort(key=lambda item: (item[0], -item[1]))
        size, doc_index, start = pending.pop()
        length = min(size, capacity - min(used))
        target = min(
            (i for i in range(n_sequences) if used[i] + length <= capacity),
            key=costs.__getitem__,
        )
        pieces.append([target, used[target], doc_index, start, length])
        used[target] += length
        costs[target] += cost_model(length)
        if length < size:
            pending.append((size - length, doc_index, start + length))
    return sorted(pieces)


def sequence_lengths(pieces: list) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous and non-empty."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@given(st.lists(st.integers(0, 50), max_size=30), st.integers(1, 20))
def test_assigns_longest_document_to_lowest_cost_sequence_with_capacity(
    sizes, capacity
):
    cost_model = packing.CostModel(1, 0.5)
    assert packing.pack_sequences(
        sizes, capacity, cost_model
    ).tolist() == reference_pack_sequences(sizes, capacity, cost_model)


def test_quadratic_term_balances_attention_cost():
    rng = random.Random(0)
    true_cost = packing.CostModel(1, 0.05)
    sizes = [rng.randint(300, 400) for _ in range(50)] + [
        rng.randint(5, 200) for _ in range(900)
    ]

    def compute_cost_stddev(cost_model: packing.CostModel) -> float:
        pieces = packing.pack_sequences(sizes, 1024, cost_model)
        return np.bincount(pieces[:, 0], true_cost(pieces[:, -1])).std()

    assert compute_cost_stddev(true_cost) < compute_cost_stddev(packing.CostModel(1, 0))


def test_packs_all_tokens_of_edge_case_rows_across_pools(odd_docs, vocabulary, library):
    result = packing.pack(odd_docs, vocabulary, capacity=64, end_id=7, pool_tokens=10)
    pieces = result.collect()
    packed_tokens = Counter(
        (piece.doc_id, piece.doc_tokens, position, token_id)
        for piece in pieces
        for position, token_id in enumerate(
            np.frombuffer(piece.ids, ID_TYPE).tolist(), piece.start
        )
    )
    encoded = [
        (doc_id, [*library.encode(text or "", add_special_tokens=False).ids, 7])
        for doc_id, text in corpus.EDGE_CASE_ROWS
    ]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in encoded
        for entry in enumerate(ids)
    )
    assert max(sequence_lengths(pieces)) == 64
    assert "Exchange" not in corpus.get_executed_plan(result)


def test_packing_repartitioned_rows_is_independent_of_input_order(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(frames, "spread", lambda docs: docs.repartition(1))
    rows = [(doc_id, "one two three") for doc_id in range(20)]
    forward_df, reversed_df = (
        packing.pack(corpus.documents(spark, rows[::step]), vocabulary, 10, 0)
        for step in (1, -1)
    )
    assert forward_df.collect() == reversed_df.collect()


def test_empty_input_produces_no_pieces(no_docs, vocabulary):
    assert packing.pack(no_docs, vocabulary, 8, 0).collect() == []


def test_packing_job(spark, sample_dir, sample_rows, library):
    ids_by_doc = {
        doc_id: [*library.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in sample_rows
    }
    pieces = queries.packed_sequences(spark, sample_dir).collect()
    packed_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.start :][: piece.length], ID_TYPE)
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 1024 and 1024 * len(lengths) - sum(lengths) < 1024


def test_assemble_preserves_piece_order(odd_docs, no_docs, vocabulary):
    pieces = packing.pack(odd_docs, vocabulary, 1024, 0)
    expected = defaultdict(list)
    for piece in pieces.orderBy("offset").collect():
        expected[piece.sequence_id].append(piece)
    sequences = packing.assemble(pieces, 1024, 50256).collect()
    assert sorted(sequence.sequence_id for sequence in sequences) == sorted(expected)
    for sequence in sequences:
        expected_pieces = expected[sequence.sequence_id]
        assert sequence.ids[: sequence.n_tokens * ID_TYPE.itemsize] == b"".join(
            piece.ids for piece in expected_pieces
        )
        assert list(zip(sequence["keys"], sequence.offsets)) == [
            (piece.doc_id, piece.offset) for piece in expected_pieces
        ]
    assert (
        packing.assemble(packing.pack(no_docs, vocabulary, 1024, 0), 1024, 0).collect()
        == []
    )


@pytest.mark.parametrize(("words", "padding"), [(0, 0), (2, 5), (3, 0), (6, 1), (7, 0)])
def test_pads_sequences_unless_length_is_power_of_two(
    spark, vocabulary, library, words, padding
):
    text = " a" * words
    pieces = packing.pack(corpus.documents(spark, [(1, text)]), vocabulary, 8, 0)
    (sequence,) = packing.assemble(pieces, 8, 50256).collect()
    assert np.frombuffer(sequence.ids, ID_TYPE).tolist() == [
        *library.encode(text).ids,
        0,
        *[50256] * padding,
    ]
