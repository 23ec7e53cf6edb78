"""Test encoding, decoding and token counting against the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal
from tests.llm import corpus
from tickmere.llm import frames, queries, token_counts, transducer
from tickmere.llm.bpe import ID_TYPE, Vocabulary, compute_lookahead_bytes
from tickmere.session import create_local_df

EDGE_CASE_FRAGMENTS = [
    *"'stdm a1!\n\t",
    "re",
    "ll",
    "ve",
    "  ",
    "é",
    " ",
    " ",
    "\x1c",
    "\x85",
    "٣",
    "東",
    "🙂",
    "<|endoftext|>",
]
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=40
).map("".join)


def reference_token_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def packed(ids: list[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


def encode_in_blocks(
    vocabulary: Vocabulary, data: bytes, block_size: int
) -> tuple[list[int], int]:
    """Encode ``data`` block by block, returning the token ids and the encoder's peak buffer size in bytes."""
    encoder = transducer.StreamEncoder(vocabulary)
    ids = []
    max_buffered = 0
    for start in range(0, len(data), block_size):
        ids += encoder.feed(data[start : start + block_size])[0].tolist()
        max_buffered = max(max_buffered, len(encoder.pending))
    return ids + encoder.finish().tolist(), max_buffered


@settings(max_examples=200, deadline=None)
@given(st.lists(edge_case_texts, min_size=1, max_size=6))
def test_batch_encoding_matches_reference(vocabulary, library, texts):
    ids, offsets = transducer.encode_texts(pa.array(texts), vocabulary)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(library, text) for text in texts
    ]
    assert transducer.decode_texts(ids, offsets, vocabulary) == texts


@settings(max_examples=60, deadline=None)
@given(edge_case_texts, st.integers(1, 9))
def test_block_boundaries_do_not_change_token_ids(
    vocabulary, library, text, block_size
):
    assert encode_in_blocks(vocabulary, (text * 2).encode(), block_size)[
        0
    ] == reference_token_ids(library, text * 2)


@pytest.mark.parametrize(
    "alphabet", ["a", "ethnrs", "01", " ", " \n", "-=*'", "東京の", "  "]
)
def test_streams_long_word_with_bounded_buffer(vocabulary, library, alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=6000)) + "'s end"
    ids, max_buffered = encode_in_blocks(vocabulary, text.encode(), 331)
    assert ids == reference_token_ids(library, text)
    assert max_buffered <= vocabulary.lookahead + 200 < 2000


@pytest.mark.parametrize("alphabet", ["a", "ethnrs"])
def test_chunked_merge_of_long_word_matches_reference(vocabulary, library, alphabet):
    word = "".join(random.Random(0).choices(alphabet, k=100_001))
    assert vocabulary.merge(pa.array([word]))[0].tolist() == reference_token_ids(
        library, word
    )


def test_lookahead_covers_merge_chain_that_depends_on_last_byte():
    letters = [
        bytes([letter])
        for letter in b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXY"
    ]
    merges = list(itertools.pairwise(letters))[::-1]
    tokens = [bytes([byte]) for byte in range(256)] + [
        left + right for left, right in merges
    ]
    chain_vocab = Vocabulary(
        {token: token_id for token_id, token in enumerate(tokens)}, merges, {}
    )
    word = b"".join(letters)
    assert compute_lookahead_bytes(merges) == len(word) - 1
    assert (
        chain_vocab.merge(pa.array([word]))[0][0]
        != chain_vocab.merge(pa.array([word[:-1]]))[0][0]
    )
    assert (
        encode_in_blocks(chain_vocab, word * 4, 1)[0]
        == chain_vocab.merge(pa.array([word * 4]))[0].tolist()
    )


def test_text_longer_than_block_size_is_fully_encoded(vocabulary, library, monkeypatch):
    monkeypatch.setattr(frames, "PORTION_BYTES", 100)
    monkeypatch.setattr(transducer, "_DECODED_IDS_AT_ONCE", 7)
    texts = ["", "x" * 100, "", corpus.random_text(1, 300), "🙂" * 50, ""]
    ids, offsets = transducer.encode_texts(pa.array(texts), vocabulary)
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(library, text) for text in texts
    ]
    assert transducer.decode_texts(ids, offsets, vocabulary) == texts


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(90, 260) | st.integers(0, 50_300), max_size=20))
def test_stream_decoding_of_arbitrary_ids_matches_reference(vocabulary, library, ids):
    decoder = transducer.StreamDecoder(vocabulary)
    text = (
        "".join(decoder.feed(np.array([token_id], ID_TYPE))[0] for token_id in ids)
        + decoder.finish()
    )
    assert text == library.decode(ids, skip_special_tokens=False)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_edge_case_rows_round_trip(odd_docs, vocabulary, library):
    result = transducer.decode(transducer.encode(odd_docs, vocabulary), vocabulary)
    expected = [
        (doc_id, packed(reference_token_ids(library, text)), text or "")
        for doc_id, text in corpus.EDGE_CASE_ROWS
    ]
    assert_rows_equal(result.select("doc_id", "ids", "decoded"), expected)
    corpus.assert_keeps_other_columns(result, odd_docs, ["ids", "n_tokens", "decoded"])


def test_decodes_null_and_truncated_ids(spark, vocabulary):
    encoded_df = create_local_df(
        spark, [(None,), (packed([64]) + b"\x01",)], "ids binary"
    )
    assert_rows_equal(
        transducer.decode(encoded_df, vocabulary).select("decoded"), [("",), ("a",)]
    )


@pytest.mark.parametrize("bits", [2, 18])
def test_token_counts_are_exact_regardless_of_cache_size(
    odd_docs, vocabulary, library, bits
):
    cache = token_counts.build_frequent_pretoken_cache(odd_docs, vocabulary, bits=bits)
    assert cache.get(
        cache.keys_of(pa.array([" ha", " unseen", "x" * 5000]))
    ).tolist() == [1, 0, 0]
    result = token_counts.count_tokens(odd_docs, vocabulary, frequent=cache)
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(library, text)))
        for doc_id, text in corpus.EDGE_CASE_ROWS
    ]
    assert_rows_equal(result.select("doc_id", "n_bytes", "n_tokens"), expected)
    assert "Exchange" not in corpus.get_executed_plan(result)
    corpus.assert_keeps_other_columns(result, odd_docs, ["n_bytes", "n_tokens"])


def test_handles_empty_input_and_null_text(spark, no_docs, vocabulary):
    assert token_counts.count_tokens(no_docs, vocabulary).collect() == []
    assert transducer.round_trip(no_docs, vocabulary).collect() == []
    null_text_df = corpus.documents(spark, [(1, None)])
    assert_rows_equal(
        token_counts.count_tokens(null_text_df, vocabulary), [(1, None, 0, 0)]
    )
    assert_rows_equal(
        transducer.round_trip(null_text_df, vocabulary), [(1, None, b"", 0, "")]
    )


def test_round_trip_and_count_jobs(spark, sample_dir, sample_rows, library):
    encoded = [
        (doc_id, text.encode(), reference_token_ids(library, text))
        for doc_id, text in sample_rows
    ]
    expected_digests = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(packed(ids)).hexdigest(),
            hashlib.sha256(data).hexdigest(),
        )
        for doc_id, data, ids in encoded
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, sample_dir), expected_digests)
    expected_counts = [
        (doc_id, len(data), len(ids), len(ids) > 512) for doc_id, data, ids in encoded
    ]
    assert_rows_equal(queries.document_token_counts(spark, sample_dir), expected_counts)
