"""Test the FM-index and substring deduplication against brute-force references."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm import corpus, plain
from tickmere.llm import queries, substrings
from tickmere.llm.fm_index import FmIndex


def passages(max_symbol: int) -> st.SearchStrategy[bytes]:
    passage = st.lists(st.integers(1, max_symbol), max_size=90).map(
        lambda symbols: bytes([*symbols, 0])
    )
    return st.lists(passage, min_size=1, max_size=6).map(b"".join)


@settings(max_examples=200, deadline=None)
@given(
    passages(3),
    passages(5),
    st.integers(1, 8),
    st.integers(1, 2),
    st.sampled_from([1, 40]),
)
def test_matching_statistics_returns_longest_matches(
    text, stream, depth, min_occurrences, n_copies
):
    text, stream = text * n_copies, stream + text

    def has_enough_matches(pattern: bytes) -> bool:
        first = text.find(pattern)
        return (
            0 not in pattern
            and first >= 0
            and (min_occurrences == 1 or text.find(pattern, first + 1) >= 0)
        )

    index = FmIndex(np.frombuffer(text, np.uint8), depth)
    lengths, rows = index.matching_statistics(
        np.frombuffer(stream, np.uint8), min_occurrences
    )
    sizes = range(1, depth + 1)
    assert lengths.tolist() == [
        sum(has_enough_matches(stream[i : i + size]) for size in sizes)
        for i in range(len(stream))
    ]
    if min_occurrences == 2:
        full_matches = np.flatnonzero(lengths == depth)
        assert index.earliest(rows[full_matches]).tolist() == [
            text.find(stream[i : i + depth]) for i in full_matches
        ]


def make_overlapping_texts() -> list[tuple[int, str]]:
    """Generate texts that mix random words with excerpts of a shared passage, with lengths around the window size."""
    rng = random.Random(0)
    shared_words = corpus.random_text(99, 70).split()

    def sample_excerpt() -> str:
        start = rng.randrange(50)
        return rng.choice([" ", "\n", "  "]).join(
            shared_words[start : start + rng.choice([6, 19, 20, 21, 45])]
        )

    return [
        (
            doc_id,
            "\t".join(
                (
                    sample_excerpt()
                    if rng.random() < 0.6
                    else corpus.random_text(doc_id * 9 + part, 7)
                )
                for part in range(4)
            ),
        )
        for doc_id in rng.sample(range(100, 1000), 80)
    ]


@pytest.mark.parametrize(("window", "crowd"), [(20, 10_000), (20, 8), (1, 30)])
def test_finds_repeats_across_shards_and_hot_keys(spark, window, crowd):
    docs = corpus.with_conflicting_columns(
        corpus.documents(spark, corpus.EDGE_CASE_ROWS + make_overlapping_texts())
    )
    result = substrings.remove_repeated_substrings(
        docs, window, shard_words=1500, crowd=crowd
    )
    rows = result.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text")).collect()
    distinct_docs = list(dict.fromkeys((row.doc_id, row.text) for row in rows))
    removed_by_doc = dict(
        zip(
            distinct_docs,
            plain.find_repeated_word_indices(
                [text for _, text in distinct_docs], window
            ),
        )
    )
    assert len(rows) == docs.count()
    for row in rows:
        words, removed_indices = (
            plain.words_of(row.text),
            removed_by_doc[row.doc_id, row.text],
        )
        assert (row.n_words, row.n_removed) == (len(words), len(removed_indices))
        assert [i for span in row.removed_spans for i in range(*span)] == sorted(
            removed_indices
        )
        assert plain.words_of(row.kept_text) == [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        assert removed_indices or row.kept_text == (row.text or "")
    corpus.assert_keeps_other_columns(
        result, docs, ["kept_text", "n_words", "n_removed", "removed_spans"]
    )


def test_deduplication_preserves_whitespace_and_drops_fully_duplicated_texts(spark):
    rows = [
        (1, "a b c"),
        (2, "x\ny a b\tc\n\nz "),
        (3, "a b c\nrest"),
        (4, "first a b c"),
        (5, " a b  c "),
        (6, None),
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows)).withColumn(
        "n_chars", F.lit(99)
    )
    deduplicated_df = substrings.deduplicate_substrings(docs, 3, length="n_chars")
    expected = [
        (1, "a b c", 99),
        (2, "x\ny\n\nz ", 7),
        (3, "rest", 4),
        (4, "first", 5),
        (6, None, 99),
    ]
    assert_rows_equal(deduplicated_df.select("doc_id", "text", "n_chars"), expected)
    assert deduplicated_df.dtypes == docs.dtypes
    corpus.assert_keeps_other_columns(deduplicated_df, docs, [])


def test_empty_input_produces_no_repeats(no_docs):
    assert substrings.remove_repeated_substrings(no_docs, 20).collect() == []


def test_substring_job(spark, sample_dir):
    assert_matches_sql(
        queries.repeated_substrings(spark, sample_dir),
        queries.REPEATED_SUBSTRINGS_SQL,
        sample_dir,
    )
