"""Test sharding by extendible hashing against a recursive reference implementation."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm import corpus
from tickmere.llm import queries, sharding


def reference_shards(
    rows: list[tuple], max_bytes: int, shard_id: int = 1, depth: int = 0
) -> list[tuple]:
    """Recursively split (key, hash, byte count) rows, returning (key, shard id, shard depth, shard bytes) for each."""
    total_bytes = sum(row[2] for row in rows)
    if total_bytes <= max_bytes or len(rows) == 1:
        return [(row[0], shard_id, depth, total_bytes) for row in rows]
    buckets = (
        [row for row in rows if row[1] >> 63 - depth & 1 == bit] for bit in (0, 1)
    )
    return [
        entry
        for bit, bucket in enumerate(buckets)
        for entry in reference_shards(bucket, max_bytes, 2 * shard_id + bit, depth + 1)
    ]


@pytest.mark.parametrize("limit", [10**9, 20_000, 150])
def test_splits_only_oversized_buckets(spark, limit):
    docs = corpus.documents(
        spark,
        [(doc_id, corpus.random_text(doc_id, doc_id % 25)) for doc_id in range(3000)],
    )
    hashed = docs.select(
        "doc_id", F.xxhash64("doc_id", "text"), F.octet_length("text")
    ).collect()
    sharded_df = sharding.assign_shards(docs, limit)
    assert_rows_equal(
        sharded_df.select("doc_id", "shard_id", "shard_depth", "shard_bytes"),
        reference_shards(hashed, limit),
    )
    assert not any(
        operator in corpus.get_executed_plan(sharded_df)
        for operator in ("Python", "Arrow", "Exchange hashpartitioning")
    )


def test_shard_files_respect_size_limit_with_edge_case_and_duplicate_rows(
    spark, tmp_path
):
    rows = corpus.EDGE_CASE_ROWS + [(None, "the same again")] * 600
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    sharded_df = sharding.assign_shards(docs, 1000)
    written_df = sharding.write_shards(sharded_df, str(tmp_path))
    assert_rows_equal(written_df.select("doc_id", "text"), rows)
    corpus.assert_keeps_other_columns(
        written_df, docs, ["n_bytes", "shard_id", "shard_depth", "shard_bytes"]
    )

    sizes_by_file = defaultdict(list)
    for row in written_df.select(
        "_metadata.file_path", "shard_id", "shard_bytes", "text"
    ).collect():
        sizes_by_file[row[:3]].append(len((row.text or "").encode()))
    assert len(sizes_by_file) == len({shard_id for _, shard_id, _ in sizes_by_file})
    assert all(
        sum(sizes) == total and (total <= 1000 or len(sizes) == 1)
        for (*_, total), sizes in sizes_by_file.items()
    )
    with pytest.raises(FileExistsError):
        sharding.write_shards(sharded_df, str(tmp_path))


def test_empty_input_produces_no_shards(no_docs, tmp_path):
    assert (
        sharding.write_shards(
            sharding.assign_shards(no_docs, 10), str(tmp_path)
        ).collect()
        == []
    )


def test_sharding_job(spark, larger_sample_dir):
    docs = queries.read_table(spark, larger_sample_dir, "documents")
    hashed = docs.select(
        "doc_id", F.xxhash64("doc_id", "text"), F.octet_length("text")
    ).collect()
    result = queries.document_shards(spark, larger_sample_dir)
    assert_rows_equal(
        result.drop("n_bytes"), reference_shards(hashed, queries.SHARD_BYTES)
    )
