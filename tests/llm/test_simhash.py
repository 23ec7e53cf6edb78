"""Test SimHash fingerprints, vantage-point search and connected components against brute-force references."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm import corpus, plain
from tickmere.llm import queries, simhash, vantage
from tickmere.llm.components import connected_components
from tickmere.session import create_isolated_session, create_local_df


def clustered_fingerprints(count: int) -> np.ndarray:
    """Generate fingerprints by random walks with steps within and beyond the radius, so most edges are bridges."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 4, 4, 4, 5]))
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ mask
            if rng.random() < 0.7
            else rng.getrandbits(64)
        )
    return np.unique(np.array(fingerprints, np.uint64))


def group_by_root(roots) -> set[frozenset]:
    groups = defaultdict(set)
    for node, root in roots.select("node", "root").collect():
        groups[root].add(node)
    return set(map(frozenset, groups.values()))


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_vp_tree_radius_search_matches_brute_force(radius):
    fingerprints = clustered_fingerprints(2000)
    indexed = fingerprints[:1500]
    probes = fingerprints[700:]
    pairs = sorted(
        pair
        for left, right in vantage.find_pairs_within_radius(indexed, probes, radius)
        for pair in zip(left, right)
    )
    assert pairs == sorted(
        zip(*np.nonzero(np.bitwise_count(indexed[:, None] ^ probes) <= radius))
    )


def test_overlapping_shards_preserve_connectivity(spark):
    dense_cluster = {
        0xABCDEF << 30 ^ 1 << i ^ 1 << j for i in range(13) for j in range(13)
    }
    nodes = list({*clustered_fingerprints(900).view(np.int64).tolist(), *dense_cluster})
    edges = vantage.build_spanning_links(
        create_local_df(spark, zip(nodes), "node long"), radius=4, shard_rows=40
    )
    expected = plain.components(nodes, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 4)
    assert group_by_root(connected_components(edges)) == {
        group for group in expected.values() if len(group) > 1
    }


def test_large_cluster_skips_queries_and_keeps_outliers_connected(spark, monkeypatch):
    dense_cluster = [0x5A5A5A << 32 | low_bits for low_bits in range(1024)]
    rng = random.Random(1)
    # Flipping four bits leaves an edge to exactly one fingerprint in the cluster; flipping five leaves none.
    masks = [
        sum(1 << bit for bit in rng.sample(range(10, 63), n_bits))
        for n_bits in [4, 5] * 150
    ]
    nodes = list(
        {*dense_cluster, *(rng.choice(dense_cluster) ^ mask for mask in masks)}
    )
    search_inputs = []
    original_search = vantage.search_in_tiles
    monkeypatch.setattr(
        vantage,
        "search_in_tiles",
        lambda df, *args: search_inputs.append(df) or original_search(df, *args),
    )

    edges = vantage.build_spanning_links(
        create_local_df(spark, zip(nodes), "node long"), radius=4, shard_rows=120
    )
    expected = plain.components(nodes, lambda a, b: (a ^ b).bit_count() <= 4)
    assert group_by_root(connected_components(edges)) == {
        group for group in expected.values() if len(group) > 1
    }
    # The cluster's fingerprints share four of the five segments, so they form the non-querying core of four trees.
    assert search_inputs[0].filter(
        F.col("node").between(dense_cluster[0], dense_cluster[-1]) & ~F.col("asks")
    ).count() == 4 * len(dense_cluster)


def test_contraction_alone_resolves_chain_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(40)]
        + [(node, 900) for node in range(100, 150)]
        + [(7, 7), (-5, -6)]
    )
    roots = connected_components(
        create_local_df(spark, edges, "node long, other long"), remainder_links=0
    )
    assert group_by_root(roots) == {
        frozenset(range(41)),
        frozenset([*range(100, 150), 900]),
        frozenset([-5, -6]),
    }


def test_edge_case_groups_match_reference(odd_docs):
    result = simhash.find_near_duplicate_groups(odd_docs, 4, 4).collect()
    assert_rows_equal(
        [(doc_id, fp % 2**64, min_id) for doc_id, fp, min_id in result],
        plain.simhash_groups(corpus.EDGE_CASE_ROWS),
    )


def test_deduplication_keeps_one_row_per_group(odd_docs):
    deduplicated_df = simhash.drop_near_duplicates(odd_docs, 4, 4)
    expected = [
        corpus.EDGE_CASE_ROWS[i] for i in (0, 3, 4, 5, 7, 8, 9, 10, 13, 15, 16, 17)
    ]
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)
    assert deduplicated_df.columns == odd_docs.columns
    corpus.assert_keeps_other_columns(deduplicated_df, odd_docs, [])


def test_deduplication_shuffles_texts_once(spark):
    docs = corpus.documents(
        create_isolated_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
        [(1, "a"), (2, "b")],
    )
    assert (
        corpus.get_executed_plan(simhash.drop_near_duplicates(docs, 4, 4)).count(
            "Exchange hashpartitioning"
        )
        == 2
    )


def test_empty_input_produces_no_groups(no_docs):
    assert simhash.find_near_duplicate_groups(no_docs, 4, 4).collect() == []


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    fingerprinted_df = simhash.with_fingerprint(
        corpus.documents(spark, [(1, " Two\tÉ ")]), 4
    )
    assert (
        fingerprinted_df.filter(
            F.col("fingerprint") == F.xxhash64(F.lit("two É"))
        ).count()
        == 1
    )


def test_simhash_job(spark, sample_dir, sample_rows):
    expected = [
        (doc_id, f"{fp:016x}", min_id)
        for doc_id, fp, min_id in plain.simhash_groups(sample_rows)
    ]
    assert_rows_equal(queries.simhash_groups(spark, sample_dir), expected)
