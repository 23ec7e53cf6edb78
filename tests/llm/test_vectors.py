"""Tests for Hamming search and embedding near-duplicate detection against brute-force results."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm import corpus, plain
from tickmere.llm import embedding_dedup, hamming_search, queries
from tickmere.llm.hubs import Hubs
from tickmere.llm.product_grid import ProductGrid
from tickmere.session import create_local_df

CODE_SCHEMA = "vec_id long, bits binary"
VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize(
    ("rows", "width", "k"), [(5000, 8, 10), (3000, 1, 25), (700, 21, 1), (3, 4, 10)]
)
def test_multi_index_matches_brute_force(rows, width, k):
    rng = np.random.default_rng(0)
    codes, query_codes = (
        rng.integers(256, size=(count, width), dtype=np.uint8) for count in (rows, 60)
    )
    distances = np.bitwise_count(query_codes[:, None] ^ codes).sum(axis=2)
    nearest_indices, nearest_distances = hamming_search.MultiIndex(codes).nearest(
        query_codes, k
    )
    assert np.array_equal(
        nearest_indices, np.argsort(distances, axis=1, kind="stable")[:, :k]
    )
    assert np.array_equal(nearest_distances, np.sort(distances, axis=1)[:, :k])


def test_search_returns_exact_neighbours_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    edge_cases = [
        (None, b"\x00\x01"),
        (5, None),
        (6, b""),
        (7, b"\x01"),
        (7, b"\x01"),
        (8, b"\xff"),
    ]
    rows = edge_cases + [
        (vec_id, b"\x00\x00" if vec_id % 3 == 0 else rng.bytes(2))
        for vec_id in range(10, 600)
    ]
    query_rows = [*rows[:30], (9, b"no such length")]
    codes_df, query_df = (
        corpus.with_conflicting_columns(create_local_df(spark, data, CODE_SCHEMA))
        for data in (rows, query_rows)
    )

    def rank_neighbours(query_code: bytes) -> list[tuple]:
        candidates = (
            (vec_id, code)
            for vec_id, code in rows
            if code and len(code) == len(query_code)
        )
        differences = (
            (vec_id, int.from_bytes(query_code) ^ int.from_bytes(code))
            for vec_id, code in candidates
        )
        return sorted(
            (bits.bit_count(), vec_id is None, vec_id) for vec_id, bits in differences
        )

    expected = [
        (query_id, rank, vec_id, distance)
        for query_id, query_code in query_rows
        for rank, (distance, _, vec_id) in enumerate(
            rank_neighbours(query_code or b"")[:4], 1
        )
    ]
    assert_rows_equal(
        hamming_search.find_nearest_codes(
            codes_df, query_df, 4, code="bits", shard_rows=50, block_rows=7
        ),
        expected,
    )


def test_sign_codes(spark):
    vectors = [
        (1, [1.0, -1.0, 0.0, None, math.nan, math.inf, 2.0, -0.0, 3.0], 0),
        (2, [], 0),
        (3, None, 0),
    ]
    codes_df = create_local_df(spark, vectors, VECTOR_SCHEMA).select(
        hamming_search.sign_code("embedding")
    )
    assert_rows_equal(codes_df, [(bytes([0b10000110, 0b10000000]),), (None,), (None,)])


def test_nearest_embeddings_job_matches_sql(spark, larger_sample_dir):
    result_df = queries.nearest_embeddings(spark, larger_sample_dir)
    assert_matches_sql(result_df, queries.NEAREST_EMBEDDINGS_SQL, larger_sample_dir)


@pytest.mark.parametrize("margin", [0.0, 0.2, 100.0])
def test_grid_probes_cells_within_margin_in_distance_order(margin):
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(200, 9)))
    grid = replace(ProductGrid.fit(vectors, 6, 0.98, 0.9), margin=margin)
    centroids = np.array(
        [
            [*first, *second]
            for first in grid.codebooks[0]
            for second in grid.codebooks[1]
        ]
    )
    cells, counts = grid.visits(vectors)
    for vector, probed_cells in zip(vectors, np.split(cells, np.cumsum(counts))):
        distances = ((centroids - vector) ** 2).sum(axis=1)
        within_margin = distances <= distances.min() + margin
        assert probed_cells.tolist() == [
            cell for cell in np.argsort(distances) if within_margin[cell]
        ]


def test_dedup_meets_recall_target_without_false_positives(spark):
    rng = np.random.default_rng(0)
    centroids = l2_normalize(rng.normal(size=(500, 32)))
    cluster_ids = np.where(np.arange(2400) % 12 == 0, 0, rng.integers(500, size=2400))
    vectors = l2_normalize(
        centroids[cluster_ids] + rng.normal(scale=0.024, size=(2400, 32))
    )
    labels = rng.integers(2, size=2400)
    adjacency = (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)
    df = create_local_df(
        spark, zip(range(2400), (3 * vectors).tolist(), labels.tolist()), VECTOR_SCHEMA
    )

    result_df = embedding_dedup.find_near_duplicate_vectors(
        df, 0.98, group="label", cell_rows=16, tile_rows=40
    )
    _, degrees, component_ids, _ = np.array(sorted(result_df.collect())).T
    true_degrees = adjacency.sum(axis=1) - 1
    assert (degrees <= true_degrees).all()
    assert degrees[cluster_ids > 0].sum() / true_degrees[cluster_ids > 0].sum() >= 0.98

    components = plain.components(
        range(2400), lambda i, j, adj=adjacency.tolist(): adj[i][j]
    )
    assert all(
        min_id in components[vec_id] for vec_id, min_id in enumerate(component_ids)
    )
    assert (
        np.mean(
            [
                min_id == min(components[vec_id])
                for vec_id, min_id in enumerate(component_ids)
            ]
        )
        >= 0.98
    )
    sample_filter = F.col("vec_id") % 5 == 0
    recall = embedding_dedup.measure_recall(
        df, result_df, 0.98, sample_filter, group="label", tile_rows=300
    )
    assert recall == pytest.approx(degrees[::5].sum() / true_degrees[::5].sum())


def test_hub_members_form_clique_and_all_neighbours_probe_hub():
    angles = np.random.default_rng(0).uniform(0, 1.5, 1500)
    # The triangle inequality bounds are tight in 2D.
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    hubs = Hubs.find(vectors, 0.98, members=50)
    adjacency = vectors @ vectors.T >= 0.98
    row_indices, hub_ids, is_member = hubs.visits(vectors)
    assert len(hubs) > 2 and np.bincount(row_indices[is_member]).max() == 1
    for hub_id in range(len(hubs)):
        members = row_indices[is_member & (hub_ids == hub_id)]
        assert adjacency[np.ix_(members, members)].all()
        assert set(np.flatnonzero(adjacency[members].any(axis=0))) <= set(
            row_indices[hub_ids == hub_id]
        )


def test_large_dense_clusters_are_counted_exactly_without_pairwise_search(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    # Two partially connected clusters, a sparse chain extending from both, and an isolated cluster.
    spans = [(-0.03, 0.03, 400), (0.2, 0.3, 300), (-0.5, 0.8, 60), (2, 2.01, 240)]
    angles = np.concatenate([rng.uniform(*span) for span in spans])[
        rng.integers(1000, size=1200)
    ]
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    labels = rng.integers(2, size=1200)
    adjacency = (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)
    rows = [
        *zip(range(1200), vectors.tolist(), labels.tolist()),
        (1200, [1.0, 0.0, 0.0], 0),
    ]
    search_inputs = []
    search = embedding_dedup.search_in_tiles
    monkeypatch.setattr(
        embedding_dedup,
        "search_in_tiles",
        lambda *args: search_inputs.append(args[0]) or search(*args),
    )

    df = create_local_df(spark, rows, VECTOR_SCHEMA)
    result_df = embedding_dedup.find_near_duplicate_vectors(
        df, 0.98, group="label", cell_rows=60, tile_rows=50
    )
    components = plain.components(
        range(1200), lambda i, j, adj=adjacency.tolist(): adj[i][j]
    )
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    expected = [
        (i, degrees[i], min(components[i]), i == min(components[i]))
        for i in range(1200)
    ]
    assert_rows_equal(result_df, [*expected, (1200, 0, 1200, True)])
    assert search_inputs[0].filter("asks AND vector[0] < 0").count() == 0


def test_dedup_handles_edge_case_vectors(spark):
    base, near, far = ([math.cos(angle), math.sin(angle)] for angle in (0, 0.01, 0.3))
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    singletons = invalid_vectors * 2 + [far, [1.0, 0.0, 0.0], [1.0]]
    rows = [(20 + i, vector, 0) for i, vector in enumerate(singletons)] + [
        (7, base, None),
        (8, base, None),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (2, base, 0),
        (2, base, 0),
        (3, [1e300, 0.0], 0),
        (None, near, 0),
        (1, base, 1),
        (None, base, 2),
    ]
    expected += [
        (2, 3, 2, True),
        (2, 3, 2, True),
        (3, 3, 2, False),
        (None, 3, 2, False),
        (1, 0, 1, True),
    ]
    df = corpus.with_conflicting_columns(create_local_df(spark, rows, VECTOR_SCHEMA))
    result_df = embedding_dedup.find_near_duplicate_vectors(df, 0.98, group="label")
    assert_rows_equal(result_df, [*expected, (None, 0, None, False)])


def test_empty_input_returns_no_rows(spark):
    codes_df = create_local_df(spark, [], CODE_SCHEMA)
    assert (
        hamming_search.find_nearest_codes(codes_df, codes_df, 3, code="bits").collect()
        == []
    )
    assert (
        embedding_dedup.find_near_duplicate_vectors(
            create_local_df(spark, [], VECTOR_SCHEMA), 0.98
        ).collect()
        == []
    )


def test_embedding_groups_job_matches_brute_force(spark, sample_dir):
    rows = queries.read_table(spark, sample_dir, "embeddings").collect()
    vectors = l2_normalize(np.array([row.embedding for row in rows]))
    labels = np.array([row.label for row in rows])
    adjacency = (vectors @ vectors.T >= 0.98) & (labels[:, None] == labels)
    components = plain.components(range(len(rows)), lambda i, j: adjacency[i, j])
    component_ids = [
        min(rows[j].vec_id for j in components[i]) for i in range(len(rows))
    ]
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    expected = [
        (row.vec_id, degree, min_id, min_id == row.vec_id)
        for row, degree, min_id in zip(rows, degrees, component_ids)
    ]
    assert_rows_equal(queries.embedding_groups(spark, sample_dir), expected)
