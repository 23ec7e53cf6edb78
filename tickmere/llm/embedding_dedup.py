"""Near-duplicate vector detection using an inverted multi-index, with every match verified in double precision.

Exact duplicates are collapsed into one weighted node. Each node is indexed in its :class:`ProductGrid` cell and
probes the nearest cells. A cell emits link counts and a spanning forest rather than matching pairs, so output size
stays linear even if a third of all vectors are near-duplicates of one vector. To keep compute linear too, each
large, dense cluster gets a dedicated cell outside the grid (see :class:`Hubs`), whose members are counted instead
of compared pairwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmere.llm import arrays, frames
from tickmere.llm.components import UnionFind, min_per_component
from tickmere.llm.hubs import Hubs
from tickmere.llm.product_grid import ProductGrid
from tickmere.llm.tiles import search_in_tiles
from tickmere.storage import materialize

_SAMPLE_ROWS_PER_CENTRE = 8
_COSINES_AT_ONCE = 1 << 20


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize equal-length vectors into matrix rows, scaling first so squaring extreme values cannot overflow."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _iter_similarity_masks(
    stored: pa.RecordBatch, queries: pa.RecordBatch, threshold: float
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield bounded query slices, each with a query-by-stored mask of cosine similarity >= ``threshold``."""
    if len(stored) and len(queries):
        stored_vectors = _normalize_vectors(stored["vector"])
        query_vectors = _normalize_vectors(queries["vector"])
        for chunk in arrays.chunk_slices(
            np.full(len(query_vectors), len(stored_vectors)), _COSINES_AT_ONCE
        ):
            yield chunk, query_vectors[chunk] @ stored_vectors.T >= threshold


def _as_nodes(rows: DataFrame, key: str, vector: str, group: str | None) -> DataFrame:
    """Select the key, vector, ``family`` and ``node``: a 128-bit hash of the last two, or null for invalid rows."""
    values = F.col(vector)
    label = F.col(group) if group else F.lit(0)
    is_finite = F.forall(
        values, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = (
        label.isNotNull() & is_finite & F.exists(values, lambda value: value != 0)
    )
    node = F.unhex(
        F.concat(
            *(
                F.lpad(F.hex(F.xxhash64(F.lit(seed), label, values)), 16, "0")
                for seed in (1, 2)
            )
        )
    )
    family = F.struct(label.alias("label"), F.size(values).alias("length"))
    return rows.select(F.col(key), values, family, F.when(is_valid, node)).toDF(
        "key", "vector", "family", "node"
    )


def _fit_index(
    nodes: DataFrame,
    threshold: float,
    target_recall: float,
    cell_rows: int,
    sample_values: int,
) -> tuple[ProductGrid, Hubs] | tuple[None, None]:
    num_nodes, dim = nodes.agg(
        F.count("*"), F.mode("family.length", deterministic=True)
    ).first()
    if not num_nodes:
        return None, None
    max_samples = max(1, sample_values // dim)
    # Node ids are hashes, so the smallest ones form a random sample. The upper bound lets the scan skip the rest.
    max_hash = (
        min(
            2**32 - 1, math.ceil(2**32 * (2 * max_samples + 100) / num_nodes)
        ).to_bytes(4)
        + b"\xff" * 12
    )
    candidates = nodes.filter(
        (F.col("node") <= F.lit(max_hash)) & (F.col("family.length") == dim)
    ).orderBy("node")
    sample = _normalize_vectors(
        candidates.select("vector")
        .limit(max_samples)
        .toArrow()["vector"]
        .combine_chunks()
    )
    samples_per_cell = cell_rows * len(sample) / num_nodes
    hubs = Hubs.find(sample, threshold, samples_per_cell)
    # Replace each hub's members with its direction so that a dense cluster does not attract many centroids.
    train = np.concatenate([sample[hubs.outsiders(sample)], hubs.directions])
    num_centroids = min(
        math.ceil(math.sqrt(len(train) / samples_per_cell)),
        len(train) // _SAMPLE_ROWS_PER_CENTRE,
    )
    return ProductGrid.fit(train, max(num_centroids, 2), threshold, target_recall), hubs


def _get_probe_cells(vectors: np.ndarray, grid: ProductGrid, hubs: Hubs) -> pa.Array:
    """Return the cells to probe for each unit vector, home cell first. Hub cells have negative ids."""
    non_hub_rows, (rows, hub_ids, is_member) = hubs.outsiders(vectors), hubs.visits(
        vectors
    )
    probes = [
        (rows[is_member], ~hub_ids[is_member]),
        (rows[~is_member], ~hub_ids[~is_member]),
    ]
    if len(non_hub_rows):
        cells, counts = grid.visits(vectors[non_hub_rows])
        probes.insert(0, (np.repeat(non_hub_rows, counts), cells))
    rows, cells = map(np.concatenate, zip(*probes))
    offsets = pa.array(arrays.lengths_to_offsets(np.bincount(rows)), pa.int32())
    return pa.ListArray.from_arrays(offsets, cells[np.argsort(rows, kind="stable")])


def _with_probe_cells(
    nodes: DataFrame, grid: ProductGrid | None, hubs: Hubs | None
) -> DataFrame:
    """Add a ``cells`` column listing the cells each node probes, home cell first."""
    frames.ship_library(nodes.sparkSession)

    def assign_cells(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        cell_lists = [
            _get_probe_cells(
                _normalize_vectors(vectors.filter(dims == dim)), grid, hubs
            )
            for dim in np.unique(dims)
        ]
        return pa.concat_arrays(cell_lists).take(
            np.argsort(np.argsort(dims, kind="stable"))
        )

    return nodes.withColumn(
        "cells", F.arrow_udf(assign_cells, "array<long>").asNondeterministic()("vector")
    )


def _link_cell(
    stored: pa.RecordBatch, queries: pa.RecordBatch, threshold: float
) -> list:
    """Return each node matched in this cell, its spanning forest root and the total weight of its matches."""
    combined = pa.concat_batches([stored, queries])
    _, first_row, node_ids = np.unique(
        pc.rank(combined["node"], tiebreaker="dense"),
        return_index=True,
        return_inverse=True,
    )
    weights = combined["weight"].to_numpy()[first_row].astype(np.float64)
    link_counts = np.zeros(len(first_row))
    forest = UnionFind(len(first_row))

    home_cells, home_indices = np.unique(
        pc.list_element(queries["cells"], 0), return_inverse=True
    )
    probe_indices = (
        pc.index_in(stored["cells"].flatten(), pa.array(home_cells))
        .fill_null(-1)
        .to_numpy()
    )
    probed_by_stored = np.zeros((len(home_cells) + 1, len(stored)), bool)
    probed_by_stored[
        probe_indices, arrays.owners(stored["cells"].value_lengths().to_numpy())
    ] = True

    stored_ids, query_ids = np.split(node_ids, [len(stored)])
    for chunk, is_match in _iter_similarity_masks(stored, queries, threshold):
        # Nodes that probe each other's cells are compared twice. Count the pair only when the smaller id is the query.
        is_match &= (query_ids[chunk, None] < stored_ids) | ~probed_by_stored[
            home_indices[chunk]
        ]
        link_counts[query_ids[chunk]] += is_match @ weights[stored_ids]
        link_counts[stored_ids] += weights[query_ids[chunk]] @ is_match
        forest.link_matrix(query_ids[chunk], stored_ids, is_match)
    matched = np.flatnonzero(link_counts)
    return [
        combined["node"].take(first_row[matched]),
        combined["node"].take(first_row[forest.roots[matched]]),
        link_counts[matched],
    ]


def _link_hub_members(nodes: DataFrame) -> DataFrame:
    """Link the members of each hub within a family, returning the same columns as :func:`_link_cell`."""
    members = nodes.select(
        "family", F.col("cells")[0].alias("home"), "node", "weight"
    ).filter("home < 0")
    totals = members.groupBy("family", "home").agg(
        F.min("node").alias("other"), F.sum("weight").alias("total")
    )
    link_count = (F.col("total") - F.col("weight")).alias("linked")
    return members.join(materialize(totals), ["family", "home"]).select(
        "node", "other", link_count
    )


def find_near_duplicate_vectors(
    rows: DataFrame,
    threshold: float,
    key: str = "vec_id",
    vector: str = "embedding",
    group: str | None = None,
    target_recall: float = 0.99,
    cell_rows: int = 256,
    sample_values: int = 1 << 22,
    tile_rows: int = 2048,
) -> DataFrame:
    """Cluster near-duplicate vectors by cosine similarity.

    Return each row's key, ``n_links`` (the number of other rows it matches), ``component_id`` (the minimum key in
    its connected component) and ``kept``.

    Rows match only within the same non-null ``group`` value, and never below ``threshold``. Recall is about
    ``target_recall`` for pairs exactly at the threshold and higher for more similar pairs; use
    :func:`measure_recall` to check a result. Every row is indexed. Only the codebooks, margin and hubs are fitted
    on a sample, which has at most ``sample_values`` vector elements. The grid has about one cell per ``cell_rows``
    vectors.

    Null, empty and zero vectors never match, nor do vectors with a null or non-finite element or vectors of
    different lengths. Duplicate rows match each other. ``component_id`` is null only if every key in the component
    is null. ``kept`` is true where the key equals ``component_id``, so it is always false for null keys.
    Empty input returns no rows, and other columns are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("the cosine must lie between 0 and 1")
    hashed_rows = _as_nodes(rows, key, vector, group)
    grouped = hashed_rows.filter("node IS NOT NULL").groupBy("node", "family", "vector")
    nodes = materialize(
        grouped.agg(F.count("*").alias("weight"), F.min("key").alias("first"))
    )

    grid, hubs = _fit_index(nodes, threshold, target_recall, cell_rows, sample_values)
    probes = materialize(_with_probe_cells(nodes.drop("first"), grid, hubs))
    is_home_cell = F.col("pos") == 0
    search_cols = {
        "cell": F.struct("family", "col"),
        "stored": is_home_cell,
        "asks": ~is_home_cell | (F.col("col") >= 0),
    }
    cell_links = search_in_tiles(
        probes.select("*", F.posexplode("cells"))
        .withColumns(search_cols)
        .drop("family", "pos", "col"),
        lambda stored, queries: _link_cell(stored, queries, threshold),
        "node binary, other binary, linked long",
        tile_rows,
        tile_rows,
    )
    links = materialize(
        cell_links.union(_link_hub_members(probes)) if hubs else cell_links
    )

    link_counts = links.groupBy("node").agg(F.sum("linked").alias("linked"))
    joined = nodes.join(link_counts, "node", "left").join(
        min_per_component(nodes, links), "node", "left"
    )
    n_links = F.col("weight") - 1 + F.coalesce("linked", F.lit(0))
    results = materialize(
        joined.select(
            "node",
            n_links.alias("n_links"),
            F.coalesce("least", "first").alias("least"),
        )
    )

    invalid_rows = hashed_rows.filter("node IS NULL").select(
        "key", F.lit(0).cast("long"), "key"
    )
    all_rows = (
        hashed_rows.join(results, "node")
        .select("key", "n_links", "least")
        .union(invalid_rows)
    )
    is_canonical = F.coalesce(F.col("key") == F.col("least"), F.lit(False))
    return all_rows.withColumn("kept", is_canonical).toDF(
        key, "n_links", "component_id", "kept"
    )


def measure_recall(
    rows: DataFrame,
    result: DataFrame,
    threshold: float,
    is_query: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    group: str | None = None,
    tile_rows: int = 8192,
) -> float:
    """Return the fraction of the query rows' true matches found in ``result``, or 1 if there are none.

    ``is_query`` is a predicate on the key. Ground truth comes from a tiled brute-force comparison of the query
    rows against all rows.
    """

    def count_matches(stored: pa.RecordBatch, queries: pa.RecordBatch) -> list:
        weights = stored["weight"].to_numpy()
        query_counts = queries["queries"].to_numpy()
        return [
            [
                sum(
                    query_counts[chunk] @ mask @ weights
                    for chunk, mask in _iter_similarity_masks(
                        stored, queries, threshold
                    )
                )
            ]
        ]

    valid_rows = (
        _as_nodes(rows, key, vector, group)
        .filter("node IS NOT NULL")
        .withColumnRenamed("key", key)
    )
    agg_exprs = [F.count("*").alias("weight"), F.count_if(is_query).alias("queries")]
    nodes = materialize(
        valid_rows.groupBy("node", F.col("family").alias("cell"), "vector").agg(
            *agg_exprs
        )
    )
    search_input = nodes.withColumns(
        {"stored": F.lit(True), "asks": F.col("queries") > 0}
    )
    total_matches, self_matches, found_matches = (
        counts.agg(F.sum(name)).first()[0] or 0
        for counts, name in [
            (
                search_in_tiles(
                    search_input, count_matches, "matches long", tile_rows, tile_rows
                ),
                "matches",
            ),
            (nodes, "queries"),
            (result.filter(is_query), "n_links"),
        ]
    )
    return (
        found_matches / (total_matches - self_matches)
        if total_matches > self_matches
        else 1.0
    )
