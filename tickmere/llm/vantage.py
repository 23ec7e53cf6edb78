"""Exact Hamming radius search over 64-bit fingerprints, using vantage-point trees.

A tree node sorts its fingerprints by their distance to one of them, the vantage point. By the triangle
inequality, two fingerprints within ``radius`` of each other differ by at most ``radius`` in that distance, so a
search prunes every branch outside that band. Spark builds the top of a tree, whose branches are shards: a
fingerprint is stored in one shard and also queries those whose distance range overlaps its band. The rest of the
tree is built inside the shard's task.

Distances between random fingerprints concentrate around 32, so one deep tree would prune too little and a forest
of shallow trees is used instead. Matching fingerprints differ in at most ``radius`` bit segments, so for each
combination of matching segments, a fingerprint is assigned to the tree that those bits hash to.

Distance bounds cannot split a large cluster of near-duplicates, but not all of its pairs need comparing. A skewed
tree is first searched in random blocks. The largest connected component found becomes the tree's *core*, whose
fingerprints remain searchable but issue no queries themselves.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmere.llm import frames
from tickmere.llm.components import UnionFind, connected_components
from tickmere.llm.tiles import search_in_tiles
from tickmere.storage import materialize

BITS = 64
_LEAF_SIZE = 96
_SHARDS_PER_TREE = 2
_LINK = "node long, other long"

IndexPairs = tuple[np.ndarray, np.ndarray]


def find_pairs_within_radius(
    stored: np.ndarray,
    queries: np.ndarray,
    radius: int,
    candidate_filter: Callable[
        [np.ndarray, np.ndarray], list[IndexPairs]
    ] = lambda *leaf: [leaf],
) -> Iterator[IndexPairs]:
    """Yield the indices of all (stored, query) fingerprint pairs within the radius, leaf by leaf.

    ``candidate_filter`` may narrow a leaf's stored and query indices to the blocks that still need comparing.
    """
    stack = [(np.arange(len(stored)), np.arange(len(queries)))]
    while stack:
        stored_idx, query_idx = stack.pop()
        if len(stored_idx) <= _LEAF_SIZE:
            for rows, columns in candidate_filter(stored_idx, query_idx):
                matches = np.flatnonzero(
                    np.bitwise_count(stored[rows, None] ^ queries[columns]) <= radius
                )
                if len(matches):
                    yield rows[matches // len(columns)], columns[matches % len(columns)]
        elif len(query_idx):
            vantage = stored[stored_idx[len(stored_idx) // 2]]
            stored_dist = np.bitwise_count(stored[stored_idx] ^ vantage)
            query_dist = np.bitwise_count(queries[query_idx] ^ vantage)
            for half in np.array_split(np.argsort(stored_dist, kind="stable"), 2):
                lo = int(stored_dist[half[0]])
                hi = int(stored_dist[half[-1]])
                stack.append(
                    (
                        stored_idx[half],
                        query_idx[
                            (query_dist >= lo - radius) & (query_dist <= hi + radius)
                        ],
                    )
                )


def _link_shard(stored: pa.RecordBatch, queries: pa.RecordBatch, radius: int) -> list:
    """Return a spanning forest of a shard's matching pairs, skipping most pairs that are already connected."""
    stored_nodes = stored["node"].to_numpy()
    query_nodes = queries["node"].to_numpy()
    if not len(stored_nodes):
        return [[], []]
    nodes, inverse = np.unique(
        np.concatenate([stored_nodes, query_nodes]), return_inverse=True
    )
    forest, (stored_ids, query_ids) = UnionFind(len(nodes)), np.split(
        inverse, [len(stored_nodes)]
    )

    def prune_connected(rows: np.ndarray, columns: np.ndarray) -> list[IndexPairs]:
        roots = forest.roots[stored_ids[rows]]
        majority_root = np.sort(roots)[len(roots) // 2]
        in_majority = roots == majority_root
        if 2 * np.count_nonzero(in_majority) <= len(rows):
            return [(rows, columns)]
        return [
            (rows[~in_majority], columns),
            (
                rows[in_majority],
                columns[forest.roots[query_ids[columns]] != majority_root],
            ),
        ]

    for left, right in find_pairs_within_radius(
        stored_nodes.view(np.uint64),
        query_nodes.view(np.uint64),
        radius,
        prune_connected,
    ):
        forest.link(stored_ids[left], query_ids[right])
    members = forest.members()
    return [nodes[members], nodes[forest.roots[members]]]


def _tree_masks(radius: int, n_trees: int) -> list[int]:
    """Return bit masks sized to distinguish ``n_trees`` trees. Any matching pair agrees on at least one mask."""
    for n_matching in (1, 2, 3):
        segments = np.array_split(np.arange(BITS), radius + n_matching)
        if 2 ** (n_matching * len(segments[-1])) >= n_trees:
            break
    masks = [int(np.bitwise_or.reduce(np.int64(1) << bits)) for bits in segments]
    return [
        sum(combination) for combination in itertools.combinations(masks, n_matching)
    ]


def _outside_core() -> Column:
    return ~F.col("core").eqNullSafe(True)


def _find_oversized_cells(rows: DataFrame, shard_rows: int) -> DataFrame:
    """Return cells storing more than ``shard_rows`` non-core fingerprints, with that count and a vantage point."""
    vantage = F.min_by("node", F.xxhash64("cell", "node")).alias("vantage")
    cells = (
        rows.filter(F.col("stored") & _outside_core())
        .groupBy("cell")
        .agg(F.count("*").alias("held"), vantage)
    )
    return materialize(cells.filter(F.col("held") > shard_rows))


def _with_cores(
    rows: DataFrame, skewed_cells: DataFrame, radius: int, shard_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with ``core`` populated for trees that have one, and the links connecting each core."""
    skewed_rows = rows.join(skewed_cells, "cell")
    block = F.pmod(
        F.xxhash64("node", "cell"), F.ceil(F.col("held") / shard_rows)
    ).alias("block")
    blocks = skewed_rows.select("cell", block, "node")
    block_links = frames.map_groups(
        blocks,
        ["cell", "block"],
        lambda batch: _link_shard(batch, batch, radius),
        _LINK,
    )
    roots = connected_components(block_links)

    with_roots = materialize(
        skewed_rows.join(roots, "node", "left").select("cell", "node", "stored", "root")
    )
    components = (
        with_roots.dropna()
        .groupBy("cell", "root")
        .count()
        .filter(F.col("count") > shard_rows)
    )
    cores = materialize(
        components.groupBy("cell").agg(
            F.max_by("root", F.struct("count", "root")).alias("largest")
        )
    )
    is_core = F.when(
        F.col("largest").isNotNull(), F.col("root").eqNullSafe(F.col("largest"))
    )
    flagged = (
        with_roots.join(cores, "cell", "left")
        .withColumn("core", is_core)
        .select(*rows.columns)
    )
    return rows.join(skewed_cells, "cell", "left_anti").union(flagged), roots.filter(
        "node != root"
    ).toDF("node", "other")


def _split_cells(
    rows: DataFrame, vantage_points: DataFrame, radius: int, shard_rows: int
) -> DataFrame:
    """Range-partition each cell that has a vantage point into branches by distance to that point."""
    distance = F.bit_count(F.col("node").bitwiseXOR(F.col("vantage")))
    stored_rows = rows.filter(F.col("stored") & _outside_core()).join(
        vantage_points, "cell"
    )
    counts = stored_rows.groupBy("cell", "vantage", distance.alias("distance")).count()

    def get_branch_id(max_distance: Column) -> Column:
        buckets = F.filter("shells", lambda bucket: bucket["distance"] <= max_distance)
        cumulative_count = F.aggregate(
            buckets, F.lit(0).cast("long"), lambda acc, bucket: acc + bucket["count"]
        )
        return F.ceil(cumulative_count / math.ceil(shard_rows / 2))

    histograms = counts.groupBy("cell", "vantage").agg(
        F.collect_list(F.struct("distance", "count")).alias("shells")
    )
    branches = F.transform(F.sequence(F.lit(0), F.lit(BITS)), get_branch_id).alias(
        "branches"
    )
    with_branches = rows.join(
        materialize(histograms.select("cell", "vantage", branches)), "cell", "left"
    )

    # Of two stored fingerprints, only the one nearer the vantage point needs to query, unless it may be in a core.
    outward_only = F.col("stored") & ~F.col("core").eqNullSafe(False)
    lower_bound = F.when(outward_only, distance).otherwise(
        F.greatest(distance - radius, F.lit(0))
    )
    upper_bound = F.when(F.col("core"), distance).otherwise(distance + radius)
    target_branches = F.array_distinct(
        F.slice("branches", lower_bound + 1, upper_bound - lower_bound + 1)
    )
    return with_branches.withColumn("branch", F.explode_outer(target_branches)).select(
        F.when(F.col("branch").isNull(), F.col("cell"))
        .otherwise(F.xxhash64("cell", "branch"))
        .alias("cell"),
        "node",
        (
            F.col("stored") & F.col("branch").eqNullSafe(F.get("branches", distance))
        ).alias("stored"),
        "core",
    )


def build_spanning_links(
    fingerprints: DataFrame, radius: int, shard_rows: int = 8192
) -> DataFrame:
    """Return links (``node``, ``other``) with the same connected components as all pairs within the radius.

    ``fingerprints`` must be unique on ``node`` and is scanned several times. A shard emits at most one link
    per fingerprint, so a dense cluster of near-duplicates is never expanded into all of its pairs.
    """
    if not 0 <= radius < BITS - 2:
        raise ValueError(f"the radius must be from 0 to {BITS - 3}")
    n_trees = max(1, math.ceil(fingerprints.count() / (_SHARDS_PER_TREE * shard_rows)))
    mask = F.explode(
        F.array(*(F.lit(mask).cast("long") for mask in _tree_masks(radius, n_trees)))
    )
    tree_id = F.pmod(
        F.xxhash64(F.col("node").bitwiseAND(F.col("mask"))), F.lit(n_trees)
    )
    rows = fingerprints.select("node", mask.alias("mask"))
    initial_flags = {"stored": F.lit(True), "core": F.lit(None).cast("boolean")}
    rows = rows.select(F.xxhash64("mask", tree_id).alias("cell"), "node").withColumns(
        initial_flags
    )

    oversized = _find_oversized_cells(rows, shard_rows)
    core_links = None
    skewed_cells = oversized.filter(F.col("held") > 2 * _SHARDS_PER_TREE * shard_rows)
    if n_trees > 1 and not skewed_cells.isEmpty():
        rows, core_links = _with_cores(rows, skewed_cells, radius, shard_rows)
        oversized = _find_oversized_cells(rows, shard_rows)
    while not oversized.isEmpty():
        rows = materialize(_split_cells(rows, oversized, radius, shard_rows))
        oversized = _find_oversized_cells(rows, shard_rows)

    flagged = rows.withColumn("asks", _outside_core()).drop("core")
    links = search_in_tiles(
        flagged,
        functools.partial(_link_shard, radius=radius),
        _LINK,
        shard_rows,
        4 * shard_rows,
    )
    return links if core_links is None else links.union(core_links)
