"""Hierarchy queries over parent links, for chains of any length and trees of any shape.

Traversing a chain takes one join per link, and the full transitive closure takes quadratic space.
Instead, path sums use list ranking by pointer jumping (Wyllie, 1979), and ancestor tests rank each
tree's Euler tour (Tarjan and Vishkin, 1985). No tree has to fit in one task.

All functions take a forest: ``node`` (unique), ``parent`` (null or absent at a root) and ``near``.
``near`` is a locality hint: any sortable value that tends to be close for linked nodes, such as
(owner, time). It affects performance only.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickmere.storage import materialize

NODES_PER_BLOCK = 500_000
_SIBLING_BUCKETS = 1024
_MAX_CONTRACTION_LEVELS = 48
_CYCLE_ERROR_MESSAGE = "parent links form a cycle"


def _compress_paths_within_blocks(
    links: DataFrame, weight_cols: Sequence[str], block_size: int
) -> DataFrame:
    """Point each node past its ancestors in the same block, accumulating their weights."""

    # Nested so that Spark pickles both functions by value and executors do not need the package installed.
    def compress_block(block: pa.Table) -> list[pa.RecordBatch]:
        parent_idx = pc.index_in(
            block["parent"], value_set=block["node"].combine_chunks()
        )
        next_idx = parent_idx.fill_null(-1).to_numpy().copy()
        root_idx = np.arange(len(block))
        totals = np.column_stack([block[name].to_numpy() for name in weight_cols])
        for _ in range(_MAX_CONTRACTION_LEVELS):
            active = np.flatnonzero(next_idx >= 0)
            if not active.size:
                break
            target = next_idx[active]
            totals[active] += totals[target]
            root_idx[active], next_idx[active] = root_idx[target], next_idx[target]
        else:
            raise ValueError(_CYCLE_ERROR_MESSAGE)
        updates = {
            name: block[name].take(root_idx) for name in ("parent", "root")
        } | dict(zip(weight_cols, totals.T))
        return pa.table(
            {name: updates.get(name, block[name]) for name in block.column_names}
        ).to_batches()

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for start in range(0, len(batch), block_size):
                buffer.append(batch.slice(start, block_size))
                if sum(map(len, buffer)) >= block_size:
                    yield from compress_block(pa.Table.from_batches(buffer))
                    buffer = []
        if buffer:
            yield from compress_block(pa.Table.from_batches(buffer))

    return links.sortWithinPartitions("near", "node").mapInArrow(
        compress_partition, links.schema.toNullable()
    )


def _jump_pointers(
    links: DataFrame, targets: DataFrame, weight_cols: Sequence[str]
) -> DataFrame:
    """Point each node at its grandparent according to ``targets``, adding the parent's weights to its own."""
    parents = targets.select(
        F.col("node").alias("parent"),
        F.struct("parent", "root", *weight_cols).alias("above"),
    )
    updates = {
        name: F.col(name) + F.coalesce(F.col("above")[name], F.lit(0))
        for name in weight_cols
    }
    updates |= {
        "parent": F.col("above.parent"),
        "root": F.coalesce("above.root", "root"),
    }
    return (
        links.join(parents, "parent", "left")
        .withColumns(updates)
        .select(*links.columns)
    )


def sum_over_ancestors(
    forest: DataFrame, weight_cols: Sequence[str], block_size: int = NODES_PER_BLOCK
) -> DataFrame:
    """Replace each integer weight with its sum over the node and all its ancestors, and add ``root``.

    Each level compresses paths within bounded blocks and passes on only the boundary nodes that other
    blocks reference, usually very few. It also halves every chain, so at most log2(depth) levels are
    needed even when ``near`` provides no locality.
    """
    links = forest.withColumns(
        {
            "root": F.col("node"),
            **{name: F.col(name).cast("long") for name in weight_cols},
        }
    )
    levels = []
    for _ in range(_MAX_CONTRACTION_LEVELS):
        level = materialize(
            _compress_paths_within_blocks(
                links.repartitionByRange("near", "node"), weight_cols, block_size
            )
        )
        levels.append(level)
        boundary = materialize(
            level.join(
                level.select(F.col("parent").alias("node")).distinct(),
                "node",
                "left_semi",
            )
        )
        if boundary.count() <= block_size:
            break
        links = _jump_pointers(boundary, boundary, weight_cols)
    else:
        raise ValueError(_CYCLE_ERROR_MESSAGE)

    # The remaining nodes fit in one block, so a single pass resolves all their links.
    totals = _compress_paths_within_blocks(
        boundary.coalesce(1), weight_cols, block_size
    )
    while levels:
        totals = _jump_pointers(levels.pop(), totals, weight_cols)
    return totals.drop("parent", "near")


def _build_euler_tour(forest: DataFrame) -> DataFrame:
    """Convert each tree to a linked list of steps that enters a node, visits its children and then exits it."""

    def make_step_id(direction: str, node_col: str) -> Column:
        return F.concat(F.lit(direction), F.col(node_col).cast("string"))

    # At each node, the tour enters each child in turn and then exits the node itself.
    bucket = F.pmod(F.xxhash64("node"), F.lit(_SIBLING_BUCKETS))
    enter_step = F.struct(
        F.lit(True).alias("enters"), F.col("parent").alias("host"), bucket.alias("lane")
    )
    exit_step = F.struct(
        F.lit(False).alias("enters"),
        F.col("node").alias("host"),
        F.lit(_SIBLING_BUCKETS).alias("lane"),
    )
    steps = forest.select(
        "node", "near", "marked", F.inline(F.array(enter_step, exit_step))
    )

    # Most nodes may share one parent. To avoid skew, order siblings within hash buckets, then chain the buckets.
    bucket_window = Window.partitionBy("host", "lane").orderBy("node")
    full_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    steps = steps.withColumns(
        {
            "sibling": F.lag("node").over(bucket_window),
            "last": F.max("node").over(full_window),
        }
    )
    heads_window = Window.partitionBy(
        "host", F.when(F.col("sibling").isNotNull(), F.col("lane"))
    ).orderBy("lane")
    steps = steps.withColumn(
        "sibling", F.coalesce("sibling", F.lag("last").over(heads_window))
    )

    is_enter = F.col("enters")
    previous_step = F.coalesce(make_step_id("-", "sibling"), make_step_id("+", "host"))
    return steps.select(
        F.when(is_enter, make_step_id("+", "node"))
        .otherwise(make_step_id("-", "node"))
        .alias("node"),
        F.when(F.col("host").isNotNull(), previous_step).alias("parent"),
        "near",
        F.col("node").alias("visited"),
        (is_enter & F.col("marked")).cast("long").alias("own_mark"),
        F.when(is_enter, 1).otherwise(-1).alias("depth"),
    )


def index_marked_descendants(
    forest: DataFrame, block_size: int = NODES_PER_BLOCK
) -> DataFrame:
    """Index the ``marked`` nodes in preorder, so that those in any subtree form a contiguous range.

    Returns ``node``, ``tree``, ``depth``, ``first_mark`` and ``end_mark`` (exclusive). Indices restart
    for each ``tree``, and a marked node's own index is its ``first_mark``.
    """
    tour = _build_euler_tour(forest).withColumn("marks", F.col("own_mark"))
    return (
        sum_over_ancestors(tour, ["depth", "marks"], block_size)
        .groupBy(F.col("visited").alias("node"), F.col("root").alias("tree"))
        .agg(
            F.max("depth").alias("depth"),
            F.min(F.col("marks") - F.col("own_mark")).alias("first_mark"),
            F.max("marks").alias("end_mark"),
        )
    )


def expand_ancestor_chains(
    forest: DataFrame, starts: DataFrame, block_size: int = NODES_PER_BLOCK
) -> DataFrame:
    """Expand each row of ``starts`` to one row per ``node`` in its ancestor chain, with the distance in ``steps``.

    A chain consists of the ``start`` node and its ancestors; an unknown start produces no rows. The cost is
    linear in the size of the forest plus the output.
    """
    marks = starts.select(
        F.col("start").alias("node"), F.lit(True).alias("marked")
    ).distinct()
    marked = forest.join(marks, "node", "left").fillna({"marked": False})
    ancestors = materialize(
        index_marked_descendants(marked, block_size).filter("end_mark > first_mark")
    )

    start_index = ancestors.selectExpr(
        "node AS start", "tree", "first_mark AS mark", "depth AS start_depth"
    )
    mark = F.explode(F.sequence("first_mark", F.col("end_mark") - 1)).alias("mark")
    return (
        ancestors.select("node", "tree", "depth", mark)
        .join(starts.join(start_index, "start"), ["tree", "mark"])
        .select(
            *starts.columns,
            "node",
            (F.col("start_depth") - F.col("depth")).alias("steps"),
        )
    )
