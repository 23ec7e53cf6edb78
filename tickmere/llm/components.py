"""Local (single-task) and distributed connected components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickmere.llm import arrays, frames
from tickmere.storage import materialize


class UnionFind:
    """Vectorized union-find over ``range(size)``. The root of each set is its smallest element."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            left, right = self.roots[left], self.roots[right]
            disjoint = left != right
            if not disjoint.any():
                return
            left, right = left[disjoint], right[disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def link_matrix(
        self, row_nodes: np.ndarray, col_nodes: np.ndarray, adjacency: np.ndarray
    ) -> None:
        """Add the edges of an adjacency matrix. Each pass adds one per row and column, so dense matrices are cheap."""
        while (
            pending := adjacency
            & (self.roots[row_nodes, None] != self.roots[col_nodes])
        ).any():
            row_mask = pending.any(axis=1)
            col_mask = pending.any(axis=0)
            self.link(row_nodes[row_mask], col_nodes[pending.argmax(axis=1)[row_mask]])
            self.link(row_nodes[pending.argmax(axis=0)[col_mask]], col_nodes[col_mask])

    def members(self) -> np.ndarray:
        """Return the non-root elements. Their edges to their roots preserve the connectivity of the full graph."""
        return np.flatnonzero(self.roots != np.arange(len(self.roots)))


def _find_roots_locally(edges: pa.RecordBatch) -> list:
    nodes, node_indices = arrays.distinct(
        pa.concat_arrays([edges["node"], edges["other"]])
    )
    union_find = UnionFind(len(nodes))
    union_find.link(*node_indices.reshape(2, -1))
    return [nodes, nodes.take(union_find.roots)]


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    joined = df.join(roots.toDF(column, "found"), column, "left")
    return joined.withColumn(column, F.coalesce("found", column)).select(*df.columns)


def connected_components(edges: DataFrame, remainder_links: int = 200_000) -> DataFrame:
    """Label each node in the edge list (``node``, ``other``) with a ``root`` that uniquely identifies its component.

    Each step contracts every node into its lowest-ranked neighbour. The ranking is re-randomized at each step, so
    a constant fraction of the nodes is eliminated and long chains take O(log n) steps (Bögeholz, Brand
    and Todor, "In-database connected component analysis"). The first step ranks by node value, which
    resolves stars centred on their smallest node. Once the contracted graph has at most ``remainder_links``
    edges, it is solved in a single task.
    """
    edges = materialize(
        edges.filter("node != other").select("node", "other").distinct()
    )
    mappings = []
    while (num_edges := edges.count()) > (remainder_links if mappings else 0):
        endpoints = edges.select(
            F.explode(F.array("node", "other")).alias("end"), "node", "other"
        )
        ranks = [
            F.xxhash64(name, F.lit(len(mappings))) if mappings else F.col(name)
            for name in ("node", "other")
        ]
        min_endpoint = F.when(ranks[0] <= ranks[1], F.col("node")).otherwise(
            F.col("other")
        )
        roots = endpoints.groupBy("end").agg(F.min_by(min_endpoint, F.least(*ranks)))
        mappings.append(materialize(roots.toDF("node", "root")))
        merged = _replace_with_roots(
            _replace_with_roots(edges, "node", mappings[-1]), "other", mappings[-1]
        ).filter("node != other")
        canonical = merged.select(
            F.greatest("node", "other").alias("node"),
            F.least("node", "other").alias("other"),
        )
        edges = materialize(canonical.distinct())
    if num_edges:
        dtype = edges.dtypes[0][1]
        remainder = edges.withColumn("remainder", F.lit(True))
        mappings.append(
            frames.map_groups(
                remainder,
                ["remainder"],
                _find_roots_locally,
                f"node {dtype}, root {dtype}",
            )
        )
    roots = mappings.pop() if mappings else edges.toDF("node", "root")
    for mapping in reversed(mappings):
        roots = materialize(_replace_with_roots(mapping, "root", roots))
    return roots


def min_per_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` with the minimum ``first`` value in its component, as ``least``."""
    members = materialize(
        connected_components(edges).join(nodes.select("node", "first"), "node")
    )
    min_by_root = materialize(
        members.groupBy("root").agg(F.min("first").alias("least"))
    )
    return members.join(min_by_root, "root").select("node", "least")
