"""Inverted multi-index (Babenko and Lempitsky): one codebook per vector half and one cell per pair of centroids.

A search probes cells in order of distance and stops at a margin beyond the nearest one. The margin is calibrated to
a target recall. Vectors deep inside a cell probe few other cells, while those near a boundary probe many.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tickmere.llm import arrays

_DISTANCE_BATCH_SIZE = 1 << 21
_KMEANS_ITERATIONS = 8
_CALIBRATION_PAIRS = 4096


def _blocks(num_rows: int, num_columns: int) -> Iterator[slice]:
    return arrays.chunk_slices(np.full(num_rows, num_columns), _DISTANCE_BATCH_SIZE)


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = _blocks(len(points), len(centroids))
    return np.concatenate(
        [
            _squared_distances(points[chunk], centroids).argmin(axis=1)
            for chunk in chunks
        ]
    )


def _fit_codebook(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to ``num_centroids`` centroids with k-means."""
    centroids = (
        np.unique(rng.permutation(points)[:num_centroids], axis=0)
        if points.shape[1]
        else points[:1]
    )
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        counts = np.bincount(assignments, minlength=len(centroids))
        centroids = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _sample_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, sample a random unit vector with exactly the given cosine similarity to it."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def _find_farthest_matches(
    queries: np.ndarray, sample: np.ndarray, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find by brute force the queries that match another vector in the sample, and the farthest match of each."""
    match_masks, farthest_idx = [], []
    for chunk in _blocks(len(queries), len(sample)):
        similarity = queries[chunk] @ sample.T
        match_masks.append((similarity >= cosine).sum(axis=1) > 1)
        farthest_idx.append(
            np.where(similarity >= cosine, similarity, np.inf).argmin(axis=1)
        )
    has_match = np.concatenate(match_masks)
    return queries[has_match], sample[np.concatenate(farthest_idx)[has_match]]


@dataclass(frozen=True)
class ProductGrid:
    """Two codebooks and a search margin, measured in squared distance beyond a vector's nearest cell."""

    codebooks: tuple[np.ndarray, np.ndarray]
    margin: float = 0.0

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_centroids: int, cosine: float, target_recall: float
    ) -> ProductGrid:
        """Fit a codebook to each half of the unit vectors and choose the smallest margin that meets the target recall.

        The target must hold both for matches in the sample and for synthetic pairs at the threshold, the worst case.
        """
        rng = np.random.default_rng(0)
        grid = cls(
            tuple(
                _fit_codebook(half, num_centroids, rng)
                for half in np.array_split(sample, 2, axis=1)
            )
        )
        queries = sample[rng.integers(len(sample), size=_CALIBRATION_PAIRS)]
        pairs = [
            (queries, _sample_at_cosine(queries, cosine, rng)),
            _find_farthest_matches(queries, sample, cosine),
        ]
        margins = [
            np.minimum(grid._gap(left, right), grid._gap(right, left))
            for left, right in pairs
            if len(left)
        ]
        return cls(
            grid.codebooks,
            max(
                float(np.quantile(gaps, target_recall, method="higher"))
                for gaps in margins
            ),
        )

    def _halves(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each half of the vectors with its codebook.

        Vectors of a different dimension are truncated or zero-padded, which only affects routing.
        """
        dim = sum(codebook.shape[1] for codebook in self.codebooks)
        resized = np.pad(
            vectors[:, :dim], [(0, 0), (0, max(0, dim - vectors.shape[1]))]
        )
        return zip(np.array_split(resized, 2, axis=1), self.codebooks)

    def _gap(self, queries: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        """Return each query's squared distance to its neighbour's cell minus that to its own cell."""
        gaps = np.zeros(len(queries))
        for (query_half, codebook), (neighbour_half, _) in zip(
            self._halves(queries), self._halves(neighbours)
        ):
            own_dist, neighbour_dist = (
                (
                    (query_half - codebook[_find_nearest_centroids(half, codebook)])
                    ** 2
                ).sum(axis=1)
                for half in (query_half, neighbour_half)
            )
            gaps += neighbour_dist - own_dist
        return gaps

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened cell ids to probe and the cell count per vector. Each vector's own cell comes first."""
        chunks = _blocks(len(vectors), 4 * max(map(len, self.codebooks)))
        steps = [
            (chunk.start + rows, cells)
            for chunk in chunks
            for rows, cells in self._multi_sequence(vectors[chunk])
        ]
        rows, cells = map(np.concatenate, zip(*steps))
        return cells[np.argsort(rows, kind="stable")], np.bincount(rows)

    def _multi_sequence(
        self, vectors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """At each step, yield the indices of the vectors still within the margin and the next nearest cell of each.

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row, so the next cell is
        the nearest of the rows' first unvisited cells.
        """
        distances = [
            _squared_distances(half, codebook)
            for half, codebook in self._halves(vectors)
        ]
        first_order, second_order = (np.argsort(values, axis=1) for values in distances)
        first_dist = np.sort(distances[0], axis=1)
        second_dist = np.pad(
            np.sort(distances[1], axis=1), [(0, 0), (0, 1)], constant_values=np.inf
        )
        max_dist = first_dist[:, 0] + second_dist[:, 0] + self.margin
        cursors = np.zeros(first_dist.shape, np.int64)
        rows, frontier_size = np.arange(len(vectors)), 1
        while len(rows):
            frontier = (
                first_dist[rows, :frontier_size]
                + second_dist[rows[:, None], cursors[rows, :frontier_size]]
            )
            within_margin = frontier.min(axis=1) <= max_dist[rows]
            rows = rows[within_margin]
            grid_row = frontier.argmin(axis=1)[within_margin]
            yield rows, first_order[rows, grid_row] * second_order.shape[
                1
            ] + second_order[rows, cursors[rows, grid_row]]
            cursors[rows, grid_row] += 1
            frontier_size = max(frontier_size, grid_row.max(initial=0) + 2)
