"""Detect large clusters of near-duplicate vectors, whose internal matches can be counted without pairwise comparison.

Angular distance obeys the triangle inequality. Vectors within half the threshold angle of one direction, a *hub*,
therefore all match each other, and only a vector within 1.5 times that angle of the hub can match any of them. Both
bounds hold for any direction, so the choice of hubs affects performance but never which pairs match.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tickmere.llm import arrays

# Enough probes to find a cluster holding 1% of all vectors with 99% probability. Also caps the number of hubs.
_PROBES = 512
_MIN_SAMPLED_MEMBERS = 8
_COSINE_BATCH_SIZE = 1 << 21
# Far above the rounding error of a cosine, so that rounding cannot put a vector on the wrong side of a bound.
_EPSILON = 1e-9


def _membership_threshold(cosine: float) -> float:
    return math.cos(math.acos(cosine) / 2) + _EPSILON


@dataclass(frozen=True)
class Hubs:
    """Unit-length centroids of large clusters, for matching at the similarity threshold ``cosine``."""

    directions: np.ndarray
    cosine: float

    @classmethod
    def find(cls, sample: np.ndarray, cosine: float, members: float) -> Hubs:
        """Find hubs with more than ``members`` members in a randomly ordered sample of unit vectors."""
        members = max(members, _MIN_SAMPLED_MEMBERS)
        probes = sample[:_PROBES]
        directions = []
        chunks = arrays.chunk_slices(
            np.full(len(probes), len(sample)), _COSINE_BATCH_SIZE
        )
        match_counts = np.concatenate(
            [(probes[chunk] @ sample.T >= cosine).sum(axis=1) for chunk in chunks]
        )
        unvisited = np.ones(len(sample), bool)
        for probe in np.flatnonzero(match_counts > members):
            if unvisited[probe]:
                is_match = unvisited & (sample @ sample[probe] >= cosine - _EPSILON)
                centroid = sample[is_match].sum(axis=0)
                centroid /= np.linalg.norm(centroid)
                if (
                    np.count_nonzero(
                        sample[is_match] @ centroid >= _membership_threshold(cosine)
                    )
                    > members
                ):
                    directions.append(centroid)
                unvisited &= ~is_match
        return cls(np.reshape(directions, (-1, sample.shape[1])), cosine)

    def __len__(self) -> int:
        return len(self.directions)

    def visits(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pair each unit vector with every hub whose members it could match.

        Returns vector indices, hub indices and membership flags. A vector can only be a member of its nearest hub.
        """
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool))]
        if len(self) and vectors.shape[1] == self.directions.shape[1]:
            for chunk in arrays.chunk_slices(
                np.full(len(vectors), len(self)), _COSINE_BATCH_SIZE
            ):
                cosines = vectors[chunk] @ self.directions.T
                rows, hubs = np.nonzero(
                    cosines >= math.cos(1.5 * math.acos(self.cosine)) - _EPSILON
                )
                is_member = (hubs == cosines.argmax(axis=1)[rows]) & (
                    cosines[rows, hubs] >= _membership_threshold(self.cosine)
                )
                results.append((chunk.start + rows, hubs, is_member))
        return tuple(map(np.concatenate, zip(*results)))

    def outsiders(self, vectors: np.ndarray) -> np.ndarray:
        """Return the indices of the unit vectors that do not belong to any hub."""
        rows, _, is_member = self.visits(vectors)
        return np.delete(np.arange(len(vectors)), rows[is_member])
