"""P-stable LSH tables (Datar et al. 2004) with multi-probe querying (Lv et al. 2007)."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import cache

import numpy as np

# Number of candidate perturbations a query scores for each bucket it probes.
_SHORTLIST = 3


@dataclass(frozen=True)
class HashTables:
    """LSH tables that combine a vector's slots along Gaussian projections into one bucket id.

    The id is a weighted sum, so moving to the next slot just adds that direction's weight.

    Attributes:
        directions: Projections in units of the slot width, shape (tables, hashes, dimensions).
        shifts: Projection offsets, shape (tables, hashes).
        weights: Slot multipliers, shape (tables, hashes).
        probes: Number of buckets a query probes in each table.
    """

    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    probes: int

    @classmethod
    def draw(
        cls,
        dimensions: int,
        tables: int,
        hashes: int,
        width: float,
        probes: int,
        seed: int = 0,
    ) -> HashTables:
        """Generate random tables. With zero hashes, each table has a single bucket."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.standard_normal((tables, hashes, dimensions)) / width,
            rng.random((tables, hashes)),
            rng.integers(1 << 63, size=(tables, hashes)) | 1,
            probes,
        )

    def with_hashes(self, hashes: int) -> HashTables:
        """Return the tables truncated to the first ``hashes`` hashes, giving wider buckets."""
        arrays = (self.directions, self.shifts, self.weights)
        return HashTables(*(array[:, :hashes] for array in arrays), self.probes)

    def one_by_one(self) -> list[HashTables]:
        """Split into one instance per table."""
        tables = zip(self.directions, self.shifts, self.weights)
        return [
            HashTables(*(array[None] for array in arrays), self.probes)
            for arrays in tables
        ]

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id for each vector and table."""
        return self._locate(vectors)[0]

    def probe_sequences(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each vector and table, most promising first.

        A neighbour's offset along a direction is Gaussian, so the probability that it lies in a
        perturbed bucket decreases with the sum of squared distances to the boundaries crossed.
        """
        base_buckets, slot_offsets = self._locate(vectors)
        distances = np.concatenate((slot_offsets, 1 - slot_offsets), axis=2)
        nearest_first = np.argsort(distances, axis=2)
        slot_deltas = np.broadcast_to(
            np.hstack((-self.weights, self.weights)), distances.shape
        )
        crossings = perturbations(slot_offsets.shape[2], _SHORTLIST * self.probes)
        costs = np.take_along_axis(
            distances, nearest_first, axis=2
        ) ** 2 @ crossings.astype(float)
        bucket_deltas = (
            np.take_along_axis(slot_deltas, nearest_first, axis=2) @ crossings
        )
        best_probes = np.argsort(costs, axis=2)[:, :, : self.probes]
        return base_buckets[:, :, None] + np.take_along_axis(
            bucket_deltas, best_probes, axis=2
        )

    def recall(
        self, queries: np.ndarray, neighbours: np.ndarray, query_indices: np.ndarray
    ) -> float:
        """Return the fraction of neighbours that lie in a bucket probed by their query."""
        hits = (
            self.probe_sequences(queries)[query_indices]
            == self.buckets(neighbours)[:, :, None]
        )
        return float(hits.any(axis=(1, 2)).mean())

    def _locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        projections = np.tensordot(vectors, self.directions, (1, 2)) + self.shifts
        projections = np.clip(np.nan_to_num(projections), -(2.0**62), 2.0**62)
        slots = np.floor(projections)
        return (slots.astype(np.int64) * self.weights).sum(axis=2), projections - slots


@cache
def perturbations(hashes: int, count: int) -> np.ndarray:
    """Return the perturbation sets with the lowest expected cost, as columns of a 0/1 matrix.

    Each set lists the slot boundaries to cross. Boundaries are indexed nearest first, so the two
    indices of one slot sum to ``2 * hashes - 1``, and no set contains both. Every set is generated
    from a cheaper one by shifting or adding a boundary.
    """
    ranks = np.arange(1, hashes + 1)
    near_costs = ranks * (ranks + 1) / (4 * (hashes + 1) * (hashes + 2))
    expected_costs = np.concatenate(
        (near_costs, (1 - ranks / (hashes + 1) + near_costs)[::-1])
    ).tolist()
    selected, heap = [], [(0.0, ())]
    while heap and len(selected) < count:
        _, boundaries = heapq.heappop(heap)
        next_boundary = boundaries[-1] + 1 if boundaries else 0
        prefixes = {boundaries[:-1]}
        if 2 * hashes - next_boundary not in boundaries:
            selected.append(boundaries)
            prefixes.add(boundaries)
        for prefix in prefixes if next_boundary < 2 * hashes else ():
            candidate = (*prefix, next_boundary)
            heapq.heappush(heap, (sum(expected_costs[i] for i in candidate), candidate))
    crossings = np.zeros((2 * hashes, len(selected)), np.int64)
    for column, boundaries in enumerate(selected):
        crossings[list(boundaries), column] = 1
    return crossings
