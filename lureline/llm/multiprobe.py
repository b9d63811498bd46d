"""Multi-probe p-stable LSH for Euclidean distance, with probes ordered by success probability (Lv et al., 2007)."""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace

import numpy as np

NUM_HASH_TABLES = 8
MAX_PROBES = 1024

_HASH_COUNTS = (2, 4, 6, 8, 10, 12, 16, 20, 24)
# Slot widths, as multiples of the 90th percentile neighbour distance.
_WIDTHS = (1.5, 2.0, 3.0, 4.5)
# Shuffling one probe costs about as much as computing distances to this many candidates.
_PROBE_COST = 20


@dataclass(frozen=True)
class HashTables:
    """LSH tables that quantise Gaussian projections into slots and combine a vector's slots into a bucket id."""

    directions: np.ndarray
    shifts: np.ndarray
    # A bucket id is the table's base plus a weighted sum of slots, so computing an adjacent id takes one addition.
    bases: np.ndarray
    strides: np.ndarray
    perturbations: np.ndarray
    probes: int

    @classmethod
    def draw(
        cls, dimensions: int, tables: int, hashes: int, width: float, seed: int
    ) -> HashTables:
        """Generate random tables with ``hashes`` projections each and the maximum allowed number of probes."""
        rng = np.random.default_rng(seed)
        perturbations = generate_perturbation_sets(hashes, 2 * MAX_PROBES // tables)
        return cls(
            rng.standard_normal((dimensions, tables, hashes)) / width,
            rng.random((tables, hashes)),
            rng.integers(1 << 62, size=tables),
            rng.integers(1 << 62, size=(tables, hashes)),
            perturbations,
            min(MAX_PROBES, tables * len(perturbations)),
        )

    @classmethod
    def exhaustive(cls, dimensions: int) -> HashTables:
        """Create a table that hashes all vectors to one bucket, for exact brute-force search."""
        return cls.draw(dimensions, tables=1, hashes=0, width=1.0, seed=0)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table."""
        return self._locate(vectors)[0]

    def probe_sequence(self, queries: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each query across all tables, in descending order of success probability.

        A neighbour's projections differ from the query's by Gaussian noise, so the probability of finding it in
        a bucket decreases with the sum of squared distances to the slot boundaries crossed to reach that bucket.
        """
        query_buckets, slot_offsets = self._locate(queries)
        boundary_distances = np.concatenate([slot_offsets, 1 - slot_offsets], axis=2)
        boundary_order = np.argsort(boundary_distances, axis=2)
        bucket_deltas = np.take_along_axis(
            np.hstack([-self.strides, self.strides])[None], boundary_order, axis=2
        )
        costs = (
            np.sort(boundary_distances, axis=2) ** 2
            @ self.perturbations.T.astype(float)
        ).reshape(len(queries), -1)
        buckets = (
            query_buckets[:, :, None] + bucket_deltas @ self.perturbations.T
        ).reshape(len(queries), -1)
        return np.take_along_axis(
            buckets, np.argsort(costs, axis=1, kind="stable")[:, : self.probes], axis=1
        )

    def _locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        projections = np.tensordot(vectors, self.directions, 1) + self.shifts
        slots, slot_offsets = np.divmod(projections.clip(-(2.0**62), 2.0**62), 1)
        return (
            self.bases + (slots.astype(np.int64) * self.strides).sum(axis=2),
            slot_offsets,
        )


def generate_perturbation_sets(hashes: int, limit: int) -> np.ndarray:
    """Return the lowest-cost perturbation sets as 0/1 masks over a query's slot boundaries, nearest first.

    Sets are generated in order of expected cost using a min-heap and the shift and expand operations.
    Boundaries ``j`` and ``2 * hashes - 1 - j`` belong to the same slot, so a valid set cannot contain both.
    """
    num_boundaries = 2 * hashes
    expected_costs = [
        ((rank + 1 + (rank >= hashes)) / (num_boundaries + 2)) ** 2
        for rank in range(num_boundaries)
    ]
    valid_sets = [()]
    heap = [(expected_costs[0], (0,))] if hashes else []
    while heap and len(valid_sets) < limit:
        _, perturbation = heapq.heappop(heap)
        if not any(num_boundaries - 1 - rank in perturbation for rank in perturbation):
            valid_sets.append(perturbation)
        if (next_rank := perturbation[-1] + 1) < num_boundaries:
            for successor in (
                (*perturbation[:-1], next_rank),
                (*perturbation, next_rank),
            ):
                heapq.heappush(
                    heap, (sum(expected_costs[rank] for rank in successor), successor)
                )
    return np.array(
        [
            [rank in perturbation for rank in range(num_boundaries)]
            for perturbation in valid_sets
        ],
        np.int64,
    )


def tune_hash_tables(
    queries: np.ndarray,
    neighbours: np.ndarray,
    background: np.ndarray,
    num_rows: int,
    recall: float,
    seed: int,
) -> HashTables:
    """Grid-search for the tables and probe count that reach the target ``recall`` at the lowest estimated cost.

    ``queries`` and ``neighbours`` are row-aligned ground-truth pairs, and ``background`` is a sample of the
    ``num_rows`` indexed vectors. Falls back to exhaustive search if no configuration reaches the target.
    """
    best_tables = HashTables.exhaustive(background.shape[1])
    best_cost = np.inf
    if not len(queries):
        return best_tables
    radius = np.quantile(np.linalg.norm(queries - neighbours, axis=1), 0.9) or 1.0
    unique_queries, query_indices = np.unique(queries, axis=0, return_inverse=True)
    for hashes in _HASH_COUNTS:
        for width in _WIDTHS:
            tables = HashTables.draw(
                background.shape[1], NUM_HASH_TABLES, hashes, width * radius, seed
            )
            sequence = tables.probe_sequence(unique_queries)
            hits = (
                sequence[query_indices.ravel()]
                == tables.buckets(neighbours).T[:, :, None]
            ).any(axis=0)
            probes_needed = (
                np.where(hits.any(axis=1), hits.argmax(axis=1), MAX_PROBES) + 1
            )
            num_probes = int(np.quantile(probes_needed, recall, method="higher"))
            background_buckets = np.sort(tables.buckets(background), axis=None)
            probed_buckets = sequence[:, :num_probes]
            num_candidates = (
                np.searchsorted(background_buckets, probed_buckets, "right")
                - np.searchsorted(background_buckets, probed_buckets)
            ).sum()
            cost = _PROBE_COST * num_probes + num_rows * num_candidates / len(
                unique_queries
            ) / len(background)
            if num_probes <= MAX_PROBES and cost < best_cost:
                best_tables = replace(tables, probes=num_probes)
                best_cost = cost
    return best_tables
