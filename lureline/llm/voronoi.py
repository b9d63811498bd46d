"""In-memory Voronoi partitioning for the Jaccard similarity join: distances, pivots, regions and windows.

A *cell* is a partition of the join. If all its members have side 0, it is a self-join over those members;
otherwise it joins the members of side 1 with those of side 2. Splitting a cell produces smaller cells,
and every pair within the join radius falls in exactly one of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lureline.llm.arrays import offsets, segment_ids, concat_ranges, find_runs
from lureline.llm.components import find_component_roots

PIVOT_CANDIDATES = 24

# Below this many pairs, computing pivot distances costs as much as comparing the pairs directly.
_MAX_LEAF_PAIRS = 2000
_MAX_WORKING_ELEMENTS = 1 << 20
# Widen windows and narrow cores by more than the floating-point error of a distance.
_EPSILON = 1e-9


class SetBatch(NamedTuple):
    """Sets stored as their sizes and potentially shared elements; other elements cannot affect an intersection."""

    sizes: np.ndarray
    lengths: np.ndarray
    elements: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> SetBatch:
        """Build a batch from the ``size`` and ``elements`` columns."""
        lists = table["elements"]
        return cls(
            *(
                c.to_numpy()
                for c in (
                    table["size"],
                    pc.list_value_length(lists),
                    pc.list_flatten(lists),
                )
            )
        )

    def take(self, rows: np.ndarray) -> SetBatch:
        """Return the sets at the given row indices."""
        lengths = self.lengths[rows]
        return SetBatch(
            self.sizes[rows],
            lengths,
            self.elements[concat_ranges(offsets(self.lengths)[rows], lengths)],
        )


class CellSplit(NamedTuple):
    """Assignments of members to child cells: the row index, child cell and side of each replica.

    A child is ``complete`` if the triangle inequality guarantees that all its pairs are within the radius.
    """

    row: np.ndarray
    child: np.ndarray
    side: np.ndarray
    complete: np.ndarray


def intersection_union_sizes(
    left: SetBatch, right: SetBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes for every pair of a left and a right set.

    Rare elements are counted through an inverted index, and common ones by matrix multiplication.
    """
    shape = len(left.sizes), len(right.sizes)
    a = _build_inverted_index(left)
    b = _build_inverted_index(right)
    _, idx_a, idx_b = np.intersect1d(
        a.elements, b.elements, assume_unique=True, return_indices=True
    )
    pair_counts = a.counts[idx_a] * b.counts[idx_b]
    intersection = np.zeros(shape, np.int32)

    rare = np.flatnonzero(pair_counts <= intersection.size // 256)
    for start, length in zip(
        *find_runs(np.cumsum(pair_counts[rare]) // _MAX_WORKING_ELEMENTS)
    ):
        chunk = rare[start : start + length]
        rows, element_idx = a.of(idx_a[chunk])
        columns, posting_idx = b.of(idx_b[chunk][element_idx])
        np.add.at(
            intersection.ravel(), rows[posting_idx] * shape[1] + columns, np.int32(1)
        )

    common = np.flatnonzero(pair_counts > intersection.size // 256)
    width = math.ceil(_MAX_WORKING_ELEMENTS / max(shape))
    for start in range(0, len(common), width):
        chunk = common[start : start + width]
        indicator_a, indicator_b = (
            np.zeros((count, len(chunk)), np.float32) for count in shape
        )
        indicator_a[a.of(idx_a[chunk])], indicator_b[b.of(idx_b[chunk])] = 1, 1
        intersection += (indicator_a @ indicator_b.T).astype(np.int32)
    return intersection, left.sizes[:, None] + right.sizes - intersection


def jaccard_distances(left: SetBatch, right: SetBatch) -> np.ndarray:
    """Return the pairwise Jaccard distances, which satisfy the triangle inequality."""
    return 1 - np.divide(*intersection_union_sizes(left, right))


def choose_pivots(candidates: SetBatch, radius: float) -> np.ndarray:
    """Return the row of each cluster's most central candidate, keeping pivots far enough apart for distinct regions."""
    distances = jaccard_distances(candidates, candidates)
    np.fill_diagonal(distances, 0)
    pivots = []
    for row in np.argsort(distances.sum(axis=1), kind="stable"):
        if (distances[row, pivots] > _region_radius(radius)).all():
            pivots.append(row)
    return np.array(pivots)


def split(pivot_distances: np.ndarray, sides: np.ndarray, radius: float) -> CellSplit:
    """Partition a cell, given each member's distances to the pivots.

    Each member is assigned to the Voronoi region of its nearest pivot: the *core*, within half the radius,
    or the *shell*. Members far from all pivots, whose distances tie, share an *outer* region. Pairs in the
    same region are compared in that region's child cell. A member is also replicated into the *window*
    between its own region and each region where, by the triangle inequality, it could have a match.
    """
    min_distance = pivot_distances.min(axis=1)
    pivot = pivot_distances.argmin(axis=1)
    shell_radius = _region_radius(radius)
    core_radius = radius / 2 - _EPSILON
    region = np.select(
        [min_distance > shell_radius, min_distance > core_radius],
        [0, 2 * pivot + 2],
        2 * pivot + 1,
    )

    may_match = np.empty((len(region), 2 * pivot_distances.shape[1] + 1), bool)
    near_bisector = pivot_distances <= min_distance[:, None] + 2 * radius + _EPSILON
    may_match[:, 0] = min_distance >= shell_radius - radius - _EPSILON
    may_match[:, 1::2] = near_bisector & (pivot_distances <= 1.5 * radius + _EPSILON)
    may_match[:, 2::2] = near_bisector & (
        pivot_distances <= shell_radius + radius + _EPSILON
    )

    row, target = np.nonzero(may_match)
    source = region[row]
    side = np.select(
        [sides[row] != 0, source < target, source > target], [sides[row], 1, 2], 0
    )
    left_region = np.where(side == 2, target, source)
    right_region = np.where(side == 2, source, target)
    return CellSplit(
        row,
        left_region * may_match.shape[1] + right_region,
        side,
        (source == target) & (source % 2 == 1),
    )


def join_cell(
    sets: SetBatch, sides: np.ndarray, weights: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each member, the lowest index in its connected component and the total weight of its matches."""
    weighted_degrees = np.zeros(len(sides), np.int64)
    roots = np.arange(len(sides))
    for left, right, is_match in _iter_leaf_cells(
        sets, np.arange(len(sides)), sides, threshold_pct
    ):
        weighted_degrees[left] += is_match @ weights[right]
        weighted_degrees[right] += weights[left] @ is_match
        a, b = np.nonzero(is_match)
        roots = find_component_roots(len(roots), roots[left[a]], roots[right[b]])[roots]
    return roots, weighted_degrees


def _iter_leaf_cells(
    sets: SetBatch,
    members: np.ndarray,
    sides: np.ndarray,
    threshold_pct: int,
    complete: bool = False,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Split recursively while that prunes at least 10% of the pairs; yield each leaf's two sides and match matrix."""
    n_pairs = _count_candidate_pairs(sides)
    if n_pairs > _MAX_LEAF_PAIRS and not complete:
        children = _split_into_children(
            sets.take(members), sides, 1 - threshold_pct / 100
        )
        if (
            sum(
                _count_candidate_pairs(child.side)
                for child in children
                if not child.complete[0]
            )
            <= 0.9 * n_pairs
        ):
            for child in children:
                yield from _iter_leaf_cells(
                    sets,
                    members[child.row],
                    child.side,
                    threshold_pct,
                    child.complete[0],
                )
            return
    if n_pairs:
        left = members[sides != 2]
        right = members[sides != 1]
        is_match = np.ones((len(left), len(right)), bool)
        if not complete:
            intersection, union = intersection_union_sizes(
                sets.take(left), sets.take(right)
            )
            is_match = np.int64(100) * intersection >= threshold_pct * union
        yield left, right, is_match if sides[0] else np.triu(is_match, 1)


def _split_into_children(
    sets: SetBatch, sides: np.ndarray, radius: float
) -> list[CellSplit]:
    candidates = np.random.default_rng(0).permutation(len(sides))[:PIVOT_CANDIDATES]
    pivots = candidates[choose_pivots(sets.take(candidates), radius)]
    pivot_distances = jaccard_distances(sets, sets.take(pivots))
    pivot_distances[pivots, np.arange(len(pivots))] = 0
    replicas = split(pivot_distances, sides, radius)
    order = np.argsort(replicas.child, kind="stable")
    return [
        CellSplit(*(field[rows] for field in replicas))
        for rows in np.split(order, find_runs(replicas.child[order])[0][1:])
    ]


def _count_candidate_pairs(sides: np.ndarray) -> int:
    n_self_join, n_left, n_right = np.bincount(sides, minlength=3)
    return n_self_join * (n_self_join - 1) // 2 + n_left * n_right


def _region_radius(radius: float) -> float:
    """Return a region radius below ``1 - radius``, so that sets disjoint from a pivot stay out of its windows."""
    return 0.8 * (1 - radius)


class _InvertedIndex(NamedTuple):
    """An index from each distinct element to the rows that contain it."""

    elements: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    rows: np.ndarray

    def of(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the postings of the elements at ``indices``: each row and its element's position in ``indices``."""
        return self.rows[
            concat_ranges(self.starts[indices], self.counts[indices])
        ], segment_ids(self.counts[indices])


def _build_inverted_index(sets: SetBatch) -> _InvertedIndex:
    order = np.argsort(sets.elements)
    starts, counts = find_runs(sets.elements[order])
    return _InvertedIndex(
        sets.elements[order[starts]], starts, counts, segment_ids(sets.lengths)[order]
    )
