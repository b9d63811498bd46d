"""Sparse feature rows from one Arrow batch, represented as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

FEATURES_TYPE = "struct<idx: array<int>, values: array<double>>"
# The same fields as packed 32-bit numbers. Spark copies binary in bulk, but arrays element by element.
COMPACT_FEATURES_TYPE = "struct<idx: binary, values: binary>"
_COMPACT_NUMBERS = {"idx": "<i4", "values": "<f4"}
_COMPACT_BYTES = 4


def list_offsets(row_ids: np.ndarray, n_rows: int) -> pa.Array:
    """Return the Arrow list offsets that group entries, sorted by row index, into one list per row."""
    return pa.array(np.searchsorted(row_ids, np.arange(n_rows + 1)), pa.int32())


def compact_features(features: pa.StructArray) -> pa.StructArray:
    """Convert a ``FEATURES_TYPE`` column to ``COMPACT_FEATURES_TYPE``, rounding values to single precision."""
    fields = []
    for name, dtype in _COMPACT_NUMBERS.items():
        lists = features.field(name)
        offsets = lists.offsets.to_numpy()
        values = lists.flatten().to_numpy().astype(dtype)
        buffers = [
            None,
            pa.py_buffer((offsets - offsets[0]) * _COMPACT_BYTES),
            pa.py_buffer(values),
        ]
        fields.append(pa.Array.from_buffers(pa.binary(), len(lists), buffers))
    return pa.StructArray.from_arrays(fields, list(_COMPACT_NUMBERS))


def unpack_features(features: pa.StructArray) -> pa.StructArray:
    """Decode a compact feature column into numeric lists. A non-compact column is returned unchanged."""
    if pa.types.is_list(features.field("idx").type):
        return features
    fields = []
    for name, dtype in _COMPACT_NUMBERS.items():
        field = features.field(name).cast(pa.binary())
        _, offsets, data = field.buffers()
        offsets = (
            np.frombuffer(offsets, np.int32, field.offset + len(field) + 1)[
                field.offset :
            ]
            // _COMPACT_BYTES
        )
        fields.append(
            pa.ListArray.from_arrays(
                offsets, np.frombuffer(data or b"", dtype, offsets[-1])
            )
        )
    return pa.StructArray.from_arrays(fields, list(_COMPACT_NUMBERS))


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style matrix in which row ``i`` consists of the next ``sizes[i]`` entries of ``idx`` and ``values``."""

    sizes: np.ndarray
    idx: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, features: pa.StructArray) -> SparseRows:
        """Create a view over a ``FEATURES_TYPE`` column."""
        idx, values = features.flatten()
        return cls(
            idx.value_lengths().to_numpy(),
            idx.flatten().to_numpy(),
            values.flatten().to_numpy(),
        )

    @classmethod
    def single_feature(cls, values: np.ndarray) -> SparseRows:
        """Create one row per value, storing the value as feature 0."""
        return cls(
            np.ones(len(values), np.int32), np.zeros(len(values), np.int32), values
        )

    def __len__(self) -> int:
        return len(self.sizes)

    def astype(self, idx_type: DTypeLike, value_type: DTypeLike) -> SparseRows:
        """Cast the indices and values to the given dtypes."""
        return SparseRows(
            self.sizes, self.idx.astype(idx_type), self.values.astype(value_type)
        )

    def dot(self, coef: np.ndarray) -> np.ndarray:
        """Return each row's dot product with ``coef``. Equal rows give equal results regardless of position."""
        sums = np.zeros(len(self))
        is_nonempty = self.sizes > 0
        starts = np.cumsum(self.sizes) - self.sizes
        # Every feature index is within ``coef``, and a bounds check would cost more than the lookup itself.
        products = np.asarray(coef, np.float64).take(self.idx, mode="wrap")
        products *= self.values
        sums[is_nonempty] = np.add.reduceat(products, starts[is_nonempty])
        return sums

    def feature_sums(
        self, row_weights: np.ndarray, n_features: int, squared: bool = False
    ) -> np.ndarray:
        """Return the row-weighted sum of each feature's values or squared values."""
        weighted = np.repeat(np.asarray(row_weights, np.float64), self.sizes)
        weighted *= self.values
        if squared:
            weighted *= self.values
        return np.bincount(self.idx, weighted, n_features)

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the entry count of each row, and the feature index and value of each entry."""
        return self.sizes, self.idx, self.values

    def cut(self, boundaries: Sequence[int]) -> SparseRows:
        """Split each row into consecutive rows before each given feature index. ``idx`` must be sorted per row."""
        row_ids = np.repeat(np.arange(len(self)), self.sizes)
        n_parts = len(boundaries) + 1
        part_ids = row_ids * n_parts + np.searchsorted(
            boundaries, self.idx, side="right"
        )
        return SparseRows(
            np.bincount(part_ids, minlength=len(self) * n_parts).astype(np.int32),
            self.idx,
            self.values,
        )


@dataclass(frozen=True)
class ScaledRows:
    """Rows split into parts by ``cut``, scaled by one factor per (row, part) and one per feature.

    The scaled values are never materialised, so one stored matrix can back many differently scaled views.
    """

    parts: SparseRows
    part_factors: np.ndarray
    feature_factors: np.ndarray

    def dot(self, coef: np.ndarray) -> np.ndarray:
        """Return each row's dot product with ``coef``."""
        sums = self.parts.dot(coef * self.feature_factors).reshape(
            self.part_factors.shape
        )
        return (sums * self.part_factors).sum(axis=1)

    def feature_sums(
        self, row_weights: np.ndarray, n_features: int, squared: bool = False
    ) -> np.ndarray:
        """Return the row-weighted sum of each feature's values or squared values."""
        power = 2 if squared else 1
        part_weights = row_weights[:, None] * self.part_factors**power
        return (
            self.parts.feature_sums(part_weights.ravel(), n_features, squared)
            * self.feature_factors**power
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the entry count of each row, and the feature index and scaled value of each entry."""
        sizes, idx, values = self.parts.entries()
        factors = np.repeat(
            self.part_factors.ravel(), sizes
        ) * self.feature_factors.take(idx)
        return sizes.reshape(self.part_factors.shape).sum(axis=1), idx, values * factors
