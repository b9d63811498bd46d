"""Split Arrow batches by text size.

Tokenising needs about thirty times as much memory as the text, and a Python worker retains its peak
allocation. Processing in slices keeps memory usage independent of Spark's batch size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SLICE_BYTES = 2 << 20


def slice_by_size(sizes: np.ndarray, size_limit: int) -> Iterator[slice]:
    """Yield one or more consecutive row slices, each totalling less than ``size_limit``.

    An oversized row gets its own slice.
    """
    offsets = np.append(0, np.cumsum(sizes, dtype=np.int64))
    start = 0
    while (
        stop := max(
            int(np.searchsorted(offsets, offsets[start] + size_limit)) - 1, start + 1
        )
    ) < len(sizes):
        yield slice(start, stop)
        start = stop
    yield slice(start, len(sizes))


def slice_by_text_size(*columns: pa.Array) -> Iterator[slice]:
    """Yield one or more consecutive row slices of bounded text size. An oversized row gets its own slice."""
    sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        for column in columns
    )
    return slice_by_size(sizes, _SLICE_BYTES)


def split_batches(
    batches: Iterable[pa.RecordBatch], *text_columns: str
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``slice_by_text_size`` to the named columns."""
    for batch in batches:
        for row_slice in slice_by_text_size(*(batch[name] for name in text_columns)):
            yield batch[row_slice]


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    """Wrap ``func`` to process a text column one slice at a time, using ``slice_by_text_size``."""

    def wrapper(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_text_size(texts)]
        )

    return wrapper
