"""Numpy and Arrow idioms used inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_A, _MIX_B = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive pieces starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive pieces, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of many ranges, one range after another."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of every run of equal neighbours."""
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_first)
    return starts, np.diff(starts, append=len(values))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A well-mixed, one-to-one 64-bit hash of integers."""
    mixed = values.astype(np.uint64) + _GOLDEN
    for shift, multiplier in ((30, _MIX_A), (27, _MIX_B)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def reduce_windows(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Combine every ``width`` consecutive values in logarithmically many steps. The last step's halves overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive symbols."""

    def chain(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        mixed = first * _MIX_A
        mixed ^= mixed >> np.uint64(29)
        mixed += second
        mixed *= _MIX_B
        return mixed

    return reduce_windows((symbols + np.uint64(1)) * _GOLDEN, width, chain)


def iter_groups(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """The groups of a partition that is sorted by a non-null column, holding one in memory at a time."""
    return (
        pa.Table.from_batches(list(group))
        for group in iter_group_streams(batches, column)
    )


def iter_group_streams(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """The same groups, each as a stream of its batches."""

    def pieces() -> Iterator[tuple[object, pa.RecordBatch]]:
        for batch in batches:
            encoded = pc.run_end_encode(batch[column])
            ends = encoded.run_ends.to_pylist()
            for value, start, end in zip(encoded.values.to_pylist(), [0, *ends], ends):
                yield value, batch[start:end]

    for _, members in groupby(pieces(), key=itemgetter(0)):
        yield (piece for _, piece in members)
