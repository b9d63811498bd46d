"""Remove repeated byte strings with a range-partitioned sparse suffix array."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    make_valid_utf8,
    pmod,
    row_number,
    substring,
    xxhash64,
)

from lureline.llm.arrays import (
    iter_groups,
    offsets,
    segment_ids,
    concat_ranges,
    find_runs,
)
from lureline.llm.corpus import Corpus
from lureline.llm.sparse_suffixes import (
    find_anchored_suffixes,
    min_shared_prefix_length,
    to_repeated_spans,
    remove_spans,
)
from lureline.llm.staging import MAX_TASKS, StagingArea, partitions_for
from lureline.llm.texts import ByteTokens, binary_array, uint64_windows

_WINDOWS_PER_SORT = 250_000


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 100, *, bucket_suffixes: int = 100_000
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Substrings never
    cross documents and are matched against the original input, so the first occurrence of each is kept.

    Suffixes (see ``sparse_suffixes``) are range-partitioned by their leading bytes, using sampled boundaries.
    Buckets of about ``bucket_suffixes`` suffixes are sorted with multikey quicksort, which makes equal strings
    adjacent. A boundary can fall between suffixes with the same prefix, so a frequent passage is spread over
    many partitions. The strings at both ends of each bucket are then compared across partitions.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the maximal removed
    byte ranges), ``kept`` (the remaining bytes) and ``text`` (``kept`` decoded, with U+FFFD for any partly
    removed character). Other columns are ignored. Null text is treated as empty, and texts are never
    truncated. Duplicate rows count as one document, and null ids sort last (see ``Corpus``). Empty input
    returns an empty result.
    """
    spark = docs.sparkSession
    min_prefix_len = min_shared_prefix_length(min_bytes)
    corpus = Corpus(docs)

    def find_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in iter_groups(batches, "bucket"):
            yield from _find_repeats_in_bucket(suffixes, min_bytes, min_prefix_len)

    with StagingArea(spark) as staging:
        suffixes = staging.store(find_anchored_suffixes(corpus, ByteTokens, min_bytes))
        n_buckets = partitions_for(spark, suffixes.count(), bucket_suffixes)
        n_partitions = min(n_buckets, MAX_TASKS)
        bucket_spans = (
            suffixes.repartitionByRange(
                n_partitions, "right", "left", "doc", "position"
            )
            .withColumn(
                "bucket",
                pmod(
                    xxhash64(substring("right", 1, min_prefix_len)),
                    math.ceil(n_buckets / n_partitions),
                ),
            )
            .sortWithinPartitions("bucket", "doc", "position")
            .mapInArrow(
                find_repeats, "doc long, start long, stop long, at_boundary binary"
            )
        )
        candidates = StagingArea(spark).store(bucket_spans)

    # Each partition emits a boundary string at most once, so no group here exceeds n_partitions rows.
    occurrence = row_number().over(
        Window.partitionBy("at_boundary").orderBy("doc", "start")
    )
    boundary_repeats = (
        candidates.filter("at_boundary IS NOT NULL")
        .withColumn("occurrence", occurrence)
        .filter("occurrence > 1")
    )
    spans = (
        candidates.filter("at_boundary IS NULL")
        .unionByName(boundary_repeats.drop("occurrence"))
        .drop("at_boundary")
    )
    result = remove_spans(corpus, ByteTokens, spans).withColumnRenamed(
        "n_tokens", "n_bytes"
    )
    return result.withColumn("text", make_valid_utf8(col("kept").cast("string")))


def multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, width: int, segment_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort the ``width``-byte strings at ``starts`` within each consecutive segment.

    Returns the sort order and a mask over it that marks strings equal to their predecessor. Each iteration
    does a three-way partition of all unsorted segments on a pivot's current eight-byte digit. Only the part
    equal to the pivot advances to the next digit, so a common prefix is not compared twice.
    """
    digits = uint64_windows(data)
    rng = np.random.default_rng(0)
    order = np.arange(len(starts))
    is_repeat = np.zeros(len(starts), bool)
    segment_starts = offsets(segment_sizes)[:-1]
    sizes = segment_sizes
    depths = np.zeros(len(segment_sizes), np.int64)
    while True:
        is_tied = (depths >= width) & (sizes > 1)
        is_repeat[concat_ranges(segment_starts[is_tied] + 1, sizes[is_tied] - 1)] = True
        active_idx = np.flatnonzero((depths < width) & (sizes > 1))
        if not len(active_idx):
            return order, is_repeat
        segment_starts = segment_starts[active_idx]
        sizes = sizes[active_idx]
        depths = depths[active_idx]
        positions = concat_ranges(segment_starts, sizes)
        segment_idx = segment_ids(sizes)
        string_idx = order[positions]
        excess_bits = (8 * np.maximum(depths + 8 - width, 0)).astype(np.uint64)
        digit = (
            digits[starts[string_idx] + depths[segment_idx]] >> excess_bits[segment_idx]
        )
        pivot = digit[offsets(sizes)[:-1] + (rng.random() * sizes).astype(np.int64)][
            segment_idx
        ]
        partition_ids = 3 * segment_idx + (digit >= pivot) + (digit > pivot)
        order[positions] = string_idx[np.argsort(partition_ids, kind="stable")]
        sizes = np.bincount(partition_ids, minlength=3 * len(segment_starts))
        segment_starts = np.append(positions, 0)[offsets(sizes)[:-1]]
        depths = (depths[:, None] + [0, 8, 0]).ravel()


def _find_repeats_in_bucket(
    suffixes: pa.Table, window_size: int, min_prefix_len: int
) -> Iterator[pa.RecordBatch]:
    """Yield repeated spans, plus first occurrences that another partition may share. Expects suffixes in corpus order."""
    anchor = window_size - min_prefix_len
    context, left_lengths, right_lengths = _align_suffixes(
        suffixes, anchor, window_size
    )
    suffix_bytes = context[:, anchor:]
    keys = np.hstack(
        [
            suffix_bytes,
            context[:, :anchor],
            np.column_stack([left_lengths, right_lengths])
            .astype(np.uint16)
            .view(np.uint8),
        ]
    )
    starts = np.arange(len(keys)) * keys.shape[1]
    order, is_duplicate = multikey_quicksort(
        keys.ravel(), starts, keys.shape[1], np.array([len(keys)])
    )

    # If a suffix matches an earlier one on both sides of the anchor, its entire context is a repeat.
    repeat_left = np.zeros_like(left_lengths)
    repeat_right = np.zeros_like(right_lengths)
    duplicate_idx = order[is_duplicate]
    distinct_idx = order[~is_duplicate]
    repeat_left[duplicate_idx], repeat_right[duplicate_idx] = (
        left_lengths[duplicate_idx],
        right_lengths[duplicate_idx],
    )

    # The rest can share windows only within a suffix array interval with the same first min_prefix_len bytes.
    # A duplicate in another partition would also match this bucket's first or last suffix from the anchor onward.
    _, interval_sizes = find_runs(
        np.ascontiguousarray(suffix_bytes[distinct_idx, :min_prefix_len])
        .view(f"S{min_prefix_len}")
        .ravel()
    )
    interval_ids = np.zeros_like(order)
    interval_ids[distinct_idx] = segment_ids(interval_sizes)
    boundary_lcp = np.maximum(
        *(
            _common_prefix_length(suffix_bytes, suffix_bytes[end])
            for end in order[[0, -1]]
        )
    )
    candidates = np.sort(
        distinct_idx[
            np.repeat(interval_sizes > 1, interval_sizes)
            | (boundary_lcp[distinct_idx] >= min_prefix_len)
        ]
    )

    flat_context = context.ravel()
    for suffix_idx, offset in _iter_window_batches(
        candidates, window_size - right_lengths[candidates], left_lengths[candidates]
    ):
        group_keys = interval_ids[suffix_idx] * window_size + offset
        group_order = np.argsort(group_keys, kind="stable")
        suffix_idx = suffix_idx[group_order]
        offset = offset[group_order]
        starts = suffix_idx * context.shape[1] + anchor - offset
        window_order, is_repeat = multikey_quicksort(
            flat_context, starts, window_size, find_runs(group_keys[group_order])[1]
        )
        repeat_idx = window_order[is_repeat]
        unique_idx = window_order[~is_repeat]
        np.maximum.at(repeat_left, suffix_idx[repeat_idx], offset[repeat_idx])
        np.maximum.at(
            repeat_right, suffix_idx[repeat_idx], window_size - offset[repeat_idx]
        )

        boundary_idx = unique_idx[
            boundary_lcp[suffix_idx[unique_idx]] >= window_size - offset[unique_idx]
        ]
        locations = suffixes.select(["doc", "position"]).take(suffix_idx[boundary_idx])
        window_bytes = sliding_window_view(flat_context, window_size)[
            starts[boundary_idx]
        ].ravel()
        boundary_strings = binary_array(
            window_bytes, np.arange(len(boundary_idx) + 1) * window_size
        ).cast(pa.binary())
        spans = to_repeated_spans(
            locations, offset[boundary_idx], window_size - offset[boundary_idx]
        )
        yield pa.record_batch(spans | {"at_boundary": boundary_strings})

    spans = to_repeated_spans(suffixes, repeat_left, repeat_right)
    yield pa.record_batch(
        spans | {"at_boundary": pa.nulls(len(spans["doc"]), pa.binary())}
    )


def _align_suffixes(
    suffixes: pa.Table, anchor: int, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one zero-padded byte row per suffix, aligned at column ``anchor``, and the left and right context lengths."""
    left = ByteTokens(suffixes["left"])
    right = ByteTokens(suffixes["right"])
    left_lengths = np.diff(left.bounds)
    right_lengths = np.diff(right.bounds)
    context = np.zeros((len(suffixes), anchor + window_size), np.uint8)
    context[:, :anchor][np.arange(anchor, 0, -1) <= left_lengths[:, None]] = left.data
    context[:, anchor:][np.arange(window_size) < right_lengths[:, None]] = right.data
    return context, left_lengths, right_lengths


def _common_prefix_length(rows: np.ndarray, reference_row: np.ndarray) -> np.ndarray:
    is_mismatch = rows != reference_row
    return np.where(
        is_mismatch.any(axis=1), is_mismatch.argmax(axis=1), len(reference_row)
    )


def _iter_window_batches(
    suffix_idx: np.ndarray, min_offsets: np.ndarray, max_offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each suffix with every offset its anchor can have in a window, keeping equal offsets in the same batch."""
    n_batches = math.ceil((max_offsets - min_offsets + 1).sum() / _WINDOWS_PER_SORT)
    for low, high in pairwise(
        np.linspace(0, max_offsets.max(initial=0) + 1, n_batches + 1).astype(np.int64)
    ):
        first_offsets = np.maximum(min_offsets, low)
        counts = np.maximum(np.minimum(max_offsets + 1, high) - first_offsets, 0)
        yield np.repeat(suffix_idx, counts), concat_ranges(first_offsets, counts)
