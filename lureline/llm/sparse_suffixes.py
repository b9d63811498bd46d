"""Select the suffixes that must be indexed to find every repeated window, and remove the repeated spans.

A window's anchor is the start of its *minimizer*: the k-gram with the smallest hash, where k is two fifths
of the window size. It depends only on the window's content, so identical windows have their anchors at the
same offset, and their anchored suffixes share a prefix. Adjacent windows usually share an anchor. Indexing
the anchored suffixes, each with the left and right context covered by its windows, therefore finds
every repeat exactly while using only a small fraction of all suffixes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from lureline.llm.arrays import (
    reduce_windows,
    offsets,
    concat_ranges,
    mix_hash64,
    window_hashes,
)
from lureline.llm.corpus import Corpus
from lureline.llm.repeated_keys import MARK_BITS, find_repeated_keys
from lureline.llm.staging import StagingArea
from lureline.llm.texts import ByteTokens, WordTokens, split_text_batches

TokenUnit = type[ByteTokens] | type[WordTokens]

_REACH_BITS = 13
# Number of windows per chunk in the anchor search, sized so that the arrays fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64(2 * _CHUNK_SIZE - 1)
# Prefixes are shuffled as truncated hashes: a collision only adds an unnecessary candidate suffix.
_PREFIX_HASH_MASK = np.uint64((1 << 48) - 1)
_SUFFIXES_PER_BATCH = 8192


def min_shared_prefix_length(window_size: int) -> int:
    """Return the minimum common prefix length, in tokens, of two anchored suffixes that share a window."""
    if not 0 < window_size < 1 << _REACH_BITS:
        raise ValueError(
            f"a window must hold between 1 and {(1 << _REACH_BITS) - 1} tokens"
        )
    return max(1, 2 * window_size // 5)


def find_anchored_suffixes(
    corpus: Corpus, unit: TokenUnit, window_size: int
) -> DataFrame:
    """Return ``doc``, ``position``, ``left`` and ``right`` for suffixes whose prefix occurs at two or more anchors.

    ``right`` runs from the anchor to the end of its last window, and ``left`` from the start of its first to the anchor.
    """
    prefix_length = min_shared_prefix_length(window_size)

    def find_prefix_keys(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tokens = unit(column)
        chunks = [
            np.empty((5, 0), np.int64),
            *_find_anchors(tokens.symbols(), tokens.bounds, window_size, prefix_length),
        ]
        row, position, left_length, right_length, key = np.hstack(chunks)
        return (
            row,
            key.view(np.uint64),
            (position << _REACH_BITS | left_length) << _REACH_BITS | right_length,
        )

    def extract_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            tokens = unit(batch["text"])
            all_marks = batch["marks"].flatten().to_numpy() % (1 << MARK_BITS)
            all_rows = pc.list_parent_indices(batch["marks"]).to_numpy()
            for chunk_start in range(0, len(all_marks), _SUFFIXES_PER_BATCH):
                chunk = slice(chunk_start, chunk_start + _SUFFIXES_PER_BATCH)
                high_bits, right_length = np.divmod(all_marks[chunk], 1 << _REACH_BITS)
                position, left_length = np.divmod(high_bits, 1 << _REACH_BITS)
                anchor = tokens.bounds[all_rows[chunk]] + position
                yield pa.record_batch(
                    {
                        "doc": batch["doc"].take(all_rows[chunk]),
                        "position": position,
                        "left": tokens.join(
                            concat_ranges(anchor - left_length, left_length),
                            left_length,
                        ).cast(pa.binary()),
                        "right": tokens.join(
                            concat_ranges(anchor, right_length), right_length
                        ).cast(pa.binary()),
                    }
                )

    texts = corpus.texts()
    expected_keys = (
        corpus.text_bytes / unit.TYPICAL_BYTES * 2 / (window_size - prefix_length + 2)
    )
    candidates = texts.join(
        find_repeated_keys(texts, find_prefix_keys, expected_keys), "doc"
    )
    return candidates.mapInArrow(
        extract_suffixes, "doc long, position long, left binary, right binary"
    )


def remove_spans(corpus: Corpus, unit: TokenUnit, spans: DataFrame) -> DataFrame:
    """Remove possibly overlapping token ranges (``doc``, ``start``, ``stop``) from the documents.

    Each input row yields ``doc_id``, ``n_tokens``, ``n_removed``, the merged removed ``spans`` and the ``kept`` bytes.
    """

    def remove_from_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            tokens = unit(batch["text"])
            row, start, stop = _merge_spans(batch["spans"], tokens.bounds)
            n_tokens = np.diff(tokens.bounds)
            n_removed = np.bincount(row, stop - start, len(batch)).astype(np.int64)
            span_bounds = np.column_stack([start, stop]) + tokens.bounds[row, None]
            run_lengths = np.diff(
                span_bounds.ravel(), prepend=0, append=tokens.bounds[-1]
            )
            is_kept = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
            merged = pa.StructArray.from_arrays([start, stop], ["start", "stop"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].cast(pa.int64()),
                    "n_tokens": n_tokens,
                    "n_removed": n_removed,
                    "spans": pa.ListArray.from_arrays(
                        offsets(np.bincount(row, minlength=len(batch))), merged
                    ),
                    "kept": tokens.join(is_kept, n_tokens - n_removed).cast(
                        pa.binary()
                    ),
                }
            )

    spans_by_doc = (
        spans.repartition("doc")
        .groupBy("doc")
        .agg(collect_list(struct("start", "stop")).alias("spans"))
    )
    # Materialise this side so that Spark can split skewed join partitions when many rows map to one document.
    spans_by_doc = StagingArea(spans.sparkSession).store(spans_by_doc)
    schema = "doc_id long, n_tokens long, n_removed long, spans array<struct<start: long, stop: long>>, kept binary"
    return (
        corpus.labelled_rows()
        .join(spans_by_doc, "doc", "left")
        .mapInArrow(remove_from_batches, schema)
    )


def to_repeated_spans(
    suffixes: pa.Table, left_length: np.ndarray, right_length: np.ndarray
) -> dict[str, np.ndarray]:
    """Convert match lengths on either side of each anchor to ``doc``, ``start`` and ``stop``, skipping non-matches."""
    has_match = right_length > 0
    position = suffixes["position"].to_numpy()[has_match]
    doc = suffixes["doc"].to_numpy()[has_match]
    return {
        "doc": doc,
        "start": position - left_length[has_match],
        "stop": position + right_length[has_match],
    }


def _find_anchors(
    symbols: np.ndarray, bounds: np.ndarray, window_size: int, prefix_length: int
) -> Iterator[np.ndarray]:
    """Yield the row, position, left and right context lengths and prefix hash per run of windows sharing an anchor."""
    for chunk_start in range(0, len(symbols) - window_size + 1, _CHUNK_SIZE):
        hashes = window_hashes(
            symbols[chunk_start : chunk_start + _CHUNK_SIZE + window_size - 1],
            prefix_length,
        )
        # Pack the position into the low bits, so the minimum also gives the argmin and ties resolve to the leftmost.
        packed = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minima = reduce_windows(packed, window_size - prefix_length + 1, np.minimum)
        is_run_start = np.append(True, minima[1:] != minima[:-1])
        is_run_start[
            bounds[
                slice(
                    *np.searchsorted(bounds, [chunk_start, chunk_start + len(minima)])
                )
            ]
            - chunk_start
        ] = True
        first = np.flatnonzero(is_run_start)
        row = np.searchsorted(bounds, chunk_start + first, side="right") - 1
        last = np.minimum(
            np.append(first[1:], len(minima)) - 1,
            bounds[row + 1] - window_size - chunk_start,
        )
        row, first, last = (values[first <= last] for values in (row, first, last))
        anchor = (minima[first] & _POSITION_MASK).astype(np.int64)
        key = (mix_hash64(hashes[anchor]) & _PREFIX_HASH_MASK).astype(np.int64)
        yield np.stack(
            [
                row,
                chunk_start + anchor - bounds[row],
                anchor - first,
                last + window_size - anchor,
                key,
            ]
        )


def _merge_spans(
    spans: pa.ListArray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row and return their row, start and stop arrays."""
    row = pc.list_parent_indices(spans).to_numpy()
    # Shift to global offsets with a gap between texts, so spans from different texts are never merged.
    shift = bounds[row] + row
    start, stop = (
        np.sort(endpoints.to_numpy() + shift) for endpoints in spans.flatten().flatten()
    )
    is_gap = np.ones(len(row) + 1, bool)
    is_gap[1:-1] = start[1:] > stop[:-1]
    return row[is_gap[1:]], (start - shift)[is_gap[:-1]], (stop - shift)[is_gap[1:]]
