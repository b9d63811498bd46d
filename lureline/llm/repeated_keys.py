"""Find the hashed keys in each document that occur more than once in the corpus.

Most shingles and suffixes are unique and can never match. This exact count filters them out, at a cost
of a few shuffled bytes each, before an operator shuffles larger payloads.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from lureline.llm.arrays import offsets, find_runs, mix_hash64, iter_group_streams
from lureline.llm.staging import repartition_by_bucket, partitions_for
from lureline.llm.texts import split_text_batches

MARK_BITS = 58
MAX_COUNT_CAP = 31

_KEYS_PER_BUCKET = 1_000_000
_OCCURRENCE_DTYPE = np.dtype(
    [("key", "u8"), ("doc", "i8"), ("mark", "i8"), ("frequent", "?")]
)
_EMPTY_OCCURRENCES = np.empty(0, _OCCURRENCE_DTYPE)
_BLOCK_SCHEMA = "bucket int, occurrences long, block binary"
# Mark value for sentinel records, which belong to no document and only flag a key as frequent in its bucket.
_SENTINEL = -1

KeyFinder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]


def find_repeated_keys(
    texts: DataFrame,
    find_keys: KeyFinder,
    expected_keys: float,
    count_cap: int = 2,
    target_df: DataFrame | None = None,
) -> DataFrame:
    """Return the sorted ``marks`` of repeated-key occurrences for each ``doc`` that has any.

    ``find_keys`` takes a batch of texts and returns the row index, key and mark of each occurrence. A mark is a
    ``MARK_BITS``-bit payload, returned with its key's count (capped at ``count_cap``) packed into the high bits.
    If ``target_df`` (narrow rows with a ``doc`` column) is given, its rows are returned with a nullable ``marks``
    column instead, which avoids shuffling the marks again for a join.

    Hot keys do not cause skew. Once a key reaches the cap within a batch, its occurrences are spread across
    all buckets. Once it reaches the cap within its own bucket, they are flushed rather than buffered.
    """
    num_buckets = partitions_for(texts.sparkSession, expected_keys, _KEYS_PER_BUCKET)

    def bucket_occurrences(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            row, key, mark = find_keys(batch["text"])
            sorted_keys = np.sort(key)
            starts, counts = find_runs(sorted_keys)
            hot_keys = sorted_keys[starts[counts >= count_cap]]
            occurrences = np.empty(len(key), _OCCURRENCE_DTYPE)
            occurrences["key"], occurrences["doc"], occurrences["mark"] = (
                key,
                batch["doc"].to_numpy()[row],
                mark,
            )
            occurrences["frequent"] = pc.is_in(key, pa.array(hot_keys))
            partition_keys = np.append(
                np.where(
                    occurrences["frequent"], occurrences["doc"].astype(np.uint64), key
                ),
                hot_keys,
            )
            yield _serialise_blocks(
                np.concatenate([occurrences, _make_sentinels(hot_keys)]),
                mix_hash64(partition_keys) % np.uint64(num_buckets),
            )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return chain.from_iterable(
            map(count_bucket, iter_group_streams(batches, "bucket"))
        )

    def count_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, rows_since_flush = [_EMPTY_OCCURRENCES], 0
        for block in _deserialise_blocks(batches):
            buffer.append(block)
            rows_since_flush += len(block)
            if rows_since_flush > 2 * _KEYS_PER_BUCKET:
                occurrences = np.concatenate(buffer)
                counts = _counts(occurrences, count_cap)
                is_capped = counts == count_cap
                yield _route_to_document_buckets(
                    occurrences, counts, is_capped, num_buckets
                )
                buffer = [
                    occurrences[~is_capped],
                    _make_sentinels(np.unique(occurrences["key"][is_capped])),
                ]
                rows_since_flush = 0
        occurrences = np.concatenate(buffer)
        buffer.clear()
        counts = _counts(occurrences, count_cap)
        yield _route_to_document_buckets(occurrences, counts, counts > 1, num_buckets)

    def collect_marks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_group_by_document, iter_group_streams(batches, "bucket"))

    def attach_marks(blocks: pa.Table, rows: pa.Table) -> pa.Table:
        marks_by_doc = _group_by_document(blocks.to_batches())
        marks = marks_by_doc["marks"].take(
            pc.index_in(rows["doc"], marks_by_doc["doc"])
        )
        return rows.drop_columns("bucket").append_column("marks", marks)

    # An occurrence's bucket depends on its batch, so sort the rows to keep task retries deterministic.
    occurrences_df = repartition_by_bucket(
        texts.sortWithinPartitions("doc").mapInArrow(bucket_occurrences, _BLOCK_SCHEMA),
        "bucket",
        num_buckets,
    )
    marks_df = repartition_by_bucket(
        occurrences_df.mapInArrow(count_partition, _BLOCK_SCHEMA), "bucket", num_buckets
    )
    if target_df is None:
        return marks_df.mapInArrow(collect_marks, "doc long, marks array<long>")
    bucketed_target_df = repartition_by_bucket(
        target_df.withColumn(
            "bucket", _document_bucket(col("doc"), num_buckets).cast("int")
        ),
        "bucket",
        num_buckets,
    )
    cogrouped = marks_df.groupBy("bucket").cogroup(bucketed_target_df.groupBy("bucket"))
    return cogrouped.applyInArrow(
        attach_marks, f"{target_df.schema.toDDL()}, marks array<long>"
    )


def _document_bucket(doc: np.ndarray | Column, num_buckets: int) -> np.ndarray | Column:
    """Hash a document to a bucket using one Lehmer generator step, with identical results in NumPy and Spark."""
    modulus = (1 << 31) - 1
    return (doc % modulus + modulus) * 742_938_285 % modulus % num_buckets


def _make_sentinels(keys: np.ndarray) -> np.ndarray:
    sentinels = np.zeros(len(keys), _OCCURRENCE_DTYPE)
    sentinels["key"], sentinels["mark"], sentinels["frequent"] = keys, _SENTINEL, True
    return sentinels


def _serialise_blocks(occurrences: np.ndarray, bucket: np.ndarray) -> pa.RecordBatch:
    """Serialise occurrences to one row per bucket. The byte-plane layout lets all fields but the key compress well."""
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    raw = occurrences.view(np.uint8).reshape(-1, _OCCURRENCE_DTYPE.itemsize)
    starts, sizes = find_runs(bucket[order])
    planes = (
        raw.take(order[start : start + size], axis=0).T.copy()
        for start, size in zip(starts, sizes)
    )
    blocks = pa.array(
        [pa.compress(plane, "zstd", asbytes=True) for plane in planes], pa.binary()
    )
    return pa.record_batch(
        {
            "bucket": bucket[order[starts]].astype(np.int32),
            "occurrences": sizes,
            "block": blocks,
        }
    )


def _deserialise_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for size, block in zip(batch["occurrences"].to_pylist(), batch["block"]):
            planes = np.frombuffer(
                pa.decompress(
                    block.as_buffer(), size * _OCCURRENCE_DTYPE.itemsize, "zstd"
                ),
                np.uint8,
            )
            yield planes.reshape(-1, size).T.copy().view(_OCCURRENCE_DTYPE).ravel()


def _counts(occurrences: np.ndarray, count_cap: int) -> np.ndarray:
    keys = occurrences["key"].copy()
    order = np.argsort(keys)
    starts, sizes = find_runs(keys[order])
    totals = np.add.reduceat(
        np.where(occurrences["frequent"], count_cap, 1)[order], starts
    )
    counts = np.empty(len(occurrences), np.int64)
    counts[order] = np.repeat(np.minimum(totals, count_cap), sizes)
    return counts


def _route_to_document_buckets(
    occurrences: np.ndarray, counts: np.ndarray, mask: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    """Serialise the marks selected by ``mask``, with their counts, into blocks bucketed by document."""
    indices = np.flatnonzero(mask & (occurrences["mark"] != _SENTINEL))
    records = np.zeros(len(indices), _OCCURRENCE_DTYPE)
    records["doc"], records["mark"] = (
        occurrences["doc"][indices],
        counts[indices] << MARK_BITS | occurrences["mark"][indices],
    )
    return _serialise_blocks(records, _document_bucket(records["doc"], num_buckets))


def _group_by_document(blocks: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
    records = np.concatenate([_EMPTY_OCCURRENCES, *_deserialise_blocks(blocks)])
    order = np.lexsort((records["mark"], records["doc"]))
    doc = records["doc"][order]
    marks = records["mark"][order]
    starts, sizes = find_runs(doc)
    return pa.record_batch(
        {"doc": doc[starts], "marks": pa.ListArray.from_arrays(offsets(sizes), marks)}
    )
