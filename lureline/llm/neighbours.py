"""Approximate nearest neighbour search using multi-probe p-stable LSH, reranked by exact distance."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    explode_outer,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from lureline.llm.arrays import concat_ranges, find_runs
from lureline.llm.multiprobe import HashTables, tune_hash_tables
from lureline.llm.staging import StagingArea, broadcast_if_small, partitions_for

_COMPONENTS_PER_TASK = 4_000_000
_MIN_SLICE_SIZE = 200
_BACKGROUND_ROWS = 2000
_PAIRS_SCHEMA = "query_id long, vec_id long, score double"


class _VectorCollection(NamedTuple):
    """A staged table with ``id`` and ``vector`` columns, plus its row count and dimensionality."""

    table: DataFrame
    rows: int
    dimensions: int


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    recall: float = 0.97,
    tuning_queries: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding`` columns. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id`` and the Euclidean distance as ``score``.

    Every vector is indexed in every hash table. Each query probes perturbed buckets in order of estimated
    success probability. Candidates are deduplicated and ranked by double-precision distance, with ties broken
    by the smaller id. A vector with the same id as the query is excluded.

    The hash parameters and probe count are tuned to reach ``recall`` against the exact neighbours of at most
    ``tuning_queries`` queries. Queries with fewer than ``k`` candidates fall back to exhaustive search.
    Buckets are never truncated: large ones are salted across tasks, and their probes are replicated to each.

    Rows are dropped if the id is null, or if the vector is null, is all zeros, has a null or non-finite
    component, or does not have the most common length. Duplicate ids keep only their smallest vector.
    Other columns are ignored. If either input is empty, the result is empty.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and the recall a share above zero")
    staging = StagingArea(vectors.sparkSession)
    valid_vectors = staging.store(_prepare_vectors(vectors))
    length_counts = (
        valid_vectors.groupBy(F.size("vector").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
    )
    dimensions, num_rows = length_counts.first() or (1, 0)
    collection = _VectorCollection(
        valid_vectors.filter(F.size("vector") == dimensions), num_rows, dimensions
    )
    queries = staging.store(
        _prepare_vectors(queries).filter(F.size("vector") == dimensions)
    )
    exhaustive_tables = HashTables.exhaustive(dimensions)

    query_sample = staging.store(_sample(queries, tuning_queries))
    ground_truth = staging.store(
        _search_buckets(collection, query_sample, exhaustive_tables, k, staging)
    )
    true_neighbours = collection.table.toDF("vec_id", "neighbour").join(
        broadcast_if_small(ground_truth), "vec_id"
    )
    pairs = true_neighbours.join(
        broadcast(query_sample.toDF("query_id", "query")), "query_id"
    ).toArrow()
    background = _sample(collection.table, _BACKGROUND_ROWS).toArrow()["vector"]
    tuning_data = (
        _to_matrix(column, dimensions)
        for column in (pairs["query"], pairs["neighbour"], background)
    )
    results = staging.store(
        _search_buckets(
            collection,
            queries,
            tune_hash_tables(*tuning_data, num_rows, recall, seed),
            k,
            staging,
        )
    )

    complete_query_ids = results.filter(col("rank") == k).select("query_id")
    incomplete_queries = staging.store(
        queries.join(complete_query_ids.toDF("id"), "id", "left_anti")
    )
    if incomplete_queries.isEmpty():
        return results
    fallback_results = _search_buckets(
        collection, incomplete_queries, exhaustive_tables, k, staging
    )
    return results.join(complete_query_ids, "query_id", "left_semi").unionByName(
        fallback_results
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    by_id = df.filter(is_valid).groupBy(col("vec_id").cast("long"))
    return by_id.agg(F.min("embedding")).toDF("id", "vector")


def _sample(df: DataFrame, size: int) -> DataFrame:
    return df.orderBy(xxhash64("id")).limit(size)


def _search_buckets(
    collection: _VectorCollection,
    queries: DataFrame,
    tables: HashTables,
    k: int,
    staging: StagingArea,
) -> DataFrame:
    """Co-partition vectors and probes by bucket, rank candidates per task, and merge into a top ``k`` per query."""
    dimensions = collection.dimensions
    num_entries = collection.rows * len(tables.bases)
    num_partitions = partitions_for(
        queries.sparkSession, num_entries * dimensions, _COMPONENTS_PER_TASK
    )
    entries = collection.table.withColumn(
        "bucket", _explode_buckets(tables.buckets, dimensions)
    )
    num_slices = ceil(
        F.count("*") / max(_MIN_SLICE_SIZE, num_entries // num_partitions // 2)
    ).alias("slices")
    skewed_buckets = broadcast_if_small(
        staging.store(entries.groupBy("bucket").agg(num_slices).filter("slices > 1"))
    )
    num_slices = coalesce("slices", lit(1))
    entries = entries.join(skewed_buckets, "bucket", "left").withColumn(
        "slice", pmod(xxhash64("id"), num_slices)
    )
    probes = queries.withColumn(
        "bucket", _explode_buckets(tables.probe_sequence, dimensions)
    ).join(skewed_buckets, "bucket", "left")
    probes = probes.withColumn("slice", explode(sequence(lit(0), num_slices - 1)))
    local_top_k = (
        entries.withColumn("is_probe", lit(False))
        .unionByName(probes.withColumn("is_probe", lit(True)))
        .repartition(num_partitions, "bucket", "slice")
        .sortWithinPartitions("is_probe", "id")
        .select("is_probe", "bucket", "id", "vector")
        .mapInArrow(
            lambda batches: _rank_candidates(batches, dimensions, k), _PAIRS_SCHEMA
        )
    )
    merged = local_top_k.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return merged.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _explode_buckets(
    bucket_fn: Callable[[np.ndarray], np.ndarray], dimensions: int
) -> Column:
    @arrow_udf("array<long>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        # Process in chunks because computing a probe sequence takes far more memory than the vector itself.
        chunks = np.array_split(
            _to_matrix(vectors, dimensions), len(vectors) // 256 + 1
        )
        bucket_ids = np.vstack([bucket_fn(chunk) for chunk in chunks])
        return pa.ListArray.from_arrays(
            np.arange(len(bucket_ids) + 1) * bucket_ids.shape[1], bucket_ids.ravel()
        )

    return explode_outer(compute_buckets("vector"))


def _rank_candidates(
    batches: Iterable[pa.RecordBatch], dimensions: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Buffer and index a partition's vectors, which must precede its probes, then search one probe batch at a time."""
    vector_batches, index = [], None
    for batch in batches:
        first_probe = batch["is_probe"].false_count
        if first_probe:
            vector_batches.append(batch[:first_probe])
        if vector_batches and first_probe < len(batch):
            index = index or _BucketIndex(
                pa.Table.from_batches(vector_batches), dimensions
            )
            yield index.nearest(batch[first_probe:], k)


class _BucketIndex:
    """In-memory index from buckets to vectors. A vector that appears in several buckets is stored once."""

    def __init__(self, entries: pa.Table, dimensions: int) -> None:
        self.ids, first_indices, row_indices = np.unique(
            entries["id"].to_numpy(), return_index=True, return_inverse=True
        )
        self.vectors = _to_matrix(entries["vector"].take(first_indices), dimensions)
        order = np.argsort(entries["bucket"].to_numpy())
        self.buckets = entries["bucket"].to_numpy()[order]
        self.rows = row_indices[order]

    def nearest(self, probes: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return the ``k`` nearest vectors in each query's probed buckets. ``probes`` must be sorted by query id."""
        query_ids = probes["id"].to_numpy()
        probed_buckets = probes["bucket"].to_numpy()
        bucket_starts, bucket_ends = (
            np.searchsorted(self.buckets, probed_buckets, side)
            for side in ("left", "right")
        )
        starts, counts = find_runs(query_ids)
        results = []
        for start, count, query in zip(
            starts,
            counts,
            _to_matrix(probes["vector"].take(starts), self.vectors.shape[1]),
        ):
            query_slice = slice(start, start + count)
            candidates = np.unique(
                self.rows[
                    concat_ranges(
                        bucket_starts[query_slice],
                        bucket_ends[query_slice] - bucket_starts[query_slice],
                    )
                ]
            )
            candidates = candidates[self.ids[candidates] != query_ids[start]]
            distances = np.sqrt(np.square(self.vectors[candidates] - query).sum(axis=1))
            top_k = np.argsort(distances, kind="stable")[:k]
            results.append(
                (
                    np.full(len(top_k), query_ids[start]),
                    self.ids[candidates[top_k]],
                    distances[top_k],
                )
            )
        return pa.record_batch(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(-1, dimensions)
    )
