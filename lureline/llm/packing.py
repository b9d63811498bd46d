"""Best-fit packing of documents into training sequences, with per-bin duplicate and source constraints."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    xxhash64,
)

from lureline.llm.arrays import iter_groups, segment_ids, concat_ranges
from lureline.llm.columns import text_or_empty
from lureline.llm.staging import StagingArea
from lureline.session import get_fixed_partition_count


def pack_documents(
    docs: DataFrame,
    token_count: Column,
    capacity: int = 2048,
    *,
    cluster: Column | None = None,
    per_source: int = 1,
    pool_pieces: int = 10_000,
) -> DataFrame:
    """Assign every token of every document to a bin of ``capacity`` tokens.

    A document occupies ``token_count`` tokens plus one separator. Only documents that exceed the capacity are
    split, into full-size pieces and a remainder. A bin holds at most one piece per duplicate ``cluster``
    (identical texts by default) and at most ``per_source`` pieces per source. Pieces are hash-partitioned into
    pools of about ``pool_pieces`` to spread large sources and clusters evenly, and each pool is packed using
    best-fit decreasing.

    Returns one row per piece with its ``doc_id``, ``text_hash``, ``source``, ``cluster``, ``copy`` index,
    ``token_start`` and ``n_tokens`` within the document, ``bin_id`` and ``bin_offset``. Other columns are
    ignored. No text is shuffled; ``build_sequences`` writes the actual tokens to these positions.

    Duplicate rows are all packed, as copies 0, 1, ... in different bins. A null or empty text occupies only
    its separator. A null source or cluster is exempt from its constraint, and null ids are packed normally.
    Ties are broken by value, so the result does not depend on partitioning. Empty input returns no rows.
    """
    if min(capacity, per_source, pool_pieces) < 1:
        raise ValueError(
            "the capacity, the pieces per source and the pool size must be positive"
        )
    length = greatest(token_count.cast("long"), lit(0)) + 1
    cluster_key = (
        sha2(text_or_empty(), 256) if cluster is None else cluster.cast("string")
    )
    doc_metadata = docs.select(
        col("doc_id").cast("long"),
        text_hash(),
        col("source").cast("string"),
        cluster_key,
        length,
    )
    key_columns = ("doc_id", "text_hash", "source", "cluster", "length")
    doc_counts = StagingArea(docs.sparkSession).store(
        doc_metadata.toDF(*key_columns).groupBy(*key_columns).count()
    )
    num_pieces = (
        doc_counts.agg(F.sum(col("count") * ceil(col("length") / capacity))).first()[0]
        or 1
    )
    num_pools = math.ceil(num_pieces / pool_pieces)

    def pack_pools(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in iter_groups(batches, "pool"):
            yield from _pack_pool(pool, num_pools, capacity, per_source).to_batches()

    # Assign a row's copies to pools round-robin. Copies assigned to the same pool are shuffled as a single row.
    pooled_pieces = (
        doc_counts.withColumn(
            "token_start", explode(sequence(lit(0), col("length") - 1, lit(capacity)))
        )
        .withColumn(
            "copy", explode(sequence(lit(0), least("count", lit(num_pools)) - 1))
        )
        .withColumn(
            "n_tokens", least(col("length") - col("token_start"), lit(capacity))
        )
        .withColumn(
            "pool",
            (pmod(xxhash64(*key_columns, "token_start"), num_pools) + col("copy"))
            % num_pools,
        )
        .repartitionById(
            min(num_pools, get_fixed_partition_count(docs.sparkSession)),
            col("pool").cast("int"),
        )
        .sortWithinPartitions("pool", desc("n_tokens"), *key_columns, "token_start")
    )
    placement_schema = (
        "copy long, token_start long, n_tokens long, bin_id long, bin_offset long"
    )
    return pooled_pieces.mapInArrow(
        pack_pools,
        f"doc_id long, text_hash long, source string, cluster string, {placement_schema}",
    )


def text_hash() -> Column:
    """Hash the text to distinguish rows that share an id."""
    return xxhash64(text_or_empty())


@dataclass(eq=False)
class _Bin:
    number: int
    residual: int
    # Bitmaps of the sources that have reached their limit in this bin, and of the clusters it contains.
    sources: int = 0
    clusters: int = 0
    held: Counter = field(default_factory=Counter)


class BestFitPacker:
    """Bin packer that indexes bins by residual capacity to find the tightest eligible bin for each piece."""

    def __init__(self, capacity: int, per_source: int) -> None:
        self._capacity = capacity
        self._per_source = per_source
        self._opened = 0
        self._by_residual: defaultdict[int, list[_Bin]] = defaultdict(list)
        # Bit r is set if some bin has r tokens left, so the best fit is the first set bit at or above a piece's size.
        self._residuals = 0
        # Per-source bitmap of residuals at which every bin is known to be at that source's limit, and its reverse index.
        self._refusing: Counter[int] = Counter()
        self._refused: defaultdict[int, list[int]] = defaultdict(list)

    def place(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Add a piece and return its bin number and offset. ``source`` and ``cluster`` are single-bit masks or 0."""
        target_bin = self._take_tightest(size, source, cluster)
        if target_bin is None:
            target_bin = _Bin(self._opened, self._capacity)
            self._opened += 1
        offset = self._capacity - target_bin.residual
        target_bin.residual -= size
        target_bin.clusters |= cluster
        target_bin.held[source] += 1
        if target_bin.held[source] == self._per_source:
            target_bin.sources |= source
        self._by_residual[target_bin.residual].append(target_bin)
        self._residuals |= 1 << target_bin.residual
        for blocked_source in self._refused.pop(target_bin.residual, ()):
            self._refusing[blocked_source] &= ~(1 << target_bin.residual)
        return target_bin.number, offset

    def _take_tightest(self, size: int, source: int, cluster: int) -> _Bin | None:
        candidate_residuals = (
            (self._residuals & ~self._refusing[source]) >> size << size
        )
        while candidate_residuals:
            residual = (candidate_residuals & -candidate_residuals).bit_length() - 1
            bins = self._by_residual[residual]
            for index, candidate in enumerate(bins):
                if not (candidate.sources & source or candidate.clusters & cluster):
                    if len(bins) == 1:
                        self._residuals ^= 1 << residual
                    return bins.pop(index)
            if all(candidate.sources & source for candidate in bins):
                self._refusing[source] |= 1 << residual
                self._refused[residual].append(source)
            candidate_residuals &= candidate_residuals - 1
        return None


def _pack_pool(
    rows: pa.Table, num_pools: int, capacity: int, per_source: int
) -> pa.Table:
    copy_counts = (
        rows["count"].to_numpy() - 1 - rows["copy"].to_numpy()
    ) // num_pools + 1
    pieces = rows.take(segment_ids(copy_counts))

    def encode_bitmasks(name: str) -> Iterator[int]:
        codes = pieces[name].combine_chunks().dictionary_encode().indices
        return (0 if code is None else 1 << code for code in codes.to_pylist())

    place = BestFitPacker(capacity, per_source).place
    bin_numbers, offsets = np.array(
        list(
            map(
                place,
                pieces["n_tokens"].to_pylist(),
                encode_bitmasks("source"),
                encode_bitmasks("cluster"),
            )
        )
    ).T
    return pa.table(
        {
            name: pieces[name]
            for name in (
                "doc_id",
                "text_hash",
                "source",
                "cluster",
                "copy",
                "token_start",
                "n_tokens",
            )
        }
        | {
            "copy": pieces["copy"].to_numpy()
            + num_pools * concat_ranges(0, copy_counts)
        }
        | {
            "bin_id": pieces["pool"].to_numpy() << 32 | bin_numbers,
            "bin_offset": offsets,
        }
    )
