"""A feature matrix cached on the executors for iterative training."""

from __future__ import annotations

import math
import pickle
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import NoOpSerializer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from lureline.functions.batches import slice_by_size
from lureline.functions.feature_space import FeatureWeightings
from lureline.functions.sparse import ScaledRows, SparseRows, unpack_features

# Size blocks by value count so that their arrays fit in the CPU cache, regardless of row length.
_VALUES_PER_BLOCK = 80_000
# Approximate limit on the partial sums received by any task or by the driver.
_TREE_FAN_IN = 16
# A cached partition holds the blocks of at most this many input partitions.
_MAX_COLLECT_PARTITIONS = 16
# Sketch buckets per feature, and the shards they are split into. A partition updates one shard, so it sends less data.
_SKETCH_SUMS, _SKETCH_SLABS = 512, 4


@dataclass(frozen=True)
class Block:
    """Rows from one Arrow batch with the same group and label.

    With weightings, each row is split into parts, and ``part_factors`` is indexed by weighting, row and part.
    """

    group: int
    label: int
    rows: SparseRows
    part_factors: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.rows if self.part_factors is None else self.part_factors[0])

    def pack(self) -> bytes:
        """Serialise the block for caching as plain numbers and arrays, which load far faster than objects."""
        arrays = (self.rows.sizes, self.rows.idx, self.rows.values)
        return pickle.dumps(
            (self.group, self.label, *arrays, self.part_factors), protocol=5
        )

    @classmethod
    def unpack(cls, packed: bytes) -> Block:
        """Deserialise a block produced by ``pack``."""
        group, label, *arrays, part_factors = pickle.loads(packed)
        return cls(group, label, SparseRows(*arrays), part_factors)


class TrainingSet:
    """A feature matrix cached on the executors as numpy blocks. Use as a context manager.

    Backed by an RDD because every iteration reruns the same small function: a DataFrame would replan
    the query and convert every row to Arrow each time. Lost blocks are recomputed from lineage.
    """

    def __init__(
        self, blocks: RDD[bytes], weightings: FeatureWeightings | None = None
    ) -> None:
        self.weightings = weightings
        # Blocks are already serialised. Any other storage level would compress them and decompress on every pass.
        self._blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self._counts = Counter(
            self.total(lambda block: {(block.group, block.label): len(block)})
        )

    @classmethod
    def of(
        cls,
        features_df: DataFrame,
        group: Column | None = None,
        precision: type = np.float32,
        weightings: FeatureWeightings | None = None,
    ) -> TrainingSet:
        """Build a training set from a DataFrame with ``label`` and ``features``, which may be compact.

        ``group`` is a zero-based group index, such as the fold. Values are cached in single precision
        by default, which halves the data read per pass. All sums use double precision. If ``weightings``
        is given, the features must be unweighted, and each problem selects the weighting to apply.
        """
        group = lit(0) if group is None else group
        keyed_df = features_df.select(
            (group * 2 + expr("int(label = 1)")).alias("key"), "features"
        )
        blocks_df = keyed_df.mapInArrow(
            partial(_pack_blocks, precision=precision, weightings=weightings),
            "block binary",
        )
        return cls(_to_bytes_rdd(_rebalance_partitions(blocks_df)), weightings)

    def __enter__(self) -> TrainingSet:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()

    @property
    def n_rows(self) -> int:
        """The total row count across all groups."""
        return self._counts.total()

    def class_sizes(self, groups: Iterable[int]) -> tuple[int, int]:
        """Return the legitimate and phishing row counts for ``groups``."""
        groups = list(groups)
        return sum(self._counts[group, 0] for group in groups), sum(
            self._counts[group, 1] for group in groups
        )

    def margins(self, models: Sequence[tuple[np.ndarray, float]]) -> TrainingSet:
        """Return a set whose only feature is each row's margin under its group's coefficients and intercept."""

        def score_block(packed: bytes) -> bytes:
            block = Block.unpack(packed)
            coef, intercept = models[block.group]
            margins = block.rows.dot(coef) + intercept
            return Block(
                block.group, block.label, SparseRows.single_feature(margins)
            ).pack()

        return TrainingSet(self._blocks.map(score_block))

    def flat_map(self, func: Callable[[Block], Iterable]) -> RDD:
        """Flat-map ``func`` over the blocks without collecting. Consume the RDD before the set is closed."""
        return self._blocks.map(Block.unpack).flatMap(func)

    def total(self, func: Callable[[Block], Mapping]) -> dict:
        """Apply ``func`` to each block and sum the results by key, in one pass."""
        return _sum_by_key(self._blocks.map(Block.unpack).map(func))

    def sketch(
        self,
        weight_func: Callable[[Block], tuple[SparseRows | ScaledRows, np.ndarray]],
        features: np.ndarray,
        width: int,
    ) -> np.ndarray:
        """Compute a CountSketch vector for each of ``features``; their dot products estimate the weighted covariances.

        ``weight_func`` returns a block's rows and their weights. A single pass adds every row to one bucket with a
        random sign (Clarkson and Woodruff, 2013), so the sketch size is independent of the row count.
        """
        n_shards = min(self._blocks.getNumPartitions(), _SKETCH_SLABS)
        n_features = len(features)

        def sketch_partition(
            partition_id: int, blocks: Iterable[Block]
        ) -> Iterator[dict[int, np.ndarray]]:
            # The last two columns accumulate all unselected features and a constant term.
            rng = np.random.default_rng(partition_id)
            column_map = np.full(width, n_features)
            column_map[features] = np.arange(n_features)
            shard = np.zeros((_SKETCH_SUMS // n_shards, n_features + 2), np.float32)
            for rows, weights in map(weight_func, blocks):
                sizes, idx, values = rows.entries()
                bucket_offsets = (
                    rng.integers(len(shard), size=len(sizes)) * shard.shape[1]
                )
                factors = np.sqrt(weights) * rng.choice([-1, 1], len(sizes))
                weighted = (np.repeat(factors, sizes) * values).astype(np.float32)
                np.add.at(
                    shard.ravel(),
                    np.repeat(bucket_offsets, sizes) + column_map.take(idx),
                    weighted,
                )
                np.add.at(
                    shard.ravel(),
                    bucket_offsets + n_features + 1,
                    factors.astype(np.float32),
                )
            yield {partition_id % n_shards: shard}

        shards = _sum_by_key(
            self._blocks.map(Block.unpack).mapPartitionsWithIndex(sketch_partition)
        )
        sums = np.hstack([shards.pop(i).T for i in range(n_shards)])
        sketch, constant = sums[:n_features], sums[-1]
        sketch -= np.outer(sketch @ constant / (constant @ constant or 1), constant)
        return np.ascontiguousarray(sketch)


def _sum_by_key(partial_sums: RDD[Mapping]) -> dict:
    depth = math.ceil(math.log(max(partial_sums.getNumPartitions(), 2), _TREE_FAN_IN))
    return partial_sums.treeAggregate({}, _add_by_key, _add_by_key, depth)


def _rebalance_partitions(df: DataFrame) -> DataFrame:
    """Repartition the blocks evenly into a small multiple of the core count, if partitions outnumber cores.

    Every pass incurs per-task overhead and waits for stragglers, so one shuffle is quickly amortised.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = df.rdd.getNumPartitions()
    if n_partitions <= n_cores:
        return df
    return df.repartition(
        n_cores * math.ceil(n_partitions / (n_cores * _MAX_COLLECT_PARTITIONS))
    )


def _to_bytes_rdd(df: DataFrame) -> RDD[bytes]:
    """Convert a single binary column to an RDD of raw bytes. ``DataFrame.rdd`` would re-encode them byte by byte."""
    spark = df.sparkSession
    java_dataset = getattr(df._jdf, "as")(
        getattr(spark._jvm, "org.apache.spark.sql.Encoders").BINARY()
    )
    return RDD(java_dataset.toJavaRDD(), spark.sparkContext, NoOpSerializer())


def _pack_blocks(
    batches: Iterator[pa.RecordBatch],
    precision: type,
    weightings: FeatureWeightings | None,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["key"].to_numpy()
        for key in np.unique(keys).tolist():
            features = unpack_features(batch["features"].filter(keys == key))
            for row_slice in slice_by_size(
                features.field("idx").value_lengths().to_numpy(), _VALUES_PER_BLOCK
            ):
                rows = SparseRows.from_arrow(features[row_slice])
                rows = rows.astype(
                    np.min_scalar_type(rows.idx.max(initial=0)), precision
                )
                contents = (
                    _with_part_factors(rows, weightings) if weightings else (rows,)
                )
                yield pa.record_batch(
                    {"block": [Block(*divmod(key, 2), *contents).pack()]}
                )


def _with_part_factors(
    rows: SparseRows, weightings: FeatureWeightings
) -> tuple[SparseRows, np.ndarray]:
    parts = rows.cut(weightings.block_edges)
    return parts, np.stack(
        [
            weightings.reweigh(parts, i).part_factors
            for i in range(len(weightings.feature_factors))
        ]
    )


def _add_by_key(left: Mapping, right: Mapping) -> dict:
    return {**left, **{key: left.get(key, 0) + value for key, value in right.items()}}
