"""Staging of intermediate tables and shuffle partition sizing for multi-step operators."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from lureline.session import get_fixed_partition_count
from lureline.sources.folders import ScratchFolder, escape_glob

MAX_BROADCAST_ROWS = 200_000
# Buckets are sized to fit in memory, so their count can far exceed a reasonable number of shuffle partitions.
MAX_TASKS = 100_000

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process a few megabytes of text at a time, so larger batches would only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# Small row groups keep the writers' buffers small and let the next step split the files.
_FILE_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 << 20}


class StagingArea(ScratchFolder):
    """A scratch directory under the shared checkpoint directory, for shuffle-heavy steps with small outputs."""

    def store(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to Parquet and read it back, to truncate its lineage and survive executor loss.

        The step's shuffle files are cleaned up as soon as the write finishes, so an operator's peak
        disk usage is that of its largest step rather than the sum of all steps.
        """
        path = f"{self.path}/table-{uuid.uuid4().hex}"
        conf = self.spark.conf
        original_settings = {name: conf.get(name) for name in _STEP_SETTINGS}
        for name, value in _STEP_SETTINGS.items():
            conf.set(name, value)
        try:
            df.write.options(**_FILE_OPTIONS).parquet(path)
        finally:
            for name, value in original_settings.items():
                conf.set(name, value)
        return self.spark.read.schema(df.schema).parquet(escape_glob(path))


def broadcast_if_small(staged_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if there are at most ``MAX_BROADCAST_ROWS`` rows. Expects a narrow, materialised table."""
    return (
        broadcast(staged_df) if staged_df.count() <= MAX_BROADCAST_ROWS else staged_df
    )


def partitions_for(spark: SparkSession, amount: float, per_partition: float) -> int:
    """Return the session's partition count, raised if needed so each gets at most ``per_partition`` of ``amount``."""
    return max(get_fixed_partition_count(spark), math.ceil(amount / per_partition))


def repartition_by_bucket(
    df: DataFrame, bucket_col: str, num_buckets: int
) -> DataFrame:
    """Repartition by bucket id, keeping each bucket's rows contiguous when several buckets share a partition."""
    partitioned_df = df.repartitionById(min(num_buckets, MAX_TASKS), bucket_col)
    return (
        partitioned_df
        if num_buckets <= MAX_TASKS
        else partitioned_df.sortWithinPartitions(bucket_col)
    )
