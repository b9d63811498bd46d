"""Size checks for collecting, broadcasting and repartitioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 1_000_000

# Spark does not create file splits smaller than this, so a small input leaves cores idle.
_SMALLEST_SPLIT_BYTES = 4 << 20


class TooManyRowsError(ValueError):
    """Raised when a DataFrame that must fit in a single process exceeds its row limit."""


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising instead of truncating if it exceeds ``max_rows``."""
    rows = df.coalesce(1).take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooManyRowsError(f"expected at most {max_rows:,} {description}")
    return rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a narrow DataFrame if it has at most ``max_rows`` rows; otherwise leave it for a shuffle join.

    Spark does not know the size of an aggregate until it has started shuffling the other side of the
    join. Checking up front avoids shuffling the large side.
    """
    arrow_table = df.limit(max_rows + 1).toArrow()
    if len(arrow_table) > max_rows:
        return df
    return broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def broadcast_if_count_small(df: DataFrame, n_rows: float) -> DataFrame:
    """Broadcast a narrow DataFrame if its known row count is within the limit. Does not trigger a Spark job."""
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes for a scan. Does not trigger a Spark job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input evenly across all cores before expensive per-row work.

    A large input already has enough partitions and is returned unchanged, without a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores)
        if estimate_size_bytes(df) < n_cores * _SMALLEST_SPLIT_BYTES
        else df
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side results via Arrow, so that reading it starts no Python worker."""
    spark_schema = StructType.fromDDL(schema)
    columns = list(zip(*rows, strict=True)) or [()] * len(spark_schema)
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(spark_schema)), spark_schema
    )
