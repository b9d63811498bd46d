"""Assign contiguous shards of roughly equal byte size from global prefix sums, using only Spark built-ins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from lureline.llm.columns import stored_size_bytes, unique_column_name
from lureline.llm.staging import (
    MAX_BROADCAST_ROWS,
    StagingArea,
    broadcast_if_small,
    partitions_for,
)

_ROWS_PER_RANGE = 1_000_000


def assign_shards(
    docs: DataFrame, num_shards: int, size: Column | None = None
) -> DataFrame:
    """Add ``size``, ``shard``, ``slot`` and ``byte_offset`` columns to the documents.

    Documents are ordered by ``doc_id`` and split by cumulative size at multiples of ``total_bytes / num_shards``.
    A document is assigned to the shard containing its first byte, so each shard is within one document
    of the target size. ``slot`` and ``byte_offset`` are its zero-based row and byte offsets within the shard.

    ``size`` must be positive and defaults to the text's UTF-8 byte length plus one. All columns are
    shuffled, so to compute only the layout, pass the ids with a size column instead of the texts.

    Null ids sort last, and ties on id are broken by row hash. Duplicate rows each get their own slot.
    Null or empty text counts as one byte. A text larger than the target size is not split, and can leave
    subsequent shards empty. Empty input returns an empty DataFrame.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    partition_col, partition_start_col, offset_col, shard_start_col = (
        unique_column_name(docs, name) for name in ("part", "base", "place", "origin")
    )
    tiebreaker_col = unique_column_name(docs, "tie")
    sort_keys = (col("doc_id").asc_nulls_last(), col(tiebreaker_col))

    hashable_cols = (
        col(f"`{name.replace('`', '``')}`")
        for name, dtype in docs.dtypes
        if "map<" not in dtype
    )
    sized_df = docs.withColumn(
        tiebreaker_col, struct(xxhash64(*hashable_cols), monotonically_increasing_id())
    )
    sized_df = sized_df.withColumn(
        "size", stored_size_bytes() if size is None else size.cast("long")
    )
    with StagingArea(docs.sparkSession) as staging:
        # Row ids let a range boundary fall between duplicate rows. Materialise them so they are stable on retry.
        staged_df = staging.store(sized_df)
        num_rows, total_bytes = staged_df.agg(count("*"), F.sum("size")).first()
        num_partitions = min(
            partitions_for(docs.sparkSession, num_rows, _ROWS_PER_RANGE),
            MAX_BROADCAST_ROWS,
        )
        partitioned_df = staged_df.repartitionByRange(
            num_partitions, *sort_keys
        ).withColumn(partition_col, spark_partition_id())
        partitioned_df = StagingArea(docs.sparkSession).store(partitioned_df)

    partition_totals = partitioned_df.groupBy(partition_col).agg(
        count("*").alias("rows"), F.sum("size").alias("bytes")
    )
    prefix_sums = [
        (F.sum(name).over(Window.orderBy(partition_col)) - col(name)).alias(name)
        for name in ("rows", "bytes")
    ]
    partition_starts = partition_totals.select(
        partition_col, struct(*prefix_sums).alias(partition_start_col)
    )

    running_window = (
        Window.partitionBy(partition_col)
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows_before = (
        col(partition_start_col)["rows"] + row_number().over(running_window) - 1
    )
    bytes_before = (
        col(partition_start_col)["bytes"]
        + F.sum("size").over(running_window)
        - col("size")
    )
    scaled_offset = col(offset_col)["bytes"].cast("decimal(20, 0)") * num_shards
    sharded_df = (
        partitioned_df.join(broadcast(partition_starts), partition_col)
        .withColumn(
            offset_col, struct(rows_before.alias("rows"), bytes_before.alias("bytes"))
        )
        .withColumn(
            "shard",
            call_function("div", scaled_offset, lit(total_bytes or 1)).cast("int"),
        )
    )

    shard_starts = StagingArea(docs.sparkSession).store(
        sharded_df.groupBy("shard").agg(F.min(offset_col).alias(shard_start_col))
    )
    offsets_in_shard = {
        "slot": col(offset_col)["rows"] - col(shard_start_col)["rows"],
        "byte_offset": col(offset_col)["bytes"] - col(shard_start_col)["bytes"],
    }
    result = sharded_df.join(broadcast_if_small(shard_starts), "shard").withColumns(
        offsets_in_shard
    )
    return result.drop(
        partition_col, partition_start_col, offset_col, shard_start_col, tiebreaker_col
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write the documents as Parquet to a new directory, partitioned by shard (``shard=N``).

    Multiple tasks can write to each shard, and every file is sorted by ``slot``.
    """
    assign_shards(docs, num_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
