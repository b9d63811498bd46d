"""Exact ranking within groups, without sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

# Each pass of the n-th smallest search narrows the value range by this many bits.
_HISTOGRAM_BITS = 12
_MERGE_FAN_IN = 64


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    k: int,
    tie_break: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank_no``.

    ``tie_break`` names a column that is unique within a group. For ``k`` below the window group limit
    threshold, Spark prunes each input partition before the shuffle. Otherwise, groups are first pruned
    over progressively fewer salt buckets, so the final step sees only a small multiple of ``k`` rows.
    """
    conf = df.sparkSession.conf

    def keep_top_k(input_df: DataFrame, *salt: Column) -> DataFrame:
        window = Window.partitionBy(*group_cols, *salt).orderBy(*order_cols, tie_break)
        return input_df.withColumn("rank_no", row_number().over(window)).filter(
            col("rank_no") <= k
        )

    if k >= int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        n_salt_buckets = int(conf.get("spark.sql.shuffle.partitions"))
        while n_salt_buckets > 1:
            df = keep_top_k(df, pmod(xxhash64(tie_break), lit(n_salt_buckets)))
            n_salt_buckets //= _MERGE_FAN_IN
    return keep_top_k(df)


@dataclass(frozen=True)
class RankQuery:
    """A query for the ``rank``-th smallest (1-based) of a group's values between ``low`` and ``high``."""

    group: int
    rank: int
    low: int
    high: int


def find_nth_smallest(
    df: DataFrame, group_col: str, value_col: str, queries: Sequence[RankQuery]
) -> list[int]:
    """Return the exact n-th smallest value for each query. ``group_col`` and ``value_col`` must be integer columns.

    Each pass builds a histogram of the remaining range and keeps the bucket containing the target
    rank. Only histograms are shuffled, and 64-bit values need at most six passes.
    """
    queries = list(queries)
    while pending := {
        i: query for i, query in enumerate(queries) if query.low < query.high
    }:
        buckets_sql = ", ".join(
            f"{i}, {_bucket_sql(group_col, value_col, query)}"
            for i, query in pending.items()
        )
        histograms_df = (
            df.selectExpr(
                f"{value_col} AS value",
                f"explode(map({buckets_sql})) AS (search, bucket)",
            )
            .filter("bucket IS NOT NULL")
            .groupBy("search", "bucket")
            .agg(F.count("*"), F.min("value"), F.max("value"))
        )
        ranks = {i: query.rank for i, query in pending.items()}
        for i, _, count, low, high in sorted(histograms_df.collect()):
            if 1 <= ranks[i] <= count:
                low, high = (high if ranks[i] == count else low), (
                    low if ranks[i] == 1 else high
                )
                queries[i] = RankQuery(pending[i].group, ranks[i], low, high)
            ranks[i] -= count
        if any(queries[i] == query for i, query in pending.items()):
            raise ValueError("a group has fewer values than the rank asked of it")
    return [query.low for query in queries]


def _bucket_sql(group_col: str, value_col: str, query: RankQuery) -> str:
    shift = max((query.high - query.low).bit_length() - _HISTOGRAM_BITS, 0)
    in_range = f"{group_col} = {query.group} AND {value_col} BETWEEN {query.low} AND {query.high}"
    return f"if({in_range}, shiftright(bigint({value_col}), {shift}), null)"
