"""Build a SparkSession with the recommended configuration for these jobs."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A training job generates more classes than the default cache size of 100, causing repeated compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column operation slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, it is taken from ``spark-submit``.

    These settings do not affect results, so the jobs also work with any other session.
    """
    builder = SparkSession.builder.appName("lureline")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local (single-process) mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count to use where adaptive query execution cannot adjust it.

    Uses ``spark.sql.shuffle.partitions`` if it is set explicitly. Otherwise, local mode uses one partition
    per core, because Spark's default is sized for a cluster.
    """
    parallelism = spark.sparkContext.defaultParallelism
    if configured_partitions := spark.conf.get(SHUFFLE_PARTITIONS, None):
        return int(configured_partitions)
    return (
        parallelism
        if is_local(spark)
        else max(parallelism, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )
