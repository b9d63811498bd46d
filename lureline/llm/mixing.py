"""Resample sources to target weights by Poisson replication, using only built-in Spark functions."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    coalesce,
    col,
    exp,
    explode,
    floor,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from lureline.llm.columns import bind, stored_size_bytes, unique_column_name
from lureline.llm.staging import StagingArea, broadcast_if_small, partitions_for

_PARTITION_BYTES = 128 << 20


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times and shuffle the result globally.

    The Poisson mean is the ``repetition_rate`` of the document's source (see ``compute_repetition_rates``),
    so each source reaches its target share of the output in expectation. The ``copy`` column numbers each
    row's copies from 0. Rows are sorted by ascending ``shuffle_key`` within and across partitions.

    Sampling hashes the seed, id, source and text, so it is deterministic across reruns, task retries and
    repartitioning, and duplicate rows are sampled identically. A null source is treated as its own source.
    Rows with a null id or text are sampled normally, and texts are never truncated. Empty input returns no rows.
    """
    rates = compute_repetition_rates(
        docs, weights, temperature=temperature, epochs=epochs
    )
    output_bytes = (
        rates.agg(F.sum(col("size") * col("repetition_rate"))).first()[0] or 0
    )
    num_partitions = partitions_for(docs.sparkSession, output_bytes, _PARTITION_BYTES)

    source_col, rate_col, row_hash_col = (
        unique_column_name(docs, name) for name in ("rated_source", "rate", "identity")
    )
    rate_lookup = broadcast_if_small(
        rates.select(
            col("source").alias(source_col), col("repetition_rate").alias(rate_col)
        )
    )
    num_copies = bind(
        _hash_to_uniform(col(row_hash_col)),
        lambda uniform: poisson_quantile(uniform, col(rate_col)),
    )
    return (
        docs.join(rate_lookup, col("source").eqNullSafe(col(source_col)), "left")
        .withColumns(
            {
                row_hash_col: xxhash64(lit(seed), "doc_id", "source", "text"),
                "repetition_rate": col(rate_col),
            }
        )
        .withColumn(
            "copy",
            explode(
                transform(array_repeat(lit(0), num_copies), lambda _, index: index)
            ),
        )
        .withColumn("shuffle_key", _hash_to_uniform(xxhash64(row_hash_col, "copy")))
        .drop(source_col, rate_col, row_hash_col)
        # Keys are uniformly distributed, so equal-width ranges give balanced partitions without a sampling pass.
        .repartitionById(
            num_partitions, floor(col("shuffle_key") * num_partitions).cast("int")
        )
        .sortWithinPartitions("shuffle_key")
    )


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the ``size`` in bytes, ``target_share`` and required ``repetition_rate`` of each ``source``.

    The target output size is ``epochs`` times the input size in bytes. ``weights`` are normalised to sum to
    one over the sources present, and unlisted sources get zero weight. By default, a source's weight is
    ``size ** (1 / temperature)``, so higher temperatures give a more uniform mix.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "the temperature must be positive, and epochs and weights finite and not negative"
        )
    source_sizes = StagingArea(docs.sparkSession).store(
        docs.groupBy("source").agg(F.sum(stored_size_bytes()).alias("size"))
    )
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        weight_cases = (
            when(col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    total_size, total_weight = source_sizes.agg(F.sum("size"), F.sum(weight)).first()
    target_share = weight / total_weight if total_weight else lit(0.0)
    rate = target_share * (epochs * (total_size or 0)) / col("size")
    return source_sizes.withColumns(
        {"target_share": target_share, "repetition_rate": rate}
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    PMF terms are computed in log space because the first term underflows for means above about 700.
    """

    def make_state(count: Column, log_term: Column, total: Column) -> Column:
        return struct(
            count.alias("count"), log_term.alias("log_term"), total.alias("total")
        )

    def add_term(acc: Column, count: Column) -> Column:
        log_term = acc.log_term + log(mean / count)
        return when(acc.total > probability, acc).otherwise(
            make_state(count, log_term, acc.total + exp(log_term))
        )

    # The tail probability beyond this count is below the resolution of the uniform samples.
    max_count = ceil(mean + 9 * sqrt(mean) + 12).cast("int")
    return aggregate(
        sequence(lit(1), max_count), make_state(lit(0), -mean, exp(-mean)), add_term
    )["count"]


def _hash_to_uniform(hash_value: Column) -> Column:
    """Map a 64-bit hash to a uniform value in [0, 1)."""
    return shiftrightunsigned(hash_value, 12) / float(1 << 52)
