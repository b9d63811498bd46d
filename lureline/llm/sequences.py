"""Build token sequences for training from the placement produced by document packing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    col,
    collect_list,
    count,
    explode,
    first,
    flatten,
    floor,
    inline_outer,
    least,
    lit,
    raise_error,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from lureline.llm.packing import text_hash
from lureline.llm.staging import StagingArea, partitions_for

_COPIES_PER_BATCH = 64
_TOKENS_PER_TASK = 16_000_000
_MISMATCH_MESSAGE = "the documents or their tokens are not those that were packed"


def build_sequences(
    placement: DataFrame, docs: DataFrame, token_ids: Column, separator_id: int
) -> DataFrame:
    """Return one row per ``pack_documents`` bin, with ``bin_id``, ``token_ids``, ``doc_ids`` and ``piece_offsets``.

    The ``token_ids`` expression tokenises ``text``, and ``separator_id`` is appended to each document. The last two
    columns give each chunk's document and start offset, as needed for an attention mask. Sequences are not padded.
    The job fails if a chunk's text is missing from ``docs`` or its token count does not match the placement.

    Duplicate rows are tokenised once, and heavily duplicated rows are salted across several tasks. Different
    texts with the same id, or a null id, are distinguished by hash. Null or empty text yields only the separator,
    and long text is chunked without truncation. Other columns are ignored. An empty placement returns no rows.
    """
    spark = docs.sparkSession
    placement = StagingArea(spark).store(placement.drop("source", "cluster"))
    # Only documents over the bin capacity are split, so if any was split, the longest chunk equals the capacity.
    max_chunk_size, total_tokens = placement.agg(
        F.max("n_tokens"), F.sum("n_tokens")
    ).first()
    num_partitions = partitions_for(spark, total_tokens or 0, _TOKENS_PER_TASK)

    # Wrap the join key in a struct so that null ids also match.
    doc_key = struct(col("doc_id").cast("long").alias("doc_id"), "text_hash").alias(
        "document"
    )
    texts = docs.select("doc_id", "text", text_hash().alias("text_hash"))
    deduplicated_df = texts.groupBy(doc_key).agg(
        first("text").alias("text"), count("*").alias("copies")
    )
    chunks = _chunk_token_ids(
        deduplicated_df.select(
            "document", "copies", array_append(token_ids, separator_id).alias("ids")
        ),
        max_chunk_size or 1,
    )

    join_keys = ["document", "token_start", "turn"]
    num_salts = least(ceil(col("copies") / _COPIES_PER_BATCH), lit(num_partitions))
    salted_chunks = chunks.withColumn("turn", explode(sequence(lit(0), num_salts - 1)))
    salted_placement = placement.select(
        "*",
        doc_key,
        (floor(col("copy") / _COPIES_PER_BATCH) % num_partitions).alias("turn"),
    )
    joined_df = salted_placement.repartition(num_partitions, *join_keys).join(
        salted_chunks.repartition(num_partitions, *join_keys), join_keys, "left"
    )

    validated_ids = when(size("ids") == col("n_tokens"), col("ids")).otherwise(
        raise_error(_MISMATCH_MESSAGE)
    )
    return (
        joined_df.select(
            "bin_id",
            struct("bin_offset", "doc_id", validated_ids.alias("ids")).alias("piece"),
        )
        .repartition(num_partitions, "bin_id")
        .groupBy("bin_id")
        .agg(sort_array(collect_list("piece")).alias("pieces"))
        .select(
            "bin_id",
            flatten("pieces.ids").alias("token_ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.bin_offset").alias("piece_offsets"),
        )
    )


def _chunk_token_ids(tokenised_df: DataFrame, chunk_size: int) -> DataFrame:
    """Explode ``ids`` into ``chunk_size`` chunks (the last may be shorter), each with its ``token_start`` offset."""

    def build_chunk(start: Column) -> Column:
        return struct(
            start.cast("long").alias("token_start"),
            F.slice("ids", start + 1, chunk_size).alias("ids"),
        )

    starts = sequence(lit(0), size("ids") - 1, lit(chunk_size))
    return tokenised_df.select(
        "document", "copies", inline_outer(transform(starts, build_chunk))
    )
