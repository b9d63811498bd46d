"""Deduplicate passages across documents with prefix-partitioned sparse suffix trees."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import count, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    substring_index,
    when,
    xxhash64,
)

from lureline.llm.arrays import iter_groups, offsets, segment_ids, find_runs
from lureline.llm.corpus import Corpus
from lureline.llm.sparse_suffixes import (
    find_anchored_suffixes,
    min_shared_prefix_length,
    to_repeated_spans,
    remove_spans,
)
from lureline.llm.staging import (
    StagingArea,
    broadcast_if_small,
    repartition_by_bucket,
    partitions_for,
)
from lureline.llm.texts import WordTokens

# Below this size, the cost of splitting a subtree outweighs the reduction in skew.
_SMALL_SUBTREE_SIZE = 1000


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, *, group_suffixes: int = 15_000
) -> DataFrame:
    """Remove every word in a sequence of ``min_words`` words that also occurs in a document with a smaller id.

    Words are compared exactly, ignoring the whitespace between them. Sequences are matched against the
    original input, and repeats within a single document are kept.

    Suffixes (see ``sparse_suffixes``) are partitioned by prefix, with each prefix just long enough for its
    subtree to fit in a group of about ``group_suffixes`` suffixes. A task builds a group's subtrees top-down.
    Every deep internal node is a right-maximal repeat, and extending it to the left makes it maximal.
    A subtree that is too large at every prefix length, e.g. for a very frequent passage, is distributed
    across all groups, and their nodes at full window depth are merged.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (the maximal removed
    word ranges) and ``text`` (the remaining words joined by single spaces). Other columns are ignored. Null
    text is treated as empty, and texts are never truncated. Duplicate rows count as one document, and null
    ids sort last (see ``Corpus``). Empty input returns an empty result.
    """
    spark = docs.sparkSession
    min_prefix_len = min_shared_prefix_length(min_words)
    corpus = Corpus(docs)

    def find_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in iter_groups(batches, "group"):
            yield _find_maximal_repeats(suffixes, min_words, min_prefix_len)
            yield _find_first_window_occurrences(
                suffixes.filter(suffixes["crowded"]), min_words
            )

    with StagingArea(spark) as staging:
        suffixes = staging.store(find_anchored_suffixes(corpus, WordTokens, min_words))
        n_suffixes = suffixes.count()
        n_groups = partitions_for(spark, n_suffixes, group_suffixes)
        max_subtree_size = min(
            group_suffixes, max(_SMALL_SUBTREE_SIZE, n_suffixes // n_groups)
        )
        partition_key = when(col("crowded"), xxhash64("doc", "position")).otherwise(
            col("prefix")
        )
        group = pmod(partition_key, n_groups).cast("int").alias("group")
        with_group = _assign_prefixes(
            suffixes, min_prefix_len, max_subtree_size, staging
        ).select(group, "crowded", *suffixes.columns)
        partitioned = repartition_by_bucket(with_group, "group", n_groups)
        group_spans = partitioned.mapInArrow(
            find_repeats, "doc long, start long, stop long, node binary"
        )
        candidates = StagingArea(spark).store(group_spans)

    # Each group emits a node for only one document, so window partitions do not grow with the node's frequency.
    first_doc = F.min("doc").over(Window.partitionBy("node"))
    cross_group_repeats = (
        candidates.filter("node IS NOT NULL")
        .withColumn("first_doc", first_doc)
        .filter("doc > first_doc")
    )
    spans = (
        candidates.filter("node IS NULL")
        .unionByName(cross_group_repeats.drop("first_doc"))
        .drop("node")
    )
    result = remove_spans(corpus, WordTokens, spans).withColumnRenamed(
        "n_tokens", "n_words"
    )
    return result.withColumn("text", col("kept").cast("string")).drop("kept")


def _assign_prefixes(
    suffixes: DataFrame,
    max_prefix_len: int,
    max_subtree_size: int,
    staging: StagingArea,
) -> DataFrame:
    """Add ``prefix``, the hash of the shortest prefix (1, 3, 9, ... words) shared by at most ``max_subtree_size`` suffixes.

    Prefixes are capped at ``max_prefix_len``, because longer ones would separate suffixes that share a window.
    ``crowded`` is true where even the longest prefix is too frequent.
    """
    lengths = [
        *takewhile(
            lambda length: length < max_prefix_len, (3**power for power in count())
        ),
        max_prefix_len,
    ]
    prefixes = [
        xxhash64(substring_index(col("right").cast("string"), " ", length))
        for length in lengths
    ]
    prefix_counts = (
        suffixes.select(explode(array(*prefixes)).alias("prefix"))
        .groupBy("prefix")
        .count()
    )
    hot_prefixes = prefix_counts.filter(col("count") > max_subtree_size).select(
        "prefix", lit(True).alias("crowded")
    )
    hot_prefixes = broadcast_if_small(staging.store(hot_prefixes))
    suffixes = suffixes.withColumn("prefix", prefixes[0]).join(
        hot_prefixes, "prefix", "left"
    )
    for longer_prefix in prefixes[1:]:
        extended = suffixes.withColumn(
            "prefix", when(col("crowded"), longer_prefix).otherwise(col("prefix"))
        )
        suffixes = extended.drop("crowded").join(hot_prefixes, "prefix", "left")
    return suffixes


class TrieLevel(NamedTuple):
    """The internal nodes at one string depth: their leaves, grouped by node, and each node's leaf count."""

    depth: int
    leaves: np.ndarray
    sizes: np.ndarray


def iter_internal_nodes(
    tokens: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    root_sizes: np.ndarray,
    step: int = 1,
) -> Iterator[TrieLevel]:
    """Build compacted tries top-down over strings of token ids, and yield their branching nodes by depth.

    String ``i`` consists of ``lengths[i]`` tokens read from ``starts[i]`` in direction ``step``, followed by a
    unique terminator. ``root_sizes`` is the number of consecutive strings under each root.
    """
    leaves = np.arange(len(starts))
    sizes = root_sizes
    depth = 0
    while len(leaves):
        edge_labels = leaves + (1 << 31)
        active_idx = np.flatnonzero(lengths[leaves] > depth)
        edge_labels[active_idx] = tokens[starts[leaves[active_idx]] + step * depth]
        child_keys = segment_ids(sizes) << 32 | edge_labels
        order = np.argsort(child_keys, kind="stable")
        leaves = leaves[order]
        child_keys = child_keys[order]
        bounds = offsets(sizes)
        is_branching = child_keys[bounds[:-1]] != child_keys[bounds[1:] - 1]
        if is_branching.any():
            yield TrieLevel(
                depth, leaves[np.repeat(is_branching, sizes)], sizes[is_branching]
            )
        _, sizes = find_runs(child_keys)
        leaves = leaves[np.repeat(sizes > 1, sizes)]
        sizes = sizes[sizes > 1]
        depth = depth + 1


def _find_maximal_repeats(
    suffixes: pa.Table, window_size: int, min_prefix_len: int
) -> pa.RecordBatch:
    """Return the span around each suffix covered by repeats of at least ``window_size`` words from an earlier document."""
    left = WordTokens(suffixes["left"])
    right = WordTokens(suffixes["right"])
    left_tokens, right_tokens = (
        side.spelled().dictionary_encode().indices.to_numpy() for side in (left, right)
    )
    doc = suffixes["doc"].to_numpy()
    repeat_left = np.zeros(len(doc), np.int64)
    repeat_right = np.zeros(len(doc), np.int64)

    levels = iter_internal_nodes(
        right_tokens, right.bounds[:-1], np.diff(right.bounds), np.array([len(doc)])
    )
    if deep_levels := [level for level in levels if level.depth >= min_prefix_len]:
        suffix_idx = np.concatenate([level.leaves for level in deep_levels])
        right_depths = np.repeat(
            [level.depth for level in deep_levels],
            [len(level.leaves) for level in deep_levels],
        )
        node_sizes = np.concatenate([level.sizes for level in deep_levels])
        # For each deep node, a trie of its leaves' reversed left contexts branches where the repeat cannot be extended.
        for level in iter_internal_nodes(
            left_tokens,
            left.bounds[suffix_idx + 1] - 1,
            np.diff(left.bounds)[suffix_idx],
            node_sizes,
            -1,
        ):
            leaf_docs = doc[suffix_idx[level.leaves]]
            first_docs = np.repeat(
                np.minimum.reduceat(leaf_docs, offsets(level.sizes)[:-1]), level.sizes
            )
            repeat_idx = level.leaves[
                (leaf_docs > first_docs)
                & (level.depth + right_depths[level.leaves] >= window_size)
            ]
            repeat_left[suffix_idx[repeat_idx]] = level.depth
            np.maximum.at(
                repeat_right, suffix_idx[repeat_idx], right_depths[repeat_idx]
            )
    spans = to_repeated_spans(suffixes, repeat_left, repeat_right)
    return pa.record_batch(spans | {"node": pa.nulls(len(spans["doc"]), pa.binary())})


def _find_first_window_occurrences(
    suffixes: pa.Table, window_size: int
) -> pa.RecordBatch:
    """Within one group's part of a split subtree, return each window's occurrences in the first document containing it."""
    first_doc_by_key, occurrences = {}, []
    for suffix in suffixes.sort_by("doc").to_pylist():
        doc = suffix["doc"]
        left = suffix["left"]
        right = suffix["right"]
        if first_doc_by_key.setdefault((left, right), doc) < doc:
            continue
        context = left.split() + right.split()
        context_start = suffix["position"] - len(left.split())
        for offset in range(len(context) - window_size + 1):
            window_hash = blake2b(
                b" ".join(context[offset : offset + window_size]), digest_size=16
            ).digest()
            if first_doc_by_key.setdefault(window_hash, doc) == doc:
                occurrences.append(
                    {
                        "doc": doc,
                        "start": context_start + offset,
                        "stop": context_start + offset + window_size,
                        "node": window_hash,
                    }
                )
    schema = pa.schema(
        {
            "doc": pa.int64(),
            "start": pa.int64(),
            "stop": pa.int64(),
            "node": pa.binary(),
        }
    )
    return pa.RecordBatch.from_pylist(occurrences, schema)
