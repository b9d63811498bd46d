"""Group near-duplicate documents using an exact Jaccard similarity join on their word shingles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    size,
    zeroifnull,
)

from lureline.llm.arrays import (
    offsets,
    segment_ids,
    concat_ranges,
    mix_hash64,
    window_hashes,
)
from lureline.llm.components import connected_components
from lureline.llm.corpus import Corpus
from lureline.llm.metric_join import link_similar_sets
from lureline.llm.repeated_keys import MARK_BITS, MAX_COUNT_CAP, find_repeated_keys
from lureline.llm.staging import StagingArea, broadcast_if_small
from lureline.llm.texts import WordTokens, split_text_batches
from lureline.operators.sizing import broadcast_if_count_small

MAX_TASK_WEIGHT = 1_500_000


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold_pct: int = 75,
    *,
    task_weight: int = MAX_TASK_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Each document is the set of its ``shingle_size``-word shingles, with ASCII letters lowercased; a shorter text
    is one shingle. Two documents are linked if their Jaccard similarity is at least ``threshold_pct`` percent.
    ``n_links`` counts a document's links, and ``component_id`` is the smallest id in its connected component.

    Identical sets are deduplicated before the join. Similar sets must share one of their rarest shingles, so
    prefix filtering splits them into candidate cells; without it, nearly all distances would be 1 and no pivot
    would separate anything. Each cell is joined by recursive Voronoi partitioning (see ``metric_join``), and
    ``task_weight`` bounds the data per task. No link is missed. Shingles are identified by 58-bit hashes.

    Other columns are ignored. A null, empty or blank text has no shingles and no links, and texts are never
    truncated. Duplicate rows count as one document, and null ids sort last (see ``Corpus``). Empty
    input gives an empty result.
    """
    corpus = Corpus(docs)
    groups = corpus.with_id_of(
        _cluster_documents(corpus, shingle_size, threshold_pct, task_weight),
        "component",
        "component_id",
    )
    return (
        corpus.labelled_rows()
        .join(groups, "doc")
        .select("doc_id", "n_shingles", "component_id", "n_links")
    )


def keep_one_per_group(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold_pct: int = 75,
    *,
    task_weight: int = MAX_TASK_WEIGHT,
) -> DataFrame:
    """Keep one row, with all its columns, for the first document of each ``find_near_duplicate_groups`` group."""
    corpus = Corpus(docs)
    duplicates = _cluster_documents(
        corpus, shingle_size, threshold_pct, task_weight
    ).filter("doc != component")
    duplicates = StagingArea(docs.sparkSession).store(
        duplicates.select(col("doc").alias(corpus.key))
    )
    return corpus.once_each(
        corpus.rows.join(broadcast_if_small(duplicates), corpus.key, "left_anti")
    ).drop(corpus.key)


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each text's distinct shingles, sorted by row."""
    words = WordTokens(pc.ascii_lower(texts))
    lengths = np.diff(words.bounds)
    # Pad short texts to one full shingle with a sentinel symbol that represents no word.
    padding = np.where(lengths > 0, np.maximum(shingle_size - lengths, 0), 0)
    symbols = np.insert(words.symbols(), np.repeat(words.bounds[1:], padding), 0)
    counts = np.maximum(lengths + padding - shingle_size + 1, 0)
    hashes = window_hashes(symbols, shingle_size)[
        concat_ranges(offsets(lengths + padding)[:-1], counts)
    ]
    row_ids = segment_ids(counts)
    shingles = mix_hash64(hashes) >> np.uint64(64 - MARK_BITS)
    for row_shingles in np.split(shingles, offsets(counts)[1:-1]):
        row_shingles.sort()
    is_new = np.ones(len(row_ids), bool)
    is_new[1:] = (shingles[1:] != shingles[:-1]) | (row_ids[1:] != row_ids[:-1])
    return row_ids[is_new], shingles[is_new]


def _cluster_documents(
    corpus: Corpus, shingle_size: int, threshold_pct: int, task_weight: int
) -> DataFrame:
    """Return ``doc``, ``n_shingles``, ``n_links`` and the ``component`` key for each document."""
    if shingle_size < 1 or not 0 < threshold_pct <= 100:
        raise ValueError(
            "a shingle needs a word, and the similarity must be a percentage above zero"
        )
    texts = corpus.texts()
    spark = corpus.rows.sparkSession

    def fingerprint_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            row_ids, shingles = compute_shingle_sets(batch["text"], shingle_size)
            sizes = np.bincount(row_ids, minlength=len(batch))
            digests = [
                blake2b(part, digest_size=16).digest()
                for part in np.split(shingles, offsets(sizes)[1:-1])
            ]
            yield pa.record_batch(
                {"doc": batch["doc"], "size": sizes, "digest": digests}
            )

    def find_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row_ids, shingles = compute_shingle_sets(column, shingle_size)
        return row_ids, shingles, shingles

    with StagingArea(spark) as staging:
        fingerprints = staging.store(
            texts.mapInArrow(fingerprint_sets, "doc long, size long, digest binary")
        )
        equal_sets = fingerprints.filter("size > 0").groupBy("digest", "size")
        distinct_sets = staging.store(
            equal_sets.agg(F.min("doc").alias("node"), count("*").alias("copies"))
        )

        representatives = distinct_sets.select(
            col("node").alias("doc"), "copies", "size"
        )
        sets = find_repeated_keys(
            texts,
            find_shingles,
            corpus.text_bytes / WordTokens.TYPICAL_BYTES,
            MAX_COUNT_CAP,
            representatives,
        )
        sets = sets.toDF("node", "copies", "size", "elements")
        sets = staging.store(
            sets.filter(
                100 * size("elements").cast("long") >= threshold_pct * col("size")
            )
        )
        edges = staging.store(
            link_similar_sets(
                _assign_candidate_cells(sets, threshold_pct, staging),
                threshold_pct,
                task_weight,
                staging,
            )
        )

        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        clustered = distinct_sets.join(link_counts, "node", "left").join(
            connected_components(edges, staging), "node", "left"
        )
        return StagingArea(spark).store(
            fingerprints.join(clustered.drop("size"), "digest", "left").select(
                "doc",
                col("size").alias("n_shingles"),
                coalesce("root", "node", "doc").alias("component"),
                (zeroifnull(col("copies") - 1) + zeroifnull("links")).alias("n_links"),
            )
        )


def _assign_candidate_cells(
    sets: DataFrame, threshold_pct: int, staging: StagingArea
) -> DataFrame:
    """Apply prefix filtering and assign each candidate set a ``cell`` that contains all its possible matches.

    Elements follow one global order, rarest first. The first element shared by two similar sets is followed by
    enough others in both that it falls within both prefixes. For each prefix element, a set's ``tags`` hold the
    smallest node whose prefix contains that element. Cells are the connected components of the node-tag graph.
    """
    min_overlap = ceil(col("size") * threshold_pct / 100).cast("int")
    prefixes = sets.select(
        "node",
        explode(F.slice("elements", 1, size("elements") - min_overlap + 1)).alias(
            "element"
        ),
    )
    element_roots = prefixes.groupBy("element").agg(
        F.min("node").alias("root"), F.max("node").alias("last")
    )
    candidate_edges = prefixes.join(
        element_roots.filter("root != last"), "element"
    ).select("node", "root")
    candidate_edges = staging.store(candidate_edges.distinct())
    tagged = candidate_edges.groupBy("node").agg(collect_list("root").alias("tags"))
    assignments = tagged.join(
        connected_components(candidate_edges, staging), "node", "left"
    )
    assignments = assignments.select(
        "node", "tags", coalesce("root", "node").cast("string").alias("cell")
    )
    return sets.join(
        broadcast_if_count_small(assignments, candidate_edges.count()), "node"
    )
