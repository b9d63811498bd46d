"""Connected components of a graph of any size, by alternating small-star and large-star steps."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from lureline.llm.staging import StagingArea


def connected_components(
    edges: DataFrame, staging: StagingArea, edges_per_task: int = 500_000
) -> DataFrame:
    """Given materialised (``node``, ``root``) edges, return each ``node`` with its component's minimum as ``root``.

    The roots themselves are omitted. Both steps (Kiveris et al., 2014) preserve the components, add no
    edges, and converge to a forest of stars in a logarithmic number of iterations. The small-star step
    contracts all edges buffered by a task, so shallow graphs converge quickly. The large-star step is an
    aggregation and a join, so no task has to hold all the neighbours of a high-degree node.
    """

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= 2 * edges_per_task:
                yield _contract_to_stars(buffer)
                buffer = []
        if buffer:
            yield _contract_to_stars(buffer)

    n_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    edges = edges.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    while True:
        edges = staging.store(
            edges.repartition(n_partitions, "node").mapInArrow(
                contract_partition, "node long, root long"
            )
        )
        parents = edges.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("up"), count("*").alias("n")
        )
        unconverged = parents.filter("n > 1").unionByName(
            parents.join(edges, "root", "left_semi")
        )
        if unconverged.isEmpty():
            return edges
        edges = edges.join(parents, "root", "left").select(
            "node", coalesce("up", "root").alias("root")
        )


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``n_nodes - 1`` of an in-memory graph with the smallest node in their component."""
    labels = np.arange(n_nodes)
    while (labels_differ := labels[left] != labels[right]).any():
        left = labels[left[labels_differ]]
        right = labels[right[labels_differ]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [batch[side].to_numpy() for side in ("node", "root") for batch in batches]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[find_component_roots(len(nodes), *node_indices.reshape(2, -1))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )
