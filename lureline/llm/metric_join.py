"""Exact set similarity join using distributed recursive Voronoi partitioning (see ``voronoi``)."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    ceil,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lureline.llm.arrays import iter_groups
from lureline.llm.staging import StagingArea, broadcast_if_small
from lureline.llm.voronoi import (
    PIVOT_CANDIDATES,
    SetBatch,
    choose_pivots,
    jaccard_distances,
    join_cell,
    split,
)
from lureline.session import get_fixed_partition_count

# A set's weight is its element count plus this overhead, which also bounds the number of sets and pairs per task.
BASE_SET_WEIGHT = 1000

_SET_COLUMNS = ("node", "copies", "size", "elements", "tags")
_MEMBER_COLUMNS = ("cell", "side", *_SET_COLUMNS)
# A cell is only split again if the previous split reduced it to at most this fraction of its parent's pairs.
_SPLIT_PROGRESS_RATIO = 0.75
_MAX_LEVELS = 6


def link_similar_sets(
    sets: DataFrame, threshold_percent: int, max_task_weight: int, staging: StagingArea
) -> DataFrame:
    """Link sets within each ``cell`` whose Jaccard similarity is at least ``threshold_percent``.

    Each input row has a ``node`` id, a duplicate count (``copies``), the set's ``size``, its shared
    ``elements``, and blocking keys (``tags``). Any two linked sets must share a tag. Pairs are never
    materialised. Each output row maps a ``node`` to a ``root`` in its connected component, and summing
    ``links`` per node gives the total ``copies`` of that node's matches.

    Cells that exceed ``max_task_weight`` are recursively split around pivots; smaller cells are split further
    within their task. Cells that pivots cannot separate, such as a single dense cluster, are tiled instead.
    """

    def join_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in iter_groups(batches, "cell"):
            node, side, copies = (
                cell[name].to_numpy() for name in ("node", "side", "copies")
            )
            roots, links = join_cell(SetBatch.of(cell), side, copies, threshold_percent)
            if links.any():
                yield pa.record_batch(
                    {"node": node, "root": node[roots], "links": links}
                ).filter(links > 0)

    members = sets.withColumns(
        {"side": lit(0), "complete": lit(False), "parent_pairs": lit(math.inf)}
    )
    task_sized_dfs, complete_link_dfs = [], []
    for level in range(_MAX_LEVELS + 1):
        members = staging.store(members)
        oversized_cells = staging.store(
            _find_oversized_cells(
                members, max_task_weight, may_split=level < _MAX_LEVELS
            )
        )
        treatments = {
            row.treatment
            for row in oversized_cells.select("treatment").distinct().collect()
        }
        members = members.join(broadcast_if_small(oversized_cells), "cell", "left")
        task_sized_dfs.append(
            members.filter("treatment IS NULL").select(*_MEMBER_COLUMNS)
        )
        if "count" in treatments:
            complete_link_dfs.append(
                _link_complete_cells(members.filter("treatment = 'count'"))
            )
        if "tile" in treatments:
            task_sized_dfs.append(
                _tile_cells(members.filter("treatment = 'tile'"), max_task_weight)
            )
        if "split" not in treatments:
            break
        members = _split_cells(
            members.filter("treatment = 'split'"), 1 - threshold_percent / 100
        )

    cells = reduce(DataFrame.unionByName, task_sized_dfs).repartition(
        get_fixed_partition_count(sets.sparkSession), "cell"
    )
    joined = cells.sortWithinPartitions("cell", "node").mapInArrow(
        join_cells, "node long, root long, links long"
    )
    return reduce(DataFrame.unionByName, complete_link_dfs, joined)


def _find_oversized_cells(
    members: DataFrame, max_task_weight: int, may_split: bool
) -> DataFrame:
    """Return cells too large for one task, with ``left`` and ``right`` side totals and the ``treatment`` to apply."""
    weight = size("elements") + BASE_SET_WEIGHT

    def aggregate_side(on_side: Column) -> Column:
        metrics = {"sets": lit(1.0), "weight": weight, "copies": col("copies")}
        return struct(
            *(
                F.sum(when(on_side, value).otherwise(0)).alias(name)
                for name, value in metrics.items()
            )
        )

    cell_stats = members.groupBy("cell", "complete", "parent_pairs").agg(
        ceil(F.sum(weight) / max_task_weight).alias("slices"),
        aggregate_side(col("side") != 2).alias("left"),
        aggregate_side(col("side") != 1).alias("right"),
        F.min("node").alias("root"),
        bool_or(col("side") == 0).alias("one_sided"),
    )
    pair_count = (
        col("left.sets") * col("right.sets") / when(col("one_sided"), 2).otherwise(1)
    )
    treatment = (
        when(pair_count < 1, "drop")
        .when(col("complete"), "count")
        .when(
            lit(may_split)
            & (pair_count <= _SPLIT_PROGRESS_RATIO * col("parent_pairs")),
            "split",
        )
        .otherwise("tile")
    )
    oversized_cells = cell_stats.filter("slices > 1").withColumns(
        {"pairs": pair_count, "treatment": treatment}
    )
    return oversized_cells.drop("complete", "parent_pairs", "one_sided")


def _split_cells(members: DataFrame, radius: float) -> DataFrame:
    """Split oversized cells slice by slice. Candidates are replicated so a cell's slices choose the same pivots."""

    def split_slice(rows: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("node")
        pivots = candidates.take(choose_pivots(SetBatch.of(candidates), radius))
        pivot_distances = jaccard_distances(SetBatch.of(rows), SetBatch.of(pivots))
        pivot_distances[
            rows["node"].to_numpy()[:, None] == pivots["node"].to_numpy()
        ] = 0
        replicas = split(pivot_distances, rows["side"].to_numpy(), radius)
        parent_columns = {
            name: rows[name].take(replicas.row)
            for name in ("cell", "pairs", *_SET_COLUMNS)
        }
        child_columns = {
            "child": replicas.child,
            "side": replicas.side.astype(np.int32),
            "complete": replicas.complete,
        }
        return pa.table(parent_columns | child_columns)

    sample_rank = row_number().over(
        Window.partitionBy("cell").orderBy(xxhash64("cell", "node"), "node")
    )
    candidates = members.withColumn("draw", sample_rank).filter(
        col("draw") <= PIVOT_CANDIDATES
    )
    slice_ids = explode(sequence(lit(0), col("slices") - 1)).alias("slice")
    candidates = candidates.select(
        *(col(name).alias(name) for name in ("cell", *_SET_COLUMNS)), slice_ids
    )
    sliced = members.select(
        *_MEMBER_COLUMNS, "pairs", pmod(xxhash64("node"), col("slices")).alias("slice")
    )
    schema = f"{sliced.select('cell', 'pairs', *_SET_COLUMNS).schema.toDDL()}, child long, side int, complete boolean"
    cogrouped = sliced.groupBy("cell", "slice").cogroup(
        candidates.groupBy("cell", "slice")
    )
    replicas = cogrouped.applyInArrow(split_slice, schema)
    children = replicas.withColumn("cell", concat_ws("/", "cell", "child"))
    return children.select(
        *_MEMBER_COLUMNS, "complete", col("pairs").alias("parent_pairs")
    )


def _tile_cells(members: DataFrame, max_task_weight: int) -> DataFrame:
    """Hash each side into blocks of half a task's weight and create one cell per block pair to compare.

    A set is only compared with blocks that contain one of its tags. The cost of a large but sparse cell, such
    as a long chain of revisions, therefore scales with the number of neighbours instead of quadratically.
    """
    with_block = members.withColumn(
        "own",
        pmod(xxhash64("node"), ceil(2 * _side_totals()[0]["weight"] / max_task_weight)),
    )
    node_tags = with_block.select(
        "cell", "side", "node", "own", explode("tags").alias("tag")
    )
    opposite_side = ((3 - col("side")) % 3).alias("side")
    blocks_by_tag = node_tags.groupBy("cell", "tag", opposite_side).agg(
        sort_array(collect_set("own")).alias("blocks")
    )
    candidate_blocks = array_distinct(flatten(collect_set("blocks"))).alias("blocks")
    blocks_by_node = (
        node_tags.join(blocks_by_tag, ["cell", "tag", "side"])
        .groupBy("cell", "node")
        .agg(candidate_blocks)
    )
    replicas = with_block.join(blocks_by_node, ["cell", "node"]).withColumn(
        "other", explode("blocks")
    )
    own_block = col("own")
    other_block = col("other")
    side = (
        when(col("side") != 0, col("side"))
        .when(own_block < other_block, 1)
        .when(own_block > other_block, 2)
        .otherwise(0)
    )
    tile_id = when(side == 2, concat_ws("x", other_block, own_block)).otherwise(
        concat_ws("x", own_block, other_block)
    )
    return replicas.select(
        concat_ws("/", "cell", tile_id).alias("cell"), side.alias("side"), *_SET_COLUMNS
    )


def _link_complete_cells(members: DataFrame) -> DataFrame:
    """Count links without comparing sets, for cells in which every pair is known to match."""
    self_copies = when(col("side") == 0, col("copies")).otherwise(0)
    return members.select(
        "node", "root", (_side_totals()[1]["copies"] - self_copies).alias("links")
    )


def _side_totals() -> tuple[Column, Column]:
    """Return the totals for a member's own side and for the opposite side of the join."""
    is_right = col("side") == 2
    left = col("left")
    right = col("right")
    return when(is_right, right).otherwise(left), when(is_right, left).otherwise(right)
