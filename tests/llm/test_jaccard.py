"""Test the Voronoi similarity join and connected components against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lureline.llm import queries
from lureline.llm.components import connected_components
from lureline.llm.jaccard import keep_one_per_group, find_near_duplicate_groups
from lureline.llm.metric_join import BASE_SET_WEIGHT
from lureline.llm.staging import StagingArea
from lureline.llm.voronoi import (
    SetBatch,
    jaccard_distances,
    intersection_union_sizes,
    split,
)
from tests.llm.support import (
    create_documents_df,
    identity,
    make_document_rows,
    make_edge_case_documents,
    generate_words,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_components(rows, shingle_size=5, threshold_percent=75):
    def build_shingles(text):
        words = (text or "").encode().lower().split()
        return (
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, 1))
            }
            if words
            else set()
        )

    shingle_sets = {identity(row): build_shingles(row["text"]) for row in rows}
    doc_ids = {identity(row): row["doc_id"] for row in rows}
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
        if 100 * min(len(x), len(y)) >= threshold_percent * max(len(x), len(y)) > 0
        and 100 * (intersection_size := len(x & y))
        >= threshold_percent * (len(x) + len(y) - intersection_size)
    ]
    labels = find_connected_components(shingle_sets, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        {
            "doc_id": doc_ids[key],
            "n_shingles": len(shingle_sets[key]),
            "component_id": doc_ids[labels[key]],
            "n_links": degrees[key],
        }
        for key in map(identity, rows)
    ]


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(30)}"
    return words


def generate_near_duplicate_clusters():
    """Generate three slightly overlapping clusters: one dense, one sparse and a chain with disjoint endpoints."""
    rng = random.Random(1)
    base_words = generate_words("line", 1500)
    dense_cluster = [base_words[:150] + [f"end{n}"] for n in range(90)]
    sparse_cluster = [
        apply_random_edits(base_words[100:260], rng.randrange(7), rng)
        for _ in range(130)
    ]
    chain = [
        apply_random_edits(base_words[start : start + 100], rng.randrange(2), rng)
        for start in range(0, 1400, 7)
    ]
    texts = [" ".join(words) for words in dense_cluster + sparse_cluster + chain]
    texts += [
        texts[3].upper(),
        texts[3],
        texts[100],
        "Too short",
        "too  SHORT",
        "too short here",
    ]
    rng.shuffle(texts)
    return make_document_rows(texts)


@pytest.mark.parametrize(
    "sets_per_task", [1000, 40], ids=["split inside a task", "split across tasks"]
)
def test_near_duplicate_groups_match_brute_force(spark, sets_per_task):
    result_df = find_near_duplicate_groups(
        create_documents_df(spark, generate_near_duplicate_clusters()),
        task_weight=sets_per_task * BASE_SET_WEIGHT,
    )
    assert_same_rows(
        result_df, brute_force_components(generate_near_duplicate_clusters())
    )


@pytest.mark.parametrize(("width", "percent"), [(1, 50), (3, 100)])
def test_custom_shingle_size_and_threshold_with_multiple_buckets_per_task(
    spark, monkeypatch, width, percent
):
    monkeypatch.setattr("lureline.llm.staging.MAX_TASKS", 3)
    result_df = find_near_duplicate_groups(
        create_documents_df(spark, generate_near_duplicate_clusters()), width, percent
    )
    assert_same_rows(
        result_df,
        brute_force_components(generate_near_duplicate_clusters(), width, percent),
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = make_document_rows(
        ["a b c d e f g", "a b c d e f g h", "k l m n o p", "k l m n o p q"]
    )
    result_df = find_near_duplicate_groups(create_documents_df(spark, rows))
    assert {row.doc_id: row.component_id for row in result_df.collect()} == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_conflicting_columns(spark, rows):
    assert_same_rows(
        find_near_duplicate_groups(
            with_conflicting_columns(create_documents_df(spark, rows))
        ),
        brute_force_components(rows),
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_documents())
    )
    deduplicated_df = keep_one_per_group(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [5, 5, None, -3, 2**62, 8, 9, 10, 11, 12]
    )


def test_sample_data_groups_match_brute_force(spark, sample_dir):
    expected = brute_force_components(read_sample_rows(sample_dir, "documents"))
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_connected_components_across_many_tasks(spark):
    path = random.Random(2).sample(range(1000), 300)
    edges = [
        *zip(path, path[1:]),
        *((2000, n) for n in range(1500, 1700)),
        (3000, 3000),
        (3002, 3001),
        (3001, 3002),
    ]
    with StagingArea(spark) as staging:
        result = connected_components(
            spark.createDataFrame(edges, "node long, root long"), staging, 100
        ).collect()
    labels = find_connected_components({node for edge in edges for node in edge}, edges)
    assert sorted(result) == sorted(
        (node, root) for node, root in labels.items() if node != root
    )


def as_sets(sets):
    sizes = np.array([len(members) for members in sets])
    return SetBatch(
        sizes, sizes, np.array([element for members in sets for element in members])
    )


def test_intersection_and_union_sizes_count_rare_and_common_elements():
    rng = random.Random(3)
    sets = [{int(rng.paretovariate(0.5)) % 5000 for _ in range(30)} for _ in range(90)]
    intersection_sizes, union_sizes = intersection_union_sizes(
        as_sets(sets), as_sets(sets[:70])
    )
    assert intersection_sizes.tolist() == [
        [len(a & b) for b in sets[:70]] for a in sets
    ]
    assert union_sizes.tolist() == [[len(a | b) for b in sets[:70]] for a in sets]


@settings(deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 7), min_size=1), min_size=4, max_size=25),
    st.booleans(),
)
def test_split_covers_each_pair_within_radius_exactly_once(sets, two_sided):
    distances = jaccard_distances(as_sets(sets), as_sets(sets))
    radius = 0.4
    sides = np.arange(len(sets)) % 2 + 1 if two_sided else np.zeros(len(sets), int)
    pair_counts = Counter()
    assignments = zip(*split(distances[:, :3], sides, radius))
    for (a, cell, side, all_pairs_match), (
        b,
        other_cell,
        other_side,
        _,
    ) in combinations(assignments, 2):
        if cell == other_cell and side + other_side in (0, 3):
            pair_counts[a, b] += 1
            assert not all_pairs_match or distances[a, b] <= radius
    eligible_pairs = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sides[a] + sides[b] in (0, 3)
    ]
    assert pair_counts.keys() <= set(eligible_pairs)
    assert all(
        pair_counts[pair] == 1 for pair in eligible_pairs if distances[pair] <= radius
    )
