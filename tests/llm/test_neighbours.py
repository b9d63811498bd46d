"""Tests for multi-probe LSH search, using brute-force nearest neighbours as the reference."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from lureline.llm import queries
from lureline.llm.multiprobe import HashTables, tune_hash_tables
from lureline.llm.neighbours import find_nearest_neighbours
from tests.llm.support import read_sample_rows, with_conflicting_columns
from tests.support import assert_same_rows, collect_as_dicts, get_sample_folder


def create_embeddings_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def find_exact_neighbours(vectors, query_ids, k=10):
    def rank_by_distance(query_id):
        return sorted(
            (math.dist(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )

    return [
        {"query_id": query_id, "rank": rank, "vec_id": vec_id, "score": score}
        for query_id in query_ids
        for rank, (score, vec_id) in enumerate(rank_by_distance(query_id)[:k], 1)
    ]


def assert_good_ranking(result, vectors, query_ids):
    actual = sorted(collect_as_dicts(result), key=lambda row: tuple(row.values()))
    expected = find_exact_neighbours(vectors, query_ids)
    assert [(row["query_id"], row["rank"]) for row in actual] == [
        (row["query_id"], row["rank"]) for row in expected
    ]
    assert actual == sorted(
        actual, key=lambda row: (row["query_id"], row["score"], row["vec_id"])
    )
    for row in actual:
        assert row["score"] == pytest.approx(
            math.dist(vectors[row["query_id"]], vectors[row["vec_id"]]), rel=1e-14
        )
    pairs = [
        {(row["query_id"], row["vec_id"]) for row in rows}
        for rows in (actual, expected)
    ]
    assert len(pairs[0] & pairs[1]) >= 0.9 * len(expected)


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_recall_on_sample_data(spark, tables):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows(get_sample_folder(tables), "embeddings")
    }
    result = queries.nearest_embeddings(spark, get_sample_folder(tables))
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_good_ranking(
        result, vectors, sorted(vec_id for vec_id in vectors if vec_id % 100 == 0)
    )


def test_recall_holds_for_queries_outside_tuning_sample(spark):
    rng = np.random.default_rng(0)
    clusters = 40 * rng.normal(size=(30, 1, 12)) + 9 * rng.normal(size=(30, 50, 12))
    vectors = dict(enumerate(clusters.reshape(-1, 12)))
    embeddings_df = create_embeddings_df(spark, vectors.items())
    result = find_nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 5 = 0"), tuning_queries=40
    )
    assert_good_ranking(result, vectors, range(0, 1500, 5))


def test_ties_break_by_lowest_id_when_bucket_spans_tasks(spark):
    vectors = {n: [1.0, 2.0] if n % 2 else [float(n), 1.0] for n in range(1500)}
    embeddings_df = create_embeddings_df(spark, vectors.items())
    assert_same_rows(
        find_nearest_neighbours(
            embeddings_df, embeddings_df.filter("vec_id IN (3, 999)")
        ),
        find_exact_neighbours(vectors, [3, 999]),
    )


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {1: [1.0, 0.0], 2: [500.0, 1.0], 3: [0.0, -2.0], 4: [1.0, 0.5]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 1.0]),
        (1, [1.0, 0.0]),
        (2, [900.0, 0.0]),
    ]
    embeddings_df = with_conflicting_columns(create_embeddings_df(spark, rows))
    assert_same_rows(
        find_nearest_neighbours(embeddings_df, embeddings_df),
        find_exact_neighbours(valid_vectors, valid_vectors),
    )


def test_empty_tables(spark):
    empty_df = create_embeddings_df(spark, [])
    single_row_df = create_embeddings_df(spark, [(1, [1.0])])
    assert all(
        find_nearest_neighbours(*inputs).count() == 0
        for inputs in [
            (empty_df, single_row_df),
            (single_row_df, empty_df),
            (single_row_df, single_row_df),
        ]
    )


def test_probes_are_ordered_by_squared_distance_to_bucket_boundaries():
    tables = HashTables.draw(5, tables=1, hashes=3, width=2.0, seed=1)
    query = np.arange(5.0)[None]
    offsets = (query @ tables.directions[:, 0] + tables.shifts)[0] % 1
    query_bucket = tables.buckets(query)[0]

    def score_perturbation(deltas):
        return sum(
            {-1: offset, 0: 0, 1: 1 - offset}[delta] ** 2
            for delta, offset in zip(deltas, offsets)
        )

    expected = (
        query_bucket
        + np.array(sorted(product([-1, 0, 1], repeat=3), key=score_perturbation))
        @ tables.strides[0]
    )
    assert list(tables.probe_sequence(query)[0]) == list(expected)


def test_tuned_tables_prune_most_rows_when_neighbours_are_close():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1000, 16))
    tables = tune_hash_tables(
        vectors[:100],
        vectors[:100] + 0.2 * rng.normal(size=(100, 16)),
        vectors,
        10**6,
        0.95,
        seed=0,
    )
    candidate_fractions = [
        np.isin(tables.buckets(vectors), probed_buckets).any(axis=1).mean()
        for probed_buckets in tables.probe_sequence(vectors[:20])
    ]
    assert np.mean(candidate_fractions) < 0.02
