"""Tests for ranking, validation splits, fold assignment and corpus profiling."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import desc

from lureline.operators.ranking import RankQuery, find_nth_smallest, top_k_per_group
from lureline.operators.sizing import create_small_dataframe
from lureline.operators.splits import fold_column, split_column, split_corpus
from lureline.plans import corpus, corpus_sql
from tests.support import assert_same_rows, select_columns, collect_as_dicts


def create_labelled_df(spark, labels):
    rows = [(n, label, "train") for n, label in enumerate(labels)] + [(-1, 1, "test")]
    return create_small_dataframe(spark, rows, "row_id bigint, label int, split string")


def get_validation_ids(emails_df, **split_options):
    return {
        row.row_id
        for row in emails_df.filter(
            split_column(emails_df, **split_options) == "val"
        ).collect()
    }


def test_find_nth_smallest_is_exact_on_skewed_values(spark):
    rng = random.Random(3)
    values = [
        -(2**63),
        2**63 - 1,
        *range(2**40, 2**40 + 9_000),
        *[7] * 50,
        *(rng.getrandbits(62) for _ in range(500)),
    ]
    df = create_small_dataframe(
        spark, [(1, value) for value in values] + [(0, 5)], "label int, key bigint"
    )
    ranks = [1, 2, 30, 52, 4_321, 9_300, len(values)]
    queries = [RankQuery(1, rank, min(values), max(values)) for rank in ranks]
    assert find_nth_smallest(df, "label", "key", queries) == [
        sorted(values)[rank - 1] for rank in ranks
    ]
    with pytest.raises(ValueError, match="fewer values"):
        find_nth_smallest(df, "label", "key", [RankQuery(0, 2, 0, 9)])


@pytest.mark.parametrize("k", [3, 1_500])
def test_top_k_per_group_breaks_ties_and_keeps_small_groups(spark, k):
    df = spark.range(5_002).selectExpr("id", "id < 2 AS is_small", "id % 7 AS score")
    top_df = top_k_per_group(
        df, ["is_small"], [desc("score")], k, tie_break="id"
    ).orderBy("is_small", "rank_no")
    assert [row.id for row in top_df.collect()] == sorted(
        range(2, 5_002), key=lambda n: -(n % 7)
    )[:k] + [1, 0]


@pytest.mark.parametrize(
    ("n_legit", "n_phishing", "share", "expected"),
    [
        (60, 40, 0.07, (4, 3)),
        (10, 10, 0.15, (2, 1)),
        (1, 99, 0.15, (0, 15)),
        (0, 1, 0.15, (0, 1)),
        (0, 0, 0.15, (0, 0)),
    ],
)
def test_validation_split_is_stratified_by_largest_remainder(
    spark, n_legit, n_phishing, share, expected
):
    validation_ids = get_validation_ids(
        create_labelled_df(spark, [0] * n_legit + [1] * n_phishing), share=share
    )
    assert (
        sum(n < n_legit for n in validation_ids),
        sum(n >= n_legit for n in validation_ids),
    ) == expected


def test_validation_sample_depends_on_seed_not_row_order_or_position(spark):
    emails_df = create_labelled_df(spark, [0, 1] * 2_000)
    validation_ids = get_validation_ids(emails_df)
    assert validation_ids == get_validation_ids(
        emails_df.repartition(5).sortWithinPartitions(desc("row_id"))
    )
    assert len(validation_ids & get_validation_ids(emails_df, seed=1)) < 150
    assert all(
        110 < n < 190
        for n in Counter(row_id // 1_000 for row_id in validation_ids).values()
    )


def test_zero_validation_share_returns_only_train_and_test(spark):
    emails_df = create_labelled_df(spark, [0, 1] * 10)
    assert {name: df.count() for name, df in split_corpus(emails_df).items()} == {
        "train": 20,
        "test": 1,
    }
    assert {name: df.count() for name, df in split_corpus(emails_df, 0.5).items()} == {
        "train": 10,
        "val": 10,
        "test": 1,
    }
    with pytest.raises(ValueError, match="share"):
        split_column(emails_df, share=1)


@pytest.mark.parametrize(
    ("labels", "folds"),
    [
        ([], []),
        ([1], [0]),
        ([1, 0], [0, 1]),
        ([1, 1, 0], [0, 1, 2]),
        ([1, 0, 0, 1], [0, 0, 2, 1]),
        ([0, 0, 0, 0], [0, 0, 1, 2]),
    ],
)
def test_fold_assignment_handles_small_classes(spark, labels, folds):
    train_df = create_labelled_df(spark, labels).filter("split = 'train'")
    assert [
        row[0]
        for row in train_df.orderBy("row_id").select(fold_column(train_df)).collect()
    ] == folds


def test_profile_matches_validation_split(spark, data_dir, truth, caplog):
    caplog.set_level("INFO", "lureline")
    assignments = collect_as_dicts(corpus.validation_split(spark, data_dir))
    assert_same_rows(
        select_columns(assignments, "row_id", "label"),
        select_columns(truth.corpus, "row_id", "label"),
    )
    split_by_id = {row["row_id"]: row["portion"] for row in assignments}
    assert all(
        (split_by_id[row["row_id"]] == "test") == (row["split"] == "test")
        for row in truth.corpus
    )
    assert Counter(split_by_id.values())["val"] == math.ceil(
        len(truth.train) * 15 / 100
    )
    profile = {
        row["portion"]: row
        for row in collect_as_dicts(corpus.profile_corpus(spark, data_dir))
    }
    expected = [
        row for row in truth.sql(corpus_sql.CORPUS_STATS) if row["portion"] != "train"
    ]
    assert_same_rows([profile["full"], profile["test"]], expected)
    for name in ("train", "val"):
        split_rows = [row for row in truth.corpus if split_by_id[row["row_id"]] == name]
        assert (profile[name]["n_total"], profile[name]["n_phishing"]) == (
            len(split_rows),
            sum(row["label"] for row in split_rows),
        )
        assert profile[name]["avg_text_length"] == pytest.approx(
            sum(len(row["text"]) for row in split_rows) / len(split_rows)
        )
    assert "E-mails per source" in caplog.text and "text_preview" in caplog.text


def test_sample_phishing_email_returns_reproducible_cleaned_row(spark, data_dir, truth):
    (sample,), (same_seed,), (other_seed,) = (
        collect_as_dicts(corpus.sample_phishing_email(spark, data_dir, seed=n))
        for n in (0, 0, 1)
    )
    assert sample == same_seed != other_seed
    previews = [
        {**row, "text_preview": row["text"][:200]}
        for row in truth.corpus
        if row["label"] == 1
    ]
    assert sample in select_columns(previews, *sample)
