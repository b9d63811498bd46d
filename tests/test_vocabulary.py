"""Tests for vocabulary selection: size limits, tie-breaking and the candidate shortlist for large corpora."""

import random

import pytest
from pyspark.sql.functions import col, lit

from lureline.operators import vocabulary
from lureline.operators.sizing import create_small_dataframe
from lureline.operators.vocabulary import (
    VocabularyLimits,
    select_vocabulary_terms,
    count_terms,
)
from lureline.plans import features
from tests.support import assert_same_rows, make_email, collect_as_dicts, write_table


def test_vocabulary_respects_size_limits_and_breaks_ties_by_code_point(spark, tmp_path):
    write_table(
        tmp_path,
        "raw_emails",
        [
            make_email(n, "zz zz 𠀀𠀀 﨎﨎 aa", subject="up", sender=f"{n}")
            for n in range(5)
        ],
    )
    vocabulary_df = features.fit_vocabulary(
        spark, tmp_path, limits=VocabularyLimits(body_terms=5, subject_terms=0)
    )
    assert [row.term for row in vocabulary_df.orderBy("term_no").collect()] == [
        "aa",
        "zz",
        "zz zz",
        "zz 𠀀𠀀",
        "﨎﨎",
    ]


def test_vocabulary_is_empty_without_frequent_terms(spark, tmp_path):
    write_table(tmp_path, "raw_emails", [make_email(1)])
    assert features.fit_vocabulary(spark, tmp_path).collect() == []


def generate_skewed_texts():
    rng = random.Random(9)
    return [
        " ".join(f"w{int(rng.random() ** -2)}" for _ in range(20)) for _ in range(400)
    ]


@pytest.mark.parametrize(
    ("texts", "is_settled"),
    [
        (generate_skewed_texts(), True),
        (["only three words"] * 12, True),
        (
            [" ".join(f"once{n} " * 30 for n in range(100)), *["common words"] * 12],
            False,
        ),
        ([" ".join(f"tied{n}" for n in range(200))] * 12, False),
    ],
    ids=[
        "skewed",
        "fewer terms than places",
        "one mail fills the shortlist",
        "ties reach past the shortlist",
    ],
)
def test_shortlist_does_not_change_vocabulary(spark, caplog, texts, is_settled):
    caplog.set_level("INFO", "lureline")
    rows = [(n, text, "re") for n, text in enumerate(texts)]
    emails_df = create_small_dataframe(
        spark, rows, "n int, text string, subject string"
    ).repartition(3)
    args = (emails_df, [lit(True), col("n") % 2 == 1], [len(texts), len(texts) // 2])
    full_count_result = select_vocabulary_terms(*args, VocabularyLimits(8))
    assert (
        select_vocabulary_terms(*args, VocabularyLimits(8, shortlist=True))
        == full_count_result
    )
    assert ("every term is counted" not in caplog.text) == is_settled


@pytest.mark.parametrize(
    "job", [features.fit_vocabulary, features.extract_feature_matrix]
)
def test_shortlist_does_not_change_job_output(spark, data_dir, job):
    assert_same_rows(
        job(spark, data_dir, limits=VocabularyLimits(shortlist=True)),
        collect_as_dicts(job(spark, data_dir)),
    )


def test_large_corpus_does_not_shuffle_rare_term_counts(spark, monkeypatch):
    emails_df = spark.range(60_000).selectExpr(
        "concat('common words rare', id) AS text", "'re' AS subject"
    )
    term_count_dfs = []

    def count_terms_spy(*args):
        term_count_dfs.append(count_terms(*args))
        return term_count_dfs[-1]

    monkeypatch.setattr(vocabulary, "count_terms", count_terms_spy)
    (selected_terms,) = select_vocabulary_terms(
        emails_df, [lit(True)], [60_000], VocabularyLimits(3)
    )
    assert selected_terms["term"].to_pylist() == [
        "common",
        "common words",
        "re",
        "words",
    ]
    assert (
        selected_terms["cf"].to_pylist()
        == selected_terms["df"].to_pylist()
        == [60_000] * 4
    )
    assert sum(counts_df.count() for counts_df in term_count_dfs) < 100
