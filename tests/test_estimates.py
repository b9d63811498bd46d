"""Approximate results stay within their documented error bounds."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lureline.operators.frequent_terms import estimate_top_terms, find_candidate_terms
from lureline.operators.metrics import estimate_auc, exact_auc
from lureline.operators.signals import SIGNALS
from lureline.operators.sizing import create_small_dataframe
from lureline.plans import corpus, corpus_sql, evaluation, evaluation_sql, signals
from tests import brute_force
from tests.support import assert_same_rows, collect_as_dicts


def test_approx_roc_auc(spark, data_dir, truth):
    result_df = evaluation.approx_roc_auc(spark, data_dir).withColumnRenamed(
        "auc_estimate", "auc"
    )
    assert_same_rows(result_df, truth.sql(evaluation_sql.ROC_AUC), tolerance=0.003)


def test_auc_estimate_on_many_scores_with_ties_and_outliers(spark):
    samples_df = spark.range(0, 200_000, numPartitions=16).selectExpr(
        "int(id % 50 = 0) AS label", "randn(1) + label AS z"
    )
    scores_df = samples_df.selectExpr(
        "label",
        "stack(3, 'smooth', z, 'tied', double(floor(z)), 'wild', exp(100 * z)) AS (detector, score)",
    )
    estimates_df = estimate_auc(scores_df, ["detector"]).withColumnRenamed(
        "auc_estimate", "auc"
    )
    assert_same_rows(
        estimates_df,
        collect_as_dicts(exact_auc(scores_df, ["detector"])),
        tolerance=0.003,
    )


def test_approx_distinct_senders(spark, data_dir, truth):
    groups = defaultdict(list)
    for row in truth.sql(corpus_sql.PARSED_EMAILS):
        groups[row["dataset_name"], row["label"]].append(row)
    for row in collect_as_dicts(corpus.approx_distinct_senders(spark, data_dir)):
        emails = groups.pop((row["dataset_name"], row["label"]))
        assert row["n_rows"] == len(emails)
        for estimate_col, source_col in (
            ("senders_estimate", "sender_email"),
            ("domains_estimate", "sender_domain"),
        ):
            assert row[estimate_col] == pytest.approx(
                len({email[source_col] for email in emails} - {None}), rel=0.04
            )
    assert not groups


def test_approx_feature_quantiles(spark, data_dir, truth):
    result = collect_as_dicts(signals.approx_feature_quantiles(spark, data_dir))
    assert Counter(row["feature"] for row in result) == dict.fromkeys(SIGNALS, 2)
    for row in result:
        values = np.array(
            [
                email[row["feature"]]
                for email in truth.train
                if email["label"] == row["label"]
            ]
        )
        assert (row["n_emails"], row["max_value"]) == (len(values), values.max())
        assert row["p50"] <= row["p90"] <= row["p99"]
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert row[name] in values
            assert (
                (values < row[name]).mean() - 0.002
                <= quantile
                <= (values <= row[name]).mean() + 0.002
            )


@pytest.mark.parametrize(
    "rank_of",
    [lambda u: int(u**-2), lambda u: int(u * 1e12)],
    ids=["skewed", "all different"],
)
def test_top_terms_stay_within_error_bound_when_summaries_overflow(spark, rank_of):
    rng = random.Random(5)
    texts = [
        " ".join(f"w{rank_of(rng.random())}" for _ in range(30)) for _ in range(1_500)
    ]
    counts = Counter(
        term for text in texts for term in brute_force.terms(text).elements()
    )
    emails_df = create_small_dataframe(
        spark, [(text, None) for text in texts], "text string, subject string"
    ).repartition(3)
    top_terms = estimate_top_terms(
        emails_df, {"body": 50, "subject": 50}, resolution=400
    ).collect()
    candidates, upper_bound = find_candidate_terms(
        emails_df, "body", 20, resolution=400
    )
    assert len(candidates) <= 20
    assert (
        max(counts[term] for term in counts.keys() - set(candidates.terms.to_pylist()))
        <= upper_bound
    )
    error_bound = counts.total() / 400
    assert len(top_terms) == 50
    assert all(
        0 <= counts[row.term] - row.cf_estimate <= error_bound for row in top_terms
    )
    assert min(counts.pop(row.term) for row in top_terms) + error_bound >= max(
        counts.values()
    )
