"""Test Poisson resampling: quantiles against the CDF, and source mixtures against their target shares."""

import math
from collections import Counter
from itertools import accumulate, count

import pytest
from pyspark.sql.functions import col

from lureline.llm import queries
from lureline.llm.mixing import mix_sources, poisson_quantile, compute_repetition_rates
from tests.llm.support import (
    make_document,
    create_documents_df,
    make_edge_case_documents,
    uses_python,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_as_dicts


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 8100 + ["books"] * 900 + [None] * 100
    return create_documents_df(
        spark, [make_document(n, "x" * 9, source) for n, source in enumerate(sources)]
    )


def test_poisson_quantile_inverts_cdf_for_small_and_large_means(spark):
    def compute_expected_quantile(probability, mean):
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count()
        )
        return (
            next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)
            if mean
            else 0
        )

    cases = [
        (p, mean)
        for p in (1e-9, 0.2, 0.5, 0.93, 1 - 1e-7)
        for mean in (0.0, 1e-4, 0.7, 1.0, 12.5, 3000.0)
    ]
    cases_df = spark.createDataFrame(cases, "p double, mean double")
    actual = cases_df.select(poisson_quantile(col("p"), col("mean"))).collect()
    assert [row[0] for row in actual] == [
        compute_expected_quantile(*case) for case in cases
    ]


def test_repetition_rates_use_temperature_scaling(docs):
    rates = {
        row.source: (row.target_share, row.repetition_rate)
        for row in compute_repetition_rates(docs, epochs=2).collect()
    }
    expected = {"web": (9 / 13, 14 / 9), "books": (3 / 13, 14 / 3), None: (1 / 13, 14)}
    assert rates == {
        source: pytest.approx(values) for source, values in expected.items()
    }


def test_mixture_matches_explicit_weights_with_poisson_counts(docs):
    mixed_rows = collect_as_dicts(
        mix_sources(docs, {"web": 1, "books": 3, "absent": 5})
    )
    assert Counter(row["source"] for row in mixed_rows) == pytest.approx(
        {"web": 9100 / 4, "books": 9100 * 3 / 4}, rel=0.06
    )
    counts_by_copy = Counter(
        row["copy"] for row in mixed_rows if row["source"] == "web"
    )
    assert counts_by_copy[0] == pytest.approx(
        8100 * (1 - math.exp(-9100 / 4 / 8100)), rel=0.06
    )
    assert len({(row["doc_id"], row["copy"]) for row in mixed_rows}) == len(mixed_rows)


def test_shuffle_order_is_global_and_depends_only_on_seed(docs):
    mixed_rows = collect_as_dicts(mix_sources(docs))
    assert (
        mixed_rows
        == sorted(mixed_rows, key=lambda row: row["shuffle_key"])
        == collect_as_dicts(mix_sources(docs.repartition(3)))
    )
    assert {row["source"] for row in mixed_rows[:100]} == {"web", "books", None}
    assert mixed_rows != collect_as_dicts(mix_sources(docs, seed=1))


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_conflicting_columns(spark, rows):
    docs_df = with_conflicting_columns(create_documents_df(spark, rows))
    first_copies_df = (
        mix_sources(docs_df, epochs=20)
        .filter("copy = 0")
        .drop("copy", "repetition_rate", "shuffle_key")
    )
    assert_same_rows(first_copies_df, collect_as_dicts(docs_df.drop("copy")))


def test_unmatched_weights_return_no_rows_and_negative_weights_raise(docs):
    assert mix_sources(docs, {"absent": 1}).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(docs, {"web": -1})


def test_mixes_sample_data_without_python_udfs(spark, sample_dir):
    result_df = queries.mixed_documents(spark, sample_dir)
    assert not uses_python(result_df) and result_df.count() == pytest.approx(
        1000, rel=0.1
    )
