"""Text is tokenised in slices of bounded size, regardless of Spark's batch size."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from lureline.functions import batches
from lureline.functions.feature_space import (
    FeatureSpace,
    Vocabulary,
    count_vocabulary_matches,
)
from lureline.operators.extractor import map_features
from lureline.operators.frequent_terms import find_candidate_terms
from lureline.operators.signals import SIGNALS
from lureline.operators.sizing import create_small_dataframe
from lureline.operators.vocabulary import count_terms
from tests import brute_force


@pytest.fixture
def long_mail(spark):
    signal_exprs = (f"id AS {name}" for name in SIGNALS)
    return spark.range(0, 12, 1, 1).selectExpr(
        "repeat('word ', 100000) AS text", "'re' AS subject", *signal_exprs
    )


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        ([], [[]]),
        (["abcd", None, "efgh", "ijkl"], [["abcd", None, "efgh"], ["ijkl"]]),
        (["a", "b" * 30, "c" * 30, "d"], [["a"], ["b" * 30], ["c" * 30], ["d"]]),
    ],
)
def test_slices_cover_each_row_exactly_once(monkeypatch, texts, expected):
    monkeypatch.setattr(batches, "_SLICE_BYTES", 10)
    assert [
        texts[row_slice]
        for row_slice in batches.slice_by_text_size(pa.array(texts, pa.string()))
    ] == expected


def test_long_emails_are_encoded_in_small_slices(long_mail):
    vocabulary = Vocabulary(pa.array(["word"]), pa.array([1.0]).to_numpy())
    space = FeatureSpace.of(
        {"body": vocabulary, "subject": vocabulary}, [1.0] * len(SIGNALS)
    )

    def compute_slice_stats(features):
        return pa.array(
            [
                [float(len(features)), sum(values)]
                for values in features.field("values").to_pylist()
            ]
        )

    stats = [
        row[0]
        for row in long_mail.select(
            map_features(space, compute_slice_stats, "array<double>")
        ).collect()
    ]
    assert max(n_rows for n_rows, _ in stats) <= 4
    assert [total for _, total in stats] == pytest.approx(
        [1 + n * len(SIGNALS) for n in range(12)]
    )


def test_terms_are_counted_across_slices(long_mail):
    term_counts = count_terms(long_mail, [col("url_count") >= 5]).collect()
    expected = {"word": (700_000, 7), "word word": (699_993, 7), "re": (7, 7)}
    assert {row.term: tuple(row.counts[0]) for row in term_counts} == expected


def test_non_candidate_counts_stay_bounded_when_summary_overflows(spark):
    texts = [f"often w{n % 7} w{n % 90} rare{n}" for n in range(900)]
    candidates, upper_bound = find_candidate_terms(
        create_small_dataframe(spark, zip(texts), "text string").coalesce(1),
        "body",
        15,
        700,
    )
    counts = sum((Counter(brute_force.terms(text)) for text in texts), Counter())
    candidate_counts = [counts.pop(term) for term in candidates.terms.to_pylist()]
    assert max(counts.values()) <= upper_bound < min(candidate_counts)


def test_long_emails_are_matched_against_vocabulary_in_small_slices(long_mail):
    class RowLimitedVocabulary(Vocabulary):
        def find(self, tokens):
            if tokens.rows.max() >= 4:
                raise MemoryError("too much text was tokenised at once")
            return super().find(tokens)

    matches = count_vocabulary_matches(
        "text", RowLimitedVocabulary(pa.array(["word"]), pa.array([1.0]).to_numpy())
    )
    assert [tuple(row[0]) for row in long_mail.select(matches).collect()] == [
        (199_999, 100_000, 1)
    ] * 12
