"""Tests that cached tokens give the same results as re-tokenizing emails on every pass."""

import pytest

from lureline.operators.extractor import FeatureExtractor
from lureline.operators.signals import SIGNALS
from lureline.operators.tokenized import TokenizedMail
from lureline.operators.training_set import TrainingSet
from lureline.operators.vocabulary import VocabularyLimits
from tests.support import collect_as_dicts

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def mail(spark):
    # Synthetic data. The long text fills a batch slice and has too many distinct words for 16-bit token IDs.
    text = """CASE WHEN id = 130 THEN array_join(transform(sequence(1, 250000), n -> 'word' || n), ' ') || ' pay now'
        WHEN id % 9 > 0 THEN repeat('Pay now, café—w' || id % 7 || ' ', int(id % 4)) END AS text"""
    subject = "if(id % 5 = 0, null, 're s' || id % 3) AS subject"
    signals = (f"id % {n + 2} AS {name}" for n, name in enumerate(SIGNALS))
    return spark.range(0, 450, 1, 2).selectExpr(
        "id AS row_id", "int(id % 2) AS label", text, subject, *signals
    )


@pytest.fixture
def set_batch_rows(spark):
    original_batch_size = spark.conf.get(ARROW_BATCH_SIZE_KEY)
    yield lambda n_rows: spark.conf.set(ARROW_BATCH_SIZE_KEY, n_rows)
    spark.conf.set(ARROW_BATCH_SIZE_KEY, original_batch_size)


@pytest.mark.parametrize(("batch_rows", "shortlist"), [(7, True), (1_000, False)])
def test_features_are_independent_of_batch_size(
    mail, set_batch_rows, batch_rows, shortlist
):
    uncached_extractor, cached_extractor = (
        FeatureExtractor(VocabularyLimits(12, shortlist=shortlist)) for _ in range(2)
    )
    expected = collect_as_dicts(
        uncached_extractor.fit_transform(mail).select("row_id", "label", "features")
    )
    with TokenizedMail(mail) as tokenized:
        set_batch_rows(batch_rows)
        assert collect_as_dicts(cached_extractor.fit_transform(tokenized)) == expected
    assert (
        cached_extractor.feature_names == uncached_extractor.feature_names
        and "body_pay now" in cached_extractor.feature_names
    )


def test_tokens_are_unpersisted_and_evicted_matrix_is_recomputed(spark, mail):
    def sum_by_label(block):
        return {block.label: block.rows.values.sum(dtype=float)}

    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    initial_rdd_ids = set(get_cached_rdds())
    with TokenizedMail(mail) as tokenized:
        training_set = TrainingSet.of(
            FeatureExtractor().fit_transform(tokenized, compact=True)
        )
    with training_set:
        (matrix_rdd_id,), expected = set(
            get_cached_rdds()
        ) - initial_rdd_ids, training_set.total(sum_by_label)
        get_cached_rdds()[matrix_rdd_id].unpersist(True)
        assert (
            training_set.total(sum_by_label) == expected and training_set.n_rows == 450
        )
