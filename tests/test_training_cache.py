"""Tests for caching the feature matrix between training passes."""

import pytest

from lureline.operators.extractor import FeatureExtractor
from lureline.operators.signals import SIGNALS
from lureline.operators.training_set import TrainingSet


def test_matrix_is_cached_deserialized(spark):
    features_df = spark.range(10).selectExpr(
        "id % 2 AS label", "struct(array(0) AS idx, array(1D) AS values) AS features"
    )
    with TrainingSet.of(features_df):
        cached_rdds = spark.sparkContext._jsc.getPersistentRDDs()
        level = cached_rdds[max(cached_rdds)].getStorageLevel()
        assert level.deserialized() and level.useMemory() and level.useDisk()


def test_wide_rows_form_bounded_blocks_without_data_loss(spark):
    features = "struct(sequence(0, 9999) AS idx, array_repeat(double(id), 10000) AS values) AS features"
    with TrainingSet.of(
        spark.range(0, 90, 1, 1).selectExpr("1 AS label", features)
    ) as training_set:
        sums_by_size = training_set.total(
            lambda block: {len(block.rows.values): block.rows.values.sum(dtype=float)}
        )
        assert training_set.class_sizes([0]) == (0, 90)
    assert max(sums_by_size) <= 100_000 and sum(sums_by_size.values()) == 10_000 * sum(
        range(90)
    )


@pytest.mark.parametrize("text", ["repeat('some words ', int(id % 4))", "''"])
def test_compact_features_produce_identical_cached_blocks(spark, text):
    signals = (f"length(text) / 7 AS {name}" for name in SIGNALS)
    emails_df = spark.range(0, 250, 1, 2).selectExpr(
        "int(id % 3 = 0) AS label", f"{text} AS text", "'' AS subject"
    )
    emails_df = emails_df.selectExpr("*", *signals)
    extractor = FeatureExtractor().fit(emails_df)
    cache_contents = []
    for compact in (False, True):
        features_df = extractor.transform(emails_df, compact)
        with TrainingSet.of(features_df) as training_set:
            blocks = training_set.flat_map(
                lambda block: [
                    block.label,
                    *(part.tolist() for part in block.rows.entries()),
                ]
            )
            cache_contents.append(blocks.collect())
            assert training_set.n_rows == 250
    assert (
        "array" not in dict(features_df.dtypes)["features"]
        and cache_contents[0] == cache_contents[1]
    )
