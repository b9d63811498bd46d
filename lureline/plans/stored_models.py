"""Inspect the weights and metrics of stored models, whether released with the data or saved by training."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr

from lureline.functions.feature_space import SIGNAL_BLOCK
from lureline.functions.text import link_count
from lureline.operators import weights
from lureline.operators.metrics import evaluate_models
from lureline.operators.models import SVM, predicted_label
from lureline.operators.signals import SIGNALS, with_signals
from lureline.plans.inputs import (
    IS_TEST,
    clean_corpus,
    resolve_model_dir,
    load_stored_detector,
)
from lureline.sources.tables import read_lookup_table, read_site_providers


def mean_fold_weights(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each stored model's coefficients averaged across folds, with feature names."""
    read_model_table = partial(
        read_lookup_table, spark, resolve_model_dir(spark, data_dir, model_dir)
    )
    mean_weights_df = weights.average_fold_weights(read_model_table("model_weights"))
    named_weights_df = weights.with_feature_names(
        mean_weights_df,
        read_model_table("model_vocabulary"),
        read_model_table("model_scales"),
    )
    return named_weights_df.select("model", "idx", "feature", "n_folds", "mean_coef")


def top_features(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, n: int = 20
) -> DataFrame:
    """Return each stored model's top ``n`` features by weight for the phishing and legitimate classes."""
    top_features_df = weights.get_top_features(
        mean_fold_weights(spark, data_dir, model_dir), n
    )
    return top_features_df.select(
        "model", "direction", "rank_no", "feature", "mean_coef"
    )


def hand_crafted_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank the hand-crafted signals by their weight in each stored model."""
    read_model_table = partial(
        read_lookup_table, spark, resolve_model_dir(spark, data_dir, model_dir)
    )
    return weights.rank_signals(
        weights.average_fold_weights(read_model_table("model_weights")).join(
            read_model_table("model_scales"), "idx"
        )
    )


def evaluate_stored_models(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute each stored model's confusion matrix and AUC on the current test set, without refitting."""
    detector = load_stored_detector(spark, data_dir, model_dir)
    test_df = with_signals(
        clean_corpus(spark, data_dir, workspace).filter(IS_TEST),
        read_site_providers(spark, data_dir),
    )
    return evaluate_models(detector.predict(test_df), detector.models)


def link_recount_flips(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the test emails whose stored-SVM prediction changes when links are recounted as they are at inference.

    Training and evaluation use the link count from the source data, so evaluation on these emails does not
    reflect production behaviour (training-serving skew). Only two signals depend on the count, so each email
    is scored once and the change in their contribution is added to its margins.
    """
    detector = load_stored_detector(spark, data_dir, model_dir).only(SVM)
    test_df = clean_corpus(spark, data_dir, workspace).filter(IS_TEST)
    link_counts_df = test_df.withColumns(
        {"delivered_urls": expr("nvl(urls, 0)"), "recounted_urls": link_count("text")}
    )
    mismatched_df = with_signals(
        link_counts_df.filter("delivered_urls != recounted_urls"),
        read_site_providers(spark, data_dir),
    )

    link_count_delta = expr("bigint(recounted_urls) - delivered_urls")
    recounted_margins = []
    for fold_idx, fold in enumerate(detector.folds):
        unscaled_coefs = dict(
            zip(
                SIGNALS,
                (
                    fold.coef[detector.space.blocks[SIGNAL_BLOCK]]
                    / detector.space.scales
                ).tolist(),
            )
        )
        margin_per_link = unscaled_coefs["url_count"] + unscaled_coefs[
            "url_density"
        ] / col("text_word_count")
        recounted_margins.append(
            col("margins")[fold_idx] + link_count_delta * margin_per_link
        )

    probability_columns = ("delivered_probability", "recounted_probability")
    return (
        detector.with_margins(mismatched_df)
        .withColumn("delivered_probability", detector.probability(SVM))
        .withColumn("margins", array(*recounted_margins))
        .withColumn("recounted_probability", detector.probability(SVM))
        .filter(
            predicted_label("delivered_probability")
            != predicted_label("recounted_probability")
        )
        .select(
            "row_id",
            "label",
            "dataset_name",
            "delivered_urls",
            "recounted_urls",
            *probability_columns,
        )
    )
