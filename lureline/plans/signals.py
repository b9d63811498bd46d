"""Compute the hand-crafted signals and analyse their class differences and drift."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lower

from lureline.functions.lexicon import PHRASES
from lureline.functions.text import find_phrases, strip
from lureline.operators import signal_stats, signals
from lureline.operators.cleaning import with_sender_parts
from lureline.operators.sizing import repartition_if_small
from lureline.plans.inputs import (
    IS_TRAIN,
    clean_corpus,
    load_corpus_signals,
    load_inbox_with_signals,
)
from lureline.sources.folders import ScratchFolder
from lureline.sources.tables import read_site_providers, read_table


def body_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length, word, punctuation, capitalisation and HTML signals for each raw, uncleaned body."""
    return signals.with_body_signals(_read_raw_emails(spark, data_dir)).select(
        "row_id", *signals.BODY_SIGNALS
    )


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching phrases per phishing category in each raw body and subject."""
    counts_df = signals.with_phrase_signals(_read_raw_emails(spark, data_dir))
    return counts_df.select(
        "row_id", *signals.BODY_PHRASE_SIGNALS, *signals.SUBJECT_PHRASE_SIGNALS
    )


def header_url_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the subject, sender and link signals for each raw email."""
    parsed_df = with_sender_parts(
        _read_raw_emails(spark, data_dir).withColumn("sender", strip("sender"))
    )
    signals_df = signals.with_header_signals(
        signals.with_body_signals(parsed_df), read_site_providers(spark, data_dir)
    )
    return signals_df.select(
        "row_id",
        *signals.SUBJECT_SIGNALS,
        *signals.SENDER_SIGNALS,
        *signals.LINK_SIGNALS,
    )


def hand_crafted_features(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Return all 22 unscaled signals for each cleaned email, with its split and label."""
    return load_corpus_signals(spark, data_dir, workspace)


def feature_scales(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Fit each signal's max-abs scale on the training set and count the test emails that exceed it."""
    return signal_stats.compute_scales_and_outliers(
        ScratchFolder(spark).store(load_corpus_signals(spark, data_dir, workspace))
    )


def feature_class_means(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Return the signals whose mean differs between phishing and legitimate training emails."""
    return signal_stats.compare_class_means(
        load_corpus_signals(spark, data_dir, workspace).filter(IS_TRAIN)
    )


def feature_drift(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compare each signal between inbox messages and the training set to detect feature drift."""
    inbox_df = load_inbox_with_signals(spark, data_dir)
    return signal_stats.compute_signal_drift(
        load_corpus_signals(spark, data_dir, workspace).filter(IS_TRAIN), inbox_df
    )


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Estimate each signal's median and upper quantiles per training class, which means and maxima do not show."""
    return signal_stats.estimate_signal_quantiles(
        load_corpus_signals(spark, data_dir, workspace).filter(IS_TRAIN)
    )


def phrase_hit_rates(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compute each phrase's hit rate in phishing and legitimate training bodies, to help prune the lexicon."""
    lowercased_df = (
        clean_corpus(spark, data_dir, workspace)
        .filter(IS_TRAIN)
        .withColumn("lowered", lower("text"))
    )
    matches_df = lowercased_df.withColumn(
        "phrases", find_phrases("lowered", chain(*PHRASES.values()))
    )
    return signal_stats.compute_phrase_rates(matches_df)


def _read_raw_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "raw_emails"))
