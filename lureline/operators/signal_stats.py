"""Distribution statistics for the hand-crafted signals, by class and between training and incoming emails.

Signals are aggregated in wide format and only the result is unpivoted to one row per signal, which
avoids exploding the input rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from lureline.functions.lexicon import PHRASES
from lureline.functions.literals import sql_double, sql_string
from lureline.operators.extractor import fit_scales
from lureline.operators.signals import SIGNALS

# A signal is reported only if its class means differ by more than this.
MIN_MEAN_GAP = 0.01

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def _explode_signal_aggregates(build_agg_sql: Callable[[str], str]) -> Column:
    """Build a generator expression with one row per signal: its name as ``feature``, then the given SQL aggregates."""
    structs_sql = ", ".join(
        f"struct('{name}' AS feature, {build_agg_sql(name)})" for name in SIGNALS
    )
    return expr(f"inline(array({structs_sql}))")


def compute_scales_and_outliers(emails_df: DataFrame) -> DataFrame:
    """Fit each signal's max-abs scale on the training split and count the test emails that exceed it."""
    ((_, scales),) = fit_scales(emails_df.filter("split = 'train'"), [lit(True)])
    maxabs = dict(zip(SIGNALS, map(sql_double, scales)))
    return emails_df.filter("split = 'test'").select(
        _explode_signal_aggregates(
            lambda name: f"{SIGNALS.index(name)} AS feature_no, {maxabs[name]} AS maxabs, "
            f"count_if(abs(double({name})) > {maxabs[name]}) AS n_test_beyond"
        )
    )


def compare_class_means(
    train_df: DataFrame, min_gap: float = MIN_MEAN_GAP
) -> DataFrame:
    """Return the signals whose phishing and legitimate class means differ by more than ``min_gap``."""
    class_means = _explode_signal_aggregates(
        lambda name: f"avg({name}) FILTER (WHERE label = 1) AS phishing_mean, "
        f"avg({name}) FILTER (WHERE label != 1) AS legit_mean"
    )
    gaps_df = train_df.select(class_means).withColumn(
        "mean_gap", expr("phishing_mean - legit_mean")
    )
    return gaps_df.filter(F.abs("mean_gap") > min_gap)


def compute_signal_drift(train_df: DataFrame, inbox_df: DataFrame) -> DataFrame:
    """Compute each signal's training mean and maximum, inbox mean, and count of inbox emails above that maximum."""
    baseline_df = train_df.select(
        _explode_signal_aggregates(
            lambda name: f"avg({name}) AS mean, double(max({name})) AS largest"
        )
    )
    train_stats = {
        name: (sql_double(mean), sql_double(maximum))
        for name, mean, maximum in baseline_df.collect()
    }

    def build_drift_sql(name: str) -> str:
        mean, maximum = train_stats[name]
        return (
            f"{mean} AS train_mean, {maximum} AS train_max, "
            f"avg({name}) AS inbox_mean, count_if({name} > {maximum}) AS n_inbox_above"
        )

    return inbox_df.select(_explode_signal_aggregates(build_drift_sql))


def compute_phrase_rates(train_df: DataFrame) -> DataFrame:
    """Compute the fraction of each class that contains each lexicon phrase, from ``label`` and ``phrases``."""
    theme_phrases = [
        (theme, phrase) for theme, phrases in PHRASES.items() for phrase in phrases
    ]
    # Append a '' sentinel to every email's phrases to get the class totals in the same pass. The resulting
    # map has at most one entry per lexicon phrase, plus the sentinel.
    counts_df = (
        train_df.select("label", expr("explode(array_append(phrases, '')) AS phrase"))
        .groupBy("phrase")
        .agg(
            expr(
                "struct(count_if(label = 1) AS phishing, count_if(label != 1) AS legit) AS n"
            )
        )
        .agg(expr("map_from_entries(collect_list(struct(phrase, n))) AS hits"))
    )
    stack_args = ", ".join(
        sql_string(value) for pair in theme_phrases for value in pair
    )
    return counts_df.selectExpr(
        "hits", f"stack({len(theme_phrases)}, {stack_args}) AS (theme, phrase)"
    ).selectExpr(
        "theme",
        "phrase",
        "nvl(hits[phrase].phishing, 0) AS n_phishing",
        "nvl(hits[phrase].legit, 0) AS n_legit",
        "try_divide(n_phishing, hits[''].phishing) AS phishing_share",
        "try_divide(n_legit, hits[''].legit) AS legit_share",
    )


def estimate_signal_quantiles(train_df: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the exact maximum per label and signal."""
    quantile_aggs = _explode_signal_aggregates(
        lambda name: f"count(*) AS n_emails, double(max({name})) AS max_value, "
        f"percentile_approx(double({name}), array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS quantiles"
    )
    return (
        train_df.groupBy("label")
        .agg(quantile_aggs)
        .selectExpr(
            "label",
            "feature",
            "n_emails",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
            "max_value",
        )
    )
