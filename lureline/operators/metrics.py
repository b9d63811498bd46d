"""Evaluation metrics for scored emails.

The functions take rows with ``label`` (1 is phishing), ``score`` and ``predicted_label``, plus the
grouping column names. Groups may be heavily skewed; no single task processes a whole group's rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    spark_partition_id,
    struct,
    substring,
    zeroifnull,
)

from lureline.operators.models import DECISION_THRESHOLD
from lureline.operators.ranking import top_k_per_group
from lureline.operators.sizing import broadcast_if_small, create_small_dataframe

OUTCOMES = {
    "tp": "label = 1 AND predicted_label = 1",
    "fp": "label != 1 AND predicted_label = 1",
    "tn": "label != 1 AND predicted_label = 0",
    "fn": "label = 1 AND predicted_label = 0",
}

# Critical z-score for a two-sided test at the 5% significance level.
Z_CRITICAL_VALUE = 1.96

# Maximum preview lengths for a misclassified email, in code points.
SUBJECT_PREVIEW = 80
SENDER_PREVIEW = 60
TEXT_PREVIEW = 120


def get_finite_scores(score_log_df: DataFrame) -> DataFrame:
    """Return the score log rows with a finite score, deduplicated by detector and email."""
    # Each detector has one kind. Adding it to the key leaves only fixed-width columns in the aggregation buffer.
    return score_log_df.filter("abs(score) < double('inf')").dropDuplicates(
        ["detector", "row_id", "kind"]
    )


def get_labelled_predictions(score_log_df: DataFrame) -> DataFrame:
    """Return the labelled score log rows with a finite score, deriving ``predicted_label`` from the score."""
    prediction = expr(f"int(score > if(kind = 'margin', 0, {DECISION_THRESHOLD}D))")
    return get_finite_scores(score_log_df.filter("label IS NOT NULL")).withColumn(
        "predicted_label", prediction
    )


def confusion_count_columns() -> list[Column]:
    """Return aggregate expressions for ``tp``, ``fp``, ``tn`` and ``fn``."""
    return [
        expr(f"count_if({condition}) AS {name}") for name, condition in OUTCOMES.items()
    ]


def confusion_counts(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_scored`` and the confusion matrix counts per group."""
    return scored_df.groupBy(*group_cols).agg(
        count("*").alias("n_scored"), *confusion_count_columns()
    )


def safe_ratio_sql(numerator: str, denominator: str) -> str:
    """Build a SQL division expression that returns 0 when the denominator is 0."""
    return f"nvl(try_divide({numerator}, {denominator}), 0)"


def build_classification_report(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, their averages, and accuracy from confusion counts."""

    def build_class_metrics(tp_col: str, fp_col: str, fn_col: str) -> list[str]:
        return [
            safe_ratio_sql(tp_col, f"{tp_col} + {fp_col}"),
            safe_ratio_sql(tp_col, f"{tp_col} + {fn_col}"),
            safe_ratio_sql(f"2 * {tp_col}", f"2 * {tp_col} + {fp_col} + {fn_col}"),
        ]

    legit = build_class_metrics("tn", "fn", "fp")
    phishing = build_class_metrics("tp", "fp", "fn")
    total = "tp + fp + tn + fn"
    macro_avg = [f"({a} + {b}) / 2" for a, b in zip(legit, phishing)]
    weighted_avg = [
        safe_ratio_sql(f"{a} * (tn + fp) + {b} * (tp + fn)", total)
        for a, b in zip(legit, phishing)
    ]
    entries = {
        "Legitimate": [*legit, "tn + fp"],
        "Phishing": [*phishing, "tp + fn"],
        "accuracy": ["null", "null", safe_ratio_sql("tp + tn", total), total],
        "macro avg": [*macro_avg, total],
        "weighted avg": [*weighted_avg, total],
    }
    stack_args = ", ".join(
        f"'{entry}', {', '.join(values)}" for entry, values in entries.items()
    )
    return counts_df.selectExpr(
        *group_cols,
        f"stack({len(entries)}, {stack_args}) AS (entry, precision_score, recall_score, f1_score, support)",
    )


def _bucket_scores(
    scored_df: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count each class per group and distinct score, adding the ascending range partition ID as ``score_range``.

    Equal scores are aggregated first, so ties cannot skew a partition; 0.0 and -0.0 are treated as equal.
    """
    class_counts = expr("count_if(label = 1) AS n_phishing"), expr(
        "count_if(label != 1) AS n_legit"
    )
    points_df = scored_df.groupBy(*group_cols, (col("score") + 0.0).alias("score")).agg(
        *class_counts, *extra_aggs
    )
    return points_df.repartitionByRange(*group_cols, "score").withColumn(
        "score_range", spark_partition_id()
    )


def _merge_auc_partials(
    df: DataFrame, group_cols: Sequence[str], order_col: str, count_cols: Sequence[str]
) -> DataFrame:
    """Merge partial aggregates, adding to ``wins`` each pair of a phishing row and a lower partial's legitimate row."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("legit_below", F.sum("n_legit").over(preceding_window))
        .groupBy(*group_cols)
        .agg(
            expr("sum(wins + double(n_phishing) * nvl(legit_below, 0)) AS wins"),
            *(
                F.sum(name).alias(name)
                for name in ("n_phishing", "n_legit", *count_cols)
            ),
        )
    )


_TIED_WINS = "double(n_phishing) * n_legit / 2"
_AUC = "try_divide(wins, double(n_phishing) * n_legit)"


def exact_auc(
    scored_df: DataFrame, group_cols: Sequence[str], with_outcomes: bool = False
) -> DataFrame:
    """Compute class counts, exact ROC AUC and, optionally, confusion counts per group.

    ``auc`` is the fraction of (phishing, legitimate) pairs that are ranked correctly, with ties counting
    as half, or null if either class is missing. Pairs are counted within each score range and then
    across ranges.
    """
    count_cols = list(OUTCOMES) if with_outcomes else []
    points_df = _bucket_scores(
        scored_df, group_cols, *(confusion_count_columns() if with_outcomes else [])
    )
    ranges_df = _merge_auc_partials(
        points_df.withColumn("wins", expr(_TIED_WINS)),
        [*group_cols, "score_range"],
        "score",
        count_cols,
    )
    totals_df = _merge_auc_partials(ranges_df, group_cols, "score_range", count_cols)
    return totals_df.selectExpr(
        *group_cols, "n_phishing", "n_legit", *count_cols, f"{_AUC} AS auc"
    )


def evaluate_models(predictions_df: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return ``n_test``, confusion counts and AUC for each given model, including those with no predictions."""
    scored_df = predictions_df.withColumnRenamed("probability", "score")
    metrics_df = exact_auc(scored_df, ["model"], with_outcomes=True)
    rows_by_model = {
        row.model: row
        for row in metrics_df.selectExpr(
            "model", "n_phishing + n_legit", *OUTCOMES, "auc"
        ).collect()
    }
    return create_small_dataframe(
        predictions_df.sparkSession,
        [rows_by_model.get(model, (model, 0, 0, 0, 0, 0, None)) for model in models],
        "model string, n_test bigint, tp bigint, fp bigint, tn bigint, fn bigint, auc double",
    )


def estimate_auc(
    scored_df: DataFrame, group_cols: Sequence[str], n_quantiles: int = 500
) -> DataFrame:
    """Compute exact class counts and an ``auc_estimate`` per group, with an error of at most ``1.5 / n_quantiles``.

    Each class's score distribution is approximated by evenly spaced quantiles from a mergeable sketch.
    The error is a rank error, so it does not depend on the score range or on ties.
    """
    percentiles = ", ".join(f"{(i + 0.5) / n_quantiles}D" for i in range(n_quantiles))
    sketches_df = scored_df.groupBy(*group_cols, expr("label = 1 AS is_phishing")).agg(
        expr("count(*) AS n"),
        expr(
            f"percentile_approx(score, array({percentiles}), {4 * n_quantiles}) AS quantiles"
        ),
    )
    points_df = (
        sketches_df.withColumn("score", explode("quantiles"))
        .groupBy(*group_cols, "score")
        .agg(
            expr("sum(if(is_phishing, n, 0)) AS n_phishing"),
            expr("sum(if(is_phishing, 0, n)) AS n_legit"),
        )
    )
    return _merge_auc_partials(
        points_df.withColumn("wins", expr(_TIED_WINS)), group_cols, "score", []
    ).selectExpr(
        *group_cols,
        f"n_phishing DIV {n_quantiles} AS n_phishing",
        f"n_legit DIV {n_quantiles} AS n_legit",
        f"{_AUC} AS auc_estimate",
    )


def compute_roc_points(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Compute the true and false positive rates at each distinct score per group, numbered by descending score.

    Running totals are computed within each score range and offset by the totals of all higher ranges.
    Spark picks range boundaries by sampling, so ``materialize`` must checkpoint the data or write it
    to a table for both steps to see the same ranges.
    """
    points_df = materialize(_bucket_scores(scored_df, group_cols)).withColumn(
        "key", struct(*group_cols, "score_range")
    )
    increments = {"point_no": lit(1), "tp": col("n_phishing"), "fp": col("n_legit")}
    group_window = Window.partitionBy(*(col("key")[name] for name in group_cols))
    preceding_window = group_window.orderBy(desc("key.score_range")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        points_df.groupBy("key")
        .agg(*(F.sum(value).alias(name) for name, value in increments.items()))
        .select(
            "key",
            *(
                zeroifnull(F.sum(name).over(preceding_window)).alias(f"{name}_above")
                for name in increments
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in ("tp", "fp")
            ),
        )
    )
    running_window = (
        Window.partitionBy("key")
        .orderBy(desc("score"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: col(f"{name}_above") + F.sum(value).over(running_window)
        for name, value in increments.items()
    }
    return (
        points_df.join(offsets_df, "key")
        .withColumns(running_totals)
        .selectExpr(
            *group_cols,
            "point_no",
            "score AS threshold",
            "tp",
            "fp",
            "try_divide(tp, tp_total) AS tpr",
            "try_divide(fp, fp_total) AS fpr",
        )
    )


def select_best_thresholds(
    roc_df: DataFrame, group_cols: Sequence[str], fpr_budgets: Sequence[float]
) -> DataFrame:
    """Select the highest threshold that maximizes the true positive rate for each group and FPR budget.

    If no threshold is known to meet the budget (e.g. the FPR at the highest score already exceeds it, or
    there are no legitimate emails), the threshold is null and the counts reflect no positive predictions.
    """
    candidates_df = roc_df.withColumn(
        "budget", explode(lit(sorted(set(map(float, fpr_budgets)))))
    )
    fallback_sql = "struct(0L AS tp, double(null) AS threshold, 0L AS fp, 0 * tpr AS tpr, 0 * fpr AS fpr)"
    best_point = expr(
        f"max(if(fpr <= budget, struct(tp, threshold, fp, tpr, fpr), {fallback_sql})) AS best"
    )
    best_df = candidates_df.groupBy(*group_cols, "budget").agg(best_point)
    return best_df.select(
        *group_cols,
        "budget",
        "best.threshold",
        "best.tp",
        "best.fp",
        "best.tpr",
        "best.fpr",
    )


def find_threshold_at_fpr(
    legit_df: DataFrame,
    fpr_budget: float,
    materialize: Callable[[DataFrame], DataFrame],
) -> float:
    """Return the lowest ``score`` in ``legit_df`` that at most a fraction ``fpr_budget`` of its rows exceed."""
    if not 0 <= fpr_budget < 1:
        raise ValueError("a false-alarm budget must be at least 0 and below 1")
    if not (n_legit := legit_df.count()):
        raise ValueError("there is no legitimate e-mail to set a cut-off on")
    roc_df = compute_roc_points(
        legit_df.withColumn("label", lit(0)), ["label"], materialize
    )
    return (
        roc_df.filter(col("fp") > int(Fraction(str(fpr_budget)) * n_legit))
        .agg(F.max("threshold"))
        .first()[0]
    )


def compute_pairwise_mcnemar(predictions_df: DataFrame) -> DataFrame:
    """Run McNemar's test for each pair of detectors on the emails that both scored.

    Emails are first aggregated by which detectors classified them correctly and incorrectly, so pairs
    are generated once per outcome pattern rather than once per email.
    """
    outcomes = expr(
        "sort_array(collect_list(struct(detector, predicted_label = int(label = 1) AS correct))) AS seen"
    )
    patterns_df = (
        predictions_df.groupBy("row_id")
        .agg(outcomes)
        .groupBy("seen")
        .agg(count("*").alias("n"))
    )
    pairs_df = patterns_df.selectExpr("*", "posexplode(seen) AS (place, a)")
    pairs_df = pairs_df.selectExpr(
        "n", "a", "explode(slice(seen, place + 2, size(seen))) AS b"
    )
    contingency_cells = {
        "n_shared": "true",
        "n_both_right": "a.correct AND b.correct",
        "n_only_a": "a.correct AND NOT b.correct",
        "n_only_b": "b.correct AND NOT a.correct",
        "n_both_wrong": "NOT (a.correct OR b.correct)",
    }
    better_detector_sql = f"CASE WHEN abs(z_score) > {Z_CRITICAL_VALUE}D THEN if(z_score > 0, detector_a, detector_b) END"
    return (
        pairs_df.groupBy(
            expr("a.detector AS detector_a"), expr("b.detector AS detector_b")
        )
        .agg(
            *(
                expr(f"sum(if({condition}, n, 0)) AS {name}")
                for name, condition in contingency_cells.items()
            )
        )
        .withColumn(
            "z_score",
            expr("(n_only_a - n_only_b) / sqrt(greatest(n_only_a + n_only_b, 1))"),
        )
        .withColumn("better_detector", expr(better_detector_sql))
    )


def normalize_scores(score_log_df: DataFrame) -> DataFrame:
    """Normalize finite scores to [0, 1]: min-max scale margins per detector and leave probabilities unchanged."""
    margins_df = score_log_df.filter("kind = 'margin' AND abs(score) < double('inf')")
    bounds_df = margins_df.groupBy("detector").agg(
        F.min("score").alias("lowest"), F.max("score").alias("highest")
    )
    # Halve before subtracting to avoid overflow for scores near the maximum double value.
    min_max_sql = safe_ratio_sql("score / 2 - lowest / 2", "highest / 2 - lowest / 2")
    return (
        get_finite_scores(score_log_df)
        .join(broadcast_if_small(bounds_df), "detector", "left")
        .selectExpr(
            "detector",
            "row_id",
            f"if(kind = 'margin', {min_max_sql}, score) AS unit_score",
        )
    )


def compute_calibration_bins(
    scored_df: DataFrame, group_cols: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute the mean score and observed phishing rate per group and equal-width probability bin."""
    bin_no = expr(f"int(least(greatest(score * {n_bins}, 0), {n_bins - 1})) AS bin_no")
    return scored_df.groupBy(*group_cols, bin_no).agg(
        expr("count(*) AS n_scored"),
        expr("avg(score) AS mean_score"),
        expr("avg(int(label = 1)) AS phishing_rate"),
    )


def get_top_misclassifications(
    scored_df: DataFrame, group_cols: Sequence[str], n: int, score: str = "score"
) -> DataFrame:
    """Return each group's ``n`` most confident false positives and false negatives, by ``mistake`` and ``rank_no``."""
    error_type_sql = f"CASE WHEN {OUTCOMES['fp']} THEN 'false_positive' WHEN {OUTCOMES['fn']} THEN 'false_negative' END"
    misclassified_df = scored_df.withColumn("mistake", expr(error_type_sql)).filter(
        "mistake IS NOT NULL"
    )
    # Adding 0 normalizes -0.0 to 0.0, so that the two sort as equal.
    sort_key = expr(f"if(label = 1, {score}, -{score}) + 0D")
    return top_k_per_group(
        misclassified_df, [*group_cols, "mistake"], [sort_key], n, tie_break="row_id"
    )


def preview_columns() -> list[Column]:
    """Return the email preview columns: source dataset and truncated subject, sender and body."""
    return [
        col("dataset_name"),
        substring("subject", 1, SUBJECT_PREVIEW).alias("subject"),
        substring("sender_email", 1, SENDER_PREVIEW).alias("sender_email"),
        substring("text", 1, TEXT_PREVIEW).alias("text_preview"),
    ]
