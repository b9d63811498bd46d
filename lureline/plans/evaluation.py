"""Evaluate detectors from their logged scores, excluding invalid scores and duplicate rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lureline.functions.text import strip
from lureline.operators import metrics
from lureline.operators.calibration import calibrate_detectors
from lureline.operators.cleaning import with_sender_parts
from lureline.operators.sizing import broadcast_if_small
from lureline.sources.folders import ScratchFolder
from lureline.sources.tables import read_table

_DETECTOR_KEY = ("detector",)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true and false positives and negatives for each detector."""
    return metrics.confusion_counts(_load_predictions(spark, data_dir), _DETECTOR_KEY)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per detector and class, with accuracy and averages."""
    return metrics.build_classification_report(
        confusion_matrix(spark, data_dir), _DETECTOR_KEY
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's exact ROC AUC."""
    return metrics.exact_auc(_load_predictions(spark, data_dir), _DETECTOR_KEY)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each detector's ROC AUC to within 0.003, without sorting its scores."""
    return metrics.estimate_auc(_load_predictions(spark, data_dir), _DETECTOR_KEY)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true and false positive rates at every threshold, for choosing an operating point."""
    return metrics.compute_roc_points(
        _load_predictions(spark, data_dir), _DETECTOR_KEY, ScratchFolder(spark).store
    )


def operating_points(
    spark: SparkSession, data_dir: str, budgets: Sequence[float] = (0.001, 0.01, 0.05)
) -> DataFrame:
    """Select the threshold that maximises recall for each detector and false positive rate budget."""
    return metrics.select_best_thresholds(
        roc_curve(spark, data_dir), _DETECTOR_KEY, budgets
    )


def compare_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of each detector pair with McNemar's test on the emails both scored."""
    return metrics.compute_pairwise_mcnemar(_load_predictions(spark, data_dir))


def minmax_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise scores to [0, 1] so that margins and probabilities share a scale."""
    return metrics.normalize_scores(read_table(spark, data_dir, "detector_scores"))


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probability with observed phishing rate in ten bins per probability detector."""
    return metrics.compute_calibration_bins(
        _load_predictions(spark, data_dir).filter("kind = 'probability'"), _DETECTOR_KEY
    )


def calibrate_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sigmoid that maps margins to probabilities for each margin detector."""
    return calibrate_detectors(
        _load_predictions(spark, data_dir).filter("kind = 'margin'")
    )


def edge_cases(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return each detector's most confident false positives and false negatives, with email previews."""
    misclassified = metrics.get_top_misclassifications(
        _load_predictions(spark, data_dir), _DETECTOR_KEY, n
    )
    misclassified = broadcast_if_small(
        misclassified.select("detector", "mistake", "rank_no", "row_id", "score")
    )
    # The semi join selects the few matching emails during the scan, which avoids shuffling the corpus.
    matched_emails = read_table(spark, data_dir, "raw_emails").join(
        misclassified.select("row_id"), "row_id", "left_semi"
    )
    stripped = matched_emails.withColumns(
        {name: strip(name) for name in ("dataset_name", "subject", "sender", "text")}
    )
    previews = with_sender_parts(stripped).select("row_id", *metrics.preview_columns())
    return misclassified.join(previews, "row_id", "left").select(
        *misclassified.columns, *previews.columns[1:]
    )


def metrics_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each detector's confusion counts and AUC per source dataset, to find where it underperforms."""
    sources = read_table(spark, data_dir, "raw_emails").select(
        "row_id", strip("dataset_name").alias("dataset_name")
    )
    predictions = _load_predictions(spark, data_dir).join(sources, "row_id", "left")
    return metrics.exact_auc(
        predictions, ["detector", "dataset_name"], with_outcomes=True
    ).drop("n_phishing", "n_legit")


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.get_labelled_predictions(
        read_table(spark, data_dir, "detector_scores")
    )
