"""Incrementally update detector evaluation metrics from a stream of scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lureline.operators import metrics
from lureline.sources.tables import stream_table
from lureline.sources.workspace import Workspace
from lureline.streaming.runner import AVAILABLE_NOW, Pace, write_running_totals


def stream_detector_metrics(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain running confusion counts, precision and recall per detector, counting duplicate rows once."""
    predictions_df = metrics.get_labelled_predictions(
        stream_table(spark, data_dir, "detector_scores", pace.files_per_batch)
    )
    metrics_df = metrics.confusion_counts(predictions_df, ["detector"]).selectExpr(
        "detector",
        *metrics.OUTCOMES,
        f"{metrics.safe_ratio_sql('tp', 'tp + fp')} AS precision_score",
        f"{metrics.safe_ratio_sql('tp', 'tp + fn')} AS recall_score",
    )
    return write_running_totals(
        metrics_df, Workspace(spark, workspace), "detector_metrics", pace
    )
