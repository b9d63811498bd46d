"""Streaming jobs that score incoming email with the same code and results as the batch jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, window

from lureline.operators import verdicts
from lureline.operators.messages import deduplicate_messages
from lureline.plans.inputs import load_stored_detector
from lureline.sources.mail_folder import MailFolder
from lureline.sources.tables import read_site_providers, stream_table
from lureline.sources.workspace import Workspace
from lureline.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    append_stream_to_table,
    process_file_stream,
    write_running_totals,
)


def stream_score_files(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    model_dir: str | None = None,
    mail_folder: str | None = None,
) -> DataFrame:
    """Append a verdict for each new file in ``message_files``, or under ``mail_folder`` if given."""
    ws = Workspace(spark, workspace)
    detector = load_stored_detector(spark, data_dir, model_dir)
    score_files = partial(
        verdicts.judge_files,
        detector=detector,
        site_providers=read_site_providers(spark, data_dir),
    )
    if mail_folder:
        verdicts_df = process_file_stream(
            MailFolder(spark, mail_folder),
            score_files,
            ws,
            "streamed_folder_verdicts",
            pace,
        )
    else:
        files_df = stream_table(spark, data_dir, "message_files", pace.files_per_batch)
        verdicts_df = append_stream_to_table(
            score_files(files_df), ws, "streamed_file_verdicts", pace
        )
    return verdicts_df.selectExpr(
        "path", "modified_at", "readable", *verdicts.BRIEF_RESULT_COLUMNS
    )


def stream_score_inbox(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    model_dir: str | None = None,
) -> DataFrame:
    """Append exactly one verdict per inbox message, dropping duplicates however late they arrive."""
    verdicts_df = _score_message_stream(spark, data_dir, pace, model_dir).selectExpr(
        "message_id",
        "received_at",
        "probability",
        "verdict",
        "confidence",
        "size(warnings) AS n_warnings",
    )
    return append_stream_to_table(
        verdicts_df, Workspace(spark, workspace), "streamed_message_verdicts", pace
    )


def stream_hourly_verdicts(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    model_dir: str | None = None,
) -> DataFrame:
    """Maintain hourly counts of all messages, phishing messages and messages with warnings.

    Messages are windowed by send time, falling back to receive time, to detect phishing campaigns.
    There is no watermark, because a late message must still be counted in its event-time window.
    """
    # Unlike date_trunc, a window over TIMESTAMP_NTZ values does not depend on the session time zone.
    hourly_window = window(coalesce("sent_at", "received_at"), "1 hour")
    grouped_by_hour = _score_message_stream(spark, data_dir, pace, model_dir).groupBy(
        hourly_window
    )
    totals_df = grouped_by_hour.agg(*verdicts.verdict_count_columns()).selectExpr(
        "window.start AS hour_start",
        "n_messages",
        "n_phishing",
        "n_warned",
        "n_phishing / n_messages AS phishing_rate",
    )
    return write_running_totals(
        totals_df, Workspace(spark, workspace), "hourly_verdicts", pace
    )


def _score_message_stream(
    spark: SparkSession, data_dir: str, pace: Pace, model_dir: str | None
) -> DataFrame:
    messages_df = deduplicate_messages(
        stream_table(spark, data_dir, "inbox_messages", pace.files_per_batch)
    )
    detector = load_stored_detector(spark, data_dir, model_dir)
    return verdicts.classify_messages(
        messages_df, detector, read_site_providers(spark, data_dir)
    )
