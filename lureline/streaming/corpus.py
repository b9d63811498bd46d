"""Incrementally update the clean corpus from a stream of labelled emails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lureline.operators.sizing import create_small_dataframe
from lureline.schemas import CLEAN_EMAILS, to_ddl
from lureline.sources.tables import stream_table
from lureline.sources.workspace import Workspace
from lureline.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def stream_clean_corpus(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each micro-batch of ``raw_emails`` into the workspace's corpus, and return that corpus.

    The table itself is the only state. Merges are atomic and idempotent, so a micro-batch can
    safely be replayed after a failure.
    """
    ws = Workspace(spark, workspace)
    raw_df = stream_table(spark, data_dir, "raw_emails", pace.files_per_batch)
    run_stream(
        raw_df.writeStream.foreachBatch(lambda batch_df, _: ws.corpus.merge(batch_df)),
        ws,
        "clean_corpus",
        pace,
    )
    return (
        ws.corpus.read()
        if ws.corpus.exists()
        else create_small_dataframe(spark, [], to_ddl(CLEAN_EMAILS))
    )
