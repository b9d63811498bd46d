"""Tests that streaming output is unaffected by micro-batch boundaries, restarts and replays."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lureline.plans.scoring import score_message_files
from lureline.schemas import TABLES, MissingColumnsError
from lureline.session import SHUFFLE_PARTITIONS
from lureline.sources import tables
from lureline.sources.workspace import Workspace
from lureline.streaming.corpus import stream_clean_corpus
from lureline.streaming.evaluation import stream_detector_metrics
from lureline.streaming.runner import Pace
from lureline.streaming.scoring import (
    stream_hourly_verdicts,
    stream_score_files,
    stream_score_inbox,
)
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    make_email,
    create_df,
    read_rows,
    collect_as_dicts,
    write_table,
)

STREAMS = {
    stream_score_files: "message_files",
    stream_score_inbox: "inbox_messages",
    stream_hourly_verdicts: "inbox_messages",
    stream_clean_corpus: "raw_emails",
    stream_detector_metrics: "detector_scores",
}


def delete_last_commit(workspace):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(Path(workspace).glob("streams/*/commits/[0-9]"))
    for file in (last_commit, *last_commit.parent.glob(f"*{last_commit.name}.crc*")):
        file.unlink()


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_output_is_unaffected_by_batching_restarts_and_replays(
    spark, awkward_dir, tmp_path, stream
):
    table = STREAMS[stream]
    input_dir = tmp_path / "data"
    workspace = tmp_path / "workspace"
    shutil.copytree(
        awkward_dir, input_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    (input_dir / f"{table}.parquet").mkdir()
    assert stream(spark, input_dir, workspace).isEmpty()

    rows = read_rows(awkward_dir, table)
    write_table(input_dir, table, rows[0::3], part=0)
    initial_rows = collect_as_dicts(stream(spark, input_dir, workspace))
    delete_last_commit(workspace)
    for part in (1, 2):
        write_table(input_dir, table, rows[part::3], part)
    os.utime(input_dir / f"{table}.parquet" / "part-2.parquet", (86_400, 86_400))
    resumed_rows = collect_as_dicts(
        stream(spark, input_dir, workspace, Pace(files_per_batch=1))
    )

    assert initial_rows and initial_rows != resumed_rows
    assert_same_rows(resumed_rows, collect_as_dicts(stream(spark, awkward_dir)))


def test_drop_folder_stream_scoring_matches_batch(spark, awkward_dir, tmp_path):
    drop_dir = tmp_path / "drop box"
    drop_dir.mkdir()
    for paths in (
        [],
        ["day 1/a+b 100%.eml", ".hidden.txt"],
        ["day 2/deep/note.txt", "_day/_x.eml", "empty"],
        [],
    ):
        for path in paths:
            (drop_dir / path).parent.mkdir(parents=True, exist_ok=True)
            (drop_dir / path).write_text(
                f"Subject: the file\n\nmeeting about {path}" * (path != "empty")
            )
        streamed_df = stream_score_files(
            spark,
            awkward_dir,
            tmp_path / "work",
            Pace(files_per_batch=2),
            mail_folder=drop_dir,
        )
    assert streamed_df.count() == 5
    assert_same_rows(
        streamed_df.drop("modified_at"),
        collect_as_dicts(score_message_files(spark, awkward_dir, mail_folder=drop_dir)),
    )


def test_stream_monitors_drop_folder_until_stopped(spark, awkward_dir, tmp_path):
    drop_dir = tmp_path / "drop"
    success_marker = tmp_path / "results" / "streamed_folder_verdicts" / "_SUCCESS"
    drop_dir.mkdir()
    with ThreadPoolExecutor() as pool:
        trigger = Pace(every="3 seconds")
        future = pool.submit(
            stream_score_files,
            spark,
            awkward_dir,
            tmp_path,
            trigger,
            mail_folder=drop_dir,
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (drop_dir / "late.txt").touch()
        (query,) = spark.streams.active
        while query.isActive and not (
            success_marker.exists() and not query.status["isTriggerActive"]
        ):
            time.sleep(0.05)
        query.stop()
    assert [row.path for row in future.result().collect()] == ["late.txt"]


def test_stream_validates_required_columns(spark, tmp_path):
    create_df(spark, "raw_emails", [make_email(1)]).drop("label").write.parquet(
        str(tmp_path / "raw_emails.parquet")
    )
    with pytest.raises(MissingColumnsError, match="label"):
        stream_clean_corpus(spark, tmp_path)


@pytest.mark.parametrize("stream", STREAMS, ids=lambda stream: stream.__name__)
def test_missing_column_in_later_file_fails_stream(
    spark, awkward_dir, tmp_path, monkeypatch, stream
):
    table = STREAMS[stream]
    input_dir = tmp_path / "new mail"
    workspace = tmp_path / "workspace"
    shutil.copytree(
        awkward_dir, input_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    rows = read_rows(awkward_dir, table)[:3]
    missing_column = list(TABLES[table])[3]
    write_table(input_dir, table, rows)
    pq.write_table(
        create_arrow_table(table, rows).drop_columns(missing_column),
        input_dir / f"{table}.parquet" / "part-1.parquet",
    )
    expected_error = f"part-1.parquet lacks required columns: {missing_column}"
    with pytest.raises(MissingColumnsError, match=expected_error):
        stream(spark, input_dir, workspace)
    # Bypass startup validation to simulate the file arriving while the stream is running.
    monkeypatch.setattr(tables, "read_table", lambda *_: None)
    with pytest.raises(StreamingQueryException, match=expected_error):
        stream(spark, input_dir, workspace)
    assert not Workspace(spark, workspace).corpus.exists()


def test_stream_with_processing_time_trigger_runs_until_stopped(spark, tmp_path):
    score = {"detector": "a", "kind": "margin", "score": 1.0, "label": 1}
    write_table(tmp_path, "detector_scores", [{**score, "row_id": 1}])
    write_table(tmp_path / "next", "detector_scores", [{**score, "row_id": 2}], part=1)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_detector_metrics,
            spark,
            tmp_path,
            pace=Pace(every="100 milliseconds"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            new_file = "detector_scores.parquet/part-1.parquet"
            (tmp_path / new_file).hardlink_to(tmp_path / "next" / new_file)
            time.sleep(0.5)
            query.processAllAvailable()
        finally:
            query.stop()
    assert future.result().first().tp == 2


def test_local_stream_uses_one_state_partition_per_core_and_restores_config(
    spark, awkward_dir, tmp_path
):
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.unset(SHUFFLE_PARTITIONS)
    try:
        conf_before = spark.conf.getAll
        stream_detector_metrics(spark, awkward_dir, tmp_path)
        assert spark.conf.getAll == conf_before
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, original_partitions)
    assert (
        len(list(tmp_path.glob("streams/*/state/0/[0-9]*")))
        == spark.sparkContext.defaultParallelism
    )
