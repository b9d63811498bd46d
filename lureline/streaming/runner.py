"""Helpers to configure triggers, start streaming queries and resume them from checkpoints."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from lureline.operators.sizing import create_small_dataframe
from lureline.schemas import TABLES, to_ddl
from lureline.session import SHUFFLE_PARTITIONS, get_fixed_partition_count
from lureline.sources.folders import Location, ScratchFolder, escape_glob
from lureline.sources.mail_folder import MailFolder
from lureline.sources.workspace import Workspace

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size for a streaming query.

    By default the query processes all available data and stops, so it can be run from a scheduler.
    If ``every`` is set, e.g. to '30 seconds', it polls for new files until stopped. In both modes,
    the next run in the same workspace resumes where the previous one ended.
    """

    every: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


def run_stream(
    writer: DataStreamWriter, workspace: Workspace, name: str, pace: Pace
) -> None:
    """Run a streaming query until it terminates, checkpointing to the workspace.

    Duplicates can arrive arbitrarily late, so deduplication state never expires. Unless the session
    configures a state store, RocksDB is used so that state is not limited by executor memory.
    """
    conf = workspace.spark.conf
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    # A query copies the session config on start, so these defaults can be unset right afterwards.
    defaults = {
        **_STATE_SETTINGS,
        SHUFFLE_PARTITIONS: get_fixed_partition_count(workspace.spark),
    }
    unset_keys = [key for key in defaults if conf.get(key, None) is None]
    for key in unset_keys:
        conf.set(key, defaults[key])
    try:
        query = (
            writer.option("checkpointLocation", workspace.stream_dir(name))
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_stream_to_table(
    stream_df: DataFrame, workspace: Workspace, name: str, pace: Pace
) -> DataFrame:
    """Append a stream to an output table with exactly-once semantics and return the table."""
    path = workspace.results_dir(name)
    run_stream(
        stream_df.writeStream.format("parquet").option("path", path),
        workspace,
        name,
        pace,
    )
    return workspace.spark.read.schema(stream_df.schema).parquet(path)


def process_file_stream(
    folder: MailFolder,
    transform: Callable[[DataFrame], DataFrame],
    workspace: Workspace,
    name: str,
    pace: Pace,
) -> DataFrame:
    """Append one transformed row for each new file in a folder and return the output table.

    Spark's file source skips empty and hidden files, and lists and tracks the rest on the driver.
    Here the listing is distributed and the output table is the only state: a file is new if its
    ``path`` is not in the table. An interrupted run therefore neither drops nor duplicates files.
    """
    spark = workspace.spark
    path = workspace.results_dir(name)
    schema = transform(
        create_small_dataframe(spark, [], to_ddl(TABLES["message_files"]))
    ).schema

    def read_output() -> DataFrame:
        if Location(spark, path).exists():
            return spark.read.schema(schema).parquet(escape_glob(path))
        return create_small_dataframe(spark, [], schema.toDDL())

    def process_new_files(*_batch_args: object) -> None:
        with ScratchFolder(spark) as scratch:
            new_files_df = scratch.store(
                folder.list_files(scratch).join(read_output(), "path", "left_anti")
            )
            n_new_files = new_files_df.count()
            n_batches = math.ceil(
                n_new_files / (pace.files_per_batch or n_new_files or 1)
            )
            for batch_id in range(n_batches):
                batch_df = folder.read(
                    new_files_df.filter(pmod(xxhash64("path"), n_batches) == batch_id)
                )
                transform(batch_df).write.mode("append").parquet(path)

    if pace.every:
        trigger_df = (
            spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
        )
        run_stream(
            trigger_df.writeStream.foreachBatch(process_new_files),
            Workspace(spark),
            name,
            pace,
        )
    else:
        process_new_files()
    return read_output()


def write_running_totals(
    totals_df: DataFrame, workspace: Workspace, name: str, pace: Pace
) -> DataFrame:
    """Overwrite an output table with the running totals after each micro-batch and return the table."""
    table = workspace.results(name)
    writer = totals_df.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, _: table.replace_table(batch_df)
    )
    run_stream(writer, workspace, name, pace)
    return (
        table.read_table(totals_df.schema)
        if table.current()
        else create_small_dataframe(workspace.spark, [], totals_df.schema.toDDL())
    )
