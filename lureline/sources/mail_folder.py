"""Recursively read the email files in a landing folder as raw bytes.

Spark's ``binaryFile`` source skips empty files and names that start with '.' or '_'. It also keeps
the full file listing on the driver, which does not scale to many small files. This module instead
lists and reads files on the executors, using pyarrow file systems.
"""

from __future__ import annotations

import os
import posixpath
import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from lureline.operators.sizing import create_small_dataframe
from lureline.schemas import TABLES, to_ddl
from lureline.session import get_fixed_partition_count
from lureline.sources.folders import Location, ScratchFolder

_ENTRY_DDL = (
    "path string, modified_at timestamp_ntz, size_bytes bigint, is_folder boolean"
)
_ENTRY = pa.schema(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us"),
        "size_bytes": pa.int64(),
        "is_folder": pa.bool_(),
    }
)
_BYTES_PER_BATCH = 32 << 20
_ENTRIES_PER_PAGE = 10_000


def open_location(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a pyarrow file system and path."""
    # Hadoop leaves paths unescaped, so a URL parser would misinterpret '?', '#' and '%'.
    scheme, authority, path = re.fullmatch(
        r"(?s)([^:]+):(?://([^/]*))?(.*)", uri
    ).groups("")
    file_system, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return file_system, root.rstrip("/") + path


class MailFolder:
    """Reader for a folder tree of email files, or a single file. Paths are relative to the folder."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._uri = Location(spark, location).require()
        file_system, root = open_location(self._uri)
        info = file_system.get_file_info(root)
        if info.is_file:
            self._uri = posixpath.dirname(self._uri)
            root = posixpath.dirname(root)
        self._top = _file_info_to_entry(info, root)

    def list_files(self, scratch: ScratchFolder) -> DataFrame:
        """Return a snapshot of every file's ``path``, ``modified_at`` and ``size_bytes``.

        Listing is breadth-first: each level's folders are distributed across tasks and the results materialized.
        """
        level_dfs = [
            create_small_dataframe(self._spark, [self._top.values()], _ENTRY_DDL)
        ]
        while not (folders_df := level_dfs[-1].filter("is_folder")).isEmpty():
            partitioned_df = folders_df.repartition(
                get_fixed_partition_count(self._spark), "path"
            )
            level_dfs.append(
                scratch.store(
                    partitioned_df.mapInArrow(
                        partial(_list_folders, uri=self._uri), _ENTRY_DDL
                    )
                )
            )
        return (
            reduce(DataFrame.union, level_dfs).filter("NOT is_folder").drop("is_folder")
        )

    def read(self, files_df: DataFrame) -> DataFrame:
        """Add each listed file's ``content``, repartitioning before the read to avoid shuffling file contents."""
        partitioned_df = files_df.repartition(
            get_fixed_partition_count(self._spark), "path"
        )
        return partitioned_df.mapInArrow(
            partial(_read_files, uri=self._uri), to_ddl(TABLES["message_files"])
        )


def read_mail_folder(spark: SparkSession, location: str) -> DataFrame:
    """Read every file under ``location`` into a DataFrame with the ``message_files`` schema."""
    folder = MailFolder(spark, location)
    return folder.read(folder.list_files(ScratchFolder(spark)))


def _file_info_to_entry(info: fs.FileInfo, root: str) -> dict:
    return {
        "path": info.path.removeprefix(root).lstrip("/"),
        "modified_at": (info.mtime_ns or 0) // 1000,
        "size_bytes": info.size,
        "is_folder": not info.is_file,
    }


def _iter_folder_entries(
    file_system: fs.FileSystem, path: str
) -> Iterator[fs.FileInfo]:
    """Yield a folder's entries, lazily on local file systems. Elsewhere pyarrow only returns full listings."""
    if file_system.type_name != "local":
        yield from file_system.get_file_info(fs.FileSelector(path))
        return
    with os.scandir(path) as entries:
        yield from (file_system.get_file_info(entry.path) for entry in entries)


def _list_folders(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = open_location(uri)
    entries = (
        _file_info_to_entry(info, root)
        for batch in batches
        for folder in batch["path"].to_pylist()
        for info in _iter_folder_entries(file_system, posixpath.join(root, folder))
        if info.type in (fs.FileType.File, fs.FileType.Directory)
    )
    while page := list(islice(entries, _ENTRIES_PER_PAGE)):
        yield pa.RecordBatch.from_pylist(page, _ENTRY)


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = open_location(uri)
    for batch in batches:
        contents, n_bytes = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), start=1):
            with file_system.open_input_file(posixpath.join(root, path)) as file:
                contents.append(file.read())
            n_bytes += len(contents[-1])
            if n_bytes >= _BYTES_PER_BATCH or end == len(batch):
                yield batch[end - len(contents) : end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, n_bytes = [], 0
