"""Path utilities and per-job scratch folders on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from lureline.session import is_local


class Location:
    """A path or URI, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def require(self) -> str:
        """Return the fully qualified URI, or raise ``FileNotFoundError`` if the path does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"input location does not exist: {self.path}")
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def subfolders_holding(self, file_pattern: str) -> list[str]:
        """Return the names of the direct subfolders containing a file that matches the given name or glob."""
        glob_location = Location(
            self.spark, f"{escape_glob(self.path)}/*/{file_pattern}"
        )
        statuses = self._file_system.globStatus(glob_location._hadoop_path) or []
        return [status.getPath().getParent().getName() for status in statuses]

    def create_file(self, text: str = "") -> None:
        """Create a small text file at this path, failing if it already exists."""
        with closing(self._file_system.create(self._hadoop_path, False)) as stream:
            stream.write(bytearray(text.encode()))

    def read_file(self) -> str:
        """Read a small text file into memory."""
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return stream.readAllBytes().decode()


class ManagedFolder(Location):
    """A uniquely named folder created by this run. Only managed folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._hadoop_path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._file_system.delete(self._hadoop_path, True)


class ScratchFolder(ManagedFolder):
    """A job's temporary folder inside the shared checkpoint directory.

    It is deleted on application exit or, when used as a context manager, at the end of the ``with`` block.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, checkpoint_folder(spark), "lureline")
        self._file_system.deleteOnExit(self._hadoop_path)

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()
        # Streaming creates one folder per micro-batch, so Hadoop's delete-on-exit set would otherwise keep growing.
        self._file_system.cancelDeleteOnExit(self._hadoop_path)

    def store(self, df: DataFrame, *partition_by: str) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back.

        Unlike a cache, the result survives executor loss, and downstream reads benefit from column and
        partition pruning.
        """
        path = f"{self.path}/table-{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(escape_glob(path))


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lureline-"))
    return sc.getCheckpointDir()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Hadoop treats the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", str(path))
