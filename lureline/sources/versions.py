"""Update a folder atomically, so that readers never see a partial write.

Each write goes to a new numbered subfolder and is committed by creating a marker file as the last
step. Nothing is renamed or overwritten, so this is also safe on object stores, and an interrupted
job leaves the previous version active. Concurrent writers to the same folder are not supported.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lureline.sources.folders import Location, ManagedFolder, escape_glob

logger = logging.getLogger(__name__)

# A full version is a complete snapshot, a delta appends to earlier versions, and a rollup replaces earlier deltas.
FULL, DELTA, ROLLUP = "full", "delta", "rollup"

_MARKER, _FACTS = "_COMMITTED", "_FACTS.json"
_VERSION_NAME = re.compile(rf"v(\d+)-({FULL}|{DELTA}|{ROLLUP})-[0-9a-f]+")


@dataclass(frozen=True, order=True)
class Version:
    """A committed write."""

    number: int
    kind: str
    path: str


class VersionedFolder:
    """A folder of numbered versions. The current snapshot is the latest full version plus later increments."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, str(root)
        self._written_here: dict[int, ManagedFolder] = {}

    def history(self) -> list[Version]:
        """Return all committed versions, including superseded ones, oldest first."""
        names = Location(self.spark, self.root).subfolders_holding(_MARKER)
        matches = filter(None, map(_VERSION_NAME.fullmatch, names))
        return sorted(
            Version(int(match[1]), match[2], f"{self.root}/{match[0]}")
            for match in matches
        )

    def current(self) -> list[Version]:
        """Return the active versions, oldest first, or an empty list if nothing has been committed."""
        active_versions = []
        for version in self.history():
            active_versions = [
                *active_versions[: {FULL: 0, ROLLUP: 1, DELTA: None}[version.kind]],
                version,
            ]
        return active_versions

    def facts(self, version: Version) -> dict[str, int]:
        """Return the statistics stored with a version, which let readers avoid a scan."""
        stats_file = Location(self.spark, f"{version.path}/{_FACTS}")
        return json.loads(stats_file.read_file()) if stats_file.exists() else {}

    @contextmanager
    def new_version(
        self, kind: str = FULL, get_stats: Callable[[], Mapping[str, int]] | None = None
    ) -> Iterator[str]:
        """Yield an empty folder to write to, and on success commit it with any statistics from ``get_stats``."""
        previous_versions = self.current()
        version_number = previous_versions[-1].number + 1 if previous_versions else 1
        folder = ManagedFolder(self.spark, self.root, f"v{version_number:06d}-{kind}")
        try:
            yield folder.path
            if get_stats:
                Location(self.spark, f"{folder.path}/{_FACTS}").create_file(
                    json.dumps(get_stats())
                )
            if self.current() != previous_versions:
                raise RuntimeError(f"another job wrote to {self.root} in the meantime")
        except Exception:
            folder.remove()
            raise
        Location(self.spark, f"{folder.path}/{_MARKER}").create_file()
        logger.info("Now in force: %s", folder.path)
        # Delete old versions so long-running streams don't accumulate them. Keep the previous snapshot for its readers.
        for superseded in self._written_here.keys() - {
            version.number for version in previous_versions
        }:
            self._written_here.pop(superseded).remove()
        self._written_here[version_number] = folder

    def replace_table(self, df: DataFrame) -> None:
        """Write ``df`` as the next full version."""
        with self.new_version() as path:
            df.write.mode("append").parquet(path)

    def read_table(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the active versions as a single DataFrame."""
        versions = self.current()
        if not versions:
            raise FileNotFoundError(f"no complete table in {self.root}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*(escape_glob(version.path) for version in versions))
