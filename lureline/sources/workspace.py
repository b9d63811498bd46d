"""Storage for artifacts reused across job runs: corpus, model, results and streaming state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lureline.sources.corpus_store import CorpusStore
from lureline.sources.folders import Location, ScratchFolder
from lureline.sources.model_store import ModelStore
from lureline.sources.tables import read_table
from lureline.sources.versions import VersionedFolder


class Workspace:
    """A persistent artifact folder or, if ``root`` is omitted, a temporary one deleted on application exit."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root) if root else ScratchFolder(spark).path
        self.corpus = CorpusStore(spark, f"{self.root}/corpus")
        self.model = ModelStore(spark, f"{self.root}/model")

    def clean_corpus(self, data_dir: str) -> DataFrame:
        """Return the cached clean corpus, building it from ``raw_emails`` if it does not exist."""
        return self.corpus.load(lambda: read_table(self.spark, data_dir, "raw_emails"))

    def results_dir(self, name: str) -> str:
        """Return the path of a job's output table."""
        return f"{self.root}/results/{name}"

    def results(self, name: str) -> VersionedFolder:
        """Return the versioned folder of an output table that each run fully replaces."""
        return VersionedFolder(self.spark, self.results_dir(name))

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Replace an output table with ``df`` and read it back."""
        table = self.results(name)
        table.replace_table(df)
        return table.read_table(df.schema)

    def versioned_folders(self) -> dict[str, VersionedFolder]:
        """Return the versioned folders of the corpus, model and output tables, keyed by relative path."""
        result_names = sorted(
            set(Location(self.spark, f"{self.root}/results").subfolders_holding("v*"))
        )
        relative_paths = [
            "corpus",
            "model",
            *(f"results/{name}" for name in result_names),
        ]
        return {
            path: VersionedFolder(self.spark, f"{self.root}/{path}")
            for path in relative_paths
        }

    def stream_dir(self, name: str) -> str:
        """Return the path of a streaming query's checkpoint and state."""
        return f"{self.root}/streams/{name}"
