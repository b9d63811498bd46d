"""Store the clean corpus as a Parquet table that supports full rebuilds and incremental upserts."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from lureline.operators.cleaning import (
    deduplicate_emails,
    filter_valid_emails,
    select_rows_to_upsert,
    with_address_parts,
)
from lureline.operators.sizing import broadcast_if_count_small
from lureline.schemas import CLEAN_EMAILS, to_ddl
from lureline.sources.folders import ScratchFolder, escape_glob
from lureline.sources.versions import DELTA, FULL, ROLLUP, Version, VersionedFolder

logger = logging.getLogger(__name__)

_STORED_COLUMNS = {**CLEAN_EMAILS, "fingerprint": "binary", "replaces": "bigint"}
_WRITE_COUNTS = ("count(*) AS rows", "count(replaces) AS displaced")


class CorpusStore:
    """Versioned storage for the cached clean corpus.

    The table is partitioned by split and uses merge-on-read. A merge never rewrites existing rows. It appends
    a delta of upserted emails whose ``replaces`` column identifies the superseded duplicates, and reads filter
    those out. Once there are more than ``max_deltas`` deltas, they are rolled up into one. The whole table is
    compacted only if they hold at least half as many rows as the base version by then.
    """

    def __init__(
        self, spark: SparkSession, location: str, max_deltas: int = 16
    ) -> None:
        self._spark, self._max_deltas = spark, max_deltas
        self._folder = VersionedFolder(spark, location)

    def exists(self) -> bool:
        """Return whether a committed corpus exists."""
        return bool(self._folder.current())

    def read(self) -> DataFrame:
        """Read the current snapshot of the clean corpus."""
        return self._live_rows(self._versions()).select(*CLEAN_EMAILS)

    def load(
        self, read_source: Callable[[], DataFrame], refresh: bool = False
    ) -> DataFrame:
        """Return the clean corpus, rebuilding it from the source only if it is missing or ``refresh`` is set."""
        if refresh or not self.exists():
            self.rebuild(read_source())
        else:
            logger.info("Using the clean corpus in %s", self._folder.root)
        return self.read()

    def next_row_id(self) -> int:
        """Return the highest ingested ``row_id`` plus one, including dropped rows, or 0 if there is no corpus."""
        if not (versions := self._folder.current()):
            return 0
        stored_next_id = self._folder.facts(versions[-1]).get("next_row_id")
        return (
            _get_count_and_next_row_id(self._rows(versions))[1]
            if stored_next_id is None
            else stored_next_id
        )

    def rebuild(self, raw_df: DataFrame) -> None:
        """Clean ``raw_df`` and replace the stored corpus with the result."""
        clean_df = with_address_parts(deduplicate_emails(filter_valid_emails(raw_df)))
        n_read, next_row_id = _get_count_and_next_row_id(raw_df)
        n_kept = self._write(clean_df, FULL, next_row_id)
        logger.info(
            "Cleaned the corpus: %d rows read, %d kept, %d dropped",
            n_read,
            n_kept,
            n_read - n_kept,
        )

    def merge(self, delivery_df: DataFrame) -> None:
        """Clean a delivery and upsert it into the corpus. Idempotent: repeating a merge writes nothing."""
        if not (versions := self._folder.current()):
            self.rebuild(delivery_df)
            return
        with ScratchFolder(self._spark) as scratch:
            incoming_df = scratch.store(
                deduplicate_emails(filter_valid_emails(delivery_df))
            )
            upsert_keys_df = scratch.store(
                select_rows_to_upsert(incoming_df, self._live_rows(versions))
            )
            n_read, next_row_id = _get_count_and_next_row_id(delivery_df)
            n_kept = upsert_keys_df.count()
            stored_next_id = self.next_row_id()
            # Advance the row ID high-water mark even if every incoming row is dropped.
            if n_kept or next_row_id > stored_next_id:
                upserts_df = incoming_df.join(
                    broadcast_if_count_small(upsert_keys_df.drop("row_id"), n_kept),
                    "fingerprint",
                )
                self._write(
                    with_address_parts(upserts_df),
                    DELTA,
                    max(next_row_id, stored_next_id),
                )
        logger.info(
            "Merged a delivery: %d rows read, %d kept, %d dropped",
            n_read,
            n_kept,
            n_read - n_kept,
        )
        self._tidy()

    def compact(self) -> None:
        """Rewrite the corpus as a single plain Parquet table, dropping superseded rows."""
        self._write(self._live_rows(self._versions()), FULL, self.next_row_id())

    def merge_and_compare(self, delivery_df: DataFrame) -> DataFrame:
        """Merge a delivery and return the ``outcome`` of every email present before or after the merge."""
        before_df = self._live_rows(self._versions())
        self.merge(delivery_df)
        after_df = self._live_rows(self._versions())
        old_df, new_df = (
            df.selectExpr("fingerprint", f"struct(row_id, split, label) AS {alias}")
            for df, alias in ((before_df, "old"), (after_df, "new"))
        )
        is_unchanged = "old.row_id <=> new.row_id"
        outcomes_sql = f"""stack(2,
            new, if({is_unchanged}, 'kept', 'inserted'), bigint(null),
            if({is_unchanged}, null, old), 'replaced', new.row_id) AS (mail, outcome, replaced_by)"""
        outcomes_df = (
            new_df.join(old_df, "fingerprint", "left")
            .selectExpr(outcomes_sql)
            .filter("mail IS NOT NULL")
        )
        return outcomes_df.select("mail.*", "outcome", "replaced_by")

    def _versions(self) -> list[Version]:
        if versions := self._folder.current():
            return versions
        raise FileNotFoundError(f"no clean corpus in {self._folder.root}")

    def _tidy(self) -> None:
        base, *deltas = self._versions()
        if len(deltas) > self._max_deltas:
            if 2 * self._total(deltas, "rows") >= self._total([base], "rows"):
                self.compact()
            else:
                self._write(self._rows(deltas), ROLLUP, self.next_row_id())

    def _total(self, versions: list[Version], stat_name: str) -> float:
        return sum(
            self._folder.facts(version).get(stat_name, math.inf) for version in versions
        )

    def _rows(self, versions: list[Version]) -> DataFrame:
        reader = self._spark.read.schema(to_ddl(_STORED_COLUMNS))
        return reduce(
            DataFrame.unionByName,
            (reader.parquet(escape_glob(version.path)) for version in versions),
        )

    def _live_rows(self, versions: list[Version]) -> DataFrame:
        if not (n_superseded := self._total(versions[1:], "displaced")):
            return self._rows(versions)
        superseded_df = (
            self._rows(versions[1:])
            .filter("replaces IS NOT NULL")
            .select("fingerprint", "replaces")
        )
        superseded_df = broadcast_if_count_small(
            superseded_df.toDF("fingerprint", "row_id"), n_superseded
        )
        return self._rows(versions).join(
            superseded_df, ["fingerprint", "row_id"], "left_anti"
        )

    def _write(self, df: DataFrame, kind: str, next_row_id: int) -> int:
        if kind == FULL:
            df = df.withColumn("replaces", lit(None).cast("bigint"))
        write_metrics = Observation()
        observed_df = df.select(*_STORED_COLUMNS).observe(
            write_metrics, *map(expr, _WRITE_COUNTS)
        )
        with self._folder.new_version(
            kind, lambda: {**write_metrics.get, "next_row_id": next_row_id}
        ) as path:
            observed_df.write.mode("append").partitionBy("split").parquet(path)
        return write_metrics.get["rows"]


def _get_count_and_next_row_id(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the maximum ``row_id`` plus one (0 for empty input)."""
    n_rows, max_row_id = df.agg(count("*"), F.max(col("row_id").cast("bigint"))).first()
    return n_rows, 0 if max_row_id is None else max_row_id + 1
