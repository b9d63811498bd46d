"""Assign an ordered integer key to each document, for operators that compare documents with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
)

from lureline.llm.columns import unique_column_name, text_or_empty
from lureline.llm.staging import StagingArea


class Corpus:
    """Documents with integer keys that follow ``doc_id`` order.

    Rows with the same id and text are one document and get the same result. Rows that share only an id
    are different documents, ordered by a digest of their texts. Null ids sort last, and null text is
    treated as empty. If the ids are unique they serve as the keys, which avoids shuffling the text.
    """

    def __init__(self, docs: DataFrame) -> None:
        n_rows, n_ids, n_bytes = docs.agg(
            count("*"), count_distinct("doc_id"), F.sum(octet_length("text"))
        ).first()
        self.text_bytes = n_bytes or 0
        self.key = unique_column_name(docs, "doc")
        self._numbered = None
        if n_rows == n_ids:
            self.rows = docs.withColumn(self.key, col("doc_id").cast("long"))
            return
        join_key = unique_column_name(docs, "identity")
        identity = struct(
            isnull("doc_id").alias("last"),
            "doc_id",
            sha2(text_or_empty(), 256).alias("digest"),
        )
        ordered = docs.select(identity.alias(join_key)).distinct().orderBy(join_key)
        key_lookup = StagingArea(docs.sparkSession).store(
            ordered.withColumn(self.key, monotonically_increasing_id())
        )
        self.rows = (
            docs.withColumn(join_key, identity)
            .join(key_lookup, join_key)
            .drop(join_key)
        )
        self._numbered = key_lookup.select(self.key, col(join_key)["doc_id"])

    def once_each(self, df: DataFrame) -> DataFrame:
        """Deduplicate a subset of ``self.rows`` by document key."""
        return df if self._numbered is None else df.dropDuplicates([self.key])

    def texts(self) -> DataFrame:
        """Return one row per document, with ``doc`` (the key) and ``text``."""
        return self.once_each(self.rows.select(self.key, "text")).toDF("doc", "text")

    def labelled_rows(self) -> DataFrame:
        """Return ``doc``, ``doc_id`` and ``text`` for each input row."""
        return self.rows.select(self.key, "doc_id", "text").toDF(
            "doc", "doc_id", "text"
        )

    def with_id_of(self, df: DataFrame, key_column: str, id_column: str) -> DataFrame:
        """Look up the ``doc_id`` for each key in ``key_column`` and add it as ``id_column``."""
        if self._numbered is None:
            return df.withColumn(id_column, col(key_column))
        return df.join(self._numbered.toDF(key_column, id_column), key_column)
