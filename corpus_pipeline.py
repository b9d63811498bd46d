"""Build packed training sequences from raw documents: filter, deduplicate, pseudonymise, mix and pack."""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from lureline.llm.jaccard import keep_one_per_group
from lureline.llm.mixing import mix_sources
from lureline.llm.packing import pack_documents
from lureline.llm.pseudonyms import pseudonymise
from lureline.llm.queries import (
    load,
    get_pseudonym_key,
    text_tokens,
    train_toxicity_model,
    training_sequences,
)
from lureline.llm.staging import StagingArea
from lureline.llm.toxicity import score_toxicity
from lureline.session import build_session
from lureline.sources.versions import VersionedFolder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    Null and empty texts are kept, and rows are not deduplicated.
    """
    return (
        score_toxicity(docs, train_toxicity_model(spark, sf_dir))
        .filter("predicted = 0")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one copy of the first document in each near-duplicate group. Texts without words never match others."""
    return keep_one_per_group(docs.select(*DOCUMENT_COLUMNS))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymise every row, recomputing ``n_chars`` where the text changed. Null and empty texts are unchanged."""
    n_chars = when(col("n_replaced") > 0, length("text")).otherwise(col("n_chars"))
    return (
        pseudonymise(docs, get_pseudonym_key(spark))
        .withColumn("n_chars", n_chars)
        .select(*DOCUMENT_COLUMNS)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch with rebalanced sources. Upsampled rows keep their id; null counts as a source."""
    return mix_sources(docs).select(*DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences, keeping duplicates apart. A null or empty text contributes only its separator."""
    return pack_documents(docs, text_tokens(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output for the next to read.

    Every stage reads full texts, drops input columns outside the document schema, and returns no rows for empty input.
    """
    docs = load(spark, sf_dir, "documents")
    staging = StagingArea(spark)
    for _, stage in STAGES:
        docs = staging.store(stage(spark, docs, sf_dir))
    return docs


def build(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """Write each stage's table and the final token ``sequences`` to ``output/<name>``, and return the sequences.

    A table is committed only once fully written. A rerun resumes from the first incomplete table, so use
    a new ``output`` when the documents or the pseudonymisation key change.
    """
    is_resuming = True

    def load_or_build_table(
        name: str, compute: Callable[..., DataFrame], *args: object
    ) -> DataFrame:
        nonlocal is_resuming
        folder = VersionedFolder(spark, f"{output}/{name}")
        is_resuming = is_resuming and bool(folder.current())
        if not is_resuming:
            folder.replace_table(compute(*args))
        return folder.read_table()

    tables = [load(spark, data_dir, "documents")]
    for name, stage in STAGES:
        tables.append(load_or_build_table(name, stage, spark, tables[-1], data_dir))
    *_, mixed_df, packed_df = tables
    return load_or_build_table("sequences", training_sequences, packed_df, mixed_df)


def main() -> None:
    """Build the training sequences, or resume an interrupted build."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="folder with the tables documents and labels")
    parser.add_argument(
        "output", help="folder for the sequences and for each stage's table, as Parquet"
    )
    args = parser.parse_args()
    build(build_session(), args.data_dir, args.output)


if __name__ == "__main__":
    main()
