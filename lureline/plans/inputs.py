"""The starting points that several jobs share, from a folder of input tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lureline.functions.text import link_count
from lureline.operators.cleaning import (
    clean_emails,
    deduplicate_emails,
    filter_valid_emails,
    with_address_parts,
)
from lureline.operators.extractor import EXTRACTOR_INPUTS
from lureline.operators.messages import to_corpus_schema, deduplicate_messages
from lureline.operators.models import Detector
from lureline.operators.signals import SIGNALS, with_signals
from lureline.operators.sizing import repartition_if_small
from lureline.operators.training import train_detector
from lureline.operators.vocabulary import DEFAULT_LIMITS, VocabularyLimits
from lureline.sources.deliveries import read_deliveries, read_deliveries_without_ids
from lureline.sources.folders import ScratchFolder
from lureline.sources.model_store import ModelStore, load_detector
from lureline.sources.tables import read_site_providers, read_table
from lureline.sources.workspace import Workspace

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"


def raw_mail(
    spark: SparkSession,
    data_dir: str,
    file_format: str | None = None,
    first_row_id: int | None = None,
) -> DataFrame:
    """Read the ``raw_emails`` table, or the ``train`` and ``test`` directories if ``file_format`` is given.

    If ``first_row_id`` is given, read those directories and generate ``row_id`` values starting from it.
    """
    locations = {split: f"{data_dir}/{split}" for split in ("train", "test")}
    if first_row_id is not None:
        return read_deliveries_without_ids(
            spark, locations, file_format or "parquet", first_row_id
        )
    return (
        read_deliveries(spark, locations, file_format)
        if file_format
        else read_table(spark, data_dir, "raw_emails")
    )


def clean_corpus(
    spark: SparkSession, data_dir: str, workspace: str | None
) -> DataFrame:
    """Load the cached corpus, building it if missing. Without a workspace, clean ``raw_emails`` on the fly."""
    if workspace:
        return Workspace(spark, workspace).clean_corpus(data_dir)
    return clean_emails(read_table(spark, data_dir, "raw_emails"))


def load_corpus_with_metrics(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None,
    add_metrics: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Load the clean corpus with inexpensive body metrics, computed before any shuffle."""
    if workspace:
        return add_metrics(clean_corpus(spark, data_dir, workspace))
    return with_address_parts(
        deduplicate_emails(
            add_metrics(filter_valid_emails(read_table(spark, data_dir, "raw_emails")))
        )
    )


def load_corpus_signals(
    spark: SparkSession, data_dir: str, workspace: str | None
) -> DataFrame:
    """Compute corpus signals after deduplication, since a body costs more to process than to shuffle."""
    enriched = with_signals(
        clean_corpus(spark, data_dir, workspace), read_site_providers(spark, data_dir)
    )
    return enriched.select("row_id", "split", "label", *SIGNALS)


def build_extractor_inputs(
    data_dir: str, corpus: DataFrame, recount_links: bool = False
) -> DataFrame:
    """Return the clean emails with their signals, for jobs that read them once.

    With ``recount_links``, replace the upstream link count with the one computed for scoring.
    """
    if recount_links:
        corpus = corpus.withColumn("urls", link_count("text"))
    enriched = with_signals(
        corpus, read_site_providers(corpus.sparkSession, data_dir), in_bulk=True
    )
    return enriched.select(
        "row_id", "label", "dataset_name", "sender_email", *EXTRACTOR_INPUTS, "split"
    )


def materialize_extractor_inputs(
    scratch: ScratchFolder,
    data_dir: str,
    corpus: DataFrame,
    recount_links: bool = False,
) -> DataFrame:
    """Materialise the result of ``build_extractor_inputs``, partitioned by split, for jobs that read it repeatedly."""
    return scratch.store(
        build_extractor_inputs(data_dir, corpus, recount_links), "split"
    )


def resolve_model_dir(spark: SparkSession, data_dir: str, model_dir: str | None) -> str:
    """Locate the model tables in ``model_dir`` (which may be a workspace's model store), or ``data_dir`` if unset."""
    return (
        data_dir
        if model_dir is None
        else ModelStore(spark, model_dir).tables_dir() or model_dir
    )


def load_stored_detector(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> Detector:
    """Load the detector from the directory returned by ``resolve_model_dir``."""
    return load_detector(spark, resolve_model_dir(spark, data_dir, model_dir))


def load_or_train_detector(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None,
    retrain: bool = False,
    limits: VocabularyLimits = DEFAULT_LIMITS,
    recount_links: bool = False,
) -> Detector:
    """Load the workspace's extractor and calibrated SVM; train and save them if missing or ``retrain`` is set."""

    def train() -> Detector:
        train_df = clean_corpus(spark, data_dir, workspace).filter(IS_TRAIN)
        return train_detector(
            build_extractor_inputs(data_dir, train_df, recount_links), limits=limits
        )

    return Workspace(spark, workspace).model.load_or_train(train, retrain)


def inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the queued messages."""
    return repartition_if_small(
        deduplicate_messages(read_table(spark, data_dir, "inbox_messages"))
    )


def load_inbox_with_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the queued messages, convert them to the corpus schema and add their signals."""
    return with_signals(
        to_corpus_schema(inbox(spark, data_dir)), read_site_providers(spark, data_dir)
    )


def read_message_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incoming email files from the ``message_files`` table."""
    return repartition_if_small(read_table(spark, data_dir, "message_files"))
