"""Jobs that build, audit, split and profile the clean corpus."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, length, lit

from lureline.functions.text import link_count, strip
from lureline.operators import cleaning, profiling
from lureline.operators.sizing import create_small_dataframe, repartition_if_small
from lureline.operators.splits import (
    DEFAULT_SEED,
    DEFAULT_VALIDATION_SHARE,
    fold_column,
    split_column,
)
from lureline.plans.inputs import (
    IS_TRAIN,
    clean_corpus,
    load_corpus_with_metrics,
    raw_mail,
)
from lureline.reporting import log_tables
from lureline.sources.folders import Location, ScratchFolder
from lureline.sources.tables import read_table
from lureline.sources.workspace import Workspace


def build_clean_corpus(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    refresh: bool = False,
    file_format: str | None = None,
    number_rows: bool = False,
) -> DataFrame:
    """Clean and cache the labelled emails. Later runs reuse the cache unless ``refresh`` is set."""
    read_source = partial(
        raw_mail, spark, data_dir, file_format, 0 if number_rows else None
    )
    return Workspace(spark, workspace).corpus.load(read_source, refresh)


def merge_delivery(
    spark: SparkSession,
    data_dir: str,
    workspace: str,
    file_format: str | None = None,
    number_rows: bool = False,
) -> DataFrame:
    """Merge a new batch of labelled emails into the cached corpus and return each email's merge outcome.

    With ``number_rows``, generated ``row_id`` values continue from those of all earlier batches.
    """
    corpus = Workspace(spark, workspace).corpus
    first_row_id = corpus.next_row_id() if number_rows else None
    return corpus.merge_and_compare(
        raw_mail(spark, data_dir, file_format, first_row_id)
    )


def workspace_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each version in the workspace at ``data_dir``, with its Parquet path and whether it is active."""
    ws = Workspace(spark, data_dir)
    Location(spark, ws.root).require()
    rows = []
    for name, folder in ws.versioned_folders().items():
        active_versions = folder.current()
        rows += [
            (
                name,
                version.number,
                version.kind,
                version in active_versions,
                version.path,
            )
            for version in folder.history()
        ]
    return create_small_dataframe(
        spark,
        rows,
        "name string, number int, kind string, in_force boolean, path string",
    )


def profile_corpus(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    share: float = DEFAULT_VALIDATION_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Profile the cached corpus and its train, validation and test splits.

    Also writes each split's source counts to the workspace table ``emails_per_source``, and logs
    them along with a sample phishing email and its parsed fields.
    """
    ws = Workspace(spark, workspace)
    corpus = ws.clean_corpus(data_dir)
    enriched = corpus.withColumns(
        {"portion": split_column(corpus, share, seed), "text_length": length("text")}
    )
    counts = ScratchFolder(spark).store(
        profiling.aggregate_profile_counts(enriched, "portion", "dataset_name")
    )
    counts_with_full = counts.withColumn(
        "portion", explode(array(lit("full"), "portion"))
    )
    per_source = counts_with_full.groupBy("portion", "dataset_name").agg(
        F.sum("n_total").alias("n_total")
    )
    sources = ws.publish(
        "emails_per_source", profiling.rank_sources(per_source, "portion")
    )
    sample = profiling.sample_phishing(
        profiling.with_text_preview(corpus).select(*profiling.SAMPLE_COLUMNS)
    )
    log_tables(
        {
            "E-mails per source": sources.orderBy("portion", "rank_no"),
            "A phishing e-mail": sample,
        }
    )
    return profiling.compute_split_stats(counts, ["train", "val", "test"])


def parse_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sender and receiver of every raw email into name, address and domain."""
    stripped = repartition_if_small(
        read_table(spark, data_dir, "raw_emails").select(
            "row_id", *_strip_columns("sender", "receiver")
        )
    )
    return cleaning.with_address_parts(stripped).drop("sender", "receiver")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per source and split, the raw rows kept and those dropped for each reason."""
    return cleaning.audit_cleaning(read_table(spark, data_dir, "raw_emails"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List groups of duplicate emails to reveal cross-split duplicates and label conflicts."""
    return cleaning.find_duplicate_groups(read_table(spark, data_dir, "raw_emails"))


def validation_split(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    share: float = DEFAULT_VALIDATION_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each clean email to a split, holding out a stratified fraction of the training set as 'val'."""
    labels = ScratchFolder(spark).store(
        clean_corpus(spark, data_dir, workspace).select("row_id", "label", "split")
    )
    return labels.select(
        "row_id", "label", split_column(labels, share, seed).alias("portion")
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Assign each clean training email to one of the three stratified folds used for calibration."""
    labels = ScratchFolder(spark).store(
        clean_corpus(spark, data_dir, workspace)
        .filter(IS_TRAIN)
        .select("row_id", "label")
    )
    return labels.withColumn("fold", fold_column(labels))


def corpus_stats(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compute row count, class distribution, mean text length and non-null sender count, overall and per split."""
    counts = profiling.aggregate_profile_counts(
        _load_corpus_with_lengths(spark, data_dir, workspace),
        col("split").alias("portion"),
    )
    return profiling.compute_split_stats(counts, ["train", "test"])


def source_counts(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Rank the source datasets by clean email count."""
    return profiling.rank_sources(
        profiling.aggregate_profile_counts(
            _load_corpus_with_lengths(spark, data_dir, workspace), "dataset_name"
        )
    )


def corpus_stats_report(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Format the clean corpus profile as numbered report lines."""
    return profiling.format_summary_lines(
        profiling.aggregate_profile_counts(
            _load_corpus_with_lengths(spark, data_dir, workspace), "dataset_name"
        )
    )


def class_balance(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compute class rates per split and balanced class weights for training."""
    return profiling.compute_class_balance(clean_corpus(spark, data_dir, workspace))


def sample_phishing_email(
    spark: SparkSession, data_dir: str, workspace: str | None = None, seed: int = 0
) -> DataFrame:
    """Sample one phishing email to illustrate the parsed fields. Deterministic for a given seed."""
    previews = load_corpus_with_metrics(
        spark, data_dir, workspace, profiling.with_text_preview
    )
    return profiling.sample_phishing(previews.select(*profiling.SAMPLE_COLUMNS), seed)


def sender_domain_profile(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Compute volume, phishing rate, distinct senders and distinct receiver domains per sender domain."""
    return profiling.profile_sender_domains(clean_corpus(spark, data_dir, workspace))


def url_count_skew(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Measure training-serving skew per source by comparing upstream link counts with those computed for scoring."""
    recounted = load_corpus_with_metrics(
        spark,
        data_dir,
        workspace,
        lambda df: df.withColumn("recount", link_count("text")),
    )
    return profiling.compare_link_counts(recounted)


def approx_distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sender address and domain counts in the raw emails, per source and label."""
    stripped = read_table(spark, data_dir, "raw_emails").select(
        "label", *_strip_columns("dataset_name", "sender")
    )
    return profiling.estimate_distinct_senders(cleaning.with_sender_parts(stripped))


def _strip_columns(*names: str) -> list[Column]:
    return [strip(name).alias(name) for name in names]


def _load_corpus_with_lengths(
    spark: SparkSession, data_dir: str, workspace: str | None
) -> DataFrame:
    return load_corpus_with_metrics(
        spark,
        data_dir,
        workspace,
        lambda df: df.withColumn("text_length", length("text")),
    )
