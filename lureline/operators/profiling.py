"""Profile a cleaned corpus: size, class distribution, sources and senders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnull,
    row_number,
    substring,
)

from lureline.operators.splits import draw

# Columns displayed for a sampled email, and the length of its body preview in code points.
SAMPLE_COLUMNS = (
    "row_id",
    "label",
    "dataset_name",
    "sender",
    "sender_name",
    "sender_email",
    "sender_domain",
    "receiver_domain",
    "subject",
    "urls",
    "text_preview",
)
SAMPLE_PREVIEW_LENGTH = 200

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_SKETCH_BITS = 14

_COUNT_COLUMNS = ("n_total", "n_phishing", "n_characters", "n_with_sender")


def aggregate_profile_counts(mail: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate the base profiling counts per group from ``label``, ``text_length`` and ``sender_email``."""
    return mail.groupBy(*group_cols).agg(
        expr("count(*) AS n_total"),
        expr("count_if(label = 1) AS n_phishing"),
        expr("sum(text_length) AS n_characters"),
        expr("count(sender_email) AS n_with_sender"),
    )


def compute_split_stats(counts_df: DataFrame, splits: Sequence[str]) -> DataFrame:
    """Compute statistics for the 'full' corpus and each given split, even if empty, from counts by ``portion``."""
    profile_exprs = []
    for name, condition in {
        "full": "true",
        **{name: f"portion = '{name}'" for name in splits},
    }.items():
        sums_sql = ", ".join(
            f"nvl(sum({col}) FILTER (WHERE {condition}), 0) AS {col}"
            for col in _COUNT_COLUMNS
        )
        profile_exprs.append(f"struct('{name}' AS portion, {sums_sql})")
    return counts_df.selectExpr(
        f"inline(array({', '.join(profile_exprs)}))"
    ).selectExpr(
        "portion",
        "n_total",
        "n_phishing",
        "n_total - n_phishing AS n_legit",
        "n_phishing / greatest(n_total, 1) AS pct_phishing",
        "n_characters / greatest(n_total, 1) AS avg_text_length",
        "n_with_sender",
    )


def rank_sources(counts_df: DataFrame, *group_cols: str) -> DataFrame:
    """Rank each group's non-null sources by descending email count, given counts by ``dataset_name``."""
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("n_total"), "dataset_name"
    )
    return counts_df.filter("dataset_name IS NOT NULL").select(
        *group_cols,
        "dataset_name",
        F.col("n_total").alias("n_emails"),
        row_number().over(rank_window).alias("rank_no"),
    )


def format_summary_lines(counts_df: DataFrame) -> DataFrame:
    """Format counts by ``dataset_name`` as a text summary, with one ``line_no, line`` row per line."""
    # format_number applies half-even rounding to the exact value of a double.
    phishing_rate = "all_phishing / greatest(all_total, 1)"
    heading_sql = f"""array(
        concat('Total: ', format_number(all_total, 0), ' emails'),
        concat('  Phishing/spam: ', format_number(all_phishing, 0), ' (', format_number(100 * ({phishing_rate}), 1), '%)'),
        concat('  Legitimate:    ', format_number(all_total - all_phishing, 0),
            ' (', format_number(100 * (1 - {phishing_rate}), 1), '%)'),
        concat('  Avg text length: ', format_number(all_characters / greatest(all_total, 1), 0), ' chars'),
        concat('  With non-null sender: ', format_number(all_with_sender, 0)),
        '  By source:')"""
    # A placeholder row with zero counts and a null source ensures the heading is emitted for an empty corpus.
    placeholder_df = counts_df.sparkSession.range(1).selectExpr(
        *(f"0L AS {col}" for col in _COUNT_COLUMNS)
    )
    rank_window = Window.orderBy(
        isnull("dataset_name"), desc("n_total"), "dataset_name"
    )
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        col.replace("n_", "all_", 1): F.sum(col).over(unbounded_window)
        for col in _COUNT_COLUMNS
    }
    return (
        counts_df.unionByName(placeholder_df, allowMissingColumns=True)
        .withColumns({"place": row_number().over(rank_window), **totals})
        .withColumn("heading", expr(heading_sql))
        .selectExpr(
            """inline(array_append(
                transform(if(place = 1, heading, array()), (line, i) -> struct(i + 1 AS line_no, line AS line)),
                struct(
                    size(heading) + place AS line_no,
                    concat('    ', dataset_name, ': ', format_number(n_total, 0)) AS line)))"""
        )
        .filter("line IS NOT NULL")
    )


def compute_class_balance(mail: DataFrame) -> DataFrame:
    """Compute each label's count and proportion per split, plus balanced class weights for the training split."""
    return (
        mail.groupBy("split", "label")
        .agg(count("*").alias("n_emails"))
        .withColumn("n_split", F.sum("n_emails").over(Window.partitionBy("split")))
        .selectExpr(
            "split",
            "label",
            "n_emails",
            "n_emails / n_split AS class_rate",
            "if(split = 'train', n_split / (2 * n_emails), null) AS class_weight",
        )
    )


def with_text_preview(mail: DataFrame) -> DataFrame:
    """Add ``text_preview``, the body truncated for display."""
    return mail.withColumn("text_preview", substring("text", 1, SAMPLE_PREVIEW_LENGTH))


def sample_phishing(corpus_df: DataFrame, seed: int = 0) -> DataFrame:
    """Sample one phishing email uniformly by taking the row with the lowest pseudorandom value for ``seed``."""
    return corpus_df.filter("label = 1").orderBy(draw(seed)).limit(1)


def profile_sender_domains(corpus_df: DataFrame) -> DataFrame:
    """Compute volume, phishing rate, and distinct sender and receiver domain counts per sender domain.

    Spark includes the distinct columns in the first shuffle key, so a hot domain is spread across partitions.
    """
    return corpus_df.groupBy("sender_domain").agg(
        expr("count(*) AS n_emails"),
        expr("count_if(label = 1) AS n_phishing"),
        expr("count_if(label = 1) / count(*) AS phishing_rate"),
        expr("count(DISTINCT sender_email) AS n_senders"),
        expr("count(DISTINCT receiver_domain) AS n_receiver_domains"),
    )


def estimate_distinct_senders(mail: DataFrame) -> DataFrame:
    """Estimate the number of distinct sender addresses and domains per source and label using HyperLogLog."""
    return mail.groupBy("dataset_name", "label").agg(
        count("*").alias("n_rows"),
        hll_sketch_estimate(hll_sketch_agg("sender_email", _SKETCH_BITS)).alias(
            "senders_estimate"
        ),
        hll_sketch_estimate(hll_sketch_agg("sender_domain", _SKETCH_BITS)).alias(
            "domains_estimate"
        ),
    )


def compare_link_counts(mail: DataFrame) -> DataFrame:
    """Reconcile the upstream link count ``urls`` against the ``recount`` from the body, per source."""
    return mail.groupBy("dataset_name").agg(
        expr("count(*) AS n_emails"),
        expr("count_if(urls IS NULL) AS n_missing"),
        expr("count_if(urls = recount) AS n_equal"),
        expr("count_if(urls > recount) AS n_upstream_higher"),
        expr("count_if(urls < recount) AS n_upstream_lower"),
        expr("sum(nvl(urls, 0)) AS upstream_total"),
        expr("sum(recount) AS recount_total"),
    )
