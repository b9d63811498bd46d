"""Exactly stratified validation splits and cross-validation folds.

Both reduce to a few thresholds per label. Once those are computed, membership is a plain column
expression, so the e-mails are never sorted, shuffled or joined. The training rows are scanned several
times (``row_id`` and ``label`` only), so pass a materialised table rather than an expensive plan.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when, xxhash64

from lureline.operators.ranking import RankQuery, find_nth_smallest
from lureline.operators.sizing import collect_bounded

DEFAULT_SEED = 42
DEFAULT_VALIDATION_SHARE = 0.15
DEFAULT_FOLDS = 3

_MAX_LABELS = 100


def draw(seed: int) -> Column:
    """Return a pseudo-random hash per e-mail that depends only on the seed and the ``row_id``.

    The hash is a bijection on 64-bit integers, so different e-mails never collide.
    """
    return xxhash64(lit(seed).cast("bigint"), col("row_id").cast("bigint"))


def split_column(
    corpus: DataFrame, share: float = DEFAULT_VALIDATION_SHARE, seed: int = DEFAULT_SEED
) -> Column:
    """Assign each e-mail to 'train', 'val' or 'test', holding out ``share`` of the training rows, rounded up.

    Per-label quotas use the largest remainder method and are filled by the rows with the lowest hashes.
    """
    if not 0 <= share < 1:
        raise ValueError(
            f"the validation share must be at least 0 and below 1, not {share}"
        )
    if share == 0:
        return col("split")
    train_df = corpus.filter("split = 'train'").select(
        "label", draw(seed).alias("draw")
    )
    label_stats = _collect_label_ranges(train_df, "draw")
    n_train = sum(stats.n for stats in label_stats)
    n_val = math.ceil(Fraction(str(share)) * n_train)
    n_unallocated = n_val - sum(n_val * stats.n // n_train for stats in label_stats)
    label_stats.sort(key=lambda stats: (-(n_val * stats.n % n_train), stats.label))
    queries = [
        RankQuery(stats.label, quota, stats.low, stats.high)
        for position, stats in enumerate(label_stats)
        if (quota := n_val * stats.n // n_train + (position < n_unallocated))
    ]
    is_sampled = lit(False)
    for query, threshold in zip(
        queries, find_nth_smallest(train_df, "label", "draw", queries)
    ):
        is_sampled |= (col("label") == query.group) & (draw(seed) <= threshold)
    return when((col("split") == "train") & is_sampled, "val").otherwise(col("split"))


def split_corpus(
    corpus: DataFrame, share: float = 0.0, seed: int = DEFAULT_SEED
) -> dict[str, DataFrame]:
    """Split the corpus into 'train', 'val' (only if ``share`` is positive) and 'test' DataFrames, in that order."""
    split_col = split_column(corpus, share, seed)
    names = ("train", "val", "test") if share else ("train", "test")
    return {name: corpus.filter(split_col == name).drop("split") for name in names}


def fold_column(train_df: DataFrame, n_folds: int = DEFAULT_FOLDS) -> Column:
    """Assign each training e-mail to a fold; fold sizes differ by at most one, overall and per label.

    Per-label quotas are allocated round-robin across the folds, one label after another in order
    of first appearance. Each label's rows then fill the folds in ``row_id`` order.
    """
    queries, first_fold_by_label, n_assigned = [], {}, 0
    for stats in sorted(
        _collect_label_ranges(train_df, "row_id"), key=lambda stats: stats.low
    ):
        quotas = [
            len(range((fold - n_assigned) % n_folds, stats.n, n_folds))
            for fold in range(n_folds)
        ]
        fold_ends = list(accumulate(quotas[:-1]))
        first_fold_by_label[stats.label] = fold_ends.count(0)
        queries += [
            RankQuery(stats.label, end, stats.low, stats.high)
            for end in fold_ends
            if end
        ]
        n_assigned += stats.n
    thresholds = find_nth_smallest(train_df, "label", "row_id", queries)
    terms = [
        f"if(label = {label}, {fold}, 0)" for label, fold in first_fold_by_label.items()
    ]
    terms += [
        f"int(label = {query.group} AND row_id > {threshold})"
        for query, threshold in zip(queries, thresholds)
    ]
    return expr(" + ".join(terms) or "0")


def _collect_label_ranges(df: DataFrame, value_col: str) -> list[Row]:
    ranges_df = df.groupBy("label").agg(
        count("*").alias("n"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
    )
    return collect_bounded(ranges_df, _MAX_LABELS, "different labels")
