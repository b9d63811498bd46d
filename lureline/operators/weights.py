"""Average model weights across folds, attach feature names and rank features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from lureline.operators.extractor import TERM_PREFIXES, feature_names
from lureline.operators.models import Detector
from lureline.operators.ranking import top_k_per_group
from lureline.operators.sizing import create_small_dataframe


def average_fold_weights(weights: DataFrame) -> DataFrame:
    """Return the fold count and mean ``coef`` per ``model`` and ``idx``."""
    return weights.groupBy("model", "idx").agg(
        expr("int(count(*)) AS n_folds"), expr("avg(coef) AS mean_coef")
    )


def with_feature_names(
    weights: DataFrame, vocabulary: DataFrame, scales: DataFrame
) -> DataFrame:
    """Add the ``feature`` name for each ``idx``, or null if it is missing from the extractor's tables."""
    prefixes = ", ".join(
        f"'{field}', '{prefix}'" for field, prefix in TERM_PREFIXES.items()
    )
    terms = vocabulary.selectExpr(
        "idx", f"concat(map({prefixes})[field], term) AS feature"
    )
    return weights.join(
        terms.unionByName(scales.select("idx", "feature")), "idx", "left"
    )


def compute_mean_weights(spark: SparkSession, detector: Detector) -> DataFrame:
    """Return the name and ``mean_coef`` of every feature in each model of a newly fitted detector."""
    idx = detector.space.stored_idx.tolist()
    names = feature_names(detector.space)
    rows = [
        (model, *row)
        for model in detector.models
        for row in zip(idx, names, detector.mean_coef(model).tolist())
    ]
    return create_small_dataframe(
        spark, rows, "model string, idx bigint, feature string, mean_coef double"
    )


def get_top_features(mean_weights: DataFrame, n: int) -> DataFrame:
    """Return each model's ``n`` highest (phishing) and ``n`` lowest (legitimate) features by ``mean_coef``."""
    by_direction = mean_weights.selectExpr(
        "*",
        "stack(2, 'phishing', mean_coef, 'legitimate', -mean_coef) AS (direction, push)",
    )
    ranked = top_k_per_group(
        by_direction,
        ["model", "direction"],
        [(col("push") + 0.0).desc()],
        n,
        tie_break="idx",
    )
    return ranked.drop("push")


def rank_signals(mean_weights: DataFrame) -> DataFrame:
    """Rank each model's hand-crafted signals by descending weight, strongest phishing indicator first."""
    rank_no = row_number().over(
        Window.partitionBy("model").orderBy(desc("mean_coef"), "idx")
    )
    return mean_weights.select(
        "model", "feature", rank_no.alias("rank_no"), "mean_coef"
    )


def build_feature_table(
    vocabulary: DataFrame, scales: DataFrame, weights: DataFrame, model: str
) -> DataFrame:
    """Join a detector's tables into ``feature``, ``scale`` and one model's mean ``coef`` (0 if missing)."""
    feature_scales = vocabulary.selectExpr("idx", "idf AS scale").unionByName(
        scales.selectExpr("idx", "maxabs AS scale")
    )
    joined = feature_scales.join(
        average_fold_weights(weights.filter(col("model") == model)), "idx", "left"
    )
    return with_feature_names(joined, vocabulary, scales).selectExpr(
        "feature", "scale", "nvl(mean_coef, 0) AS coef"
    )


def compare_feature_tables(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join two ``build_feature_table`` results on ``feature`` and rank by absolute weight change.

    Ranking runs in a single partition, which is safe because the vocabulary limits bound both tables.
    """
    join_inputs = old.toDF("feature", "old_scale", "old_coef"), new.toDF(
        "feature", "new_scale", "new_coef"
    )
    diff = DataFrame.join(*join_inputs, "feature", "full").selectExpr(
        "feature",
        "CASE WHEN old_scale IS NULL THEN 'added' WHEN new_scale IS NULL THEN 'dropped' ELSE 'kept' END AS status",
        *("old_scale", "new_scale", "old_coef", "new_coef"),
        "nvl(new_coef, 0) - nvl(old_coef, 0) AS coef_change",
    )
    return diff.withColumn(
        "rank_no",
        row_number().over(Window.orderBy(F.abs("coef_change").desc(), "feature")),
    )
