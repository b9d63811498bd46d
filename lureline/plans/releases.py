"""Prepare a newly trained model for release: tune its threshold and compare it with the previous model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from lureline.operators import metrics, verdicts, weights
from lureline.operators.models import SVM, Detector
from lureline.operators.signals import SIGNALS, with_signals
from lureline.operators.splits import (
    DEFAULT_SEED,
    DEFAULT_VALIDATION_SHARE,
    split_column,
)
from lureline.operators.training import train_detector
from lureline.plans.corpus import corpus_stats
from lureline.plans.inputs import (
    IS_TEST,
    IS_TRAIN,
    clean_corpus,
    materialize_extractor_inputs,
    load_inbox_with_signals,
    raw_mail,
    load_stored_detector,
    load_or_train_detector,
)
from lureline.plans.training import N_REPORTED_FEATURES
from lureline.reporting import log_tables
from lureline.sources.folders import ScratchFolder
from lureline.sources.model_store import detector_to_tables, load_detector
from lureline.sources.tables import read_lookup_table, read_site_providers
from lureline.sources.workspace import Workspace

RESCORED_VERDICTS = "rescored_verdicts"

_FEATURE_TABLES = ("model_vocabulary", "model_scales", "model_weights")


def compare_model_releases(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compare the released SVM with a new one: added and removed features, and the largest weight changes.

    The new model is loaded from ``model_dir`` if given, otherwise from the workspace (trained if missing).
    Also logs its top features, signal weights and test metrics.
    """
    workspace = Workspace(spark, workspace).root
    new_detector = (
        load_stored_detector(spark, data_dir, model_dir)
        if model_dir
        else load_or_train_detector(spark, data_dir, workspace)
    )
    mean_weights_df = weights.compute_mean_weights(spark, new_detector.only(SVM))
    log_tables(
        {
            "Strongest features": weights.get_top_features(
                mean_weights_df, N_REPORTED_FEATURES
            ).orderBy("direction", "rank_no"),
            "Signal weights": weights.rank_signals(
                mean_weights_df.filter(col("feature").isin(*SIGNALS))
            ).orderBy("rank_no"),
            "Quality on test mail": _evaluate_svm(
                new_detector, _load_test_mail_with_signals(spark, data_dir, workspace)
            ),
        }
    )
    new_tables = detector_to_tables(spark, new_detector)
    return weights.compare_feature_tables(
        weights.build_feature_table(
            *(read_lookup_table(spark, data_dir, table) for table in _FEATURE_TABLES),
            SVM,
        ),
        weights.build_feature_table(
            *(new_tables[table] for table in _FEATURE_TABLES), SVM
        ),
    )


def rescore_inbox_after_retrain(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    retrain: bool = False,
) -> DataFrame:
    """Rescore the inbox with the workspace model (trained if missing) and compare with the released model.

    The table written to the workspace also includes each new verdict's confidence and top signals.
    """
    baseline_df = verdicts.classify_from_signals(
        load_inbox_with_signals(spark, data_dir), load_detector(spark, data_dir)
    )
    baseline_df = baseline_df.withColumnsRenamed(
        {"probability": "old_probability", "verdict": "old_verdict"}
    )
    outcome_expr = "if(verdict = old_verdict, 'unchanged', if(predicted_label = 1, 'newly_flagged', 'cleared'))"
    rescored_df = verdicts.classify_from_signals(
        baseline_df, load_or_train_detector(spark, data_dir, workspace, retrain)
    )
    output_columns = "message_id old_probability old_verdict probability verdict outcome explanation warnings".split()
    detailed_df = rescored_df.withColumn("outcome", expr(outcome_expr)).select(
        *output_columns, "confidence", "signals"
    )
    return (
        Workspace(spark, workspace)
        .publish(RESCORED_VERDICTS, detailed_df)
        .select(*output_columns)
    )


def merge_and_retrain(
    spark: SparkSession,
    data_dir: str,
    workspace: str,
    delivery_dir: str,
    file_format: str | None = None,
) -> DataFrame:
    """Train before and after merging a batch into the cached corpus, and evaluate both models on the merged test set.

    Both models are saved, and the newer one stays active. Corpus statistics are logged for each.
    """
    corpus = Workspace(spark, workspace).corpus
    batch_df = raw_mail(spark, delivery_dir, file_format)

    def retrain(version: str) -> tuple[str, int, Detector]:
        log_tables(
            {
                f"The corpus {version} the merge": corpus_stats(
                    spark, data_dir, workspace
                )
            }
        )
        detector = load_or_train_detector(spark, data_dir, workspace, retrain=True)
        return version, corpus.read().filter(IS_TRAIN).count(), detector

    before_merge = retrain("before")
    corpus.merge(batch_df)
    after_merge = retrain("after")
    test_df = ScratchFolder(spark).store(
        _load_test_mail_with_signals(spark, data_dir, workspace)
    )
    metrics_dfs = (
        _evaluate_svm(detector, test_df).selectExpr(
            f"'{version}' AS model_version",
            f"{n_train}L AS n_train",
            f"{detector.space.width} AS n_features",
            "n_test",
            "tp + fn AS n_test_phishing",
            *metrics.OUTCOMES,
            "auc",
        )
        for version, n_train, detector in (before_merge, after_merge)
    )
    return reduce(DataFrame.union, metrics_dfs)


def tune_cutoff_on_validation(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    share: float = DEFAULT_VALIDATION_SHARE,
    seed: int = DEFAULT_SEED,
    budget: float = 0.01,
) -> DataFrame:
    """Train, tune the threshold for a target FPR on a held-out validation set, and evaluate it on the test set."""
    results_folder = ScratchFolder(spark)
    with ScratchFolder(spark) as scratch:
        emails_df = materialize_extractor_inputs(
            scratch, data_dir, clean_corpus(spark, data_dir, workspace)
        )
        emails_df = emails_df.withColumn(
            "portion", split_column(emails_df, share, seed)
        )
        train_df = emails_df.filter(IS_TRAIN).filter("portion = 'train'")
        predictions_df = train_detector(train_df).predict(
            emails_df.filter("portion != 'train'")
        )
        scored_df = results_folder.store(
            predictions_df.selectExpr("portion", "label", "probability AS score")
        )
        n_fit = train_df.count()
    threshold = metrics.find_threshold_at_fpr(
        scored_df.filter("portion = 'val' AND label != 1"), budget, results_folder.store
    )
    count_conditions = {
        "n_phishing": "label = 1",
        "n_legit": "label != 1",
        "tp": "label = 1 AND score > cutoff",
        "fp": "label != 1 AND score > cutoff",
    }
    # A placeholder row with a null label keeps an empty test split in the output without affecting the counts.
    return (
        scored_df.unionByName(
            spark.sql("SELECT 'test' AS portion"), allowMissingColumns=True
        )
        .withColumns({"n_fit": lit(n_fit).cast("bigint"), "cutoff": lit(threshold)})
        .groupBy("portion", "n_fit", "cutoff")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
    )


def _load_test_mail_with_signals(
    spark: SparkSession, data_dir: str, workspace: str
) -> DataFrame:
    test_df = clean_corpus(spark, data_dir, workspace).filter(IS_TEST)
    return with_signals(test_df, read_site_providers(spark, data_dir), in_bulk=True)


def _evaluate_svm(detector: Detector, test: DataFrame) -> DataFrame:
    return metrics.evaluate_models(detector.only(SVM).predict(test), [SVM])
