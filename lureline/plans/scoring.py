"""Classify unlabelled emails with a stored model and inspect the output of each scoring stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, get, mode, posexplode, when

from lureline.functions.literals import array_literal
from lureline.operators import verdicts
from lureline.operators.extractor import with_features
from lureline.operators.models import DECISION_THRESHOLD, LOGISTIC, SVM, Detector
from lureline.operators.sizing import create_small_dataframe
from lureline.plans.inputs import (
    read_message_files,
    inbox,
    load_inbox_with_signals,
    resolve_model_dir,
    load_stored_detector,
    load_or_train_detector,
)
from lureline.sources.mail_folder import read_mail_folder
from lureline.sources.model_store import (
    load_signal_weights,
    load_feature_space,
    load_vocabularies,
)
from lureline.sources.tables import read_site_providers
from lureline.sources.workspace import Workspace

# Output table names in the workspace.
FILE_VERDICTS = "file_verdicts"
MESSAGE_VERDICTS = "message_verdicts"


def score_message_files(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    mail_folder: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Classify the files in ``mail_folder`` (default: the ``message_files`` table) with the stored SVM.

    The table written to the workspace also includes the contribution and direction of each signal.
    """
    files_df = _read_files(spark, data_dir, mail_folder)
    verdicts_df = _classify_and_publish_files(
        Workspace(spark, workspace),
        data_dir,
        files_df,
        load_stored_detector(spark, data_dir, model_dir),
    )
    return verdicts_df.selectExpr("path", "readable", *verdicts.BRIEF_RESULT_COLUMNS)


def train_then_score_files(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    mail_folder: str | None = None,
    retrain: bool = False,
) -> DataFrame:
    """Classify each message file with the workspace model, training it first if it is missing."""
    output_workspace = Workspace(spark, workspace)
    files_df = _read_files(spark, data_dir, mail_folder)
    verdicts_df = _classify_and_publish_files(
        output_workspace,
        data_dir,
        files_df,
        load_or_train_detector(spark, data_dir, workspace, retrain),
    )
    return verdicts_df.select(
        "path",
        "readable",
        "probability",
        "verdict",
        "confidence",
        "explanation",
        "warnings",
    )


def score_inbox_messages(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Classify the deduplicated inbox messages with the stored SVM.

    The table written to the workspace also includes the contribution and direction of each signal.
    """
    verdicts_df = _classify_inbox(spark, data_dir, model_dir).select(
        "message_id", *verdicts.RESULT_COLUMNS
    )
    published_df = Workspace(spark, workspace).publish(MESSAGE_VERDICTS, verdicts_df)
    return published_df.selectExpr("message_id", *verdicts.BRIEF_RESULT_COLUMNS)


def score_message(
    spark: SparkSession,
    data_dir: str,
    body: str,
    subject: str = "",
    sender: str = "",
    model_dir: str | None = None,
    workspace: str | None = None,
    retrain: bool = False,
) -> DataFrame:
    """Classify a single user-supplied message.

    Given a workspace and no ``model_dir``, use the workspace model, training it if missing or if ``retrain`` is set.
    """
    if model_dir is None and (workspace or retrain):
        detector = load_or_train_detector(spark, data_dir, workspace, retrain)
    else:
        detector = load_stored_detector(spark, data_dir, model_dir)
    message_df = create_small_dataframe(
        spark, [(body, subject, sender)], "body string, subject string, sender string"
    )
    verdicts_df = verdicts.classify_messages(
        message_df, detector, read_site_providers(spark, data_dir)
    )
    return verdicts_df.select(*verdicts.RESULT_COLUMNS)


def stored_feature_values(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Extract each inbox message's non-zero features with the stored extractor, keyed by their stored ``idx``."""
    feature_space = load_feature_space(
        spark, resolve_model_dir(spark, data_dir, model_dir)
    )
    feature_values_df = with_features(
        load_inbox_with_signals(spark, data_dir), feature_space
    ).selectExpr(
        "message_id",
        "inline(arrays_zip(features.idx, features.values)) AS (column, feature_value)",
    )
    stored_idx = array_literal(feature_space.stored_idx.tolist(), "bigint")
    return feature_values_df.select(
        "message_id", get(stored_idx, "column").alias("idx"), "feature_value"
    )


def vocabulary_coverage(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the fraction of inbox terms found in the stored vocabulary, per day and field."""
    vocabularies = load_vocabularies(
        spark, resolve_model_dir(spark, data_dir, model_dir)
    )
    return (
        verdicts.with_vocabulary_matches(inbox(spark, data_dir), vocabularies)
        .selectExpr(
            "date(received_at) AS received_day",
            "stack(2, 'body', body_matches, 'subject', subject_matches) AS (field, matches)",
        )
        .groupBy("received_day", "field")
        .agg(
            expr("count(*) AS n_messages"),
            expr("sum(matches.n_terms) AS n_terms"),
            expr("sum(matches.n_known) AS n_known"),
            expr("try_divide(sum(matches.n_known), sum(matches.n_terms)) AS coverage"),
            expr("count_if(matches.n_known = 0) AS n_without_match"),
        )
    )


def message_margins(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each inbox message's margin and calibrated probability for every stored model and fold."""
    detector = load_stored_detector(spark, data_dir, model_dir)
    fold_scores_df = detector.fold_scores(load_inbox_with_signals(spark, data_dir))
    return fold_scores_df.select("message_id", "model", "fold", "margin", "probability")


def message_verdicts(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the stored SVM's phishing probability, predicted label, verdict and confidence per inbox message."""
    verdicts_df = _classify_inbox(spark, data_dir, model_dir)
    return verdicts_df.select(
        "message_id", "probability", "predicted_label", "verdict", "confidence"
    )


def top_signals(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the five hand-crafted signals contributing most to each inbox message's score, with their direction."""
    contributions = verdicts.top_signal_contributions(
        load_signal_weights(spark, resolve_model_dir(spark, data_dir, model_dir), SVM)
    )
    ranked_df = load_inbox_with_signals(spark, data_dir).select(
        "message_id", posexplode(contributions).alias("place", "signal")
    )
    return ranked_df.selectExpr("message_id", "place + 1 AS rank_no", "signal.*")


def top_terms(
    spark: SparkSession, data_dir: str, model_dir: str | None = None, n: int = 5
) -> DataFrame:
    """Return the unigrams and bigrams contributing most to the stored SVM's score for each inbox message."""
    detector = load_stored_detector(spark, data_dir, model_dir)
    top_terms_df = verdicts.top_term_contributions(
        with_features(load_inbox_with_signals(spark, data_dir), detector.space),
        detector,
        n,
    )
    return top_terms_df.select("message_id", "rank_no", "feature", "contribution")


def verdict_explanations(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each inbox message's verdict with a one-sentence explanation."""
    return _classify_inbox(spark, data_dir, model_dir).select(
        "message_id", "verdict", "explanation"
    )


def confidence_warnings(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return warnings for inbox messages too short or too different from the training data to classify reliably."""
    vocabularies = load_vocabularies(
        spark, resolve_model_dir(spark, data_dir, model_dir)
    )
    warnings_df = verdicts.with_warnings(inbox(spark, data_dir), vocabularies)
    return warnings_df.select("message_id", "word_count", "vocabulary_hits", "warnings")


def model_disagreements(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the inbox messages on which the stored logistic model and SVM disagree, for review."""
    detector = load_stored_detector(spark, data_dir, model_dir).only(LOGISTIC, SVM)
    scored_df = detector.with_margins(load_inbox_with_signals(spark, data_dir))
    probabilities_df = scored_df.select(
        "message_id",
        *(detector.probability(m).alias(f"{m}_probability") for m in (LOGISTIC, SVM)),
    )
    flagged_by_logistic, flagged_by_svm = (
        col(f"{model}_probability") > DECISION_THRESHOLD for model in (LOGISTIC, SVM)
    )
    return probabilities_df.filter(flagged_by_logistic != flagged_by_svm).withColumn(
        "flagged_by", when(flagged_by_svm, SVM).otherwise(LOGISTIC)
    )


def sender_domain_verdicts(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Aggregate verdicts by sender domain, including the most frequent top signal among its flagged messages."""
    leading_signal = expr("if(predicted_label = 1, signals[0].feature, null)")
    return (
        _classify_inbox(spark, data_dir, model_dir)
        .groupBy("sender_domain")
        .agg(
            *verdicts.verdict_count_columns(),
            avg("probability").alias("mean_probability"),
            mode(leading_signal, deterministic=True).alias("leading_signal"),
        )
    )


def _classify_inbox(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    detector = load_stored_detector(spark, data_dir, model_dir)
    return verdicts.classify_messages(
        inbox(spark, data_dir), detector, read_site_providers(spark, data_dir)
    )


def _read_files(
    spark: SparkSession, data_dir: str, mail_folder: str | None
) -> DataFrame:
    return (
        read_mail_folder(spark, mail_folder)
        if mail_folder
        else read_message_files(spark, data_dir)
    )


def _classify_and_publish_files(
    workspace: Workspace, data_dir: str, files_df: DataFrame, detector: Detector
) -> DataFrame:
    return workspace.publish(
        FILE_VERDICTS,
        verdicts.judge_files(
            files_df, detector, read_site_providers(workspace.spark, data_dir)
        ),
    )
