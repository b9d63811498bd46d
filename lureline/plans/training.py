"""Train the classifiers on the labelled corpus, evaluate them on held-out data, and save a model."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from lureline.operators import experiments, metrics, training
from lureline.operators.extractor import FeatureExtractor, feature_names, with_features
from lureline.operators.models import LOGISTIC, SVM, Detector
from lureline.operators.signals import SIGNALS
from lureline.operators.sizing import create_small_dataframe
from lureline.operators.solver import Problem, solve
from lureline.operators.training_set import TrainingSet
from lureline.operators.vocabulary import DEFAULT_LIMITS, VocabularyLimits
from lureline.operators.weights import (
    compute_mean_weights,
    rank_signals,
    get_top_features,
)
from lureline.plans.inputs import (
    IS_TEST,
    IS_TRAIN,
    clean_corpus,
    materialize_extractor_inputs,
    build_extractor_inputs,
    load_or_train_detector,
)
from lureline.reporting import log_tables
from lureline.sources.folders import ScratchFolder
from lureline.sources.workspace import Workspace

N_REPORTED_FEATURES = 15
N_REPORTED_MISCLASSIFICATIONS = 3


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    limits: VocabularyLimits = DEFAULT_LIMITS,
    recount_links: bool = False,
) -> DataFrame:
    """Train both models on the cached corpus and return each one's confusion matrix and AUC on the test set.

    Also logs class balance, precision and recall, top features and the most confident misclassifications.
    """
    with ScratchFolder(spark) as scratch:
        emails_df = materialize_extractor_inputs(
            scratch, data_dir, clean_corpus(spark, data_dir, workspace), recount_links
        )
        train_df = emails_df.filter(IS_TRAIN)
        detector = training.train_detector(train_df, with_logistic=True, limits=limits)
        n_train = train_df.count()
        predictions_df = scratch.store(_predict_test_mail(detector, emails_df))
        metrics_df = metrics.evaluate_models(predictions_df, detector.models)
        mean_weights_df = compute_mean_weights(spark, detector)
        signal_weights_df = mean_weights_df.filter(
            (col("model") == LOGISTIC) & col("feature").isin(*SIGNALS)
        )
        misclassified_df = _get_top_misclassifications(
            predictions_df.filter(col("model") == SVM), N_REPORTED_MISCLASSIFICATIONS
        )
        log_tables(
            {
                "Phishing rate": emails_df.groupBy("split").agg(
                    expr("avg(int(label = 1)) AS phishing_rate")
                ),
                "Quality on test mail": metrics.build_classification_report(
                    metrics_df, ["model"]
                ),
                "Strongest features": _get_top_features(
                    mean_weights_df, N_REPORTED_FEATURES
                ).orderBy("model", "direction", "rank_no"),
                "Weights of the hand-crafted signals": rank_signals(
                    signal_weights_df
                ).orderBy("rank_no"),
                "Most confident mistakes of the SVM": misclassified_df.orderBy(
                    "mistake", "rank_no"
                ),
            }
        )
    return metrics_df.selectExpr(
        "model",
        f"{n_train}L AS n_train",
        "n_test",
        "tp + fn AS n_test_phishing",
        f"{detector.space.width} AS n_features",
        *metrics.OUTCOMES,
        "auc",
    )


def train_and_cache_model(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    retrain: bool = False,
    limits: VocabularyLimits = DEFAULT_LIMITS,
    recount_links: bool = False,
) -> DataFrame:
    """Ensure a trained model is saved, and return the scale and mean weight of each feature."""
    detector = load_or_train_detector(
        spark, data_dir, workspace, retrain, limits, recount_links
    )
    feature_space = detector.space
    scales = [
        *feature_space.vocabularies["body"].idf,
        *feature_space.vocabularies["subject"].idf,
        *feature_space.scales,
    ]
    features = zip(
        feature_space.stored_idx,
        feature_names(feature_space),
        scales,
        detector.mean_coef(SVM),
    )
    return create_small_dataframe(
        spark,
        [
            (idx, name, scale, len(detector.folds), coef)
            for idx, name, scale, coef in features
        ],
        "idx int, feature string, scale double, n_folds int, mean_coef double",
    )


def train_logistic_regression(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Fit a class-balanced logistic regression and return its weights; the intercept has ``idx`` -1."""
    return _fit_on_all_train_mail(spark, data_dir, workspace, training.logistic_problem)


def train_linear_svm(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Fit an uncalibrated, class-balanced linear SVM and return its weights; the intercept has ``idx`` -1."""
    return _fit_on_all_train_mail(spark, data_dir, workspace, training.svm_problem)


def train_calibrated_svm(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Fit an SVM per fold, calibrate it on the held-out fold, and return a summary of each fit.

    The coefficients of all folds are saved with the extractor as the workspace model.
    """
    with training.tokenize_train_mail(
        _load_train_inputs(spark, data_dir, workspace)
    ) as train_df:
        feature_space, fold_assignment = training.fit_space_and_folds(train_df)
        training_set = TrainingSet.of(
            with_features(train_df, feature_space, compact=True), fold_assignment
        )
    with training_set:
        solutions = solve(
            training_set,
            training.build_svm_fold_problems(training_set, feature_space.width),
        )
        folds = training.calibrate_folds(training_set, solutions)
        fold_sizes = [sum(training_set.class_sizes([fold.fold])) for fold in folds]
    Workspace(spark, workspace).model.save(Detector(feature_space, folds))
    return create_small_dataframe(
        spark,
        [
            (
                fold.fold,
                sum(fold_sizes) - size,
                size,
                solution.objective,
                fold.intercept,
                fold.calib_a,
                fold.calib_b,
            )
            for fold, solution, size in zip(folds, solutions, fold_sizes)
        ],
        "fold int, n_fit long, n_held_out long, objective double, intercept double, calib_a double, calib_b double",
    )


def holdout_predictions(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Train both models and return their phishing probability and predicted label for each test email."""
    emails_df = _materialize_all_inputs(ScratchFolder(spark), data_dir, workspace)
    predictions_df = _predict_test_mail(
        training.train_detector(emails_df.filter(IS_TRAIN), with_logistic=True),
        emails_df,
    )
    return predictions_df.select(
        "model", "row_id", "label", "probability", "predicted_label"
    )


def trained_top_features(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    n: int = N_REPORTED_FEATURES,
) -> DataFrame:
    """Train both models and return their top ``n`` features (unigrams, bigrams and signals) for each class."""
    detector = training.train_detector(
        _load_train_inputs(spark, data_dir, workspace), with_logistic=True
    )
    return _get_top_features(compute_mean_weights(spark, detector), n)


def trained_edge_cases(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    n: int = N_REPORTED_MISCLASSIFICATIONS,
) -> DataFrame:
    """Train an SVM and return its most confident false positives and false negatives on the test set."""
    emails_df = _materialize_all_inputs(ScratchFolder(spark), data_dir, workspace)
    return _get_top_misclassifications(
        _predict_test_mail(
            training.train_detector(emails_df.filter(IS_TRAIN)), emails_df
        ),
        n,
    )


def cross_validate_regularization(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    c_values: Sequence[float] = experiments.DEFAULT_C_VALUES,
) -> DataFrame:
    """Compare regularisation strengths for the logistic model by cross-validation on the training set only."""
    return experiments.cross_validate(
        _load_train_inputs(spark, data_dir, workspace), c_values
    )


def feature_block_ablation(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Evaluate body terms, subject terms and signals separately, and compare them with the full feature set."""
    with ScratchFolder(spark) as scratch:
        emails_df = _materialize_all_inputs(scratch, data_dir, workspace)
        return experiments.ablate_blocks(
            emails_df.filter(IS_TRAIN), emails_df.filter(IS_TEST)
        )


def leave_one_source_out(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Evaluate how well the logistic model generalises to each source dataset held out from training."""
    with ScratchFolder(spark) as scratch:
        return experiments.hold_out_sources(
            _materialize_all_inputs(scratch, data_dir, workspace)
        )


def _materialize_all_inputs(
    scratch: ScratchFolder, data_dir: str, workspace: str | None
) -> DataFrame:
    return materialize_extractor_inputs(
        scratch, data_dir, clean_corpus(scratch.spark, data_dir, workspace)
    )


def _load_train_inputs(
    spark: SparkSession, data_dir: str, workspace: str | None
) -> DataFrame:
    return build_extractor_inputs(
        data_dir, clean_corpus(spark, data_dir, workspace).filter(IS_TRAIN)
    )


def _fit_on_all_train_mail(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None,
    problem: Callable[[TrainingSet, int], Problem],
) -> DataFrame:
    extractor = FeatureExtractor()
    with training.tokenize_train_mail(
        _load_train_inputs(spark, data_dir, workspace)
    ) as train_df:
        training_set = TrainingSet.of(extractor.fit_transform(train_df, compact=True))
    with training_set:
        (solution,) = solve(
            training_set, [problem(training_set, extractor.space.width)]
        )
    weights = zip(range(extractor.space.width), extractor.feature_names, solution.coef)
    return create_small_dataframe(
        spark,
        [(-1, "intercept", solution.intercept), *weights],
        "idx int, feature string, coef double",
    )


def _predict_test_mail(detector: Detector, emails_df: DataFrame) -> DataFrame:
    predictions_df = detector.predict(emails_df.filter(IS_TEST))
    return predictions_df.select(
        "model",
        "row_id",
        "label",
        "probability",
        "predicted_label",
        *metrics.preview_columns(),
    )


def _get_top_features(mean_weights_df: DataFrame, n: int) -> DataFrame:
    return get_top_features(mean_weights_df, n).selectExpr(
        "model", "direction", "rank_no", "feature", "mean_coef AS coef"
    )


def _get_top_misclassifications(predictions_df: DataFrame, n: int) -> DataFrame:
    return metrics.get_top_misclassifications(
        predictions_df, [], n, score="probability"
    ).select(
        "mistake",
        "rank_no",
        "row_id",
        "probability",
        "dataset_name",
        "subject",
        "sender_email",
        "text_preview",
    )
