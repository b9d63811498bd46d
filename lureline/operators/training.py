"""Train the two classifiers, logistic regression and a calibrated linear SVM, with balanced class weights."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame

from lureline.concurrency import run_concurrently
from lureline.functions.feature_space import FeatureSpace
from lureline.functions.losses import LogisticLoss, SquaredHingeLoss
from lureline.operators.calibration import fit_sigmoids
from lureline.operators.extractor import (
    EXTRACTOR_INPUTS,
    FeatureExtractor,
    with_features,
)
from lureline.operators.models import LOGISTIC, SVM, Detector, FoldModel
from lureline.operators.solver import Problem, Solution, solve
from lureline.operators.splits import DEFAULT_FOLDS, fold_column
from lureline.operators.tokenized import Mail, TokenizedMail, as_dataframe
from lureline.operators.training_set import TrainingSet
from lureline.operators.vocabulary import DEFAULT_LIMITS, VocabularyLimits

# C is the inverse regularisation strength; lower values regularise more.
LOGISTIC_C, LOGISTIC_MAX_ITERATIONS = 1.0, 1_000
SVM_C, SVM_MAX_ITERATIONS = 0.1, 2_000

ALL_FOLDS = frozenset(range(DEFAULT_FOLDS))

# Individual weights are reported and used in explanations, so they must converge along with the objective.
_WEIGHT_TOLERANCE = 1e-3


class InsufficientTrainingDataError(ValueError):
    """The training data has too few e-mails of a class for the requested model."""


def require_class_counts(
    data: TrainingSet, groups: Iterable[int], at_least: int = 1
) -> tuple[int, int]:
    """Return the legitimate and phishing row counts, raising if either is below ``at_least``."""
    n_legit, n_phishing = data.class_sizes(groups)
    if min(n_legit, n_phishing) < at_least:
        raise InsufficientTrainingDataError(
            f"training needs at least {at_least} of each class, "
            f"but there are {n_phishing} phishing and {n_legit} legitimate train e-mails"
        )
    return n_legit, n_phishing


def _balanced_class_weights(
    data: TrainingSet, groups: Iterable[int], c: float
) -> tuple[float, float]:
    """Return class weights that give both classes the same total weight, scaled by C."""
    n_legit, n_phishing = require_class_counts(data, groups)
    total_per_class = c * (n_legit + n_phishing) / 2
    return total_per_class / n_legit, total_per_class / n_phishing


def logistic_problem(
    data: TrainingSet,
    width: int,
    groups: frozenset[int] = ALL_FOLDS,
    c: float = LOGISTIC_C,
) -> Problem:
    """Build a logistic regression problem on the rows of ``groups``. The intercept is not penalised."""
    loss = LogisticLoss(_balanced_class_weights(data, groups, c))
    return Problem(
        "logistic regression",
        groups,
        loss,
        width,
        LOGISTIC_MAX_ITERATIONS,
        tolerance=_WEIGHT_TOLERANCE,
    )


def svm_problem(
    data: TrainingSet, width: int, groups: frozenset[int] = ALL_FOLDS, c: float = SVM_C
) -> Problem:
    """Build a linear SVM problem with squared hinge loss. The intercept is penalised like any other weight."""
    loss = SquaredHingeLoss(_balanced_class_weights(data, groups, c))
    return Problem(
        "the linear SVM",
        groups,
        loss,
        width,
        SVM_MAX_ITERATIONS,
        intercept_penalty=1.0,
        tolerance=_WEIGHT_TOLERANCE,
    )


def build_svm_fold_problems(data: TrainingSet, width: int) -> list[Problem]:
    """Build one SVM problem per fold, with that fold held out."""
    require_class_counts(data, ALL_FOLDS, at_least=len(ALL_FOLDS))
    return [svm_problem(data, width, ALL_FOLDS - {fold}) for fold in sorted(ALL_FOLDS)]


def calibrate_folds(
    data: TrainingSet, solutions: Sequence[Solution]
) -> list[FoldModel]:
    """Calibrate each fold's SVM by fitting a sigmoid to its margins on the held-out fold."""
    with data.margins(
        [(solution.coef, solution.intercept) for solution in solutions]
    ) as held_out:
        sigmoids = fit_sigmoids(held_out, sorted(ALL_FOLDS), _WEIGHT_TOLERANCE)
    return [
        FoldModel(SVM, fold, solution.coef, solution.intercept, *sigmoid)
        for fold, (solution, sigmoid) in enumerate(zip(solutions, sigmoids))
    ]


def tokenize_train_mail(train_df: DataFrame) -> TokenizedMail:
    """Select the columns needed for training and tokenise the text, in a single scan of ``train_df``."""
    return TokenizedMail(train_df.select("row_id", "label", *EXTRACTOR_INPUTS))


def fit_space_and_folds(
    emails: Mail, limits: VocabularyLimits = DEFAULT_LIMITS
) -> tuple[FeatureSpace, Column]:
    """Fit the feature space on all training e-mails and assign each e-mail to a stratified fold."""
    extractor = FeatureExtractor(limits)
    df = as_dataframe(emails)
    _, fold_col = run_concurrently(
        df.sparkSession, lambda: extractor.fit(emails), lambda: fold_column(df)
    )
    return extractor.space, fold_col


def train_detector(
    train_df: DataFrame,
    with_logistic: bool = False,
    limits: VocabularyLimits = DEFAULT_LIMITS,
) -> Detector:
    """Fit the extractor and the calibrated SVM, optionally fitting logistic regression in the same passes.

    ``train_df`` must contain ``row_id``, ``label`` and the extractor's input columns. It is scanned once.
    """
    with tokenize_train_mail(train_df) as tokenized:
        space, fold_col = fit_space_and_folds(tokenized, limits)
        data = TrainingSet.of(with_features(tokenized, space, compact=True), fold_col)
    with data:
        svm_problems = build_svm_fold_problems(data, space.width)
        solutions = solve(
            data,
            svm_problems
            + ([logistic_problem(data, space.width)] if with_logistic else []),
        )
        calibrated = calibrate_folds(data, solutions[: len(svm_problems)])
    logistic = [
        FoldModel(LOGISTIC, 0, solution.coef, solution.intercept)
        for solution in solutions[len(svm_problems) :]
    ]
    return Detector(space, logistic + calibrated)
