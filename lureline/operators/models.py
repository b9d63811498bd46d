"""Fitted linear models, and the columns that apply them to mail."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, stack

from lureline.functions.feature_space import SIGNAL_BLOCK, FeatureSpace
from lureline.functions.literals import sql_double, sql_string
from lureline.functions.sparse import SparseRows
from lureline.operators.extractor import map_features
from lureline.operators.signals import SIGNALS

LOGISTIC, SVM = "logistic", "svm"

# Mail is called phishing if its probability lies strictly above this.
DECISION_THRESHOLD = 0.5


class SignalWeight(NamedTuple):
    """How a hand-crafted signal enters a model: its stored number, its divisor and its mean weight."""

    feature: str
    idx: int
    maxabs: float
    mean_coef: float


@dataclass(frozen=True, eq=False)
class FoldModel:
    """One linear function of a model, and the sigmoid that turns its margin into a probability."""

    model: str
    fold: int
    coef: np.ndarray
    intercept: float
    calib_a: float = 1.0
    calib_b: float = 0.0


@dataclass(frozen=True, eq=False)
class Detector:
    """An extractor's feature space together with the models that were fitted in it."""

    space: FeatureSpace
    folds: Sequence[FoldModel]

    @property
    def models(self) -> list[str]:
        """The names of the models."""
        return list(dict.fromkeys(fold.model for fold in self.folds))

    def only(self, *models: str) -> Detector:
        """This detector with just the named models."""
        if missing := sorted(set(models) - set(self.models)):
            raise ValueError(
                f"no model named {', '.join(missing)}; there are: {', '.join(self.models)}"
            )
        return Detector(
            self.space, [fold for fold in self.folds if fold.model in models]
        )

    def mean_coef(self, model: str) -> np.ndarray:
        """Each feature's weight in a model, averaged over its folds."""
        return np.mean([fold.coef for fold in self.only(model).folds], axis=0)

    def signal_weights(self, model: str) -> list[SignalWeight]:
        """Every hand-crafted signal's part in a model."""
        block = self.space.blocks[SIGNAL_BLOCK]
        idx = self.space.stored_idx[block]
        coef = self.mean_coef(model)[block]
        return list(map(SignalWeight, SIGNALS, idx, self.space.scales, coef))

    def with_margins(self, mail: DataFrame) -> DataFrame:
        """Add ``margins``, one per fold in order, and ``vocabulary_hits`` to mail that has its signals."""
        scored = mail.withColumn(
            "scores",
            linear_scores(self.space, [(f.coef, f.intercept) for f in self.folds]),
        )
        parts = {name: col("scores")[name] for name in ("margins", "vocabulary_hits")}
        return scored.withColumns(parts).drop("scores")

    def fold_scores(self, mail: DataFrame) -> DataFrame:
        """One row per input row, ``model`` and ``fold``, with its ``margin`` and calibrated ``probability``."""
        per_fold = ", ".join(
            f"{sql_string(fold.model)}, {fold.fold}, margins[{position}], {self._sigmoid_sql(position)}"
            for position, fold in enumerate(self.folds)
        )
        stacked = f"stack({len(self.folds)}, {per_fold}) AS (model, fold, margin, probability)"
        return (
            self.with_margins(mail)
            .selectExpr("*", stacked)
            .drop("margins", "vocabulary_hits")
        )

    def probability(self, model: str) -> Column:
        """The mean of a model's calibrated probabilities, for rows that have ``margins``."""
        sigmoids = [
            self._sigmoid_sql(self.folds.index(fold)) for fold in self.only(model).folds
        ]
        return expr(f"({' + '.join(sigmoids)}) / {len(sigmoids)}")

    def predict(self, mail: DataFrame) -> DataFrame:
        """One row per input row and ``model``, with ``probability`` and ``predicted_label``."""
        per_model = [
            part
            for model in self.models
            for part in (lit(model), self.probability(model))
        ]
        stacked = stack(lit(len(self.models)), *per_model).alias("model", "probability")
        scored = (
            self.with_margins(mail)
            .select("*", stacked)
            .drop("margins", "vocabulary_hits")
        )
        return scored.withColumn("predicted_label", predicted_label("probability"))

    def _sigmoid_sql(self, position: int) -> str:
        fold = self.folds[position]
        return f"1 / (1 + exp(-({sql_double(fold.calib_a)} * margins[{position}] + {sql_double(fold.calib_b)})))"


def linear_scores(
    space: FeatureSpace, functions: Sequence[tuple[np.ndarray, float]]
) -> Column:
    """A struct of an e-mail's ``margins``, one per pair of coefficients and intercept, and its ``vocabulary_hits``.

    The features never leave the step that computes them.
    """
    is_term = np.arange(space.width) < space.blocks[SIGNAL_BLOCK].start

    def score(features: pa.StructArray) -> pa.Array:
        rows = SparseRows.from_arrow(features)
        table = np.column_stack(
            [rows.dot(coef) + intercept for coef, intercept in functions]
        )
        margins = pa.ListArray.from_arrays(
            np.arange(len(rows) + 1, dtype=np.int32) * len(functions), table.ravel()
        )
        hits = (
            replace(rows, values=np.ones(len(rows.idx))).dot(is_term).astype(np.int32)
        )
        return pa.StructArray.from_arrays(
            [margins, hits], ["margins", "vocabulary_hits"]
        )

    return map_features(
        space, score, "struct<margins: array<double>, vocabulary_hits: int>"
    )


def predicted_label(probability: str) -> Column:
    """1 for phishing and 0 for legitimate."""
    return (col(probability) > DECISION_THRESHOLD).cast("int")
