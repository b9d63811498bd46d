"""Save and load a detector as four Parquet tables that any SQL tool can inspect.

``model_vocabulary`` and ``model_scales`` store the feature extractor; ``model_weights`` and ``model_folds``
store the models. Their size depends on the vocabulary limits rather than the corpus size. It is validated
on load, because the detector is sent to every task.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from lureline.concurrency import run_concurrently
from lureline.functions.feature_space import SIGNAL_BLOCK, FeatureSpace, Vocabulary
from lureline.functions.terms import FIELD_COLUMNS
from lureline.operators.models import Detector, FoldModel, SignalWeight
from lureline.operators.signals import SIGNALS
from lureline.operators.sizing import TooManyRowsError, create_small_dataframe
from lureline.operators.vocabulary import MAX_VOCABULARY_TERMS, vocabularies_from
from lureline.schemas import TABLES, to_ddl
from lureline.sources.folders import Location
from lureline.sources.tables import read_lookup_table, table_path
from lureline.sources.versions import VersionedFolder

logger = logging.getLogger(__name__)

# Maximum row count for each model table.
MODEL_TABLES = {
    "model_vocabulary": MAX_VOCABULARY_TERMS,
    "model_scales": len(SIGNALS),
    "model_weights": 10_000_000,
    "model_folds": 100,
}


def detector_to_tables(spark: SparkSession, detector: Detector) -> dict[str, DataFrame]:
    """Convert a detector to four DataFrames, keyed by table name."""
    space = detector.space
    idx = space.stored_idx.tolist()
    rows_by_table = {
        "model_vocabulary": [
            (idx[column], field, term, idf)
            for field, vocabulary in space.vocabularies.items()
            for column, term, idf in zip(
                space.blocks[field], vocabulary.terms.to_pylist(), vocabulary.idf
            )
        ],
        "model_scales": zip(
            idx[space.blocks[SIGNAL_BLOCK].start :], SIGNALS, space.scales
        ),
        "model_weights": [
            (i, f.model, f.fold, coef)
            for f in detector.folds
            for i, coef in zip(idx, f.coef)
        ],
        "model_folds": [
            (f.model, f.fold, f.intercept, f.calib_a, f.calib_b) for f in detector.folds
        ],
    }
    return {
        table: create_small_dataframe(
            spark, rows_by_table[table], to_ddl(TABLES[table])
        )
        for table in MODEL_TABLES
    }


def load_vocabularies(spark: SparkSession, model_dir: str) -> dict[str, Vocabulary]:
    """Load only the vocabularies of the detector saved in ``model_dir``."""
    return vocabularies_from(_fetch_table(spark, model_dir, "model_vocabulary"))


def load_feature_space(spark: SparkSession, model_dir: str) -> FeatureSpace:
    """Load only the feature extractor of the detector saved in ``model_dir``."""
    terms, scales = run_concurrently(
        spark,
        lambda: _fetch_table(spark, model_dir, "model_vocabulary").sort_by("idx"),
        lambda: _fetch_scales(spark, model_dir),
    )
    term_idx = [
        terms.filter(pc.field("field") == field)["idx"].to_numpy()
        for field in FIELD_COLUMNS
    ]
    return FeatureSpace(
        vocabularies_from(terms),
        np.array([scales[name]["maxabs"] for name in SIGNALS]),
        np.concatenate([*term_idx, [scales[name]["idx"] for name in SIGNALS]]),
    )


def load_detector(spark: SparkSession, model_dir: str) -> Detector:
    """Load the feature extractor and all models from ``model_dir``. Missing feature weights default to 0."""
    space, weights, fold_rows = run_concurrently(
        spark,
        lambda: load_feature_space(spark, model_dir),
        lambda: _fetch_table(spark, model_dir, "model_weights"),
        lambda: _fetch_table(spark, model_dir, "model_folds").to_pylist(),
    )
    folds = []
    for row in sorted(fold_rows, key=lambda row: (row["model"], row["fold"])):
        fold_weights = weights.filter(
            (pc.field("model") == row["model"]) & (pc.field("fold") == row["fold"])
        )
        coef = (
            fold_weights["coef"]
            .take(pc.index_in(space.stored_idx, fold_weights["idx"]))
            .fill_null(0.0)
        )
        folds.append(FoldModel(coef=coef.to_numpy(), **row))
    return Detector(space, folds)


def load_signal_weights(
    spark: SparkSession, model_dir: str, model: str
) -> list[SignalWeight]:
    """Load one model's mean signal weights without reading the vocabulary or folds tables."""
    scales = _fetch_scales(spark, model_dir)
    is_model_signal = (col("model") == model) & col("idx").isin(
        [row["idx"] for row in scales.values()]
    )
    weights_df = read_lookup_table(spark, model_dir, "model_weights").filter(
        is_model_signal
    )
    mean_coefs = dict(weights_df.groupBy("idx").agg(avg("coef")).collect())
    return [
        SignalWeight(**scales[name], mean_coef=mean_coefs.get(scales[name]["idx"], 0.0))
        for name in SIGNALS
    ]


def _fetch_scales(spark: SparkSession, model_dir: str) -> dict[str, dict]:
    scales = {
        row["feature"]: row
        for row in _fetch_table(spark, model_dir, "model_scales").to_pylist()
    }
    if missing_signals := [name for name in SIGNALS if name not in scales]:
        raise ValueError(
            f"the extractor in {model_dir} has no scale for: {', '.join(missing_signals)}"
        )
    return scales


def _fetch_table(spark: SparkSession, model_dir: str, table: str) -> pa.Table:
    arrow_table = (
        read_lookup_table(spark, model_dir, table)
        .limit(MODEL_TABLES[table] + 1)
        .toArrow()
    )
    if len(arrow_table) > MODEL_TABLES[table]:
        raise TooManyRowsError(
            f"{table_path(model_dir, table)} has more than {MODEL_TABLES[table]:,} rows"
        )
    if columns_with_nulls := [
        name for name in arrow_table.column_names if arrow_table[name].null_count
    ]:
        raise ValueError(
            f"{table_path(model_dir, table)} lacks values of: {', '.join(columns_with_nulls)}"
        )
    return arrow_table


class ModelStore:
    """Versioned storage for a trained detector.

    All four tables are committed as one version, so a model is never paired with another run's extractor.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._folder = VersionedFolder(spark, location)

    def tables_dir(self) -> str | None:
        """Return the folder containing the saved detector's tables, or None if any table is missing."""
        for version in self._folder.current():
            if all(
                Location(self._spark, table_path(version.path, table)).exists()
                for table in MODEL_TABLES
            ):
                return version.path
        return None

    def save(self, detector: Detector) -> None:
        """Save ``detector`` as a new version that replaces the current one."""
        tables = detector_to_tables(self._spark, detector)
        with self._folder.new_version() as path:
            writes = (
                partial(df.coalesce(1).write.parquet, table_path(path, name))
                for name, df in tables.items()
            )
            run_concurrently(self._spark, *writes)
        logger.info("Saved the extractor and model in %s", path)

    def load_or_train(
        self, train: Callable[[], Detector], retrain: bool = False
    ) -> Detector:
        """Load the detector, first training and saving it if it is missing, incomplete or ``retrain`` is set."""
        if retrain or self.tables_dir() is None:
            self.save(train())
        return load_detector(self._spark, self.tables_dir())
