"""Tests for the solver on synthetic problems and for training on edge-case corpora."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, lit

from lureline.functions.sparse import FEATURES_TYPE
from lureline.operators.calibration import calibrate_detectors
from lureline.operators.extractor import FeatureExtractor, NotFittedError
from lureline.operators.signals import SIGNALS
from lureline.operators.sizing import create_small_dataframe
from lureline.operators.solver import ConvergenceWarning, solve
from lureline.operators.training import (
    InsufficientTrainingDataError,
    logistic_problem,
    svm_problem,
)
from lureline.operators.training_set import TrainingSet
from lureline.plans import training
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_email,
    read_rows,
    collect_as_dicts,
    write_table,
)

NUM_FEATURES = 6


@pytest.fixture(scope="module")
def matrix(spark):
    rng = np.random.default_rng(0)
    values = rng.random((600, NUM_FEATURES)) * [1, 1, 30, 0.01, 1, 0] + [
        0,
        5,
        0,
        0,
        0,
        1,
    ]
    labels = values[:, 0] - values[:, 4] + rng.normal(0, 0.4, 600) > 0.4
    rows = [
        (int(label), {"idx": list(range(NUM_FEATURES)), "values": row.tolist()})
        for label, row in zip(labels, values)
    ]
    return create_small_dataframe(spark, rows, f"label int, features {FEATURES_TYPE}")


def test_logistic_regression_matches_mllib(matrix):
    with TrainingSet.of(matrix) as data:
        problem = logistic_problem(data, NUM_FEATURES)
        (solution,) = solve(data, [replace(problem, tolerance=0)])
    weight = lit(list(problem.loss.weights))[col("label")]
    vectors_df = matrix.withColumns(
        {"features": array_to_vector(col("features.values")), "weight": weight}
    )
    estimator = LogisticRegression(
        regParam=1 / 600,
        standardization=False,
        weightCol="weight",
        tol=1e-14,
        maxIter=500,
    )
    model = estimator.fit(vectors_df.coalesce(1))
    assert [*solution.coef, solution.intercept] == pytest.approx(
        [*model.coefficients, model.intercept], abs=1e-4
    )


def test_solution_is_independent_of_partitioning_and_problem_batching(matrix):
    with TrainingSet.of(matrix.coalesce(1)) as data:
        (standalone,) = solve(data, [svm_problem(data, NUM_FEATURES)])
    with TrainingSet.of(matrix.repartition(40)) as data:
        _, batched = solve(
            data,
            [logistic_problem(data, NUM_FEATURES), svm_problem(data, NUM_FEATURES)],
        )
    assert batched.coef == pytest.approx(standalone.coef, abs=1e-8)


def test_overpartitioned_matrix_uses_at_most_one_task_per_core(spark, matrix):
    cores = spark.sparkContext.defaultParallelism
    with TrainingSet.of(matrix.repartition(3 * cores + 1)) as data:
        rows_by_task = data.total(
            lambda block: {TaskContext.get().partitionId(): len(block.rows)}
        )
    assert len(rows_by_task) <= cores and sum(rows_by_task.values()) == 600


def test_warns_when_max_iterations_is_reached(matrix):
    with TrainingSet.of(matrix) as data, pytest.warns(
        ConvergenceWarning, match="SVM did not converge in 1 iter"
    ):
        solve(data, [replace(svm_problem(data, NUM_FEATURES), max_iterations=1)])


@pytest.mark.filterwarnings("error::lureline.operators.solver.ConvergenceWarning")
def test_calibration_converges_on_extreme_margins(spark):
    rng = np.random.default_rng(2)
    labels = np.arange(20_000) % 2
    noise = rng.normal(size=20_000)
    margins = {
        "far apart": np.round(noise + 50 * labels),
        "outlier": np.append(noise[:-1] + labels[:-1], 1e12),
        "heavy tails": (noise + labels) * rng.standard_cauchy(20_000) ** 2,
    }
    rows = [
        (name, *row)
        for name, scores in margins.items()
        for row in zip(labels.tolist(), scores.tolist())
    ]
    calibrations = calibrate_detectors(
        create_small_dataframe(spark, rows, "detector string, label int, score double")
    ).collect()
    assert len(calibrations) == len(margins)
    for row in calibrations:
        scaled = row.calib_a * margins[row.detector]
        errors = (
            brute_force.sigmoid(scaled + row.calib_b)
            - np.where(labels, 10_001, 1) / 10_002
        )
        assert [errors.mean(), (errors * scaled).mean()] == pytest.approx(
            [0, 0], abs=1e-8
        )


def test_calibration_scales_to_thousands_of_detectors(spark):
    scores_df = spark.range(40_000).selectExpr(
        "string(id % 2000) AS detector",
        "int(id DIV 2000 % 2) AS label",
        "label + hash(id) / 2e9 AS score",
    )
    calibrations = {
        row.detector: row for row in calibrate_detectors(scores_df).collect()
    }
    _, labels, scores = zip(*scores_df.filter("detector = '7'").collect())
    assert len(calibrations) == 2000
    assert (calibrations["7"].calib_a, calibrations["7"].calib_b) == pytest.approx(
        brute_force.fit_platt_scaling(labels, scores), rel=1e-7
    )


def test_solution_is_unchanged_after_cache_eviction(spark, matrix):
    with TrainingSet.of(matrix) as data:
        (before,) = solve(data, [svm_problem(data, NUM_FEATURES)])
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            cached_rdd.unpersist(True)
        (after,) = solve(data, [svm_problem(data, NUM_FEATURES)])
    assert after.coef.tolist() == before.coef.tolist()


def test_unfitted_extractor_raises_not_fitted_error(spark):
    with pytest.raises(NotFittedError):
        FeatureExtractor().transform(spark.range(1))
    with pytest.raises(NotFittedError):
        list(FeatureExtractor().feature_names)


@pytest.mark.parametrize(
    ("job", "n_phishing"),
    [
        (training.train_logistic_regression, 0),
        (training.train_linear_svm, 0),
        (training.train_calibrated_svm, 2),
        (training.cross_validate_regularization, 2),
    ],
)
def test_undersized_class_raises_insufficient_training_data_error(
    spark, tmp_path, job, n_phishing
):
    write_table(
        tmp_path,
        "raw_emails",
        [make_email(n, f"mail {n}", label=int(n < n_phishing)) for n in range(9)],
    )
    with pytest.raises(
        InsufficientTrainingDataError, match=f"there are {n_phishing} phishing"
    ):
        job(spark, tmp_path)


def test_training_handles_empty_vocabulary_and_test_set(spark, tmp_path):
    write_table(
        tmp_path,
        "raw_emails",
        [make_email(n, "!" * (n + 1), label=n // 3) for n in range(6)],
    )
    sizes = {
        "n_train": 6,
        "n_test": 0,
        "n_test_phishing": 0,
        "n_features": len(SIGNALS),
    }
    metrics = {"tp": 0, "fp": 0, "tn": 0, "fn": 0, "auc": None}
    expected = [{"model": model, **sizes, **metrics} for model in ("logistic", "svm")]
    assert_same_rows(training.train_and_evaluate(spark, tmp_path), expected)
    assert training.train_and_cache_model(spark, tmp_path).count() == len(SIGNALS)


def test_experiments_handle_empty_feature_block_and_single_phishing_source(
    spark, tmp_path
):
    rows = [
        make_email(n, "!" * (n + 1), label=n // 4, dataset_name="A" if n > 1 else "b")
        for n in range(8)
    ]
    rows += [
        {**row, "row_id": 10 + row["row_id"], "subject": "", "split": "test"}
        for row in rows
    ]
    write_table(tmp_path, "raw_emails", rows)
    ablation = {
        row.block: row.auc
        for row in training.feature_block_ablation(spark, tmp_path).collect()
    }
    assert ablation == {"body": 0.5, "subject": 0.5, "hand_crafted": 1.0, "all": 1.0}
    held_out = {
        row.source: (row.n_train, row.auc)
        for row in training.leave_one_source_out(spark, tmp_path).collect()
    }
    assert held_out == {"a": (2, None), "b": (6, None)}


def test_holdout_data_does_not_leak_into_training(spark, awkward_dir, tmp_path):
    rows = read_rows(awkward_dir, "raw_emails")
    labelled = [row for row in rows if row["label"] is not None]
    flipped = [
        {**row, "label": 1 - row["label"]} if row["split"] == "test" else row
        for row in labelled
    ]
    outliers = [
        make_email(
            5_000 + n, "novel words! " * 50_000, subject=f"{n}", split="test", urls=999
        )
        for n in range(6)
    ]
    write_table(tmp_path / "original", "raw_emails", rows)
    write_table(tmp_path / "changed", "raw_emails", flipped + outliers)
    original_df, changed_df = (
        training.holdout_predictions(spark, tmp_path / name)
        .drop("label")
        .filter("row_id NOT BETWEEN 5000 AND 5005")
        for name in ("original", "changed")
    )
    assert_same_rows(changed_df, collect_as_dicts(original_df), tolerance=1e-7)
