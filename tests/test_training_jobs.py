"""Tests comparing trained models with exact single-process reference solutions."""

from collections import Counter

import numpy as np
import pytest

from lureline.plans import evaluation, training
from lureline.sources.model_store import load_detector
from lureline.sources.workspace import Workspace
from tests import brute_force
from tests.support import assert_same_rows, select_columns, collect_as_dicts

pytestmark = pytest.mark.filterwarnings(
    "error::lureline.operators.solver.ConvergenceWarning"
)

C_VALUES = (0.1, 1.0, 10.0)


def compute_held_out_auc(train_matrix, held_out_matrix, c=1.0):
    return brute_force.auc(
        held_out_matrix.labels,
        held_out_matrix.times(train_matrix.solve("logistic", c)[1]),
    )


@pytest.mark.parametrize(
    ("job", "kind", "c"),
    [
        (training.train_logistic_regression, "logistic", 1.0),
        (training.train_linear_svm, "svm", 0.1),
    ],
)
def test_weights_minimize_objective(spark, data_dir, truth, job, kind, c):
    intercept, *features = sorted(
        collect_as_dicts(job(spark, data_dir)), key=lambda row: row["idx"]
    )
    assert (intercept["idx"], intercept["feature"]) == (-1, "intercept")
    assert [(row["idx"], row["feature"]) for row in features] == list(
        enumerate(truth.extractor.names)
    )
    weights = np.array([row["coef"] for row in (*features, intercept)])
    matrix = truth.matrix(truth.train)
    min_objective, expected_weights = matrix.solve(kind, c)
    assert matrix.evaluate(kind, c, weights)[0] <= min_objective * (1 + 1e-5)
    assert weights == pytest.approx(expected_weights, abs=0.025)


def test_calibrated_svm_and_saved_coefficients_match_reference(
    spark, data_dir, truth, tmp_path
):
    result = sorted(
        collect_as_dicts(training.train_calibrated_svm(spark, data_dir, tmp_path)),
        key=lambda row: row["fold"],
    )
    saved_detector = load_detector(spark, Workspace(spark, tmp_path).model.tables_dir())
    fold_sizes = Counter(row["fold"] for row in truth.train)
    for fold, (row, expected, saved_fold) in enumerate(
        zip(result, truth.trained["svm"], saved_detector.folds, strict=True)
    ):
        assert (row["fold"], row["n_held_out"], row["n_fit"]) == (
            fold,
            fold_sizes[fold],
            len(truth.train) - fold_sizes[fold],
        )
        assert row["objective"] == pytest.approx(expected["objective"], rel=1e-5)
        for name in ("intercept", "calib_a", "calib_b"):
            assert (
                row[name]
                == getattr(saved_fold, name)
                == pytest.approx(expected[name], abs=0.01)
            )
        assert saved_fold.coef == pytest.approx(
            list(expected["coef"].values()), abs=0.025
        )


def test_train_and_cache_model(spark, data_dir, truth):
    scales = [
        scale
        for _, scale in (
            *truth.extractor.vocabulary.values(),
            *truth.extractor.scales.values(),
        )
    ]
    expected = [
        {
            "idx": idx,
            "feature": name,
            "scale": scales[idx],
            "n_folds": 3,
            "mean_coef": coef,
        }
        for idx, (name, coef) in enumerate(truth.mean_coef("svm").items())
    ]
    result = collect_as_dicts(training.train_and_cache_model(spark, data_dir))
    assert_same_rows(result, expected, tolerance=0.025)
    assert_same_rows(
        select_columns(result, "idx", "scale"), select_columns(expected, "idx", "scale")
    )


def test_holdout_predictions(spark, data_dir, truth):
    result = collect_as_dicts(training.holdout_predictions(spark, data_dir))
    expected = [
        {**row, "model": model}
        for model, rows in truth.test_predictions.items()
        for row in rows
    ]
    columns = ("model", "row_id", "label", "probability")
    assert_same_rows(
        select_columns(result, *columns),
        select_columns(expected, *columns),
        tolerance=0.02,
    )
    assert all(row["predicted_label"] == (row["probability"] > 0.5) for row in result)


def test_train_and_evaluate(spark, data_dir, truth, caplog):
    caplog.set_level("INFO", "lureline")
    result = {
        row["model"]: row
        for row in collect_as_dicts(training.train_and_evaluate(spark, data_dir))
    }
    assert result.keys() == {"logistic", "svm"}
    for model, row in result.items():
        labels, scores = np.array(
            [(p["label"], p["probability"]) for p in truth.test_predictions[model]]
        ).T
        sizes = (
            len(truth.train),
            len(labels),
            labels.sum(),
            len(truth.extractor.names),
        )
        assert (
            row["n_train"],
            row["n_test"],
            row["n_test_phishing"],
            row["n_features"],
        ) == sizes
        assert row["auc"] == pytest.approx(brute_force.auc(labels, scores), abs=0.005)
        for label, positive_col, negative_col in ((1, "tp", "fn"), (0, "fp", "tn")):
            class_scores = scores[labels == label]
            assert (
                (class_scores > 0.51).sum()
                <= row[positive_col]
                <= (class_scores > 0.49).sum()
            )
            assert row[positive_col] + row[negative_col] == len(class_scores)
    for expected in (
        "Phishing rate",
        "weighted avg",
        "legitimate",
        "url_density",
        "false_positive",
    ):
        assert expected in caplog.text


def test_trained_top_features(spark, data_dir, truth):
    result = collect_as_dicts(training.trained_top_features(spark, data_dir))
    for model in ("logistic", "svm"):
        for direction, sign in (("phishing", 1), ("legitimate", -1)):
            expected_coefs = truth.mean_coef(model)
            top_features = [
                row
                for row in result
                if (row["model"], row["direction"]) == (model, direction)
            ]
            top_features.sort(key=lambda row: (-sign * row["coef"], row["rank_no"]))
            assert [row["rank_no"] for row in top_features] == list(range(1, 16))
            for row in top_features:
                assert row["coef"] == pytest.approx(
                    expected_coefs.pop(row["feature"]), abs=0.025
                )
            assert (
                max(sign * coef for coef in expected_coefs.values())
                <= sign * top_features[-1]["coef"] + 0.025
            )


def test_trained_edge_cases(spark, data_dir, truth):
    result = collect_as_dicts(training.trained_edge_cases(spark, data_dir))
    expected_by_id = {row["row_id"]: row for row in truth.test_predictions["svm"]}
    for error_type, label in (("false_positive", 0), ("false_negative", 1)):
        error_probabilities = [
            row["probability"]
            for row in expected_by_id.values()
            if row["label"] == label != row["predicted_label"]
        ]
        top_errors = sorted(
            (row for row in result if row["mistake"] == error_type),
            key=lambda row: row["rank_no"],
        )
        assert [row["probability"] for row in top_errors] == pytest.approx(
            sorted(error_probabilities, reverse=label == 0)[:3], abs=0.005
        )
        for row in top_errors:
            expected = expected_by_id[row["row_id"]]
            assert expected["label"] == label and row["probability"] == pytest.approx(
                expected["probability"], abs=0.005
            )
            assert (row["dataset_name"], row["text_preview"]) == (
                expected["dataset_name"],
                expected["text"][:120],
            )
            assert row["subject"] == (expected["subject"] and expected["subject"][:80])
            assert row["sender_email"] == (
                expected["sender_email"] and expected["sender_email"][:60]
            )


def test_cross_validate_regularization(spark, data_dir, truth):
    result = collect_as_dicts(training.cross_validate_regularization(spark, data_dir))
    expected = []
    for fold in range(3):
        train_matrix, held_out_matrix = truth.fold_matrices(fold)
        sizes = {
            "n_fit": len(train_matrix.labels),
            "n_held_out": len(held_out_matrix.labels),
        }
        expected += [
            {
                "c_value": c,
                "fold": fold,
                **sizes,
                "auc": compute_held_out_auc(train_matrix, held_out_matrix, c),
            }
            for c in C_VALUES
        ]
    result.sort(key=lambda row: (row["fold"], row["c_value"]))
    assert_same_rows(select_columns(result, *expected[0]), expected, tolerance=0.005)
    mean_auc_by_c = {
        c: np.mean([row["auc"] for row in result if row["c_value"] == c])
        for c in C_VALUES
    }
    for row in result:
        assert row["mean_auc"] == pytest.approx(mean_auc_by_c[row["c_value"]])
        assert row["chosen"] == (
            row["c_value"] == max(mean_auc_by_c, key=mean_auc_by_c.get)
        )


def test_feature_block_ablation(spark, data_dir, truth):
    expected = []
    for block in ("body", "subject", "hand_crafted", "all"):
        columns = {
            idx
            for idx, feature_block in enumerate(truth.extractor.blocks)
            if block in ("all", feature_block)
        }
        auc = compute_held_out_auc(
            *(
                truth.matrix(emails, columns.__contains__)
                for emails in (truth.train, truth.test)
            )
        )
        sizes = {"n_train": len(truth.train), "n_test": len(truth.test)}
        expected.append(
            {"block": block, "n_features": len(columns), **sizes, "auc": auc}
        )
    assert_same_rows(
        training.feature_block_ablation(spark, data_dir), expected, tolerance=0.005
    )


def test_leave_one_source_out(spark, data_dir, truth):
    def get_source(row):
        return row["dataset_name"] and row["dataset_name"].lower()

    expected = []
    for source in {get_source(row) for row in truth.test} - {None}:
        train = [row for row in truth.train if get_source(row) != source]
        test = [row for row in truth.test if get_source(row) == source]
        extractor = brute_force.FeatureExtractor.fit(train)
        n_features = len(extractor.names)
        matrices = [
            brute_force.FeatureMatrix(
                map(extractor.features, emails),
                [row["label"] for row in emails],
                n_features,
            )
            for emails in (train, test)
        ]
        sizes = {"n_train": len(train), "n_test": len(test), "n_features": n_features}
        expected.append(
            {"source": source, **sizes, "auc": compute_held_out_auc(*matrices)}
        )
    assert_same_rows(
        training.leave_one_source_out(spark, data_dir), expected, tolerance=0.005
    )


def test_calibrate_margins(spark, data_dir, truth):
    expected = {}
    for row in truth.sql(
        """SELECT detector, list(label ORDER BY row_id) AS labels, list(score ORDER BY row_id) AS scores
        FROM (SELECT DISTINCT * FROM detector_scores WHERE kind = 'margin' AND isfinite(score) AND label IS NOT NULL)
        GROUP BY detector"""
    ):
        calib_a, calib_b = brute_force.fit_platt_scaling(row["labels"], row["scores"])
        sizes = {
            "n_phishing": row["labels"].count(1),
            "n_legit": row["labels"].count(0),
        }
        expected[row["detector"]] = pytest.approx(
            {**sizes, "calib_a": calib_a, "calib_b": calib_b}, rel=1e-7, abs=0
        )
    assert {
        row.pop("detector"): row
        for row in collect_as_dicts(evaluation.calibrate_margins(spark, data_dir))
    } == expected
