"""Tests for model comparison, retraining and tuning against exact single-process reference models."""

from shutil import copytree, ignore_patterns
from statistics import fmean

import numpy as np
import pytest

from lureline.operators.metrics import find_threshold_at_fpr
from lureline.plans import corpus, releases, scoring
from lureline.sources.folders import ScratchFolder
from lureline.sources.workspace import Workspace
from tests import brute_force
from tests.support import (
    assert_same_rows,
    select_columns,
    read_rows,
    collect_as_dicts,
    write_table,
)

# Maximum absolute difference between a predicted probability and that of the exact reference model.
SCORE_TOLERANCE = 0.02


def assert_count_within_tolerance(count, scores, threshold):
    assert (
        (scores > threshold + SCORE_TOLERANCE).sum()
        <= count
        <= (scores > threshold - SCORE_TOLERANCE).sum()
    )


def compute_reference_scores(model, emails):
    predictions = [
        brute_force.score_message(row, model.extractor, model.trained["svm"])
        for row in emails
    ]
    return np.array([(row["label"], row["probability"]) for row in predictions]).T


def test_releases_are_compared_by_feature_name(spark, data_dir, truth, caplog):
    def get_scales_and_coefs(extractor, folds):
        scales = dict(
            zip(
                extractor.names,
                (*extractor.vocabulary.values(), *extractor.scales.values()),
            )
        )
        return {
            name: (scale, fmean(fold["coef"].get(idx, 0) for fold in folds))
            for name, (idx, scale) in scales.items()
        }

    caplog.set_level("INFO", "lureline")
    result = sorted(
        collect_as_dicts(releases.compare_model_releases(spark, data_dir)),
        key=lambda row: row["rank_no"],
    )
    old_features = get_scales_and_coefs(truth.stored_extractor, truth.stored["svm"])
    new_features = get_scales_and_coefs(truth.extractor, truth.trained["svm"])
    assert sorted(row["feature"] for row in result) == sorted(
        old_features | new_features
    )
    assert result == sorted(
        result, key=lambda row: (-abs(row["coef_change"]), row["feature"])
    )
    for rank_no, row in enumerate(result, 1):
        name = row["feature"]
        assert row["rank_no"] == rank_no
        assert row["status"] == (
            "added"
            if name not in old_features
            else "kept" if name in new_features else "dropped"
        )
        assert (row["old_scale"], row["old_coef"]) == pytest.approx(
            old_features.get(name, (None, None))
        )
        assert (row["new_scale"], row["new_coef"]) == pytest.approx(
            new_features.get(name, (None, None)), abs=0.025
        )
        assert row["coef_change"] == (row["new_coef"] or 0) - (row["old_coef"] or 0)
    assert all(
        title in caplog.text
        for title in ("Strongest features", "Signal weights", "Quality on test mail")
    )


def test_inbox_is_rescored_by_model_trained_on_first_use(
    spark, data_dir, truth, tmp_path
):
    result = collect_as_dicts(
        releases.rescore_inbox_after_retrain(spark, data_dir, tmp_path)
    )
    new_predictions = [
        brute_force.score_message(row, truth.extractor, truth.trained["svm"])
        for row in truth.inbox
    ]
    columns = ("message_id", "probability", "warnings")
    assert_same_rows(
        select_columns(result, *columns),
        select_columns(new_predictions, *columns),
        tolerance=SCORE_TOLERANCE,
    )
    old_predictions = {row["message_id"]: row for row in truth.inbox_verdicts["svm"]}
    for row in result:
        old_row = old_predictions[row["message_id"]]
        is_flagged = row["probability"] > 0.5
        assert (row["old_probability"], row["old_verdict"]) == (
            pytest.approx(old_row["probability"]),
            old_row["verdict"],
        )
        assert row["verdict"] == ("PHISHING" if is_flagged else "LEGITIMATE")
        assert (
            row["outcome"]
            == ["unchanged", "newly_flagged", "cleared"][
                is_flagged - old_row["predicted_label"]
            ]
        )

    assert_same_rows(
        releases.rescore_inbox_after_retrain(spark, data_dir, tmp_path), result
    )
    message = {
        name: old_predictions[result[0]["message_id"]][name]
        for name in ("body", "subject", "sender")
    }
    prediction_df = scoring.score_message(
        spark, data_dir, **message, workspace=tmp_path
    )
    assert_same_rows(
        prediction_df.select("probability", "explanation"),
        select_columns(result[:1], "probability", "explanation"),
    )
    assert len(list((tmp_path / "model").iterdir())) == 1


def test_models_before_and_after_merge_are_evaluated_on_same_test_set(
    spark, data_dir, truth, tmp_path
):
    raw_rows = read_rows(data_dir, "raw_emails")
    write_table(tmp_path / "first", "raw_emails", raw_rows[::2])
    write_table(tmp_path / "second", "raw_emails", raw_rows[1::2])
    corpus.build_clean_corpus(spark, tmp_path / "first", tmp_path / "work")
    result = collect_as_dicts(
        releases.merge_and_retrain(
            spark, data_dir, tmp_path / "work", tmp_path / "second"
        )
    )
    assert [row["model_version"] for row in result] == ["before", "after"]
    for row, model in zip(
        result, (brute_force.ExpectedResults(data_dir, raw_emails=raw_rows[::2]), truth)
    ):
        labels, scores = compute_reference_scores(model, truth.test)
        expected_counts = (
            len(model.train),
            len(model.extractor.names),
            len(labels),
            labels.sum(),
        )
        assert (
            row["n_train"],
            row["n_features"],
            row["n_test"],
            row["n_test_phishing"],
        ) == expected_counts
        assert row["auc"] == pytest.approx(brute_force.auc(labels, scores), abs=0.005)
        assert_count_within_tolerance(row["tp"], scores[labels == 1], 0.5)
        assert_count_within_tolerance(row["fp"], scores[labels != 1], 0.5)


def test_cutoff_is_tuned_on_held_out_validation_set(spark, data_dir, truth):
    split_by_id = {
        row["row_id"]: row["portion"]
        for row in collect_as_dicts(corpus.validation_split(spark, data_dir))
    }
    train_rows = [
        row
        for row in read_rows(data_dir, "raw_emails")
        if split_by_id.get(row["row_id"]) == "train"
    ]
    model = brute_force.ExpectedResults(data_dir, raw_emails=train_rows)
    result = collect_as_dicts(releases.tune_cutoff_on_validation(spark, data_dir))
    assert (
        sorted(row["portion"] for row in result) == ["test", "val"]
        and result[0]["cutoff"] == result[1]["cutoff"]
    )
    for row in result:
        labels, scores = compute_reference_scores(
            model,
            [
                email
                for email in truth.corpus
                if split_by_id[email["row_id"]] == row["portion"]
            ],
        )
        assert (row["n_fit"], row["n_phishing"], row["n_legit"]) == (
            len(train_rows),
            sum(labels == 1),
            sum(labels != 1),
        )
        assert_count_within_tolerance(row["tp"], scores[labels == 1], row["cutoff"])
        assert_count_within_tolerance(row["fp"], scores[labels != 1], row["cutoff"])
        if row["portion"] == "val":
            assert row["fp"] <= row["n_legit"] // 100
            assert row["cutoff"] == pytest.approx(
                np.sort(scores[labels != 1])[-1 - row["n_legit"] // 100],
                abs=SCORE_TOLERANCE,
            )


def test_fpr_threshold_floors_allowed_false_positives_exactly_and_requires_negatives(
    spark,
):
    legit_df = spark.range(100).selectExpr("double(id) AS score")
    store = ScratchFolder(spark).store
    assert [
        find_threshold_at_fpr(legit_df, max_fpr, store) for max_fpr in (0, 0.019, 0.29)
    ] == [99, 98, 70]
    with pytest.raises(ValueError, match="no legitimate"):
        find_threshold_at_fpr(legit_df.limit(0), 0.01, store)


def test_top_signals_does_not_require_vocabulary_or_folds(spark, awkward_dir, tmp_path):
    partial_dir = copytree(
        awkward_dir,
        tmp_path / "data",
        ignore=ignore_patterns("model_vocabulary.*", "model_folds.*"),
    )
    assert_same_rows(
        scoring.top_signals(spark, partial_dir),
        collect_as_dicts(scoring.top_signals(spark, awkward_dir)),
    )


def test_current_version_is_readable_as_plain_parquet_after_rerun(
    spark, awkward_dir, tmp_path, caplog
):
    caplog.set_level("INFO", "lureline")
    for _ in range(2):
        scoring.score_inbox_messages(spark, awkward_dir, tmp_path)
        cleaned_df = corpus.build_clean_corpus(
            spark, awkward_dir, tmp_path, refresh=True
        )
    versions = corpus.workspace_versions(spark, tmp_path).collect()
    assert [(row.number, row.in_force) for row in versions] == [
        (1, False),
        (2, True),
    ] * 2
    verdicts_df = Workspace(spark, tmp_path).results("message_verdicts").read_table()
    for row, df in zip(versions[1::2], (cleaned_df, verdicts_df)):
        assert row.path in caplog.text
        assert_same_rows(
            spark.read.parquet(row.path).select(*df.columns), collect_as_dicts(df)
        )
