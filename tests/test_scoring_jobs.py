"""Tests for parsing and scoring unlabelled emails against the row-by-row reference implementation."""

from collections import Counter, defaultdict
from statistics import fmean

from lureline.plans import intake, scoring, stored_models
from lureline.sources.workspace import Workspace
from lureline.streaming import scoring as streams
from tests import brute_force
from tests.support import assert_same_rows, is_close, select_columns, collect_as_dicts

RESULT_COLUMNS = ("verdict", "confidence", "signals", "explanation", "warnings")


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups.items()


def count_verdicts(rows):
    return {
        "n_messages": len(rows),
        "n_phishing": sum(row["predicted_label"] for row in rows),
        "n_warned": sum(bool(row["warnings"]) for row in rows),
    }


def is_mime(file):
    return file["path"].lower().endswith(".eml")


def test_parse_eml_headers(spark, data_dir, truth):
    parsed = truth.measure(list(filter(is_mime, truth.files)))
    expected = select_columns(
        parsed, "path", "subject", "sender_name", "sender_email", "sender_domain"
    )
    assert_same_rows(intake.parse_eml_headers(spark, data_dir), expected)


def test_extract_mime_bodies(spark, data_dir, truth):
    expected = select_columns(filter(is_mime, truth.files), "path", "readable", "body")
    assert_same_rows(intake.extract_mime_bodies(spark, data_dir), expected)


def test_parse_text_files(spark, data_dir, truth):
    expected = select_columns(
        [file for file in truth.files if not is_mime(file)],
        "path",
        "subject",
        "sender",
        "body",
    )
    assert_same_rows(intake.parse_text_files(spark, data_dir), expected)


def test_stored_feature_values(spark, data_dir, truth):
    expected = [
        {"message_id": row["message_id"], "idx": idx, "feature_value": value}
        for row in truth.inbox
        for idx, value in truth.stored_extractor.features(row).items()
    ]
    assert_same_rows(scoring.stored_feature_values(spark, data_dir), expected)


def test_vocabulary_coverage(spark, data_dir, truth):
    expected = []
    for day, rows in group_rows(truth.inbox, lambda row: row["received_at"].date()):
        for field, column in brute_force.FIELDS.items():
            n_terms = sum(brute_force.terms(row[column]).total() for row in rows)
            in_vocab_counts = [
                sum(tf for tf, _ in truth.stored_extractor.weights(row, field).values())
                for row in rows
            ]
            expected.append(
                {
                    "received_day": day,
                    "field": field,
                    "n_messages": len(rows),
                    "n_terms": n_terms,
                    "n_known": sum(in_vocab_counts),
                    "coverage": sum(in_vocab_counts) / n_terms if n_terms else None,
                    "n_without_match": in_vocab_counts.count(0),
                }
            )
    assert_same_rows(scoring.vocabulary_coverage(spark, data_dir), expected)


def test_message_margins(spark, data_dir, truth):
    expected = [
        {
            "message_id": row["message_id"],
            "model": model,
            "fold": fold["fold"],
            "margin": margin,
            "probability": p,
        }
        for model, rows in truth.inbox_verdicts.items()
        for row in rows
        for fold, margin, p in zip(
            truth.stored[model], row["margins"], row["probabilities"]
        )
    ]
    assert_same_rows(scoring.message_margins(spark, data_dir), expected)


def test_message_verdicts(spark, data_dir, truth):
    columns = ("message_id", "probability", "predicted_label", "verdict", "confidence")
    expected = select_columns(truth.inbox_verdicts["svm"], *columns)
    assert_same_rows(scoring.message_verdicts(spark, data_dir), expected)


def test_top_terms(spark, data_dir, truth):
    extractor = truth.stored_extractor
    folds = truth.stored["svm"]
    names = {
        idx: name
        for (idx, _), name in zip(extractor.vocabulary.values(), extractor.names)
    }
    terms_by_message = dict(
        group_rows(
            collect_as_dicts(scoring.top_terms(spark, data_dir)),
            lambda row: row["message_id"],
        )
    )
    for row in truth.inbox:
        values = {
            idx: value for idx, value in extractor.features(row).items() if idx in names
        }
        expected = {
            names[idx]: value * fmean(fold["coef"].get(idx, 0) for fold in folds)
            for idx, value in values.items()
        }
        terms = sorted(
            terms_by_message.get(row["message_id"], []),
            key=lambda term: term["rank_no"],
        )
        assert all(
            is_close(term["contribution"], expected[term["feature"]]) for term in terms
        )
        assert is_close(
            [abs(term["contribution"]) for term in terms],
            sorted(map(abs, expected.values()))[:-6:-1],
        )


def test_verdict_explanations(spark, data_dir, truth):
    expected = select_columns(
        truth.inbox_verdicts["svm"], "message_id", "verdict", "explanation"
    )
    assert_same_rows(scoring.verdict_explanations(spark, data_dir), expected)


def test_confidence_warnings(spark, data_dir, truth):
    expected = select_columns(
        truth.inbox_verdicts["svm"],
        "message_id",
        "word_count",
        "vocabulary_hits",
        "warnings",
    )
    assert_same_rows(scoring.confidence_warnings(spark, data_dir), expected)


def test_score_inbox_messages_is_idempotent(spark, data_dir, truth, tmp_path):
    scoring.score_inbox_messages(spark, data_dir, tmp_path)
    result_df = scoring.score_inbox_messages(spark, data_dir, tmp_path)
    assert_same_rows(
        result_df,
        select_columns(truth.inbox_verdicts["svm"], "message_id", *RESULT_COLUMNS),
    )
    written_df = (
        Workspace(spark, tmp_path).results(scoring.MESSAGE_VERDICTS).read_table()
    )
    signals_df = written_df.selectExpr("message_id", "inline(signals)")
    assert_same_rows(
        signals_df,
        collect_as_dicts(scoring.top_signals(spark, data_dir).drop("rank_no")),
    )


def test_model_disagreements(spark, data_dir, truth):
    expected = [
        {
            "message_id": svm["message_id"],
            "logistic_probability": logistic["probability"],
            "svm_probability": svm["probability"],
            "flagged_by": "svm" if svm["predicted_label"] else "logistic",
        }
        for logistic, svm in zip(
            truth.inbox_verdicts["logistic"], truth.inbox_verdicts["svm"]
        )
        if logistic["verdict"] != svm["verdict"]
    ]
    assert_same_rows(scoring.model_disagreements(spark, data_dir), expected)


def test_sender_domain_verdicts(spark, data_dir, truth):
    expected = []
    for domain, rows in group_rows(
        truth.inbox_verdicts["svm"], lambda row: row["sender_domain"]
    ):
        top_signal_counts = Counter(
            row["signals"][0] for row in rows if row["predicted_label"]
        )
        expected.append(
            {
                "sender_domain": domain,
                **count_verdicts(rows),
                "mean_probability": fmean(row["probability"] for row in rows),
                "leading_signal": max(
                    sorted(top_signal_counts), key=top_signal_counts.get, default=None
                ),
            }
        )
    assert_same_rows(scoring.sender_domain_verdicts(spark, data_dir), expected)


def test_evaluate_stored_models(spark, data_dir, truth):
    expected = []
    for model, folds in truth.stored.items():
        predictions = [
            brute_force.score_message(row, truth.stored_extractor, folds)
            for row in truth.test
        ]
        outcomes = Counter(
            (row["label"], row["predicted_label"]) for row in predictions
        )
        counts = {
            "tp": outcomes[1, 1],
            "fp": outcomes[0, 1],
            "tn": outcomes[0, 0],
            "fn": outcomes[1, 0],
        }
        auc = brute_force.auc(
            [row["label"] for row in predictions],
            [row["probability"] for row in predictions],
        )
        expected.append(
            {"model": model, "n_test": len(predictions), **counts, "auc": auc}
        )
    assert_same_rows(stored_models.evaluate_stored_models(spark, data_dir), expected)


def test_link_recount_flips(spark, data_dir, truth):
    recounts = truth.measure(
        [{"message_id": row["row_id"], "body": row["text"]} for row in truth.test]
    )
    expected = []
    for row, n_links in zip(truth.test, (row["urls"] for row in recounts)):
        recounted = {
            **row,
            "url_count": n_links,
            "url_density": n_links / row["text_word_count"],
        }
        before = brute_force.score_message(
            row, truth.stored_extractor, truth.stored["svm"]
        )
        after = brute_force.score_message(
            recounted, truth.stored_extractor, truth.stored["svm"]
        )
        if before["verdict"] != after["verdict"]:
            counts = {"delivered_urls": row["url_count"], "recounted_urls": n_links}
            scores = {
                "delivered_probability": before["probability"],
                "recounted_probability": after["probability"],
            }
            expected.append(
                {
                    **select_columns([row], "row_id", "label", "dataset_name")[0],
                    **counts,
                    **scores,
                }
            )
    assert_same_rows(stored_models.link_recount_flips(spark, data_dir), expected)


def test_score_message_files(spark, data_dir, truth):
    expected = truth.file_verdicts(truth.stored_extractor, truth.stored["svm"])
    assert_same_rows(
        scoring.score_message_files(spark, data_dir),
        select_columns(expected, "path", "readable", *RESULT_COLUMNS),
    )


def test_train_then_score_files(spark, data_dir, truth):
    result = collect_as_dicts(scoring.train_then_score_files(spark, data_dir))
    expected = truth.file_verdicts(truth.extractor, truth.trained["svm"])
    columns = ("path", "readable", "probability", "warnings")
    assert_same_rows(
        select_columns(result, *columns),
        select_columns(expected, *columns),
        tolerance=0.02,
    )
    for row in result:
        if row["readable"]:
            assert row["verdict"] == (
                "PHISHING" if row["probability"] > 0.5 else "LEGITIMATE"
            )
            assert row["confidence"] == 100 * max(
                row["probability"], 1 - row["probability"]
            )
            assert row["explanation"].startswith("The strongest signal")
        else:
            assert row["verdict"] is row["confidence"] is row["explanation"] is None


def test_stream_score_files(spark, data_dir, truth):
    expected = truth.file_verdicts(truth.stored_extractor, truth.stored["svm"])
    result_df = streams.stream_score_files(spark, data_dir)
    assert_same_rows(
        result_df,
        select_columns(expected, "path", "modified_at", "readable", *RESULT_COLUMNS),
    )


def test_stream_score_inbox(spark, data_dir, truth):
    expected = [
        {**row, "n_warnings": len(row["warnings"])}
        for row in truth.inbox_verdicts["svm"]
    ]
    columns = (
        "message_id",
        "received_at",
        "probability",
        "verdict",
        "confidence",
        "n_warnings",
    )
    assert_same_rows(
        streams.stream_score_inbox(spark, data_dir), select_columns(expected, *columns)
    )


def test_stream_hourly_verdicts(spark, data_dir, truth):
    def get_event_hour(row):
        return (row["sent_at"] or row["received_at"]).replace(
            minute=0, second=0, microsecond=0
        )

    expected = [
        {
            "hour_start": hour,
            **count_verdicts(rows),
            "phishing_rate": fmean(row["predicted_label"] for row in rows),
        }
        for hour, rows in group_rows(truth.inbox_verdicts["svm"], get_event_hour)
    ]
    assert_same_rows(streams.stream_hourly_verdicts(spark, data_dir), expected)
