"""Tokens, vocabularies and the feature matrix match the row-by-row reference implementation."""

import math
from collections import Counter

from lureline.plans import features
from tests import brute_force
from tests.support import assert_same_rows, read_rows, collect_as_dicts


def test_email_tokens(spark, data_dir):
    expected = [
        {
            "row_id": row["row_id"],
            "body_tokens": brute_force.tokenize(row["text"]),
            "subject_tokens": brute_force.tokenize(row["subject"]),
        }
        for row in read_rows(data_dir, "raw_emails")
    ]
    assert_same_rows(features.email_tokens(spark, data_dir), expected)


def test_term_counts(spark, data_dir, truth):
    collection_freq, doc_freq = brute_force.count_terms(truth.train)
    _, phishing_doc_freq = brute_force.count_terms(
        row for row in truth.train if row["label"] == 1
    )
    expected = [
        {
            "field": key[0],
            "term": key[1],
            "cf": collection_freq[key],
            "df": doc_freq[key],
            "df_phishing": phishing_doc_freq[key],
        }
        for key in collection_freq
    ]
    assert_same_rows(features.term_counts(spark, data_dir), expected)


def test_estimated_top_terms_are_within_error_bound(spark, data_dir, truth):
    collection_freq, _ = brute_force.count_terms(truth.train)
    result = collect_as_dicts(features.approx_top_terms(spark, data_dir))
    for field, max_terms in (("body", 10_000), ("subject", 2_000)):
        counts = {
            term: n
            for (term_field, term), n in collection_freq.items()
            if term_field == field
        }
        top_terms = sorted(
            (row for row in result if row["field"] == field),
            key=lambda r: (-r["cf_estimate"], r["term"]),
        )
        error_bound = math.ceil(sum(counts.values()) / 500_000)
        assert [row["rank_no"] for row in top_terms] == list(
            range(1, min(max_terms, len(counts)) + 1)
        )
        assert all(
            abs(row["cf_estimate"] - counts[row["term"]]) <= error_bound
            for row in top_terms
        )
        min_top_count = min(counts.pop(row["term"]) for row in top_terms)
        assert max(counts.values(), default=0) <= min_top_count + 2 * error_bound


def test_fit_vocabulary(spark, data_dir, truth):
    collection_freq, doc_freq = brute_force.count_terms(truth.train)
    expected, next_term_no = [], Counter()
    for (field, term), (_, idf) in truth.extractor.vocabulary.items():
        counts = {"cf": collection_freq[field, term], "df": doc_freq[field, term]}
        expected.append(
            {
                "field": field,
                "term": term,
                "term_no": next_term_no[field],
                **counts,
                "idf": idf,
            }
        )
        next_term_no[field] += 1
    assert_same_rows(features.fit_vocabulary(spark, data_dir), expected)


def test_feature_catalog(spark, data_dir, truth):
    expected = [
        {"idx": idx, "block": block, "feature": name}
        for idx, (block, name) in enumerate(
            zip(truth.extractor.blocks, truth.extractor.names)
        )
    ]
    assert_same_rows(features.feature_catalog(spark, data_dir), expected)


def test_tfidf_weights(spark, data_dir, truth):
    expected = [
        {
            "row_id": row["row_id"],
            "field": field,
            "term": term,
            "tf": tf,
            "weight": weight,
        }
        for row in truth.corpus
        for field in brute_force.FIELDS
        for term, (tf, weight) in truth.extractor.weights(row, field).items()
    ]
    assert_same_rows(features.tfidf_weights(spark, data_dir), expected)


def test_extract_feature_matrix(spark, data_dir, truth, caplog):
    caplog.set_level("INFO", "lureline")
    expected = [
        {
            "row_id": row["row_id"],
            "split": row["split"],
            "label": row["label"],
            "width": len(truth.extractor.names),
            "feature_idx": list(truth.features[row["row_id"]]),
            "feature_values": list(truth.features[row["row_id"]].values()),
        }
        for row in truth.corpus
    ]
    assert_same_rows(features.extract_feature_matrix(spark, data_dir), expected)
    assert "Feature matrix" in caplog.text and "text_urgency_kw" in caplog.text


def test_feature_matrix_shape(spark, data_dir, truth):
    blocks, expected = truth.extractor.blocks, []
    for split, emails in (("train", truth.train), ("test", truth.test)):
        for block in ("body", "subject", "hand_crafted", "total"):
            nonzero_counts = [
                sum(
                    block in ("total", blocks[idx])
                    for idx in truth.features[row["row_id"]]
                )
                for row in emails
            ]
            expected.append(
                {
                    "split": split,
                    "block": block,
                    "n_rows": len(emails),
                    "width": sum(
                        block in ("total", feature_block) for feature_block in blocks
                    ),
                    "n_nonzero": sum(nonzero_counts),
                    "n_empty_rows": nonzero_counts.count(0),
                }
            )
    assert_same_rows(features.feature_matrix_shape(spark, data_dir), expected)
