"""Test quality metrics against a Python reference, and each rule on a text that violates only that rule."""

import random
from collections import Counter

import pytest

from lureline.llm import queries
from lureline.llm.quality import QualityRule, apply_quality_rules
from tests.llm.support import (
    create_documents_df,
    get_executed_plan,
    make_document_rows,
    make_edge_case_documents,
    generate_words,
    read_sample_rows,
    uses_python,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, select_columns, collect_as_dicts

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def base_counts(row):
    text = (row["text"] or "").encode()
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    counts = (
        len(words),
        len(b"".join(words).decode()),
        sum(map(text.count, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return dict(
        zip(
            BASE_COLUMNS,
            (
                row["doc_id"],
                *counts,
                n_repeat_words,
                len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
            ),
        )
    )


def generate_repetitive_documents():
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "é\n", "\n", "#<\x0b", "a b ", " \r\n"]
    return make_document_rows(
        "".join(rng.choices(fragments, k=length)) for length in range(150)
    )


@pytest.mark.parametrize(
    "rows",
    [generate_repetitive_documents(), make_edge_case_documents(), []],
    ids=["repetitive", "odd", "empty"],
)
def test_counts_match_python_reference(spark, rows):
    result = apply_quality_rules(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_same_rows(result.select(*BASE_COLUMNS), map(base_counts, rows))
    assert result.filter("counts != 'extra' OR (base_failed AND kept)").isEmpty()


def test_each_rule_flags_only_its_own_violation(spark):
    words = generate_words("clean", 120)
    lines = [" ".join(words[start : start + 6]) for start in range(0, 120, 6)]
    texts_by_rule = {
        None: "\n".join(lines),
        "too_short": " ".join(["the", *words[:18]]),
        "repeated_phrases": " ".join(words[:40] * 2),
        "word_length": " ".join(word * 4 if len(word) > 3 else word for word in words),
        "symbols": " #tag ".join(lines),
        "words_without_letters": " 1 22 333 ".join(lines),
        "few_stop_words": " ".join(word for word in words if len(word) > 3),
        "repeated_lines": "\nMenu\nMenu\n".join(lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "cut_off_lines": "...\n".join(lines),
    }
    result = (
        apply_quality_rules(
            create_documents_df(spark, make_document_rows(texts_by_rule.values()))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.failed_rules, row.kept) for row in result] == [
        ([name] if name else [], not name) for name in texts_by_rule
    ]


def test_custom_rule_bounds_are_inclusive(spark):
    words = generate_words("bounds", 20)
    docs = create_documents_df(
        spark,
        make_document_rows(
            " ".join(words) + "#" * n_symbols for n_symbols in (1, 2, 3, 4)
        ),
    )
    result = apply_quality_rules(
        docs,
        [QualityRule("symbols", "n_symbols", per="n_words", at_least=10, at_most=15)],
    )
    assert [row.kept for row in result.orderBy("doc_id").collect()] == [
        False,
        True,
        True,
        False,
    ]


def test_filtering_on_kept_does_not_recompute_counts(spark, sample_dir):
    filtered_df = (
        apply_quality_rules(queries.load(spark, sample_dir, "documents"))
        .filter("kept")
        .select("doc_id")
    )
    assert (
        filtered_df._jdf.queryExecution().optimizedPlan().toString().count("split(")
        == 1
    )


def test_sample_verdicts_match_labels_without_udfs_or_shuffles(spark, sample_dir):
    result = queries.quality_verdicts(spark, sample_dir)
    assert not uses_python(result) and "Exchange" not in get_executed_plan(result)
    verdicts = {row["doc_id"]: row for row in collect_as_dicts(result)}
    assert_same_rows(
        select_columns(verdicts.values(), *BASE_COLUMNS),
        map(base_counts, read_sample_rows(sample_dir, "documents")),
    )
    base_passed_labels = [
        label
        for label in read_sample_rows(sample_dir, "labels")
        if not verdicts[label["doc_id"]]["base_failed"]
    ]
    assert sum(
        verdicts[label["doc_id"]]["kept"] == label["quality"]
        for label in base_passed_labels
    ) > 0.98 * len(base_passed_labels)
