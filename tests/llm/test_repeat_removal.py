"""Test suffix array and suffix tree deduplication against a brute-force sliding-window reference."""

import random
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lureline.llm import queries, repeated_keys, staging, suffix_array
from lureline.llm.suffix_array import multikey_quicksort, remove_repeated_bytes
from lureline.llm.suffix_trees import iter_internal_nodes, remove_repeated_passages
from tests.llm.support import (
    create_documents_df,
    identity,
    make_document_rows,
    make_edge_case_documents,
    generate_words,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def brute_force_remove_repeats(rows, tokenise, window, within_document):
    """Return (doc_id, tokens, retained tokens, removed spans) for each row."""
    seen_ngrams, results = set(), {}
    for key, row in sorted({identity(row): row for row in rows}.items()):
        tokens = tokenise((row["text"] or "").encode())
        removal_mask, doc_ngrams = [False] * len(tokens), set()
        for start in range(len(tokens) - window + 1):
            ngram = tokens[start : start + window]
            if ngram in seen_ngrams or (within_document and ngram in doc_ngrams):
                removal_mask[start : start + window] = [True] * window
            doc_ngrams.add(ngram)
        seen_ngrams |= doc_ngrams
        removed_runs = (
            list(positions)
            for is_removed, positions in groupby(
                range(len(tokens)), removal_mask.__getitem__
            )
            if is_removed
        )
        spans = [
            {"start": positions[0], "stop": positions[-1] + 1}
            for positions in removed_runs
        ]
        results[key] = (
            row["doc_id"],
            tokens,
            [
                token
                for token, is_removed in zip(tokens, removal_mask)
                if not is_removed
            ],
            spans,
        )
    return [results[identity(row)] for row in rows]


def expected_bytes(rows, window=100):
    return [
        {
            "doc_id": doc_id,
            "n_bytes": len(tokens),
            "n_removed": len(tokens) - len(retained_tokens),
            "spans": spans,
        }
        | {"kept": bytes(retained_tokens)}
        for doc_id, tokens, retained_tokens, spans in brute_force_remove_repeats(
            rows, bytes, window, within_document=True
        )
    ]


def expected_words(rows, window=50):
    results = brute_force_remove_repeats(
        rows, lambda text: tuple(text.split()), window, within_document=False
    )
    return [
        {
            "doc_id": doc_id,
            "n_words": len(tokens),
            "n_removed": len(tokens) - len(retained_tokens),
            "spans": spans,
        }
        | {"text": b" ".join(retained_tokens).decode()}
        for doc_id, tokens, retained_tokens, spans in results
    ]


def generate_overlapping_texts(seed, count):
    """Generate documents from random slices of a few source texts, so repeats start and end at arbitrary offsets."""
    rng = random.Random(seed)
    sources = [generate_words(f"{seed} {n}", 120) for n in range(3)] + [
        ["la", "di"] * 40,
        rng.choices("ab", k=120),
    ]

    def sample_segment():
        start = rng.randrange(80)
        return rng.choice(sources)[start : start + rng.randrange(70)] + generate_words(
            rng.random(), rng.randrange(3)
        )

    return make_document_rows(
        " ".join(sum((sample_segment() for _ in range(rng.randrange(4))), []))
        for _ in range(count)
    )


def generate_texts_with_shared_passage():
    """Generate documents that share one passage, each with different surrounding words."""
    passage = generate_words("common", 60)
    return make_document_rows(
        " ".join(
            generate_words(n, n % 40)
            + passage[n % 7 :]
            + generate_words(-n - 0.5, n % 30)
        )
        for n in range(400)
    )


@pytest.mark.parametrize(
    ("window", "bucket"), [(100, 100_000), (100, 40), (23, 300), (2, 5000)]
)
def test_byte_removal_matches_brute_force(spark, window, bucket):
    rows = generate_overlapping_texts(window, 150)
    result = remove_repeated_bytes(
        create_documents_df(spark, rows), window, bucket_suffixes=bucket
    )
    assert_same_rows(result.drop("text"), expected_bytes(rows, window))


@pytest.mark.parametrize(
    ("window", "group"), [(50, 15_000), (12, 15_000), (12, 40), (1, 500)]
)
def test_passage_removal_matches_brute_force(spark, window, group):
    rows = generate_overlapping_texts(window, 150)
    result = remove_repeated_passages(
        create_documents_df(spark, rows), window, group_suffixes=group
    )
    assert_same_rows(result, expected_words(rows, window))


def test_removes_common_passage_spanning_multiple_suffix_ranges(spark):
    result = remove_repeated_bytes(
        create_documents_df(spark, generate_texts_with_shared_passage()),
        bucket_suffixes=150,
    )
    assert_same_rows(
        result.drop("text"), expected_bytes(generate_texts_with_shared_passage())
    )


def test_removes_common_passage_exceeding_group_size(spark):
    assert_same_rows(
        remove_repeated_passages(
            create_documents_df(spark, generate_texts_with_shared_passage()),
            group_suffixes=100,
        ),
        expected_words(generate_texts_with_shared_passage()),
    )


def test_buckets_emit_frequent_keys_early(spark, monkeypatch):
    monkeypatch.setattr(repeated_keys, "_KEYS_PER_BUCKET", 20)
    monkeypatch.setattr(repeated_keys, "partitions_for", lambda *_: 2)
    rows = generate_overlapping_texts("held", 200)
    assert_same_rows(
        remove_repeated_bytes(create_documents_df(spark, rows).repartition(12)).drop(
            "text"
        ),
        expected_bytes(rows),
    )


def test_task_processes_multiple_buckets_sequentially(spark, monkeypatch):
    monkeypatch.setattr(staging, "MAX_TASKS", 3)
    monkeypatch.setattr(suffix_array, "MAX_TASKS", 3)
    docs = create_documents_df(spark, generate_texts_with_shared_passage())
    assert_same_rows(
        remove_repeated_bytes(docs, bucket_suffixes=150).drop("text"),
        expected_bytes(generate_texts_with_shared_passage()),
    )
    assert_same_rows(
        remove_repeated_passages(docs, group_suffixes=100),
        expected_words(generate_texts_with_shared_passage()),
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_extra_columns(spark, rows):
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    assert_same_rows(remove_repeated_bytes(docs).drop("text"), expected_bytes(rows))
    assert_same_rows(remove_repeated_passages(docs), expected_words(rows))


def test_splitting_multibyte_character_yields_valid_utf8(spark):
    result = remove_repeated_bytes(
        create_documents_df(spark, make_document_rows(["abcdé", "abcdè!"])), 5
    )
    assert {row.doc_id: row.text for row in result.collect()} == {0: "abcdé", 1: "�!"}


def test_byte_removal_digests_on_sample_data(spark, sample_dir):
    expected = expected_bytes(read_sample_rows(sample_dir, "documents"))
    for row in expected:
        row |= {
            "n_spans": len(row.pop("spans")),
            "kept_sha256": sha256(row.pop("kept")).hexdigest(),
        }
    assert_same_rows(queries.repeated_byte_removal(spark, sample_dir), expected)


def test_passage_removal_digests_on_sample_data(spark, sample_dir):
    expected = expected_words(read_sample_rows(sample_dir, "documents"))
    for row in expected:
        del row["spans"]
        row["kept_sha256"] = sha256(row.pop("text").encode()).hexdigest()
    assert_same_rows(queries.repeated_passage_removal(spark, sample_dir), expected)


@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=20, max_size=120),
    st.integers(1, 20),
)
def test_multikey_quicksort_is_a_stable_sort(values, width):
    text = bytes(values)
    starts = np.arange(len(values) - width + 1)
    order, is_repeat = multikey_quicksort(
        np.frombuffer(text, np.uint8), starts, width, np.array([len(starts)])
    )
    assert list(order) == sorted(starts, key=lambda start: text[start : start + width])
    strings = [text[start : start + width] for start in order]
    assert list(is_repeat) == [
        string == previous for string, previous in zip(strings, [None, *strings])
    ]


def test_suffix_tree_internal_nodes_are_right_maximal_repeats():
    text = "mississippi"
    starts = np.arange(len(text))
    levels = iter_internal_nodes(
        np.frombuffer(text.encode(), np.uint8),
        starts,
        len(text) - starts,
        np.array([len(text)]),
    )
    labels = {
        text[leaf : leaf + level.depth] for level in levels for leaf in level.leaves
    }
    assert labels == {"", "i", "issi", "p", "s", "si", "ssi"}
