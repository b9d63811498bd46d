"""Test the string kernel against its definition and the classifier on held-out data. The insults are test data."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lureline.llm import queries, toxicity
from lureline.llm.sentences import Sentences
from lureline.llm.string_kernel import DECAY, MAX_GAP, LandmarkIndex
from lureline.llm.toxicity import fit_toxicity, score_toxicity
from lureline.llm.toxicity_model import BIAS, fit_squared_hinge_svm
from tests.llm.support import (
    create_documents_df,
    make_document_rows,
    make_edge_case_documents,
    generate_words,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_as_dicts

INSULTS = ["idiot", "moron", "stupid", "worthless"]


def labels(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Train a toxicity model on labelled sentences, every fifth of which contains an insult."""
    rng = random.Random(0)
    sentences = [generate_words(n, 9) for n in range(600)]
    for words in sentences[::5]:
        words.insert(rng.randrange(9), rng.choice(INSULTS))
    docs = create_documents_df(
        spark, make_document_rows(" ".join(words) + "." for words in sentences)
    )
    return fit_toxicity(docs, labels(spark, ((n, int(n % 5 == 0)) for n in range(600))))


def compute_reference_kernel(a, b):
    def embed(word):
        padded, weights = f"^{word}$", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            if k - i - 2 <= MAX_GAP:
                weights[padded[i], padded[j], padded[k]] += DECAY ** (k - i + 1)
        return weights

    x, y = embed(a), embed(b)
    return (
        sum(x[u] * y[u] for u in x) / math.hypot(*x.values()) / math.hypot(*y.values())
    ) ** 4


@settings(deadline=None)
@given(st.lists(st.text("abcé語", min_size=1, max_size=12), min_size=2, max_size=6))
def test_kernel_matches_its_definition(words):
    actual = LandmarkIndex(pa.array(words[1:])).kernel(pa.array(words))
    assert actual == pytest.approx(
        np.array([[compute_reference_kernel(a, b) for b in words[1:]] for a in words]),
        abs=1e-5,
    )


def test_nystrom_vectors_reproduce_landmark_gram_matrix():
    landmarks = LandmarkIndex(pa.array([*INSULTS, "idiots", "morons"]))
    gram = landmarks.kernel(landmarks.words)
    vectors = gram @ landmarks.nystrom_map()
    assert vectors @ vectors.T == pytest.approx(gram, abs=1e-5)


def test_svm_converges_to_zero_gradient():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 6))
    targets = np.sign(features[:, 0] + rng.normal(size=300) / 2)
    weights = fit_squared_hinge_svm(features, targets, 2.0)
    hinge_losses = np.maximum(1 - targets * (features @ weights + BIAS), 0)
    assert weights == pytest.approx(4 * (targets * hinge_losses) @ features, abs=1e-6)


def test_sentences_are_normalised_and_never_span_documents():
    sentences = Sentences.of(pa.array(["One, TWO. thr-ee\nfour", None, "five " * 41]))
    assert (sentences.lengths.tolist(), sentences.row.tolist()) == (
        [2, 1, 1, 40, 1],
        [0, 0, 0, 2, 2],
    )
    assert sentences.vocabulary.take(sentences.words[:5]).to_pylist() == [
        "one",
        "two",
        "three",
        "four",
        "five",
    ]


def test_flags_obfuscated_insults_but_not_clean_texts(spark, model):
    obfuscated_insults = [
        "IDIOT",
        "i.d.i.o.t",
        "m o r o n",
        "stu-pid",
        "stuxpid",
        "wortxhleyss",
    ]
    toxic_texts = [f"You are {word} today." for word in obfuscated_insults]
    toxic_texts.append(" ".join(generate_words("long", 20_000)) + ". Stupid idiot.")
    clean_texts = [
        " ".join(generate_words(f"clean {n}", 10 * n)) for n in range(1, 40)
    ] + [" ".join(generate_words("long", 20_000))]
    scored = (
        score_toxicity(
            create_documents_df(spark, make_document_rows(toxic_texts + clean_texts)),
            model,
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.predicted for row in scored] == [1] * len(toxic_texts) + [0] * len(
        clean_texts
    )


def test_handles_edge_case_rows_and_extra_columns(spark, model):
    scored = collect_as_dicts(
        score_toxicity(
            with_conflicting_columns(
                create_documents_df(spark, make_edge_case_documents())
            ),
            model,
        )
    )
    assert len(scored) == len(make_edge_case_documents())
    assert all(
        0 <= row["score"] < 0.5 and row["predicted"] == 0 and row["margin"] == "extra"
        for row in scored
    )
    assert all(row["score"] == 0 for row in scored if not (row["text"] or "").strip())
    assert score_toxicity(create_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize(
    "pairs", [[], [(9, 1)], [(9, 0), (None, 1), (7, None), (99, 1)], [(8, 1), (-3, 0)]]
)
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, pairs):
    docs = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_documents())
    )
    assert {
        row.predicted
        for row in score_toxicity(
            docs, fit_toxicity(docs, labels(spark, pairs))
        ).collect()
    } == {0}


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity,
        "train",
        lambda texts, is_toxic: Counter(zip(texts.to_pylist(), is_toxic)),
    )
    docs = create_documents_df(
        spark, make_document_rows(["clean"] * 50 + ["toxic " * 10] * 50)
    )
    labels_df = labels(
        spark, [(n, n // 50) for n in range(100)] + [(n, 0) for n in range(100)]
    )
    sample = fit_toxicity(docs, labels_df, sample_rows=20, sample_bytes=200)
    assert sample == {("clean", False): 20, ("toxic " * 10, True): 3}


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    scored = {
        row["doc_id"]: row
        for row in collect_as_dicts(queries.toxicity_scores(spark, sample_dir))
    }
    assert scored.keys() == {
        row["doc_id"] for row in read_sample_rows(sample_dir, "documents")
    }
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored.items()
    )
    held_out = [
        label
        for label in read_sample_rows(sample_dir, "labels")
        if scored[label["doc_id"]]["held_out"]
    ]
    confusion_matrix = Counter(
        (label["toxic"], scored[label["doc_id"]]["predicted"]) for label in held_out
    )
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]
    )
