"""Tests that the tokenisation and term lookup fast paths reduce work without changing results."""

import pyarrow as pa

from lureline.functions import terms
from tests import brute_force


def test_only_non_ascii_fragments_are_normalised_in_python(monkeypatch):
    fold_calls, original_fold = [], terms._fold
    monkeypatch.setattr(
        terms,
        "_fold",
        lambda fragment: fold_calls.append(fragment) or original_fold(fragment),
    )
    tokens = terms.tokenise_texts(pa.array(["Pay, pay! (PAY) café", "café."]))
    assert tokens.words.take(tokens.ids).to_pylist() == [
        "pay",
        "pay",
        "pay",
        "cafe",
        "cafe",
    ]
    assert list(map(str, fold_calls)) == ["café"]


def test_separators_preserve_final_sigma_context_and_text_boundaries():
    # Synthetic test inputs.
    texts = [
        "ΟΔΟΣ.ΑΒ ΟΔΟΣ. ΑΒ'Σ1",
        None,
        "ab",
        "cd",
        "",
        "a",
        "é",
        "x™ ½ é\0ab\xa0cd",
        "İ_",
    ]
    tokens = terms.tokenise_texts(pa.array(["left out", *texts])[1:])
    expected = [
        (row, token)
        for row, text in enumerate(texts)
        for token in brute_force.tokenize(text)
    ]
    assert (
        list(zip(tokens.rows, tokens.words.take(tokens.ids).to_pylist(), strict=True))
        == expected
    )


def test_only_candidate_bigrams_are_looked_up(monkeypatch):
    tokens = terms.tokenise_texts(
        pa.array(["pay other " * 1_000 + "act now act", "now pay"])
    )
    lookup_sizes, index_in = [], terms.pc.index_in
    monkeypatch.setattr(
        terms.pc,
        "index_in",
        lambda keys, value_set: lookup_sizes.append(len(keys))
        or index_in(keys, value_set),
    )
    matches = terms.TermList(pa.array(["act now", "pay", "now pay", "absent"])).find(
        tokens
    )
    assert list(zip(*matches)) == [(0, 0, 1), (0, 1, 1_000), (1, 1, 1), (1, 2, 1)]
    assert max(lookup_sizes) < 10
