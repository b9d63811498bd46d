"""Tests for the bounded-memory, per-partition frequent terms sketch."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lureline.functions.terms import tokenise_texts
from lureline.operators.frequent_terms import _FrequentTermsSketch
from tests import brute_force


def test_counting_bigrams_does_not_materialise_strings():
    words = np.random.default_rng(0).choice(
        [f"{'long' * 50}{n}" for n in range(300)], 20_000
    )
    tokens = tokenise_texts(pa.array([" ".join(words)]))
    sketch = _FrequentTermsSketch(100_000, 0)
    bytes_before = pa.total_allocated_bytes()
    sketch.add(tokens)
    assert pa.total_allocated_bytes() - bytes_before < 1 << 20


@pytest.mark.parametrize(("resolution", "at_least"), [(40, 0), (40, 60), (100_000, 0)])
def test_estimated_counts_are_within_error_bound(resolution, at_least):
    rng, sketch, counts = (
        np.random.default_rng(1),
        _FrequentTermsSketch(resolution, at_least),
        Counter(),
    )
    for _ in range(30):
        texts = [" ".join(f"w{n}" for n in rng.zipf(1.3, 12)) for _ in range(10)]
        sketch.add(tokenise_texts(pa.array(texts)))
        counts = sum(map(brute_force.terms, texts), counts)
    terms, bounds = sketch.worth_sending()
    estimates = dict(zip(terms.to_pylist(), bounds, strict=True))
    error_bound = estimates.pop(None)
    assert (
        error_bound <= counts.total() // resolution
        and len(estimates) >= at_least
        and estimates.keys() <= counts.keys()
    )
    assert all(
        0 <= count - estimates.get(term, 0) <= error_bound
        for term, count in counts.items()
    )
