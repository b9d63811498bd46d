"""Tests for fitting leave-one-source-out models from a shared matrix of unweighted counts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lureline.functions.feature_space import (
    FeatureSpace,
    Vocabulary,
    FeatureWeightings,
    build_unweighted_union,
)
from lureline.functions.sparse import SparseRows
from lureline.functions.terms import tokenise_texts
from lureline.operators import experiments
from lureline.operators.solver import solve
from lureline.plans import training
from tests.support import assert_same_rows, make_email, collect_as_dicts, write_table


def make_feature_space(body_idf, subject_idf, scales):
    idf_by_field = {"body": body_idf, "subject": subject_idf}
    vocabularies = {
        field: Vocabulary(
            pa.array(list(idf), pa.string()), np.array(list(idf.values()))
        )
        for field, idf in idf_by_field.items()
    }
    return FeatureSpace.of(vocabularies, scales)


def test_reweighted_counts_match_direct_encoding_in_each_feature_space():
    spaces = [
        make_feature_space({"aa": 1.5, "bb": 2.0}, {"re": 3.0}, [2, 5]),
        make_feature_space({"bb": 1.2, "cc": 4.0}, {}, [1, 8]),
    ]
    texts = {
        "body": ["aa aa bb cc", "", "cc", "bb aa"],
        "subject": ["re", None, "re re", ""],
    }
    tokens = {
        field: tokenise_texts(pa.array(values)) for field, values in texts.items()
    }
    signals = np.array([[1.0, 0], [0, 0], [3, 4], [0, 2]])
    row_weights = np.array([1.0, 2, -3, 4])
    union = build_unweighted_union(spaces)
    weightings = FeatureWeightings.of(spaces, union)
    coef = np.arange(1.0, union.width + 1)
    blocks = SparseRows.from_arrow(union.encode(tokens, signals)).cut(
        weightings.block_edges
    )
    for n, space in enumerate(spaces):
        direct = SparseRows.from_arrow(space.encode(tokens, signals))
        reweighted = weightings.reweigh(blocks, n)
        feature_mask = weightings.feature_factors[n] > 0
        assert reweighted.dot(coef) == pytest.approx(direct.dot(coef[feature_mask]))
        for squared in (False, True):
            sums = reweighted.feature_sums(row_weights, union.width, squared)
            assert sums[feature_mask] == pytest.approx(
                direct.feature_sums(row_weights, space.width, squared)
            )
            assert not sums[~feature_mask].any()


def test_source_models_are_batched_and_match_individual_fits(
    spark, tmp_path, monkeypatch
):
    rng, batch_sizes = random.Random(3), []
    texts = [
        " ".join(f"w{rng.randrange(12) + 2 * (n % 2) + n % 3}" for _ in range(8))
        for n in range(150)
    ]
    splits = ["train"] * 100 + ["test"] * 50
    rows = [
        make_email(
            n,
            texts[n],
            label=n % 2,
            dataset_name=("a", "b", None)[n % 3],
            split=splits[n],
        )
        for n in range(150)
    ]
    write_table(tmp_path, "raw_emails", rows)

    def solve_spy(data, problems):
        batch_sizes.append(len(problems))
        return solve(data, problems)

    monkeypatch.setattr(experiments, "solve", solve_spy)
    batched_results = collect_as_dicts(training.leave_one_source_out(spark, tmp_path))
    assert batch_sizes == [2]
    monkeypatch.setattr(experiments, "_SOURCES_AT_ONCE", 1)
    assert_same_rows(training.leave_one_source_out(spark, tmp_path), batched_results)
