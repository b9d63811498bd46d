"""Compare variants of the logistic model by their held-out area under the ROC curve.

Each experiment takes stored e-mails with ``row_id``, ``label`` and the extractor's inputs, and fits
its variants in shared passes over the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import reduce
from itertools import islice, product
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    lower,
    posexplode_outer,
    when,
)

from lureline.functions.feature_space import (
    FeatureSpace,
    FeatureWeightings,
    build_unweighted_union,
)
from lureline.functions.sparse import SparseRows
from lureline.operators.extractor import (
    EXTRACTOR_INPUTS,
    FeatureExtractor,
    fit_feature_spaces,
    with_features,
)
from lureline.operators.metrics import exact_auc
from lureline.operators.models import linear_scores
from lureline.operators.sizing import create_small_dataframe
from lureline.operators.solver import Problem, solve
from lureline.operators.tokenized import TokenizedMail
from lureline.operators.training import (
    ALL_FOLDS,
    fit_space_and_folds,
    logistic_problem,
    require_class_counts,
    tokenize_train_mail,
)
from lureline.operators.training_set import Block, TrainingSet
from lureline.operators.vocabulary import DEFAULT_LIMITS, VocabularyLimits

DEFAULT_C_VALUES = (0.1, 1.0, 10.0)

# Held-out sources per batch. A batch shares one cached matrix and all passes over it and the e-mails.
_SOURCES_AT_ONCE = 8


def _fit_rankers(data: TrainingSet, problems: Sequence[Problem]) -> list[tuple]:
    """Fit coefficients and an intercept per problem. Only rankings are used, so individual weights need not converge."""
    solutions = solve(
        data, [replace(problem, tolerance=math.inf) for problem in problems]
    )
    return [(solution.coef, solution.intercept) for solution in solutions]


def _score_per_variant(space: FeatureSpace, rankers: Sequence[tuple]) -> Column:
    return posexplode_outer(linear_scores(space, rankers)["margins"]).alias(
        "variant", "score"
    )


def _score_cached(
    spark: SparkSession,
    data: TrainingSet,
    rankers: Sequence[tuple],
    groups: Sequence[int],
) -> DataFrame:
    """Score the cached rows of each variant's group with its coefficients; return ``label``, ``variant``, ``score``."""

    def score_block(block: Block) -> Iterator[tuple]:
        for variant, ((coef, _), group) in enumerate(zip(rankers, groups)):
            if group == block.group:
                yield block.label, variant, block.rows.dot(coef).tolist()

    schema = "label int, variant int, scores array<double>"
    scored = spark.createDataFrame(
        data.flat_map(score_block), schema, verifySchema=False
    )
    return scored.select("label", "variant", explode("scores").alias("score"))


def _auc_per_variant(scored: DataFrame) -> dict[int, float | None]:
    return dict(exact_auc(scored, ["variant"]).select("variant", "auc").collect())


def cross_validate(
    train: DataFrame, c_values: Sequence[float] = DEFAULT_C_VALUES
) -> DataFrame:
    """Return the held-out AUC per C value and fold; ``chosen`` marks the C value with the best mean AUC.

    The e-mails are encoded once, and each is scored only by the models that held out its fold.
    """
    c_values = sorted(map(float, c_values))
    variants = list(product(c_values, sorted(ALL_FOLDS)))
    with tokenize_train_mail(train) as tokenized:
        space, fold_col = fit_space_and_folds(tokenized)
        data = TrainingSet.of(with_features(tokenized, space, compact=True), fold_col)
    with data:
        require_class_counts(data, ALL_FOLDS, at_least=len(ALL_FOLDS))
        rankers = _fit_rankers(
            data,
            [
                logistic_problem(data, space.width, ALL_FOLDS - {f}, c)
                for c, f in variants
            ],
        )
        sizes = {fold: sum(data.class_sizes([fold])) for fold in ALL_FOLDS}
        auc_by_index = _auc_per_variant(
            _score_cached(train.sparkSession, data, rankers, [f for _, f in variants])
        )
    auc = {variant: auc_by_index[i] for i, variant in enumerate(variants)}
    mean_auc = {c: fmean(auc[c, fold] for fold in ALL_FOLDS) for c in c_values}
    best_c = max(c_values, key=mean_auc.get)
    return create_small_dataframe(
        train.sparkSession,
        [
            (
                c,
                f,
                sum(sizes.values()) - sizes[f],
                sizes[f],
                auc[c, f],
                mean_auc[c],
                c == best_c,
            )
            for c, f in variants
        ],
        "c_value double, fold int, n_fit bigint, n_held_out bigint, auc double, mean_auc double, chosen boolean",
    )


def ablate_blocks(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return the test AUC of a model trained on each feature block alone, and of one trained on all blocks."""
    with tokenize_train_mail(train) as tokenized:
        space = FeatureExtractor().fit(tokenized).space
        data = TrainingSet.of(with_features(tokenized, space, compact=True))
    blocks = {**space.blocks, "all": range(space.width)}
    with data:
        base_problem = logistic_problem(data, space.width)
        rankers = _fit_rankers(
            data,
            [replace(base_problem, columns=columns) for columns in blocks.values()],
        )
        n_train = sum(data.class_sizes(base_problem.groups))
    auc = _auc_per_variant(test.select("label", _score_per_variant(space, rankers)))
    n_test = test.count()
    return create_small_dataframe(
        train.sparkSession,
        [
            (name, len(columns), n_train, n_test, auc.get(i))
            for i, (name, columns) in enumerate(blocks.items())
        ],
        "block string, n_features int, n_train bigint, n_test bigint, auc double",
    )


def hold_out_sources(
    emails: DataFrame, limits: VocabularyLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the AUC for each source with test e-mails, using an extractor and model fitted on all other sources."""
    emails = emails.withColumn("source", lower("dataset_name"))
    train = emails.filter("split = 'train'")
    test = emails.filter("split = 'test' AND source IS NOT NULL")
    source_counts = test.groupBy("source").count().toLocalIterator()
    rows = []
    with TokenizedMail(train.select("source", "label", *EXTRACTOR_INPUTS)) as tokenized:
        while n_test := dict(islice(source_counts, _SOURCES_AT_ONCE)):
            filters = [col("source").eqNullSafe(source) for source in n_test]
            spaces = fit_feature_spaces(
                tokenized, [~condition for condition in filters], limits
            )
            holdout_idx = coalesce(
                *(when(condition, i) for i, condition in enumerate(filters)),
                lit(len(filters)),
            )
            for source, space, (n_train, auc) in zip(
                n_test, spaces, _evaluate_holdouts(tokenized, test, holdout_idx, spaces)
            ):
                rows.append((source, n_train, n_test[source], space.width, auc))
    return create_small_dataframe(
        emails.sparkSession,
        rows,
        "source string, n_train long, n_test long, n_features int, auc double",
    )


def _evaluate_holdouts(
    train: TokenizedMail,
    test: DataFrame,
    holdout_idx: Column,
    spaces: Sequence[FeatureSpace],
) -> list[tuple[int, float | None]]:
    """Return the training set size and AUC per feature space, reweighting term counts instead of recounting.

    ``holdout_idx`` is the index of the space that holds out an e-mail's source, or ``len(spaces)`` if none does.
    """
    union = build_unweighted_union(spaces)
    weightings = FeatureWeightings.of(spaces, union)
    train_groups = [frozenset(range(len(spaces) + 1)) - {i} for i in range(len(spaces))]
    with TrainingSet.of(
        with_features(train, union, compact=True), holdout_idx, weightings=weightings
    ) as data:
        class_sizes = [data.class_sizes(groups) for groups in train_groups]
        trainable = [i for i, sizes in enumerate(class_sizes) if min(sizes)]
        problems = [
            replace(logistic_problem(data, union.width, train_groups[i]), weighting=i)
            for i in trainable
        ]
        coefs = {
            i: coef for i, (coef, _) in zip(trainable, _fit_rankers(data, problems))
        }

    @arrow_udf("double")
    def score(features: pa.Array, variants: pa.Array) -> pa.Array:
        scores = np.zeros(len(features))
        for i, coef in coefs.items():
            variant_mask = variants.to_numpy() == i
            blocks = SparseRows.from_arrow(features.filter(variant_mask)).cut(
                weightings.block_edges
            )
            scores[variant_mask] = weightings.reweigh(blocks, i).dot(coef)
        return pa.array(scores)

    encoded = with_features(
        test.withColumn("variant", holdout_idx).filter(col("variant").isin(trainable)),
        union,
    )
    auc = _auc_per_variant(
        encoded.select("variant", "label", score("features", "variant").alias("score"))
    )
    return [(sum(sizes), auc.get(i)) for i, sizes in enumerate(class_sizes)]
