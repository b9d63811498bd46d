"""Fit the feature extractor on training data and transform e-mails into sparse feature vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, count, expr, lit, struct
from pyspark.sql.types import StructType

from lureline.functions.batches import split_batches, slice_by_text_size
from lureline.functions.feature_space import SIGNAL_BLOCK, FeatureSpace, Vocabulary
from lureline.functions.sparse import (
    COMPACT_FEATURES_TYPE,
    FEATURES_TYPE,
    compact_features,
)
from lureline.functions.terms import FIELD_COLUMNS, tokenise_texts
from lureline.operators.signals import SIGNALS, signal_array
from lureline.operators.tokenized import (
    SIGNAL_ARRAY_COLUMN,
    Mail,
    TokenizedMail,
    TokenSlice,
    map_tokens,
    as_dataframe,
)
from lureline.operators.vocabulary import (
    DEFAULT_LIMITS,
    VocabularyLimits,
    select_vocabulary_terms,
    vocabularies_from,
)

# Feature name prefix for the terms of each field.
TERM_PREFIXES = {"body": "body_", "subject": "subj_"}

# Input columns for fitting and transforming; see ``with_signals``.
EXTRACTOR_INPUTS = (*FIELD_COLUMNS.values(), *SIGNALS)


class NotFittedError(RuntimeError):
    """Raised when the extractor is used before its vocabularies and scales are fitted."""


class FeatureExtractor:
    """TF-IDF of body and subject, followed by the hand-crafted signals scaled to the same range.

    All parameters are learned in ``fit``, so transforming test or incoming e-mails causes no data leakage.
    Both steps require the ``EXTRACTOR_INPUTS`` columns.
    """

    def __init__(self, limits: VocabularyLimits = DEFAULT_LIMITS) -> None:
        self.limits = limits
        self._space: FeatureSpace | None = None

    @property
    def space(self) -> FeatureSpace:
        """The fitted vocabularies and scales."""
        if self._space is None:
            raise NotFittedError(
                "the extractor has no features yet; fit it on train mail first"
            )
        return self._space

    @property
    def feature_names(self) -> list[str]:
        """The column names of the feature matrix."""
        return feature_names(self.space)

    def fit(self, train: Mail) -> FeatureExtractor:
        """Learn vocabularies, IDF and scales. ``train`` is read more than once, so it should be stored or tokenised."""
        (self._space,) = fit_feature_spaces(train, [lit(True)], self.limits)
        return self

    def transform(self, emails: Mail, compact: bool = False) -> DataFrame:
        """Add the ``features`` column; see ``with_features``."""
        return with_features(emails, self.space, compact)

    def fit_transform(self, train: Mail, compact: bool = False) -> DataFrame:
        """Fit on ``train`` and return it with the ``features`` column."""
        return self.fit(train).transform(train, compact)


def fit_scales(
    emails: DataFrame, subsets: Sequence[Column]
) -> list[tuple[int, list[float]]]:
    """Return the e-mail count and the scaling divisor of each signal, per subset.

    The divisor is the maximum absolute value, or 1 for a signal that is always 0.
    """
    max_abs = expr(
        f"array({', '.join(f'max(abs(double({name})))' for name in SIGNALS)}) AS largest"
    )
    # This collects at most one row for each combination of subsets that an e-mail can belong to.
    stats = (
        emails.groupBy(struct(*subsets).alias("is_in"))
        .agg(count("*").alias("n"), max_abs)
        .collect()
    )
    results = []
    for subset_idx in range(len(subsets)):
        subset_stats = [row for row in stats if row.is_in[subset_idx]]
        scales = [
            max((row.largest[i] for row in subset_stats), default=0) or 1.0
            for i in range(len(SIGNALS))
        ]
        results.append((sum(row.n for row in subset_stats), scales))
    return results


def fit_feature_spaces(
    emails: Mail, subsets: Sequence[Column], limits: VocabularyLimits
) -> list[FeatureSpace]:
    """Fit an independent feature space on each subset of the e-mails, sharing passes over the data."""
    n_emails, scales = zip(*fit_scales(as_dataframe(emails), subsets))
    vocabularies = map(
        vocabularies_from, select_vocabulary_terms(emails, subsets, n_emails, limits)
    )
    return list(map(FeatureSpace.of, vocabularies, scales))


def map_features(
    space: FeatureSpace, func: Callable[[pa.StructArray], pa.Array], return_type: str
) -> Column:
    """Compute each e-mail's features and apply ``func`` to them in a single Arrow UDF."""
    n_signals = len(SIGNALS)

    def encode(
        bodies: pa.Array, subjects: pa.Array, signal_lists: pa.Array
    ) -> pa.Array:
        signals = signal_lists.flatten().to_numpy().reshape(-1, n_signals)
        results = []
        for rows in slice_by_text_size(bodies, subjects):
            tokens = {
                "body": tokenise_texts(bodies[rows]),
                "subject": tokenise_texts(subjects[rows]),
            }
            results.append(func(space.encode(tokens, signals[rows])))
        return pa.concat_arrays(results)

    # Mark the UDF as nondeterministic so Spark does not repeat feature extraction in a downstream filter.
    return arrow_udf(encode, return_type).asNondeterministic()(
        "text", "subject", signal_array()
    )


def with_features(
    emails: Mail, space: FeatureSpace, compact: bool = False
) -> DataFrame:
    """Add ``features``, the ascending ``idx`` and the ``values`` of the non-zero entries, without a shuffle.

    With ``compact``, both are packed as bytes in single precision, which is cheaper to load into a ``TrainingSet``.
    For a ``TokenizedMail``, the features replace the ``EXTRACTOR_INPUTS`` columns.
    """
    convert, return_type = (
        (compact_features, COMPACT_FEATURES_TYPE)
        if compact
        else (lambda x: x, FEATURES_TYPE)
    )
    if not isinstance(emails, TokenizedMail):
        return emails.withColumn("features", map_features(space, convert, return_type))

    def encode(slices: Iterator[TokenSlice]) -> Iterator[pa.RecordBatch]:
        for rows, tokens in slices:
            signals = (
                rows[SIGNAL_ARRAY_COLUMN]
                .combine_chunks()
                .flatten()
                .to_numpy()
                .reshape(-1, len(SIGNALS))
            )
            features = convert(space.encode(tokens, signals))
            yield from rows.drop_columns(SIGNAL_ARRAY_COLUMN).append_column(
                "features", features
            ).to_batches()

    passthrough_schema = as_dataframe(emails).drop(*SIGNALS).schema
    schema = StructType(
        [*passthrough_schema, *StructType.fromDDL(f"features {return_type}")]
    )
    return map_tokens(
        emails,
        FIELD_COLUMNS,
        [*passthrough_schema.names, SIGNAL_ARRAY_COLUMN],
        encode,
        schema,
    )


def get_feature_names(vocabularies: Mapping[str, Vocabulary]) -> list[tuple[str, str]]:
    """Return the block and name of every feature column for the given vocabularies."""
    terms = [
        (field, term)
        for field in FIELD_COLUMNS
        for term in vocabularies[field].terms.to_pylist()
    ]
    return [(field, TERM_PREFIXES[field] + term) for field, term in terms] + [
        (SIGNAL_BLOCK, name) for name in SIGNALS
    ]


def feature_names(space: FeatureSpace) -> list[str]:
    """Return the column names of a fitted feature space."""
    return [name for _, name in get_feature_names(space.vocabularies)]


def compute_tfidf_weights(
    emails: DataFrame, vocabularies: Mapping[str, Vocabulary]
) -> DataFrame:
    """Return TF-IDF in long format: one ``row_id, field, term, tf, weight`` row per vocabulary term in an e-mail."""

    def compute_batch_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, *FIELD_COLUMNS.values()):
            for field, vocabulary in vocabularies.items():
                rows, term_ids, tf, weights = vocabulary.weigh(
                    tokenise_texts(batch[FIELD_COLUMNS[field]])
                )
                yield pa.record_batch(
                    {
                        "row_id": batch["row_id"].take(rows),
                        "field": pa.repeat(field, len(rows)),
                        "term": vocabulary.terms.take(term_ids),
                        "tf": tf.astype(np.int32),
                        "weight": weights,
                    }
                )

    schema = "row_id bigint, field string, term string, tf int, weight double"
    return emails.select("row_id", *FIELD_COLUMNS.values()).mapInArrow(
        compute_batch_weights, schema
    )


def summarize_feature_matrix(matrix: DataFrame, space: FeatureSpace) -> DataFrame:
    """Count the rows, columns, non-zero values and empty rows of each block and of the whole matrix, per split."""
    blocks = {**space.blocks, "total": range(space.width)}
    cumulative_count_exprs = {
        boundary: f"size(filter(features.idx, i -> i < {boundary})) AS below_{boundary}"
        for boundary in (blocks["subject"].start, blocks["subject"].stop)
    }
    cumulative_count_exprs |= {
        0: "0 AS below_0",
        space.width: f"size(features.idx) AS below_{space.width}",
    }
    stack_args = ", ".join(
        f"'{name}', {len(block)}, below_{block.stop} - below_{block.start}"
        for name, block in blocks.items()
    )
    return (
        matrix.selectExpr("split", *cumulative_count_exprs.values())
        .selectExpr(
            "split", f"stack({len(blocks)}, {stack_args}) AS (block, width, filled)"
        )
        .groupBy("split", "block")
        .agg(
            expr("count(*) AS n_rows"),
            expr("max(width) AS width"),
            expr("sum(filled) AS n_nonzero"),
            expr("count_if(filled = 0) AS n_empty_rows"),
        )
    )
