"""Fitted feature extractor state, used to encode batches of e-mails as sparse rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from lureline.functions.batches import apply_in_slices
from lureline.functions.sparse import ScaledRows, SparseRows
from lureline.functions.terms import FIELD_COLUMNS, TermList, Tokens, tokenise_texts

SIGNAL_BLOCK = "hand_crafted"


@dataclass(frozen=True, eq=False)
class Vocabulary(TermList):
    """The terms of one field, with the inverse document frequency of each."""

    idf: np.ndarray

    def weigh(
        self, tokens: Tokens
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, term index, term frequency and TF-IDF weight of each row's in-vocabulary terms.

        Weights use sublinear (logarithmic) TF scaling and are L2-normalised per row.
        """
        rows, term_idx, tf = self.find(tokens)
        return (
            rows,
            term_idx,
            tf,
            _l2_normalise(rows, (1 + np.log(tf)) * self.idf[term_idx]),
        )


@dataclass(frozen=True, eq=False)
class FeatureSpace:
    """The columns of the feature matrix: body terms, subject terms, then the scaled signals.

    Columns are indexed from 0 in that order. ``stored_idx`` maps each column to its ``idx`` in the
    model tables, which may use different indices.
    """

    vocabularies: Mapping[str, Vocabulary]
    scales: np.ndarray
    stored_idx: np.ndarray

    @classmethod
    def of(
        cls, vocabularies: Mapping[str, Vocabulary], scales: Iterable[float]
    ) -> FeatureSpace:
        """Create a feature space whose stored indices equal its column indices."""
        scales = np.fromiter(scales, np.float64)
        return cls(
            vocabularies,
            scales,
            np.arange(sum(map(len, vocabularies.values())) + len(scales)),
        )

    @property
    def width(self) -> int:
        """The number of columns."""
        return len(self.stored_idx)

    @property
    def blocks(self) -> dict[str, range]:
        """The column index ranges of the 'body', 'subject' and 'hand_crafted' blocks."""
        n_body = len(self.vocabularies["body"])
        n_terms = self.width - len(self.scales)
        return {
            "body": range(n_body),
            "subject": range(n_body, n_terms),
            SIGNAL_BLOCK: range(n_terms, self.width),
        }

    def encode(
        self, tokens: Mapping[str, Tokens], signals: np.ndarray
    ) -> pa.StructArray:
        """Encode each row's per-field tokens and unscaled signals as a sparse feature vector."""
        blocks, entries = self.blocks, []
        for field in FIELD_COLUMNS:
            rows, cols, _, weights = self.vocabularies[field].weigh(tokens[field])
            entries.append((rows, cols + blocks[field].start, weights))
        rows, cols = np.nonzero(signals)
        entries.append(
            (
                rows,
                cols + blocks[SIGNAL_BLOCK].start,
                signals[rows, cols] / self.scales[cols],
            )
        )
        return _to_sparse_rows(entries, len(signals))

    def factors_in(self, union_space: FeatureSpace) -> np.ndarray:
        """Return this space's IDF or inverse scale for each column of a ``build_unweighted_union`` result.

        Terms missing from this space get 0.
        """
        factors = []
        for field in FIELD_COLUMNS:
            vocabulary = self.vocabularies[field]
            term_idx = pc.index_in(
                union_space.vocabularies[field].terms, vocabulary.terms
            ).fill_null(len(vocabulary))
            factors.append(np.append(vocabulary.idf, 0)[term_idx.to_numpy()])
        return np.concatenate([*factors, 1 / self.scales])


@dataclass(frozen=True, eq=False)
class FeatureWeightings:
    """Per-space weightings for rows encoded in a ``build_unweighted_union`` space, using its column indices."""

    block_edges: Sequence[int]
    feature_factors: Sequence[np.ndarray]

    @classmethod
    def of(
        cls, spaces: Sequence[FeatureSpace], union_space: FeatureSpace
    ) -> FeatureWeightings:
        """Create one weighting per feature space, indexed from 0."""
        edges = [union_space.blocks[field].stop for field in FIELD_COLUMNS]
        return cls(edges, [space.factors_in(union_space) for space in spaces])

    def reweigh(self, row_blocks: SparseRows, space_idx: int) -> ScaledRows:
        """Apply one feature space's weighting to rows that were split at ``block_edges``."""
        factors = self.feature_factors[space_idx]
        squares = replace(
            row_blocks, values=np.square(row_blocks.values, dtype=np.float64)
        )
        norms = np.sqrt(squares.dot(factors**2)).reshape(-1, len(self.block_edges) + 1)
        # The last block holds the signals, which are not L2-normalised.
        norms[:, -1] = 1
        return ScaledRows(row_blocks, 1 / np.where(norms > 0, norms, 1), factors)


def build_unweighted_union(spaces: Sequence[FeatureSpace]) -> FeatureSpace:
    """Merge the spaces' vocabularies into one space without IDF or scaling, so e-mails are tokenised only once."""
    terms = {
        field: pa.concat_arrays([s.vocabularies[field].terms for s in spaces]).unique()
        for field in FIELD_COLUMNS
    }
    vocabularies = {
        field: Vocabulary(merged.sort(), np.ones(len(merged)))
        for field, merged in terms.items()
    }
    return FeatureSpace.of(vocabularies, np.ones_like(spaces[0].scales))


def _l2_normalise(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return weights / np.sqrt(np.bincount(rows, weights * weights))[rows]


def _to_sparse_rows(
    entries: Sequence[tuple[np.ndarray, np.ndarray, np.ndarray]], n_rows: int
) -> pa.StructArray:
    rows, idx, values = map(np.concatenate, zip(*entries))
    row_order = np.argsort(rows, kind="stable")
    offsets = pa.array(
        sum(
            np.searchsorted(row_idx, np.arange(n_rows + 1)) for row_idx, _, _ in entries
        ),
        pa.int32(),
    )
    list_arrays = [
        pa.ListArray.from_arrays(offsets, flat[row_order])
        for flat in (idx.astype(np.int32), values)
    ]
    return pa.StructArray.from_arrays(list_arrays, ["idx", "values"])


def count_vocabulary_matches(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Compute vocabulary coverage counts for a text column.

    The struct holds the total term occurrences (``n_terms``), the in-vocabulary occurrences (``n_known``)
    and the number of distinct in-vocabulary terms (``n_hits``).
    """

    def count_matches(texts: pa.Array) -> pa.Array:
        tokens = tokenise_texts(texts)
        rows, _, tf = vocabulary.find(tokens)
        n_terms = np.maximum(2 * np.bincount(tokens.rows, minlength=len(texts)) - 1, 0)
        counts = [
            n_terms,
            np.bincount(rows, tf, len(texts)),
            np.bincount(rows, minlength=len(texts)),
        ]
        return pa.StructArray.from_arrays(
            [c.astype(np.int32) for c in counts], ["n_terms", "n_known", "n_hits"]
        )

    return arrow_udf(
        apply_in_slices(count_matches),
        "struct<n_terms: int, n_known: int, n_hits: int>",
    )(text)
