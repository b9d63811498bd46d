"""Find the most frequent terms without shuffling or storing counts for the long tail.

Each partition keeps a Misra-Gries sketch of bounded size. The sketches are mergeable and
their errors are additive (Agarwal et al., Mergeable Summaries, 2012), so a count is
underestimated by at most the field's total occurrences divided by ``resolution``.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, isnotnull

from lureline.functions.terms import TermList, Tokens, count_runs
from lureline.operators.ranking import top_k_per_group
from lureline.operators.tokenized import Mail, TokenSlice, map_tokens

DEFAULT_RESOLUTION = 500_000

# Each update rewrites the whole sketch, so candidate selection adds this many slices at a time.
_CANDIDATE_SLICES = 4

# A sketch packs each term into one integer. This many low bits hold the ID of its last word; the high bits
# hold the ID of the preceding word plus one, or zero for a unigram.
_WORD_BITS = 32
_WORD_MASK = (1 << _WORD_BITS) - 1


def select_top_terms(
    terms: DataFrame,
    group_cols: Sequence[str],
    count_col: str,
    sizes: Mapping[str, int],
) -> DataFrame:
    """Return the top ``sizes[field]`` terms per group and field, with ``rank_no`` by ``count_col`` and then by term."""
    ranked = top_k_per_group(
        terms,
        [*group_cols, "field"],
        [desc(count_col)],
        max(sizes.values()),
        tie_break="term",
    )
    return ranked.filter(
        " OR ".join(
            f"(field = '{field}' AND rank_no <= {size})"
            for field, size in sizes.items()
        )
    )


def estimate_top_terms(
    emails: DataFrame, sizes: Mapping[str, int], resolution: int = DEFAULT_RESOLUTION
) -> DataFrame:
    """Return up to ``sizes[field]`` approximate top terms per field, with ``cf_estimate`` and ``rank_no``."""
    estimates = (
        _merge_sketches(emails, sizes, resolution)
        .filter("term IS NOT NULL")
        .withColumn("cf_estimate", expr("greatest(n, 1)"))
    )
    return select_top_terms(estimates, [], "cf_estimate", sizes).select(
        "field", "rank_no", "term", "cf_estimate"
    )


def find_candidate_terms(
    emails: Mail, field: str, size: int, resolution: int = DEFAULT_RESOLUTION
) -> tuple[TermList, int]:
    """Return at most ``size`` frequent terms of a field, and an upper bound on the count of any other term."""
    merged = _merge_sketches(emails, {field: 0}, resolution, _CANDIDATE_SLICES)
    error_first_order = [isnotnull("term"), desc("n")]
    top = (
        top_k_per_group(
            merged, ["field"], error_first_order, size + 2, tie_break="term"
        )
        .toArrow()
        .sort_by("rank_no")
    )
    error = top[:1]
    candidates = top[1 : size + 1]
    top_excluded = top[size + 1 :]
    return TermList(candidates["term"].combine_chunks()), sum(
        error["n"].to_pylist() + top_excluded["n"].to_pylist()
    )


def _merge_sketches(
    emails: Mail,
    at_least: Mapping[str, int],
    resolution: int,
    slices_per_update: int = 1,
) -> DataFrame:
    """Return a lower-bound count ``n`` per ``field`` and ``term``. Each field's null term holds its error bound."""

    def sketch_partition(slices: Iterator[TokenSlice]) -> Iterator[pa.RecordBatch]:
        sketches = {
            field: _FrequentTermsSketch(resolution, n) for field, n in at_least.items()
        }
        while token_batches := [
            tokens for _, tokens in islice(slices, slices_per_update)
        ]:
            for field, sketch in sketches.items():
                sketch.add(*(tokens[field] for tokens in token_batches))
        for field, sketch in sketches.items():
            terms, counts = sketch.worth_sending()
            yield pa.record_batch(
                {"field": pa.repeat(field, len(terms)), "term": terms, "n": counts}
            )

    return (
        map_tokens(
            emails,
            at_least,
            [],
            sketch_partition,
            "field string, term string, n bigint",
        )
        .groupBy("field", "term")
        .agg(F.sum("n").alias("n"))
    )


class _FrequentTermsSketch:
    """Lower bounds on the counts of the most frequent terms of one field in one partition.

    Terms are stored as sorted integer codes and decoded to strings only when emitted.
    """

    def __init__(self, resolution: int, at_least: int) -> None:
        self._resolution = resolution
        self._at_least = at_least
        self._capacity = max(resolution, at_least)
        self._words = pa.array([], pa.string())
        self._codes = np.zeros(0, np.int64)
        self._counts = np.zeros(0, np.int64)
        self._n_occurrences = self._error = 0

    def add(self, *batches: Tokens) -> None:
        """Add batches to the sketch. On overflow, evict terms and decrement all counts by the highest evicted count."""
        codes, counts = self._count(batches)
        self._n_occurrences += counts.sum()
        indices = np.searchsorted(self._codes, codes)
        is_known = np.append(self._codes, -1).take(indices) == codes
        known = np.flatnonzero(is_known)
        new = np.flatnonzero(~is_known)
        self._counts[indices[known]] += counts[known]
        self._codes = np.insert(self._codes, indices[new], codes[new])
        self._counts = np.insert(self._counts, indices[new], counts[new])
        if len(self._counts) > self._capacity:
            threshold = -np.partition(-self._counts, self._capacity)[self._capacity]
            self._keep(self._outlasting(threshold))
            self._counts -= threshold
            self._error += threshold

    def worth_sending(self) -> tuple[pa.Array, np.ndarray]:
        """Return terms and counts, pruned within the remaining error budget, then a null term with the error bound."""
        retained = self._outlasting(
            self._n_occurrences // self._resolution - self._error
        )
        error = self._error + np.delete(self._counts, retained).max(initial=0)
        prefixes = self._codes[retained] >> _WORD_BITS
        last_ids = self._codes[retained] & _WORD_MASK
        first_words = self._words.take(pa.array(prefixes - 1, mask=prefixes == 0))
        terms = pc.binary_join_element_wise(
            first_words, self._words.take(last_ids), " ", null_handling="skip"
        )
        return pa.concat_arrays([terms, pa.nulls(1, pa.string())]), np.append(
            self._counts[retained], error
        )

    def _count(self, batches: Sequence[Tokens]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted term codes and their counts. New words are assigned IDs after the existing ones."""
        encoded = pa.concat_arrays(
            [self._words, *(tokens.words for tokens in batches)]
        ).dictionary_encode()
        word_ids = encoded.indices.to_numpy()[len(self._words) :].astype(np.int64)
        self._words, word_counts, bigrams = (
            encoded.dictionary,
            np.zeros(len(encoded.dictionary), np.int64),
            [],
        )
        for tokens in batches:
            ids = word_ids.take(tokens.ids)
            word_ids = word_ids[len(tokens.words) :]
            word_counts += np.bincount(ids, minlength=len(word_counts))
            bigrams.append(
                ((ids[:-1] + 1) << _WORD_BITS | ids[1:])[
                    tokens.rows[1:] == tokens.rows[:-1]
                ]
            )
        unigrams = np.flatnonzero(word_counts)
        bigrams = np.concatenate(bigrams)
        bigrams.sort()
        bigrams, bigram_counts = count_runs(bigrams)
        return np.concatenate([unigrams, bigrams]), np.concatenate(
            [word_counts[unigrams], bigram_counts]
        )

    def _outlasting(self, threshold: int) -> np.ndarray:
        """Return the sorted indices of counts above ``threshold`` or, if too few, of the top ``at_least`` counts."""
        indices = np.flatnonzero(self._counts > threshold)
        if len(indices) >= self._at_least:
            return indices
        return np.sort(np.argsort(-self._counts, kind="stable")[: self._at_least])

    def _keep(self, indices: np.ndarray) -> None:
        """Retain only the terms at ``indices`` and drop unreferenced words from the dictionary."""
        prefixes = self._codes[indices] >> _WORD_BITS
        last_ids = self._codes[indices] & _WORD_MASK
        is_used = np.zeros(len(self._words), bool)
        is_used[last_ids] = is_used[prefixes[prefixes > 0] - 1] = True
        id_mapping = np.append(0, np.cumsum(is_used))
        self._words, self._counts = self._words.filter(is_used), self._counts[indices]
        self._codes = id_mapping[prefixes] << _WORD_BITS | id_mapping[last_ids]
