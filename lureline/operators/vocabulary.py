"""Count unigrams and bigrams in emails and select vocabularies by term frequency."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from lureline.functions.feature_space import Vocabulary
from lureline.functions.terms import FIELD_COLUMNS, TermList, Tokens
from lureline.operators.frequent_terms import select_top_terms, find_candidate_terms
from lureline.operators.tokenized import Mail, TokenSlice, map_tokens

logger = logging.getLogger(__name__)

# A fitted vocabulary is sent to every task, which stays cheap up to this many terms.
MAX_VOCABULARY_TERMS = 2_000_000

# Number of candidate terms, as a multiple of the vocabulary size.
_CANDIDATE_MULTIPLIER = 10
# At or above this email count, the candidate selection pass is cheaper than shuffling rare terms.
_PRUNING_MIN_EMAILS = 50_000


@dataclass(frozen=True)
class VocabularyLimits:
    """Maximum vocabulary size and minimum document frequency per field; see ``select_vocabulary_terms``."""

    body_terms: int = 10_000
    subject_terms: int = 2_000
    body_min_df: int = 5
    subject_min_df: int = 3
    shortlist: bool = False

    def __post_init__(self) -> None:
        if min(self.body_terms, self.subject_terms) < 0:
            raise ValueError("a vocabulary size cannot be negative")
        if min(self.body_min_df, self.subject_min_df) < 1:
            raise ValueError("a term must occur in at least one e-mail")
        if self.body_terms + self.subject_terms > MAX_VOCABULARY_TERMS:
            raise ValueError(
                f"the vocabularies may hold at most {MAX_VOCABULARY_TERMS:,} terms together"
            )

    @property
    def sizes(self) -> dict[str, int]:
        """The maximum vocabulary size for each field."""
        return {"body": self.body_terms, "subject": self.subject_terms}


DEFAULT_LIMITS = VocabularyLimits()


def count_terms(
    emails: Mail, subsets: Sequence[Column], body_terms: TermList | None = None
) -> DataFrame:
    """Return one row per ``field`` and ``term``, with a ``struct<cf, df>`` per subset in ``counts``.

    ``cf`` is collection frequency (occurrences) and ``df`` is document frequency (emails). Each subset is
    a filter condition, so overlapping subsets share one tokenisation pass. If ``body_terms`` is given, only
    those terms are counted in bodies. Counts are pre-aggregated per batch and per partition before the
    shuffle, so a frequent term produces one shuffled row per partition.
    """
    subset_indices = range(len(subsets))
    count_columns = [f"{metric}_{n}" for n in subset_indices for metric in ("cf", "df")]
    fixed_terms = {} if body_terms is None else {"body": body_terms}

    def count_field_terms(
        subset_flags: pa.Table, tokens: Tokens, field: str
    ) -> tuple[pa.Array, np.ndarray]:
        if field in fixed_terms:
            terms, (row_indices, term_indices, tf) = fixed_terms[
                field
            ].terms, fixed_terms[field].find(tokens)
        else:
            terms, row_indices, term_indices, tf = tokens.count_terms()
        totals = []
        for n in subset_indices:
            in_subset = (
                subset_flags[f"in_{n}"]
                .fill_null(False)
                .to_numpy()
                .astype(np.float64)
                .take(row_indices)
            )
            totals += [
                np.bincount(term_indices, counts, len(terms))
                for counts in (tf * in_subset, in_subset)
            ]
        return terms, np.array(totals, np.int64)

    def to_record_batch(
        field: str, terms: pa.Array, totals: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.repeat(field, len(terms)), terms, *totals],
            ["field", "term", *count_columns],
        )

    def count_partition_terms(slices: Iterator[TokenSlice]) -> Iterator[pa.RecordBatch]:
        running_totals = {
            field: np.zeros((len(count_columns), len(terms)), np.int64)
            for field, terms in fixed_terms.items()
        }
        for subset_flags, tokens in slices:
            for field in FIELD_COLUMNS:
                terms, totals = count_field_terms(subset_flags, tokens[field], field)
                if field in running_totals:
                    running_totals[field] += totals
                else:
                    yield to_record_batch(field, terms, totals)
        for field, totals in running_totals.items():
            yield to_record_batch(field, fixed_terms[field].terms, totals).filter(
                totals.any(axis=0)
            )

    schema = "field string, term string, " + ", ".join(
        f"{name} bigint" for name in count_columns
    )
    sum_exprs = ", ".join(
        f"struct(sum(cf_{n}) AS cf, sum(df_{n}) AS df)" for n in subset_indices
    )
    conditions = [subset.alias(f"in_{n}") for n, subset in enumerate(subsets)]
    return (
        map_tokens(emails, FIELD_COLUMNS, conditions, count_partition_terms, schema)
        .groupBy("field", "term")
        .agg(expr(f"array({sum_exprs}) AS counts"))
    )


def select_vocabulary_terms(
    emails: Mail,
    subsets: Sequence[Column],
    subset_sizes: Sequence[int],
    limits: VocabularyLimits,
) -> list[pa.Table]:
    """Return each subset's vocabulary as a table of ``field, term, cf, df, idf``, sorted by term.

    The counts of rare bigrams are about as large as the corpus itself. So if ``shortlist`` is set or the
    corpus is large, a first pass finds frequent candidate body terms, and only those are shuffled.
    The result is exact either way: if a pruned term could have qualified, this falls back to counting
    all terms. The data collected to the driver is bounded by ``limits``.
    """
    if limits.shortlist or max(subset_sizes) >= _PRUNING_MIN_EMAILS:
        n_candidates = min(
            _CANDIDATE_MULTIPLIER * limits.body_terms, MAX_VOCABULARY_TERMS
        )
        candidates, pruned_cf_bound = find_candidate_terms(emails, "body", n_candidates)
        top_terms = _collect_top_terms(
            count_terms(emails, subsets, candidates), subset_sizes, limits
        )
        exceeds_bound = (pc.field("field") == "body") & (
            pc.field("cf") > pruned_cf_bound
        )
        is_full = all(
            len(terms.filter(exceeds_bound)) == limits.body_terms for terms in top_terms
        )
        if is_full or pruned_cf_bound < limits.body_min_df:
            return top_terms
        logger.info(
            "The shortlist does not settle the body vocabulary, so every term is counted"
        )
    return _collect_top_terms(count_terms(emails, subsets), subset_sizes, limits)


def _collect_top_terms(
    term_counts: DataFrame, subset_sizes: Sequence[int], limits: VocabularyLimits
) -> list[pa.Table]:
    eligible_terms = (
        term_counts.selectExpr(
            "field", "term", "posexplode(counts) AS (subset, counted)"
        )
        .select("subset", "field", "term", "counted.*")
        .filter(
            f"df >= if(field = 'body', {limits.body_min_df}, {limits.subject_min_df})"
        )
    )
    # Smooth the IDF as if one extra email contained every term, and add 1 so no term gets zero weight.
    idf = expr(
        f"ln((1 + array({', '.join(f'{n}L' for n in subset_sizes)})[subset]) / (1 + df)) + 1"
    )
    top_terms = (
        select_top_terms(eligible_terms, ["subset"], "cf", limits.sizes)
        .withColumn("idf", idf)
        .toArrow()
        .sort_by("term")
    )
    return [
        top_terms.filter(pc.field("subset") == n).drop_columns(["subset", "rank_no"])
        for n in range(len(subset_sizes))
    ]


def vocabularies_from(terms: pa.Table) -> dict[str, Vocabulary]:
    """Build one vocabulary per field from a table of ``field``, ``term`` and ``idf``, preserving row order."""
    by_field = {
        field: terms.filter(pc.field("field") == field) for field in FIELD_COLUMNS
    }
    return {
        field: Vocabulary(table["term"].combine_chunks(), table["idf"].to_numpy())
        for field, table in by_field.items()
    }
