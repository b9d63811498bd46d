"""Turn a batch of texts into tokens and terms.

Folding accents needs Unicode decomposition, which Spark SQL lacks, so this step runs on Arrow
batches. A term is a unigram (one token) or a bigram (two adjacent tokens joined by a space).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from lureline.functions.batches import apply_in_slices
from lureline.functions.sparse import list_offsets
from lureline.functions.text_bytes import TextBytes, find_run_boundaries

# Maps each text field that has a vocabulary to its source column.
FIELD_COLUMNS = {"body": "text", "subject": "subject"}


@dataclass(frozen=True)
class Tokens:
    """The tokens of a batch in reading order: token ``i`` is ``words[ids[i]]``, in row ``rows[i]``."""

    words: pa.Array
    ids: np.ndarray
    rows: np.ndarray

    def term_codes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the code and row index of every term occurrence."""
        same_row = self.rows[1:] == self.rows[:-1]
        bigram_codes = _encode_terms(self.ids[:-1], self.ids[1:], self.words)[same_row]
        return np.concatenate([self.ids, bigram_codes]), np.concatenate(
            [self.rows, self.rows[1:][same_row]]
        )

    def count_terms(self) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct terms, and the row index, term id and frequency of each observed (row, term) pair."""
        codes, row_ids, tf = _count_pairs(*self.term_codes())
        is_new = np.diff(codes, prepend=-1) > 0
        prefix_codes, last_ids = np.divmod(codes[is_new], len(self.words))
        n_unigrams = np.searchsorted(prefix_codes, 1)
        bigrams = self.words.take(prefix_codes[n_unigrams:] - 1), self.words.take(
            last_ids[n_unigrams:]
        )
        terms = pa.concat_arrays(
            [
                self.words.take(last_ids[:n_unigrams]),
                pc.binary_join_element_wise(*bigrams, " "),
            ]
        )
        return terms, row_ids, np.cumsum(is_new) - 1, tf


@dataclass(frozen=True, eq=False)
class TermList:
    """A fixed vocabulary of distinct terms to match."""

    terms: pa.Array

    def __len__(self) -> int:
        return len(self.terms)

    def find(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, term id and count of the vocabulary terms in each row, sorted by row and term id."""
        index = self._index
        word_ids = pc.index_in(tokens.words, index.words).fill_null(
            len(index.words) - 1
        )
        ids = word_ids.to_numpy().astype(np.intp).take(tokens.ids)
        is_candidate = (
            index.leads.take(ids[:-1])
            & index.follows.take(ids[1:])
            & (tokens.rows[1:] == tokens.rows[:-1])
        )
        starts = np.flatnonzero(is_candidate)
        bigram_ids = pc.index_in(
            _encode_terms(ids.take(starts), ids[1:].take(starts), index.words),
            index.codes,
        )
        term_ids = np.concatenate(
            [index.word_numbers.take(ids), bigram_ids.fill_null(-1).to_numpy()]
        )
        return _count_pairs(
            np.concatenate([tokens.rows, tokens.rows.take(starts)]), term_ids
        )

    @cached_property
    def _index(self) -> _TermIndex:
        parts = pc.split_pattern(self.terms, " ", max_splits=1)
        encoded = parts.flatten().dictionary_encode()
        offsets = parts.offsets.to_numpy()
        words = pa.concat_arrays([encoded.dictionary, pa.nulls(1, pa.string())])
        ids = encoded.indices.to_numpy()
        is_bigram = np.diff(offsets) == 2
        first_ids = ids[offsets[:-1]]
        last_ids = ids[offsets[1:] - 1]
        leads, follows = (
            np.bincount(side[is_bigram], minlength=len(words)) > 0
            for side in (first_ids, last_ids)
        )
        codes = pa.array(
            _encode_terms(np.where(is_bigram, first_ids, -1), last_ids, words)
        )
        unigram_ids = pc.index_in(np.arange(len(words)), codes).fill_null(-1).to_numpy()
        return _TermIndex(words, unigram_ids, leads, follows, codes)


class _TermIndex(NamedTuple):
    """The vocabulary's words, with a trailing null for out-of-vocabulary words, and each term's code.

    Also stores each word's unigram term id (or -1) and whether it starts or ends any bigram. These arrays
    resolve most occurrences without a hash lookup.
    """

    words: pa.Array
    word_numbers: np.ndarray
    leads: np.ndarray
    follows: np.ndarray
    codes: pa.Array


def _encode_terms(
    first_ids: np.ndarray, last_ids: np.ndarray, words: pa.Array
) -> np.ndarray:
    """Encode each term's word ids as one integer; ``first_ids`` is -1 for unigrams.

    Terms are counted and looked up by code to avoid building a string per occurrence.
    """
    return (first_ids.astype(np.int64) + 1) * len(words) + last_ids


def _count_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two arrays of non-negative integers, with their counts.

    Pairs whose ``minor`` is -1 are dropped: the -1 sets every bit of the packed pair, so they sort last.
    """
    shift = int(minor.max(initial=0)).bit_length()
    # Narrower dtypes sort faster.
    dtype = np.promote_types(
        np.uint32, np.min_scalar_type((int(major.max(initial=0)) + 1) << shift)
    )
    pairs = major.astype(dtype) << shift | minor.astype(dtype)
    pairs.sort()
    pairs, counts = count_runs(pairs[: np.searchsorted(pairs, ~dtype.type(0))])
    return (
        (pairs >> shift).astype(np.int64),
        (pairs & ((1 << shift) - 1)).astype(np.int64),
        counts,
    )


def count_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and their counts."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    boundaries = np.flatnonzero(is_boundary)
    return sorted_values.take(boundaries[:-1]), np.diff(boundaries)


class _CharacterFoldTable(dict):
    """Maps code points to NFKD without combining marks, replacing all but letters, numbers and '_' with spaces."""

    def __missing__(self, code_point: int) -> str:
        base_chars = (
            char
            for char in unicodedata.normalize("NFKD", chr(code_point))
            if not unicodedata.combining(char)
        )
        return self.setdefault(
            code_point,
            "".join(
                char if char.isalnum() or char == "_" else " " for char in base_chars
            ),
        )


_CHAR_FOLD_TABLE = _CharacterFoldTable()
# A much faster byte-level table that also lowercases. Non-ASCII bytes are left unchanged.
_BYTE_FOLD_TABLE = bytes(
    code if code > 127 else ord(_CHAR_FOLD_TABLE[code].lower()) for code in range(256)
)


def _fold(piece: str) -> str:
    return piece.lower().translate(_CHAR_FOLD_TABLE)


def _transform_where(
    texts: pa.Array, mask: pa.Array, transform: Callable[[str], str]
) -> pa.Array:
    replacements = [
        transform(text) for text in texts.filter(mask).to_numpy(zero_copy_only=False)
    ]
    return (
        pc.replace_with_mask(texts, mask, pa.array(replacements, texts.type))
        if replacements
        else texts
    )


def _split_on_ascii_separators(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII separators, returning the pieces of two or more bytes and each text's offset into them."""
    # Capital sigma is the only character whose lowercase form depends on context, even across a separator.
    text = TextBytes.of(
        _transform_where(texts, pc.match_substring_regex(texts, "\u03a3"), str.lower)
    )
    folded = text.translate(_BYTE_FOLD_TABLE)
    boundaries = np.append(find_run_boundaries(folded != ord(" ")), len(folded)).astype(
        np.int32
    )
    runs_and_gaps = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(folded)
    )
    piece_indices = 2 * np.flatnonzero(boundaries[1::2] - boundaries[:-1:2] > 1)
    return runs_and_gaps.take(piece_indices), np.searchsorted(
        boundaries.take(piece_indices), text.offsets
    )


def tokenise_texts(texts: pa.Array) -> Tokens:
    """Tokenise each text into runs of two or more letters, numbers or underscores after case and accent folding.

    No token spans an ASCII separator and words repeat a lot, so each distinct piece between such
    separators is folded and split only once per batch.
    """
    pieces, piece_offsets = _split_on_ascii_separators(texts)
    encoded = pieces.dictionary_encode()
    folded = _transform_where(
        encoded.dictionary, pc.invert(pc.string_is_ascii(encoded.dictionary)), _fold
    )
    runs = pc.split_pattern(folded, " ")
    is_token = pc.greater(pc.utf8_length(runs.flatten()), 1)
    words = runs.flatten().filter(is_token).dictionary_encode()
    offsets = list_offsets(
        pc.list_parent_indices(runs).filter(is_token).to_numpy(), len(runs)
    )
    word_ids_by_piece = pa.ListArray.from_arrays(offsets, words.indices)
    ids, id_offsets = _expand_pieces_to_words(
        encoded.indices.to_numpy(), piece_offsets, word_ids_by_piece
    )
    return Tokens(
        words.dictionary,
        ids,
        np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(id_offsets)),
    )


def _expand_pieces_to_words(
    piece_ids: np.ndarray, offsets: np.ndarray, words: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand piece ids into word ids, preserving order, and convert piece offsets to word offsets.

    Nearly every piece is a single word, so only the rest need a list lookup.
    """
    is_single = words.value_lengths().to_numpy() == 1
    single_word_ids = np.full(len(words), -1, np.int32)
    single_word_ids[is_single] = words.filter(is_single).flatten().to_numpy()
    ids = single_word_ids.take(piece_ids)
    unresolved = np.flatnonzero(ids < 0)
    word_lists = words.take(piece_ids[unresolved])
    insert_positions = np.repeat(
        unresolved - np.arange(len(unresolved)), word_lists.value_lengths().to_numpy()
    )
    n_unresolved_before = np.searchsorted(unresolved, offsets)
    ids = np.insert(
        np.delete(ids, unresolved), insert_positions, word_lists.flatten().to_numpy()
    )
    return (
        ids,
        offsets
        - n_unresolved_before
        + word_lists.offsets.to_numpy()[n_unresolved_before],
    )


def _tokenise_to_lists(texts: pa.Array) -> pa.Array:
    tokens = tokenise_texts(texts)
    return pa.ListArray.from_arrays(
        list_offsets(tokens.rows, len(texts)), tokens.words.take(tokens.ids)
    )


def tokenize(text: Column | str) -> Column:
    """The tokens of a text column as ``array<string>``; null gives an empty array."""
    return arrow_udf(apply_in_slices(_tokenise_to_lists), "array<string>")(text)
