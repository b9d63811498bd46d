"""Gap-weighted subsequence kernel (Lodhi et al., 2002) between words and a set of landmarks.

The kernel is normalised and raised to the fourth power, which suppresses chance similarity and is still a valid kernel.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lureline.llm.arrays import (
    offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    mix_hash64,
)
from lureline.llm.texts import ByteTokens

# A subsequence has three characters and may skip up to MAX_GAP others. Each skip multiplies its weight by DECAY.
MAX_GAP = 3
DECAY = 0.8

_CHARACTERS_PER_BLOCK = 4096
_FEATURE_BITS, _GAP_BITS, _SIEVE_BITS = 44, 3, 20


class SubsequenceFeatures(NamedTuple):
    """Sparse unit vectors in coordinate format: each entry is a word index, a subsequence hash and a weight."""

    word: np.ndarray
    subsequence: np.ndarray
    weight: np.ndarray


def encode_with_boundary_markers(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Wrap each word in start and end markers, and return the concatenated code points and the marked lengths."""
    marked_words = pc.binary_join_element_wise("^", words, "$", "")
    code_points = np.frombuffer(
        ByteTokens(marked_words).data.tobytes().decode().encode("utf-32-le"), np.uint32
    )
    return code_points, pc.utf8_length(marked_words).to_numpy()


def features(words: pa.Array) -> SubsequenceFeatures:
    """Compute the explicit feature map. The inner product of two words' vectors is their normalised kernel."""
    code_points, lengths = encode_with_boundary_markers(words)
    first, second, third = (
        mix_hash64(code_points + (position << 21)) >> np.uint64(64 - _FEATURE_BITS)
        for position in range(3)
    )
    word_ids = segment_ids(lengths).astype(np.uint64)
    first |= word_ids << np.uint64(_FEATURE_BITS)
    entries = []
    for gap in range(MAX_GAP + 1):
        end_offset = gap + 2
        starts = np.flatnonzero(word_ids[:-end_offset] == word_ids[end_offset:])
        endpoint_hashes = first[starts] ^ third[starts + end_offset]
        entries += [
            (endpoint_hashes ^ second[starts + middle]).view(np.int64) << _GAP_BITS
            | gap
            for middle in range(1, end_offset)
        ]
    sorted_entries = np.sort(np.concatenate(entries))
    run_starts, _ = find_runs(sorted_entries >> _GAP_BITS)
    weights = np.add.reduceat(
        (DECAY ** np.arange(MAX_GAP + 1))[sorted_entries & (1 << _GAP_BITS) - 1],
        run_starts,
    )
    keys = sorted_entries[run_starts] >> _GAP_BITS
    rows = keys >> _FEATURE_BITS
    return SubsequenceFeatures(
        rows,
        keys & (1 << _FEATURE_BITS) - 1,
        weights / np.sqrt(np.bincount(rows, weights**2))[rows],
    )


class LandmarkIndex:
    """Inverted index from subsequences to landmark words, for fast kernel evaluation against other words."""

    def __init__(self, words: pa.Array) -> None:
        self.words = words
        entries = features(words)
        order = np.argsort(entries.subsequence)
        self._landmark = entries.word[order]
        self._weight = entries.weight[order]
        self._starts, self._counts = find_runs(entries.subsequence[order])
        self._subsequences = np.append(
            entries.subsequence[order[self._starts]], 1 << _FEATURE_BITS
        )

    def kernel(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        return np.vstack(
            [np.empty((0, len(self.words)), np.float32), *self._kernel_blocks(words)]
        )

    def expansion(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Compute ``kernel(words) @ coefficients`` in blocks. A word's result is independent of its position in a block."""
        weights = coefficients.astype(np.float32)
        return np.concatenate(
            [
                [],
                *(
                    (block * weights).sum(axis=1)
                    for block in self._kernel_blocks(words)
                ),
            ]
        )

    def nystrom_map(self) -> np.ndarray:
        """Return the matrix that projects kernel rows to vectors whose inner products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.words).astype(np.float64)
        )
        is_stable = eigenvalues > 1e-4
        return eigenvectors[:, is_stable] / np.sqrt(eigenvalues[is_stable])

    def _kernel_blocks(self, words: pa.Array) -> Iterator[np.ndarray]:
        bloom_filter = np.zeros(1 << _SIEVE_BITS, bool)
        bloom_filter[self._subsequences % len(bloom_filter)] = True
        n_landmarks = len(self.words)
        for start, n_words in zip(
            *find_runs(
                offsets(pc.utf8_length(words).to_numpy() + 2)[1:]
                // _CHARACTERS_PER_BLOCK
            )
        ):
            entries = features(words.slice(start, n_words))
            candidates = np.flatnonzero(
                bloom_filter[entries.subsequence & len(bloom_filter) - 1]
            )
            positions = np.searchsorted(
                self._subsequences, entries.subsequence[candidates]
            )
            is_match = self._subsequences[positions] == entries.subsequence[candidates]
            match_counts = self._counts[positions[is_match]]
            entry_idx = np.repeat(candidates[is_match], match_counts)
            posting_idx = concat_ranges(self._starts[positions[is_match]], match_counts)
            cell_idx = (
                entries.word[entry_idx] * n_landmarks + self._landmark[posting_idx]
            )
            products = entries.weight[entry_idx] * self._weight[posting_idx]
            similarity = (
                np.bincount(cell_idx, products, n_words * n_landmarks)
                .astype(np.float32)
                .reshape(n_words, n_landmarks)
            )
            yield np.square(np.square(similarity, out=similarity), out=similarity)
