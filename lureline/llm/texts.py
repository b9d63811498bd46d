"""Flat byte-level and word-level array views over a batch of texts within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lureline.llm.arrays import offsets, concat_ranges, find_runs, mix_hash64

BATCH_BYTES = 4 << 20


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices with about ``BATCH_BYTES`` of text, to bound working memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, length in zip(*find_runs(offsets(sizes)[1:] // BATCH_BYTES)):
            yield batch.slice(start, length)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a big-endian uint64, which preserves lexicographic order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, ">u8", padded, strides=(1,))


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of ``data`` between ascending ``bounds``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


class ByteTokens:
    """Texts tokenised into UTF-8 bytes. Text ``i`` spans tokens ``bounds[i]`` to ``bounds[i + 1]``."""

    # Approximate bytes of text per token; used only to size shuffles.
    TYPICAL_BYTES = 1

    def __init__(self, column: pa.Array | pa.ChunkedArray) -> None:
        texts = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        _, offsets_buffer, data_buffer = texts.buffers()
        bounds = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, texts.offset * 8
        )
        self.data = np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]

    def symbols(self) -> np.ndarray:
        """Return one integer per token. Equal tokens have equal values."""
        return self.data

    def join(self, selection: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Concatenate the tokens selected by index or boolean mask into strings of ``lengths`` tokens."""
        return binary_array(self.data[selection], offsets(lengths))


class WordTokens:
    """Texts tokenised on ASCII whitespace, with the same interface as ``ByteTokens``."""

    TYPICAL_BYTES = 6

    def __init__(self, column: pa.Array | pa.ChunkedArray) -> None:
        texts = ByteTokens(column)
        self.data = texts.data
        in_word = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[texts.bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        word_boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        self._words_and_gaps = binary_array(self.data, word_boundaries)

    def symbols(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        blocks = uint64_windows(self.data)
        lengths = self.ends - self.starts

        def hash_blocks(
            positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
            return mix_hash64(
                (blocks[positions] >> excess_bits) ^ mix_hash64(remaining_bytes)
            )

        hashes = hash_blocks(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_blocks)
        byte_offsets = 8 * concat_ranges(1, n_extra_blocks)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(
                self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
            ),
        )
        return hashes

    def spelled(self) -> pa.Array:
        """Return the bytes of each word."""
        return self._words_and_gaps.take(2 * np.arange(len(self.starts)))

    def join(self, selection: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join the words selected by index or boolean mask with single spaces, into strings of ``lengths`` words."""
        words = self._words_and_gaps.take(
            2 * (np.flatnonzero(selection) if selection.dtype == bool else selection)
        )
        word_lists = pa.LargeListArray.from_arrays(offsets(lengths), words)
        return pc.binary_join(word_lists, pa.scalar(b" ", pa.large_binary()))
