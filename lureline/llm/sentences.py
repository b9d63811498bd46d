"""Split a batch of texts into sentences of normalised words, reversing common obfuscations."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lureline.llm.arrays import offsets, segment_ids, concat_ranges, find_runs
from lureline.llm.texts import WordTokens, split_text_batches

# Text without punctuation is split into sentences of at most this many words.
MAX_WORDS = 40

_MIN_SPACED_LETTERS = 4


class Sentences(NamedTuple):
    """``words`` indexes into ``vocabulary``; ``lengths`` and ``row`` hold each sentence's word count and source row."""

    vocabulary: pa.Array
    words: np.ndarray
    lengths: np.ndarray
    row: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> Sentences:
        """Split texts into sentences, lower-casing words, stripping non-letters and joining spaced-out letters.

        A sentence ends at a full stop, exclamation mark, question mark or line break.
        """
        tokens = WordTokens(texts)
        row = segment_ids(np.diff(tokens.bounds))
        raw_words = tokens.spelled().dictionary_encode()
        lowercased = pc.utf8_lower(raw_words.dictionary.cast(pa.string()))
        normalised = pc.replace_substring_regex(
            lowercased, r"\PL+", ""
        ).dictionary_encode()
        word_ids = normalised.indices.to_numpy()[raw_words.indices.to_numpy()]

        is_single_letter = (pc.utf8_length(normalised.dictionary).to_numpy() == 1)[
            word_ids
        ]
        starts, counts = find_runs(2 * row + is_single_letter)
        is_spaced_word = is_single_letter[starts] & (counts >= _MIN_SPACED_LETTERS)
        letters = normalised.dictionary.take(
            word_ids[concat_ranges(starts[is_spaced_word], counts[is_spaced_word])]
        )
        joined_words = pc.binary_join(
            pa.ListArray.from_arrays(offsets(counts[is_spaced_word]), letters), ""
        )
        word_ids[starts[is_spaced_word]] = len(normalised.dictionary) + np.arange(
            len(joined_words)
        )

        is_sentence_end = np.isin(tokens.data[tokens.ends - 1], list(b".!?"))
        is_sentence_end |= np.isin(
            tokens.data.take(tokens.ends, mode="clip"), list(b"\r\n")
        )
        _, sentence_lengths = find_runs(offsets(is_sentence_end)[:-1] + row)
        starts = np.flatnonzero(concat_ranges(0, sentence_lengths) % MAX_WORDS == 0)
        vocabulary = pa.concat_arrays([normalised.dictionary, joined_words])
        return cls(
            vocabulary, word_ids, np.diff(starts, append=len(word_ids)), row[starts]
        )

    @classmethod
    def of_many(cls, texts: pa.Array | pa.ChunkedArray) -> Sentences:
        """Apply ``of`` in batches and merge the results, for input too large to process at once."""
        batches = [
            batch["text"]
            for batch in split_text_batches(pa.table({"text": texts}).to_batches())
        ] or [texts]
        parts = list(map(cls.of, batches))
        merged = pa.concat_arrays(
            [part.vocabulary for part in parts]
        ).dictionary_encode()
        id_maps = np.split(
            merged.indices.to_numpy(),
            offsets([len(part.vocabulary) for part in parts])[1:-1],
        )
        return cls(
            merged.dictionary,
            np.concatenate(
                [id_map[part.words] for id_map, part in zip(id_maps, parts)]
            ),
            np.concatenate([part.lengths for part in parts]),
            np.concatenate(
                [
                    offset + part.row
                    for offset, part in zip(offsets(list(map(len, batches))), parts)
                ]
            ),
        )

    def take(self, indices: np.ndarray) -> Sentences:
        """Return the sentences at ``indices``, with the vocabulary pruned to the words they use."""
        lengths = self.lengths[indices]
        encoded = pa.array(
            self.words[concat_ranges(offsets(self.lengths)[indices], lengths)]
        ).dictionary_encode()
        return Sentences(
            self.vocabulary.take(encoded.dictionary),
            encoded.indices.to_numpy(),
            lengths,
            self.row[indices],
        )

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` (one scalar or vector per vocabulary entry) over the words of each sentence."""
        return np.add.reduceat(word_values[self.words], offsets(self.lengths)[:-1])
