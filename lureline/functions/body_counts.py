"""Compute the most expensive body features on Arrow batches: word, phrase, all-caps and punctuation counts.

Results match the expressions in ``text``, which scan the body once per feature and phrase.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from lureline.functions.batches import apply_in_slices
from lureline.functions.text import WHITE_SPACE
from lureline.functions.text_bytes import TextBytes, find_run_boundaries

# Punctuation marks to count, keyed by output field name.
PUNCTUATION_MARKS = {"exclamation": "!", "question": "?"}

# The only non-ASCII characters whose lowercase form contains an ASCII letter: dotted I and the Kelvin sign.
_CHARS_WITH_ASCII_LOWERCASE = "\u0130\u212a"

_HTML_TAG = "<[a-zA-Z/][^>]*>"

_MULTIBYTE_SPACES = [space.encode() for space in WHITE_SPACE if not space.isascii()]
_IS_MULTIBYTE_SPACE_START = bytes(
    any(space[0] == code for space in _MULTIBYTE_SPACES) for code in range(256)
)
_IS_ASCII_SPACE = bytes(code < 128 and chr(code) in WHITE_SPACE for code in range(256))
_IS_ASCII_WORD = np.array(
    [code < 128 and (chr(code).isalnum() or chr(code) == "_") for code in range(256)]
)


def count_words(texts: pa.Array) -> np.ndarray:
    """Count the whitespace-delimited words in each text."""
    buffer = TextBytes.of(texts)
    is_in_word = buffer.translate(_IS_ASCII_SPACE) == 0
    candidates = np.flatnonzero(buffer.translate(_IS_MULTIBYTE_SPACE_START) == 1)
    for space in _MULTIBYTE_SPACES:
        is_in_word[
            buffer.matches(space, candidates)[:, None] + np.arange(len(space))
        ] = False
    return buffer.count(np.flatnonzero(is_in_word[:-1] > is_in_word[1:]))


def count_phrases(
    texts: pa.Array, themes: Mapping[str, Sequence[str]]
) -> dict[str, np.ndarray]:
    """Count how many of each theme's phrases occur in each lower-cased text. Phrases must be single-line ASCII."""
    lowercased = pc.ascii_lower(texts)
    for character in _CHARS_WITH_ASCII_LOWERCASE:
        if pc.any(pc.match_substring_regex(lowercased, character)).as_py():
            lowercased = pc.replace_substring(lowercased, character, character.lower())
    buffer = TextBytes.of(lowercased)
    counts = {theme: np.zeros(len(texts), np.int64) for theme in themes}
    theme_phrases = [
        (theme, phrase.encode())
        for theme, phrases in themes.items()
        for phrase in phrases
    ]
    for (theme, _), starts in zip(
        theme_phrases, buffer.find_all([phrase for _, phrase in theme_phrases])
    ):
        counts[theme] += buffer.count(starts) > 0
    return counts


def count_emphasis(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count each of the ``PUNCTUATION_MARKS`` and the all-caps words (``shouted``) in each text.

    The all-caps count is masked if it depends on a non-ASCII character, because Unicode versions
    disagree on which characters are letters.
    """
    buffer = TextBytes.of(texts)
    runs = find_run_boundaries(
        (buffer.codes >= ord("A")) & (buffer.codes <= ord("Z"))
    ).reshape(-1, 2)
    adjacent_bytes = buffer.codes[runs - [1, 0]]
    is_all_caps = (runs[:, 1] - runs[:, 0] > 1) & ~_IS_ASCII_WORD[adjacent_bytes].any(
        axis=1
    )
    is_ambiguous = (
        buffer.count(runs[is_all_caps & (adjacent_bytes > 127).any(axis=1), 0]) > 0
    )
    counts = {
        name: buffer.count(np.flatnonzero(buffer.codes == ord(char)))
        for name, char in PUNCTUATION_MARKS.items()
    }
    return {
        **counts,
        "shouted": np.ma.array(buffer.count(runs[is_all_caps, 0]), mask=is_ambiguous),
    }


def body_counts(text: Column | str, themes: Mapping[str, Sequence[str]]) -> Column:
    """Return a struct of ``chars``, ``html``, ``words``, the ``count_emphasis`` fields and phrase counts by theme.

    Null text is treated as an empty string.
    """

    def count_slice(texts: pa.Array) -> pa.Array:
        counts = {
            "chars": pc.utf8_length(texts).fill_null(0).to_numpy(),
            "html": pc.match_substring_regex(texts, _HTML_TAG)
            .fill_null(False)
            .to_numpy(zero_copy_only=False),
            "words": count_words(texts),
            **count_emphasis(texts),
            **count_phrases(texts, themes),
        }
        return pa.StructArray.from_arrays(
            [column.astype(np.int32) for column in counts.values()], list(counts)
        )

    field_names = ("chars", "html", "words", *PUNCTUATION_MARKS, "shouted", *themes)
    return_type = f"struct<{', '.join(f'{name}: int' for name in field_names)}>"
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each signal derived from it.
    return arrow_udf(apply_in_slices(count_slice), return_type).asNondeterministic()(
        text
    )
