"""Text metrics as built-in Spark expressions. Each runs in time linear in the text length."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    array_size,
    btrim,
    coalesce,
    expr,
    lit,
    ltrim,
    nullif,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    rtrim,
    split,
    substring,
    when,
)

from lureline.functions.literals import sql_string

# Unicode White_Space plus the separators U+001C-U+001F; the highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# The JVM matches this property about ten times faster than an explicit character class.
_SPACES = r"\p{IsWhite_Space}\x1c-\x1f"
_WORD_CHARACTER = r"[\p{L}\p{N}_]"

# The next three patterns start with a cheap test that rejects nearly every position before the lookbehind
# runs. JVM lookbehind counts UTF-16 code units, so it needs {1,2} to match a surrogate-pair letter.
_NON_STANDARD_SPACE = rf"\P{{Print}}(?<=[{_SPACES}])"
_LINK = rf"[:.](?i:(?<=https?:)//|(?<=www\.))[^{_SPACES}]+"
_ALL_CAPS_WORD = (
    rf"[A-Z][A-Z](?<!{_WORD_CHARACTER}{{1,2}}..)[A-Z]*+(?!{_WORD_CHARACTER})"
)
# If the first tag has no closing '>', no later one does, so the atomic group avoids trying them.
_HTML_TAG = r"(?s)\A(?>.*?<[a-zA-Z/])[^>]*+>"

_TAIL_BYTES = 24


def strip(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Spark's ``trim`` would remove only U+0020."""
    return btrim(text, lit(WHITE_SPACE))


def strip_body(text: Column) -> Column:
    """Strip whitespace from a long text. ``rtrim`` indexes every input character, so try just the tail first."""
    whitespace = lit(WHITE_SPACE)
    utf8 = text.cast("binary")
    tail = substring(utf8, -_TAIL_BYTES, _TAIL_BYTES).cast("string")
    remaining_bytes = octet_length(rtrim(tail, whitespace))
    trimmed = substring(
        utf8, 1, octet_length(text) - octet_length(tail) + remaining_bytes
    ).cast("string")
    # Up to two remaining bytes may belong to a multi-byte whitespace character split at the start of the tail.
    return ltrim(
        when(remaining_bytes > 2, trimmed).otherwise(rtrim(text, whitespace)),
        whitespace,
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited words."""
    return array_size(
        array_remove(split(regexp_replace(text, _NON_STANDARD_SPACE, " "), " "), "")
    )


def link_count(text: Column | str) -> Column:
    """Count links. A link starts with ``http://``, ``https://`` or ``www.`` and ends at whitespace."""
    return regexp_count(text, lit(_LINK))


def shouted_word_count(text: Column | str) -> Column:
    """Count all-caps words: two or more characters, all in A-Z."""
    return regexp_count(text, lit(_ALL_CAPS_WORD))


def punctuation_count(text: Column | str, mark: str) -> Column:
    """Count occurrences of one ASCII punctuation mark."""
    return octet_length(text) - octet_length(replace(text, lit(mark)))


def has_html(text: Column) -> Column:
    """Check whether the text contains what looks like an opening or closing HTML tag."""
    return text.contains(">") & text.rlike(_HTML_TAG)


def phrase_count(column_name: str, phrases: Iterable[str]) -> Column:
    """Count how many of the phrases occur in a lowercased column; repeated occurrences count once."""
    return expr(
        " + ".join(f"int(contains(`{column_name}`, {sql_string(p)}))" for p in phrases)
    )


def find_phrases(column_name: str, phrases: Iterable[str]) -> Column:
    """Return an array of the phrases that occur in a lowercased column."""
    match_exprs = (
        f"if(contains(`{column_name}`, {phrase}), {phrase}, '')"
        for phrase in map(sql_string, phrases)
    )
    return expr(f"array_remove(array({', '.join(match_exprs)}), '')")
