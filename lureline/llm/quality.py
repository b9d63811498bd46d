"""Rule-based quality filtering: threshold rules compiled into a single Spark expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    arrays_overlap,
    col,
    concat_ws,
    get,
    least,
    lit,
    lower,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from lureline.llm.columns import (
    WORD_PATTERN,
    bind,
    unique_column_name,
    text_or_empty,
    words,
)

REPEAT_WINDOW = 8

# The most common function words in each supported language.
STOP_WORDS = {
    "en": "a and are as at be by for from have in is it not of on that the this to was with",
    "de": "als auf das dem den der die ein eine für im in ist mit nicht sich und von zu",
    "fr": "au dans de des du en est et la le les par pas pour que qui sur un une",
    "es": "con de del el en es la las los no para por que se su un una y",
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on ``count``, or on ``count`` as a percentage of ``per`` when ``per`` is set."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        """Return whether the ``counts`` struct violates this rule. Ratios are cross-multiplied to avoid rounding."""
        value, scale = (
            (100 * counts[self.count], counts[self.per])
            if self.per
            else (counts[self.count], 1)
        )
        too_low = lit(False) if self.at_least is None else value < self.at_least * scale
        too_high = lit(False) if self.at_most is None else value > self.at_most * scale
        return too_low | too_high


# Applied to every document, regardless of which other rules are configured.
BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=20),
    QualityRule("repeated_phrases", "n_repeat_words", per="n_words", at_most=30),
)

PROSE_RULES = (
    QualityRule("word_length", "word_chars", per="n_words", at_least=300, at_most=1200),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=10),
    QualityRule("words_without_letters", "n_letter_words", per="n_words", at_least=70),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", at_least=3),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", at_most=50),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=90),
    QualityRule("cut_off_lines", "n_ellipsis_lines", per="n_lines", at_most=30),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Sequence[str] | None = None,
) -> DataFrame:
    """Add the count columns, ``failed_rules``, ``base_failed`` and ``kept`` to each document.

    ``kept`` is true if a document passes both ``BASE_RULES`` and ``rules``. Rules can reference these counts:

    - ``n_words``; ``word_chars`` (total code points in the words); ``n_letter_words``; ``n_stop_words``
    - ``n_repeat_words``: words covered by an eight-word window that occurs at least twice in the text
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``
    - ``n_lines``: lines containing a word; of these, ``n_dup_lines`` duplicate an earlier line,
      ``n_bullet_lines`` start with a bullet and ``n_ellipsis_lines`` end in an ellipsis

    Uses only built-in expressions and requires no shuffle. Each row is evaluated independently on its full
    text, so duplicate rows get the same result and nulls in other columns have no effect. Null or empty
    text has all-zero counts and fails ``too_short``. Empty input returns an empty DataFrame.
    """
    if stop_words is None:
        stop_words = sorted(set(" ".join(STOP_WORDS.values()).split()))

    def evaluate_rules(counts: Column) -> Column:
        violations = array(
            *(when(rule.is_broken(counts), rule.name) for rule in (*BASE_RULES, *rules))
        )
        failed_rules = array_compact(violations)
        base_failed = arrays_overlap(
            failed_rules, lit([rule.name for rule in BASE_RULES])
        )
        result = counts.withField("failed_rules", failed_rules).withField(
            "base_failed", base_failed
        )
        return result.withField("kept", size(failed_rules) == 0)

    # Use one expression so that filtering on the result computes the counts once rather than once per rule.
    result_col = unique_column_name(docs, "counts")
    evaluated_df = docs.withColumn(
        result_col, bind(_counts(text_or_empty(), stop_words), evaluate_rules)
    )
    fields = evaluated_df.schema[result_col].dataType.names
    return evaluated_df.withColumns(
        {name: col(result_col)[name] for name in fields}
    ).drop(result_col)


def _counts(text: Column, stop_words: Sequence[str]) -> Column:
    def count_matches(items: Column, pattern: str) -> Column:
        return size(F.filter(items, lambda item: item.rlike(pattern)))

    def compute_counts(tokens: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(tokens),
            "word_chars": F.length(concat_ws("", tokens)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                _has_duplicate_window_hash(tokens), _count_repeated_words(tokens)
            ).otherwise(0),
            "n_letter_words": count_matches(tokens, r"\p{L}"),
            "n_stop_words": size(
                F.filter(tokens, lambda word: lower(word).isin(*stop_words))
            ),
            "n_lines": size(lines),
            "n_bullet_lines": count_matches(lines, r"^\s*+[-*•‣◦]\s"),
            "n_ellipsis_lines": count_matches(lines, r"(?:\.\.\.|…)\s*+$"),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(
        words(text),
        lambda tokens: bind(
            non_blank_lines, lambda lines: compute_counts(tokens, lines)
        ),
    )


def _window_starts(tokens: Column) -> Column:
    return sequence(lit(1), size(tokens) - (REPEAT_WINDOW - 1))


def _has_duplicate_window_hash(tokens: Column) -> Column:
    """Return whether any two windows share a hash. This pre-check lets most texts skip sorting their windows."""
    hashes = transform(
        _window_starts(tokens),
        lambda start: xxhash64(F.slice(tokens, start, REPEAT_WINDOW)),
    )
    num_windows = size(tokens) - (REPEAT_WINDOW - 1)
    return when(num_windows > 1, size(array_distinct(hashes)) < num_windows).otherwise(
        False
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by at least one duplicate window, sorting the windows to make duplicates adjacent."""

    def build_window(start: Column) -> Column:
        phrase = concat_ws(" ", F.slice(tokens, start, REPEAT_WINDOW))
        return struct(phrase.alias("phrase"), start.alias("start"))

    def find_duplicates(windows: Column) -> Column:
        return F.filter(
            windows,
            lambda w, i: w.phrase.isin(
                get(windows, i - 1).phrase, get(windows, i + 1).phrase
            ),
        )

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    duplicates = bind(
        sort_array(transform(_window_starts(tokens), build_window)), find_duplicates
    )
    return bind(sort_array(duplicates["start"]), count_covered_words)
