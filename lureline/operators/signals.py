"""The 22 hand-crafted signals of an e-mail, as built-in expressions that need no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, greatest, length, lit, lower

from lureline.functions.body_counts import PUNCTUATION_MARKS, body_counts
from lureline.functions.lexicon import FREE_MAIL_HOSTS, PHRASES
from lureline.functions.literals import sql_string
from lureline.functions.text import (
    has_html,
    punctuation_count,
    null_to_empty,
    phrase_count,
    shouted_word_count,
    word_count,
)
from lureline.operators.sizing import collect_bounded

BODY_SIGNALS = (
    "text_char_count",
    "text_word_count",
    "text_avg_word_len",
    "text_exclamation_count",
    "text_question_count",
    "text_caps_ratio",
    "text_has_html",
)
BODY_PHRASE_SIGNALS = (
    "text_urgency_kw",
    "text_financial_kw",
    "text_action_kw",
    "text_threat_kw",
    "text_prize_kw",
)
SUBJECT_SIGNALS = ("subject_len", "subject_exclamation", "subject_all_caps")
SUBJECT_PHRASE_SIGNALS = ("subject_urgency_kw", "subject_action_kw")
SENDER_SIGNALS = (
    "sender_free_provider",
    "sender_domain_has_digits",
    "sender_has_display_name",
)
LINK_SIGNALS = ("url_count", "url_density")

# All signal names, in the order in which the feature matrix numbers them.
SIGNALS = (
    BODY_SIGNALS
    + BODY_PHRASE_SIGNALS
    + SUBJECT_SIGNALS
    + SUBJECT_PHRASE_SIGNALS
    + SENDER_SIGNALS
    + LINK_SIGNALS
)

# The site's list is part of the extractor, and like its vocabulary must fit in every task.
MAX_SITE_PROVIDERS = 1_000_000


def with_signals(
    mail: DataFrame, site_providers: DataFrame | None = None, in_bulk: bool = False
) -> DataFrame:
    """Add one unscaled, never null column per name in ``SIGNALS``.

    ``mail`` needs ``text``, ``subject``, ``sender_name``, ``sender_domain`` and ``urls``.
    ``site_providers`` lists further free mail hosts in its ``provider_domain`` column.
    With ``in_bulk`` the length, markup, emphasis and phrases of bodies are measured on Arrow batches. That gives
    the same values and is faster for a whole corpus, but adds a Python step.
    """
    if not in_bulk:
        return with_header_signals(
            with_phrase_signals(with_body_signals(mail)), site_providers
        )
    counted = mail.withColumn("body_counts", body_counts("text", PHRASES))
    counts = col("body_counts")
    measured = with_phrase_signals(with_body_signals(counted, counts), counts)
    return with_header_signals(measured.drop("body_counts"), site_providers)


def with_body_signals(mail: DataFrame, known: Column | None = None) -> DataFrame:
    """Add the shape of ``text``: length, words, punctuation, shouting and markup. ``known`` is its ``body_counts``."""
    body = null_to_empty("text")
    n_chars = length(body) if known is None else known["chars"]
    n_words = word_count(body) if known is None else known["words"]
    n_shouted = (
        shouted_word_count(body)
        if known is None
        else coalesce(known["shouted"], shouted_word_count(body))
    )
    n_marks = {
        name: punctuation_count(body, mark) if known is None else known[name]
        for name, mark in PUNCTUATION_MARKS.items()
    }
    counted = mail.withColumns(
        {"text_char_count": n_chars, "text_word_count": greatest(n_words, lit(1))}
    )
    return counted.withColumns(
        {
            "text_avg_word_len": expr("text_char_count / text_word_count"),
            "text_exclamation_count": n_marks["exclamation"],
            "text_question_count": n_marks["question"],
            "text_caps_ratio": n_shouted / col("text_word_count"),
            "text_has_html": (
                has_html(body).cast("int") if known is None else known["html"]
            ),
        }
    )


def with_phrase_signals(mail: DataFrame, known: Column | None = None) -> DataFrame:
    """Add, per theme, how many of its phrases occur in ``text`` and in ``subject``. ``known`` is as above."""
    lowered = {
        f"lower_{column}": lower(null_to_empty(column))
        for column in ("text", "subject")
    }
    counts = {}
    for name in BODY_PHRASE_SIGNALS + SUBJECT_PHRASE_SIGNALS:
        column, theme, _ = name.split("_")
        is_known = column == "text" and known is not None
        counts[name] = (
            known[theme]
            if is_known
            else phrase_count(f"lower_{column}", PHRASES[theme])
        )
    return mail.withColumns(lowered).withColumns(counts).drop(*lowered)


def with_header_signals(
    mail: DataFrame, site_providers: DataFrame | None = None
) -> DataFrame:
    """Add the subject-style, sender and link signals to mail that has its body signals."""
    subject = null_to_empty("subject")
    return mail.withColumns(
        {
            "subject_len": length(subject),
            "subject_exclamation": punctuation_count(subject, "!"),
            "subject_all_caps": expr(
                "if(length(subject) > 3 AND upper(subject) = subject, 1, 0)"
            ),
            "sender_free_provider": _is_free_provider(site_providers),
            "sender_domain_has_digits": expr("if(sender_domain RLIKE '[0-9]', 1, 0)"),
            "sender_has_display_name": expr("int(sender_name IS NOT NULL)"),
            "url_count": expr("nvl(urls, 0)"),
            "url_density": expr("nvl(urls, 0) / text_word_count"),
        }
    )


def signal_array() -> Column:
    """An e-mail's signals as one array, in the order of ``SIGNALS``."""
    return expr(f"CAST(array({', '.join(SIGNALS)}) AS array<double>)")


def _is_free_provider(site_providers: DataFrame | None) -> Column:
    """A lookup in a hash set that goes to every task, so mail is never joined by its skewed sender domain."""
    listed = (
        []
        if site_providers is None
        else collect_bounded(site_providers, MAX_SITE_PROVIDERS, "free mail hosts")
    )
    hosts = [
        *FREE_MAIL_HOSTS,
        *(row.provider_domain for row in listed if row.provider_domain),
    ]
    return expr(f"if(sender_domain IN ({', '.join(map(sql_string, hosts))}), 1, 0)")
