"""Classify messages with a fitted detector: verdict, confidence, signals, explanation and warnings.

Every step is a projection. There are no shuffles and rows are independent, so the same code runs in
batch and streaming jobs, and Spark prunes the steps whose columns a job does not use.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    format_string,
    get,
    posexplode,
    sort_array,
    struct,
    when,
    zip_with,
)

from lureline.functions.feature_space import (
    SIGNAL_BLOCK,
    Vocabulary,
    count_vocabulary_matches,
)
from lureline.functions.literals import array_literal, sql_double, sql_string
from lureline.functions.text import null_to_empty, word_count
from lureline.operators.extractor import feature_names
from lureline.operators.messages import to_corpus_schema, parse_files
from lureline.operators.models import SVM, Detector, SignalWeight, predicted_label
from lureline.operators.signals import SIGNALS, with_signals

TOP_SIGNALS = 5

# Minimum word count and distinct vocabulary matches; below either, a verdict is less reliable.
MIN_WORDS, MIN_VOCABULARY_HITS = 50, 10

# Warning templates; %d is the count that is below its threshold.
SHORT_MESSAGE_WARNING = (
    "Very short email (%d words). The model was trained on full-length emails; "
    "predictions on short messages are less reliable."
)
UNFAMILIAR_WORDING_WARNING = (
    "Only %d vocabulary terms matched the training data. "
    "The email text may be too different from the training corpus."
)

# Signal descriptions used in explanations. Unlisted signals fall back to their name, with spaces for underscores.
SIGNAL_DESCRIPTIONS = {
    "text_urgency_kw": "high urgency keyword count",
    "text_financial_kw": "financial-account language",
    "text_action_kw": "strong call-to-action language",
    "text_threat_kw": "threat or account-lock wording",
    "text_prize_kw": "prize/winner language",
    "subject_urgency_kw": "urgent subject wording",
    "subject_action_kw": "action-oriented subject wording",
    "subject_all_caps": "all-caps subject style",
    "subject_exclamation": "excessive subject punctuation",
    "sender_free_provider": "free email provider sender",
    "sender_domain_has_digits": "sender domain with numeric pattern",
    "url_count": "multiple URLs",
    "url_density": "elevated URL density",
    "text_has_html": "HTML-heavy message body",
    "text_caps_ratio": "unusually high all-caps ratio",
}

# Output columns for each message or file.
RESULT_COLUMNS = (
    "probability",
    "verdict",
    "confidence",
    "signals",
    "explanation",
    "warnings",
)
# Summary output columns, with signals reduced to their names.
BRIEF_RESULT_COLUMNS = (
    "verdict",
    "confidence",
    "signals.feature AS signals",
    "explanation",
    "warnings",
)


def classify_messages(
    messages: DataFrame,
    detector: Detector,
    site_providers: DataFrame | None = None,
    model: str = SVM,
) -> DataFrame:
    """Add the ``RESULT_COLUMNS`` and ``predicted_label`` to rows of ``body``, ``subject`` and ``sender``."""
    return classify_from_signals(
        with_signals(to_corpus_schema(messages), site_providers), detector, model
    )


def classify_from_signals(
    messages: DataFrame, detector: Detector, model: str = SVM
) -> DataFrame:
    """Classify messages that are already in the corpus schema and have their signal columns."""
    detector = detector.only(model)
    return (
        detector.with_margins(messages)
        .withColumns(
            {
                "probability": detector.probability(model),
                "signals": top_signal_contributions(detector.signal_weights(model)),
                "word_count": expr("if(text_char_count = 0, 0, text_word_count)"),
            }
        )
        .withColumn("predicted_label", predicted_label("probability"))
        .withColumns(
            {
                "verdict": expr("if(predicted_label = 1, 'PHISHING', 'LEGITIMATE')"),
                "confidence": expr("100 * greatest(probability, 1 - probability)"),
                "explanation": explanation_column(),
                "warnings": reliability_warnings(),
            }
        )
    )


def judge_files(
    files: DataFrame,
    detector: Detector,
    site_providers: DataFrame | None = None,
    model: str = SVM,
) -> DataFrame:
    """Classify each file, replacing ``content`` with ``readable`` and the ``RESULT_COLUMNS`` (null if unreadable)."""
    return classify_messages(
        parse_files(files), detector, site_providers, model
    ).selectExpr(
        *(f"`{name}`" for name in files.columns if name != "content"),
        "readable",
        *(f"if(readable, {name}, null) AS {name}" for name in RESULT_COLUMNS),
    )


def top_signal_contributions(
    weights: Iterable[SignalWeight], k: int = TOP_SIGNALS
) -> Column:
    """Return the top ``k`` hand-crafted signals by absolute contribution to a message's margin, largest first.

    Each is a struct of ``feature``, ``contribution`` (scaled value times mean weight) and
    ``direction``. Ties go to the higher feature index.
    """
    candidates = []
    for name, idx, scale, weight in weights:
        contribution = f"{name} / {sql_double(scale)} * {sql_double(weight)}"
        candidates.append(
            f"struct(abs({contribution}), {idx}L, '{name}' AS feature, {contribution} AS contribution)"
        )
    direction = "if(s.contribution >= 0, 'phishing', 'legitimate')"
    return expr(
        f"transform(slice(sort_array(array({', '.join(candidates)}), false), 1, {k}), "
        f"s -> struct(s.feature AS feature, s.contribution AS contribution, {direction} AS direction))"
    )


def top_term_contributions(
    features_df: DataFrame, detector: Detector, k: int, model: str = SVM
) -> DataFrame:
    """Explode each feature row into its top ``k`` vocabulary terms by absolute contribution to the margin.

    Adds the term's ``rank_no``, ``feature`` name and ``contribution``. Ties go to the lower feature index.
    """
    weights = array_literal(detector.mean_coef(model), "double")
    n_terms = detector.space.blocks[SIGNAL_BLOCK].start

    def score_feature(idx: Column, value: Column) -> Column:
        contribution = value * get(weights, idx)
        return struct(
            -F.abs(contribution),
            idx.alias("column"),
            contribution.alias("contribution"),
        )

    terms = F.filter(
        zip_with("features.idx", "features.values", score_feature),
        lambda term: term["column"] < n_terms,
    )
    ranked_df = features_df.select(
        "*", posexplode(F.slice(sort_array(terms), 1, k)).alias("place", "term")
    )
    name = get(array_literal(feature_names(detector.space), "string"), "term.column")
    output_cols = {
        "rank_no": col("place") + 1,
        "feature": name,
        "contribution": col("term.contribution"),
    }
    return ranked_df.withColumns(output_cols).drop("place", "term")


def explanation_column() -> Column:
    """Build a one-sentence explanation from ``signals`` and ``predicted_label``.

    It lists up to three signals that support the verdict, falling back to the strongest signal if none does.
    """
    descriptions = ", ".join(
        f"'{name}', {sql_string(SIGNAL_DESCRIPTIONS.get(name, name.replace('_', ' ')))}"
        for name in SIGNALS
    )
    supporting = (
        "filter(signals, s -> sign(s.contribution) = if(predicted_label = 1, 1, -1))"
    )
    selected = (
        f"if(size({supporting}) > 0, slice({supporting}, 1, 3), slice(signals, 1, 1))"
    )
    sentence = """CASE size(w)
        WHEN 1 THEN concat('The strongest signal was ', w[0], '.')
        WHEN 2 THEN concat('The strongest signals were ', w[0], ' and ', w[1], '.')
        ELSE concat('The strongest signals were ', w[0], ', ', w[1], ', and ', w[2], '.') END"""
    # Bind the array to a lambda variable so it is evaluated once, not once per reference.
    return expr(
        f"transform(array(transform({selected}, s -> map({descriptions})[s.feature])), w -> {sentence})[0]"
    )


def reliability_warnings() -> Column:
    """Build an array of warnings for low ``word_count`` or ``vocabulary_hits``; empty if neither applies."""
    length_warning = when(
        col("word_count") < MIN_WORDS,
        format_string(SHORT_MESSAGE_WARNING, "word_count"),
    )
    vocabulary_warning = when(
        col("vocabulary_hits") < MIN_VOCABULARY_HITS,
        format_string(UNFAMILIAR_WORDING_WARNING, "vocabulary_hits"),
    )
    return array_compact(array(length_warning, vocabulary_warning))


def with_vocabulary_matches(
    messages: DataFrame, vocabularies: Mapping[str, Vocabulary]
) -> DataFrame:
    """Add ``body_matches`` and ``subject_matches``; see ``count_vocabulary_matches``."""
    return messages.withColumns(
        {
            f"{field}_matches": count_vocabulary_matches(field, vocabulary)
            for field, vocabulary in vocabularies.items()
        }
    )


def with_warnings(
    messages: DataFrame, vocabularies: Mapping[str, Vocabulary]
) -> DataFrame:
    """Add ``word_count``, ``vocabulary_hits`` and ``warnings`` to messages, without scoring them."""
    counts_df = with_vocabulary_matches(messages, vocabularies).withColumns(
        {
            "word_count": word_count(null_to_empty("body")),
            "vocabulary_hits": expr("body_matches.n_hits + subject_matches.n_hits"),
        }
    )
    return counts_df.withColumn("warnings", reliability_warnings())


def verdict_count_columns() -> list[Column]:
    """Return aggregate expressions over classified messages: ``n_messages``, ``n_phishing`` and ``n_warned``."""
    return [
        expr("count(*) AS n_messages"),
        expr("count_if(predicted_label = 1) AS n_phishing"),
        expr("count_if(size(warnings) > 0) AS n_warned"),
    ]
