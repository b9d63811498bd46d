"""DuckDB reference queries for the signal jobs, used as test oracles."""

from lureline.functions.lexicon import FREE_MAIL_HOSTS, PHRASES
from lureline.operators.signals import SIGNALS
from lureline.plans.corpus_sql import CLEAN_CORPUS, PARSED_ADDRESSES, WHITESPACE_CHARS
from lureline.plans.intake_sql import INFERENCE_ROWS

_BODY = "coalesce(text, '')"
_SUBJECT = "coalesce(subject, '')"
_WORD_COUNT = (
    f"greatest(len(regexp_extract_all({_BODY}, '[^{WHITESPACE_CHARS}]+')), 1)::INTEGER"
)


def _char_count_sql(expr: str, char: str) -> str:
    return f"(len(string_split({expr}, '{char}')) - 1)::INTEGER"


def _phrase_count_sql(expr: str, category: str) -> str:
    return f"len([phrase FOR phrase IN {list(PHRASES[category])} IF contains(lower({expr}), phrase)])::INTEGER"


_BODY_COLUMNS = rf"""
    length({_BODY})::INTEGER AS text_char_count,
    {_WORD_COUNT} AS text_word_count,
    length({_BODY}) / {_WORD_COUNT} AS text_avg_word_len,
    {_char_count_sql(_BODY, "!")} AS text_exclamation_count,
    {_char_count_sql(_BODY, "?")} AS text_question_count,
    len([run FOR run IN regexp_extract_all({_BODY}, '[\pL\pN_]+') IF regexp_full_match(run, '[A-Z][A-Z]+')])
        / {_WORD_COUNT} AS text_caps_ratio,
    regexp_matches({_BODY}, '(?s)<[a-zA-Z/].*>')::INTEGER AS text_has_html"""

_PHRASE_COLUMNS = f"""
    {_phrase_count_sql(_BODY, "urgency")} AS text_urgency_kw,
    {_phrase_count_sql(_BODY, "financial")} AS text_financial_kw,
    {_phrase_count_sql(_BODY, "action")} AS text_action_kw,
    {_phrase_count_sql(_BODY, "threat")} AS text_threat_kw,
    {_phrase_count_sql(_BODY, "prize")} AS text_prize_kw,
    {_phrase_count_sql(_SUBJECT, "urgency")} AS subject_urgency_kw,
    {_phrase_count_sql(_SUBJECT, "action")} AS subject_action_kw"""

_HEADER_COLUMNS = f"""
    length({_SUBJECT})::INTEGER AS subject_len,
    {_char_count_sql(_SUBJECT, "!")} AS subject_exclamation,
    (length({_SUBJECT}) > 3 AND upper({_SUBJECT}) = {_SUBJECT}
        -- DuckDB leaves these as they are, although they upper-case to several letters.
        AND NOT regexp_matches({_SUBJECT}, '[ŉǰΐΰևẖ-ẚﬀ-ﬆ]'))::INTEGER AS subject_all_caps,
    (coalesce(sender_domain, '') IN (
        SELECT provider_domain FROM free_providers UNION SELECT unnest({list(FREE_MAIL_HOSTS)})
    ))::INTEGER AS sender_free_provider,
    regexp_matches(coalesce(sender_domain, ''), '[0-9]')::INTEGER AS sender_domain_has_digits,
    (sender_name IS NOT NULL)::INTEGER AS sender_has_display_name,
    coalesce(urls, 0) AS url_count,
    coalesce(urls, 0) / {_WORD_COUNT} AS url_density"""

_ALL_COLUMNS = f"{_BODY_COLUMNS}, {_PHRASE_COLUMNS}, {_HEADER_COLUMNS}"
_SIGNAL_NAMES = ", ".join(SIGNALS)

BODY_SIGNALS = f"SELECT row_id, {_BODY_COLUMNS} FROM raw_emails"

PHRASE_COUNTS = f"SELECT row_id, {_PHRASE_COLUMNS} FROM raw_emails"

HEADER_SIGNALS = f"SELECT row_id, {_HEADER_COLUMNS} FROM raw_emails JOIN ({PARSED_ADDRESSES}) USING (row_id)"

CORPUS_SIGNALS = f"SELECT row_id, split, label, {_SIGNAL_NAMES} FROM (SELECT *, {_ALL_COLUMNS} FROM ({CLEAN_CORPUS}))"

CORPUS_SIGNAL_VALUES = f"SELECT * FROM ({CORPUS_SIGNALS}) UNPIVOT (amount FOR feature IN ({_SIGNAL_NAMES}))"

INBOX_SIGNAL_VALUES = f"""
SELECT * FROM (SELECT message_id, {_ALL_COLUMNS} FROM ({INFERENCE_ROWS})) UNPIVOT (amount FOR feature IN ({_SIGNAL_NAMES}))
"""

_INDEXED_SIGNAL_NAMES = f"SELECT unnest({list(SIGNALS)}) AS feature, unnest(range({len(SIGNALS)}))::INTEGER AS feature_no"

SIGNAL_SCALES = f"""
WITH amounts AS ({CORPUS_SIGNAL_VALUES}), scales AS (
    SELECT feature, feature_no, coalesce(nullif(max(abs(amount)) FILTER (split = 'train'), 0), 1) AS maxabs
    FROM ({_INDEXED_SIGNAL_NAMES}) LEFT JOIN amounts USING (feature) GROUP BY feature, feature_no
)
SELECT feature, feature_no, maxabs, count(*) FILTER (split = 'test' AND abs(amount) > maxabs) AS n_test_beyond
FROM scales LEFT JOIN amounts USING (feature) GROUP BY feature, feature_no, maxabs
"""

SIGNAL_CLASS_MEANS = f"""
SELECT feature, avg(amount) FILTER (label = 1) AS phishing_mean, avg(amount) FILTER (label <> 1) AS legit_mean,
       phishing_mean - legit_mean AS mean_gap
FROM ({CORPUS_SIGNAL_VALUES}) WHERE split = 'train' GROUP BY feature HAVING abs(mean_gap) > 0.01
"""

SIGNAL_DRIFT = f"""
WITH train AS (
    SELECT feature, avg(amount) AS train_mean, max(amount) AS train_max
    FROM ({CORPUS_SIGNAL_VALUES}) WHERE split = 'train' GROUP BY feature
)
SELECT feature, train_mean, train_max, avg(amount) AS inbox_mean,
       count(*) FILTER (amount > train_max) AS n_inbox_above
FROM ({_INDEXED_SIGNAL_NAMES}) LEFT JOIN train USING (feature) LEFT JOIN ({INBOX_SIGNAL_VALUES}) USING (feature)
GROUP BY feature, train_mean, train_max
"""

_THEMED_PHRASES = [
    {"theme": category, "phrase": phrase}
    for category, phrases in PHRASES.items()
    for phrase in phrases
]

PHRASE_HIT_RATES = f"""
SELECT theme, phrase,
       count(*) FILTER (hit AND label = 1) AS n_phishing, count(*) FILTER (hit AND label <> 1) AS n_legit,
       avg(hit::INTEGER) FILTER (label = 1) AS phishing_share, avg(hit::INTEGER) FILTER (label <> 1) AS legit_share
FROM (
    SELECT *, contains(lowered, phrase) AS hit
    FROM (
        SELECT *, unnest({_THEMED_PHRASES}, recursive := true)
        FROM (SELECT label, lower(text) AS lowered FROM ({CLEAN_CORPUS}) WHERE split = 'train')
    )
) GROUP BY theme, phrase
"""
