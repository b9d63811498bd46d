"""DuckDB reference implementations of selected queries, used by the tests to compute expected results."""

from lureline.llm.quality import STOP_WORDS

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE
worded AS (SELECT doc_id, {_WORDS} AS words FROM (SELECT doc_id, {_ASCII_LOWER} AS text FROM documents)),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest(list_transform(range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1:i + 5], ' ')))
            AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id != b.doc_id GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 75 * (a.n + b.n - shared.n)),
reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON one = member)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(member) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

REPEATED_PASSAGE_REMOVAL = f"""
WITH worded AS (SELECT doc_id, {_WORDS} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n FROM worded),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
        AS passage
    FROM placed),
judged AS (SELECT *, place + 50 <= n AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS seen FROM windows),
covered AS (
    SELECT doc_id, word, place, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM worded LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

QUALITY_VERDICTS = rf"""
WITH worded AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS} AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n FROM worded),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
        AS phrase
    FROM placed),
twinned AS (SELECT *, place + 8 <= n AND count(*) OVER (PARTITION BY doc_id, phrase) > 1 AS twice FROM windows),
covered AS (SELECT *, bool_or(twice) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS again FROM twinned),
by_word AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
        count(word) FILTER (again) AS n_repeat_words,
        count(word) FILTER (regexp_matches(word, '\pL')) AS n_letter_words,
        count(word) FILTER (lower(word) IN {tuple(" ".join(STOP_WORDS.values()).split())}) AS n_stop_words
    FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id),
judged AS (
    SELECT by_word.*, len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        len([line FOR line IN lines IF regexp_matches(line, '^[\s\v]*[-*•‣◦][\s\v]')]) AS n_bullet_lines,
        len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\s\v]*$')]) AS n_ellipsis_lines,
        [
            if(n_words < 20, 'too_short', NULL),
            if(100 * n_repeat_words > 30 * n_words, 'repeated_phrases', NULL),
            if(word_chars NOT BETWEEN 3 * n_words AND 12 * n_words, 'word_length', NULL),
            if(100 * n_symbols > 10 * n_words, 'symbols', NULL),
            if(100 * n_letter_words < 70 * n_words, 'words_without_letters', NULL),
            if(100 * n_stop_words < 3 * n_words, 'few_stop_words', NULL),
            if(100 * n_dup_lines > 50 * len(lines), 'repeated_lines', NULL),
            if(100 * n_bullet_lines > 90 * len(lines), 'bullet_lines', NULL),
            if(100 * n_ellipsis_lines > 30 * len(lines), 'cut_off_lines', NULL)
        ] AS outcomes
    FROM worded JOIN by_word USING (doc_id))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, list_count(outcomes) = 0 AS kept,
    [name FOR name IN outcomes IF name IS NOT NULL] AS failed_rules
FROM judged
"""
