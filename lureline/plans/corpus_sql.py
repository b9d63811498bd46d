"""DuckDB reference queries that the tests use to cross-check the corpus jobs."""

WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

_WORD = r'[^ \t\r\n<>(),;:@"]+'
_ADDRESS = rf"{_WORD}(?:@{_WORD})?"
# Match the five common single-mailbox formats: bare, bracketed, named, quoted and commented.
_NAMED_ADDRESS = rf'^(?:"([^"]*)"|([^<>(),;:@"]*))\s*<({_ADDRESS})>$'
_COMMENTED_ADDRESS = rf"^({_ADDRESS})\s*(?:\(([^()]*)\))?$"


def strip_sql(value: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({value}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def link_count_sql(value: str) -> str:
    """Return SQL that counts the links in a string."""
    return rf"len(regexp_extract_all({value}, '(?i)(https?://|www\.)[^{WHITESPACE_CHARS}]+'))::INTEGER"


def address_parts_sql(column: str) -> str:
    """Return SQL that parses a stripped sender or receiver into name, address and domain columns."""
    value = (
        f"CASE WHEN lower({column}) NOT IN ('null', 'none', 'nan') THEN {column} END"
    )
    name = rf"""regexp_extract({value}, '{_NAMED_ADDRESS}', 1)
        || regexp_replace(regexp_extract({value}, '{_NAMED_ADDRESS}', 2), '[ \t\r\n]+', ' ', 'g')
        || regexp_extract({value}, '{_COMMENTED_ADDRESS}', 2)"""
    address = f"lower(regexp_extract({value}, '{_NAMED_ADDRESS}', 3) || regexp_extract({value}, '{_COMMENTED_ADDRESS}', 1))"
    return rf"""nullif({strip_sql(name)}, '') AS {column}_name,
        nullif({address}, '') AS {column}_email,
        nullif(regexp_extract({address}, '@([a-z0-9.-]+\.[a-z][a-z]+)', 1), '') AS {column}_domain"""


STRIPPED_EMAILS = f"""
SELECT row_id, {strip_sql("text")} AS text, {strip_sql("subject")} AS subject, label,
       {strip_sql("sender")} AS sender, {strip_sql("receiver")} AS receiver, date, urls,
       {strip_sql("dataset_name")} AS dataset_name, split
FROM raw_emails
"""

PARSED_EMAILS = f"""
SELECT row_id, text, subject, label, sender, sender_name, sender_email, sender_domain,
       receiver, receiver_email, receiver_domain, date, urls, dataset_name, split
FROM (SELECT *, {address_parts_sql("sender")}, {address_parts_sql("receiver")} FROM ({STRIPPED_EMAILS}))
"""

PARSED_ADDRESSES = f"""
SELECT row_id, sender_name, sender_email, sender_domain, receiver_email, receiver_domain FROM ({PARSED_EMAILS})
"""

HAS_TEXT = "lower(coalesce(text, '')) NOT IN ('', 'null', 'empty', 'nan', 'none')"
DEDUP_WINDOW = "(PARTITION BY text, subject, sender ORDER BY split <> 'train', row_id)"

CLEAN_CORPUS = f"""
SELECT * FROM ({PARSED_EMAILS}) WHERE {HAS_TEXT} AND label IS NOT NULL QUALIFY row_number() OVER {DEDUP_WINDOW} = 1
"""

CLEANING_AUDIT = f"""
SELECT dataset_name, split, count(*) AS n_read,
       count(*) FILTER (NOT {HAS_TEXT}) AS n_bad_text,
       count(*) FILTER ({HAS_TEXT} AND label IS NULL) AS n_null_label,
       count(*) FILTER ({HAS_TEXT} AND label IS NOT NULL AND kept IS NULL) AS n_duplicate,
       count(kept) AS n_kept
FROM ({STRIPPED_EMAILS}) LEFT JOIN (SELECT row_id, true AS kept FROM ({CLEAN_CORPUS})) USING (row_id)
GROUP BY dataset_name, split
"""

DUPLICATE_GROUPS = f"""
SELECT first(row_id ORDER BY split <> 'train', row_id) AS kept_row_id,
       first(label ORDER BY split <> 'train', row_id) AS kept_label,
       count(*) AS n_copies,
       count(*) FILTER (split = 'train') AS n_train,
       count(*) FILTER (split = 'test') AS n_test,
       count(DISTINCT label) > 1 AS labels_conflict
FROM ({STRIPPED_EMAILS}) WHERE {HAS_TEXT} AND label IS NOT NULL
GROUP BY text, subject, sender HAVING count(*) > 1
"""

STRATIFIED_FOLDS = f"""
WITH train AS (
    SELECT row_id, label, min(row_id) OVER (PARTITION BY label) AS first_row,
           row_number() OVER (PARTITION BY label ORDER BY row_id) AS place
    FROM ({CLEAN_CORPUS}) WHERE split = 'train'
), dealt AS (
    SELECT label, (row_number() OVER (ORDER BY first_row, row_id) - 1) % 3 AS fold FROM train
), seats AS (
    SELECT label, fold, row_number() OVER (PARTITION BY label ORDER BY fold) AS place FROM dealt
)
SELECT row_id, label, fold::INTEGER AS fold FROM train JOIN seats USING (label, place)
"""

CORPUS_STATS = f"""
SELECT portion, count(row_id) AS n_total,
       count(*) FILTER (label = 1) AS n_phishing,
       count(*) FILTER (label <> 1) AS n_legit,
       coalesce(avg((label = 1)::INTEGER), 0) AS pct_phishing,
       coalesce(avg(length(text)), 0) AS avg_text_length,
       count(sender_email) AS n_with_sender
FROM (VALUES ('full'), ('train'), ('test')) AS portions(portion)
LEFT JOIN (SELECT *, unnest(['full', split]) AS portion FROM ({CLEAN_CORPUS})) USING (portion)
GROUP BY portion
"""

SOURCE_COUNTS = f"""
SELECT dataset_name, count(*) AS n_emails,
       (row_number() OVER (ORDER BY count(*) DESC, dataset_name))::INTEGER AS rank_no
FROM ({CLEAN_CORPUS}) WHERE dataset_name IS NOT NULL GROUP BY dataset_name
"""

CORPUS_SUMMARY_LINES = f"""
WITH totals AS (SELECT * FROM ({CORPUS_STATS}) WHERE portion = 'full')
SELECT unnest([1, 2, 3, 4, 5, 6]) AS line_no, unnest([
    printf('Total: %,d emails', n_total),
    printf('  Phishing/spam: %,d (%.1f%%)', n_phishing, 100 * pct_phishing),
    printf('  Legitimate:    %,d (%.1f%%)', n_legit, 100 * (1 - pct_phishing)),
    printf('  Avg text length: %,d chars', round_even(avg_text_length, 0)::BIGINT),
    printf('  With non-null sender: %,d', n_with_sender),
    '  By source:']) AS line
FROM totals
UNION ALL
SELECT 6 + rank_no, printf('    %s: %,d', dataset_name, n_emails) FROM ({SOURCE_COUNTS})
"""

CLASS_BALANCE = f"""
SELECT split, label, count(*) AS n_emails,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS class_rate,
       CASE WHEN split = 'train' THEN sum(count(*)) OVER (PARTITION BY split) / (2 * count(*)) END AS class_weight
FROM ({CLEAN_CORPUS}) GROUP BY split, label
"""

SENDER_DOMAIN_PROFILE = f"""
SELECT sender_domain, count(*) AS n_emails, count(*) FILTER (label = 1) AS n_phishing,
       avg((label = 1)::INTEGER) AS phishing_rate,
       count(DISTINCT sender_email) AS n_senders, count(DISTINCT receiver_domain) AS n_receiver_domains
FROM ({CLEAN_CORPUS}) GROUP BY sender_domain
"""

LINK_COUNT_COMPARISON = f"""
SELECT dataset_name, count(*) AS n_emails, count(*) - count(urls) AS n_missing,
       count(*) FILTER (urls = recount) AS n_equal,
       count(*) FILTER (urls > recount) AS n_upstream_higher,
       count(*) FILTER (urls < recount) AS n_upstream_lower,
       coalesce(sum(urls), 0)::BIGINT AS upstream_total, sum(recount)::BIGINT AS recount_total
FROM (SELECT *, {link_count_sql("text")} AS recount FROM ({CLEAN_CORPUS})) GROUP BY dataset_name
"""
