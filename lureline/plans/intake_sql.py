"""DuckDB reference query for converting inbox messages to the corpus schema, used as a test oracle."""

from lureline.plans.corpus_sql import address_parts_sql, link_count_sql, strip_sql

INFERENCE_ROWS = f"""
SELECT *, {address_parts_sql("sender")}, {link_count_sql("text")} AS urls, 'inference' AS dataset_name
FROM (
    SELECT DISTINCT message_id, coalesce({strip_sql("body")}, '') AS text,
           coalesce({strip_sql("subject")}, '') AS subject, nullif({strip_sql("sender")}, '') AS sender
    FROM inbox_messages
)
"""
