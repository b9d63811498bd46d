"""Clean raw labelled e-mails: strip whitespace, drop invalid rows and deduplicate.

Two e-mails are duplicates if their stripped text, subject and sender are equal. Deduplication keeps
one row per group, preferring train over test so that no test e-mail was trained on, then the lowest
``row_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnull,
    min_by,
    row_number,
    struct,
    when,
)

from lureline.functions.addresses import (
    extract_display_name,
    extract_domain,
    extract_email_address,
    escape_nested_comments,
)
from lureline.functions.text import WHITE_SPACE, strip, strip_body
from lureline.operators.sizing import MAX_BROADCAST_ROWS
from lureline.schemas import CLEAN_EMAILS, RAW_EMAILS, require_columns

# Values treated as a missing body, matched case-insensitively.
PLACEHOLDER_BODIES = ("", "null", "empty", "nan", "none")

_PADDED_HEADERS = ("subject", "sender", "receiver", "dataset_name")
_PLACEHOLDER_PATTERN = (
    rf"\A[{WHITE_SPACE}]*+(?i:{'|'.join(PLACEHOLDER_BODIES)})[{WHITE_SPACE}]*+\z"
)

# Hash the three deduplication columns, so bodies are never sort or shuffle keys. The length
# prefixes make column boundaries unambiguous and distinguish null from ''.
_FINGERPRINT_SQL = """unhex(sha2(concat_ws(':',
    nvl(octet_length(subject), -1), nvl(octet_length(sender), -1), subject, sender, text), 256))"""


def dedup_sort_key(split_col: str = "split", row_id_col: str = "row_id") -> Column:
    """Return the sort key for ranking duplicates; the row with the smallest key is kept."""
    return struct(
        (col(split_col) != "train").alias("not_train"), col(row_id_col).alias("row_id")
    )


def screen_emails(raw: DataFrame) -> DataFrame:
    """Cast and strip every raw row, adding its ``fingerprint`` and its ``defect``, if any."""
    require_columns(raw.columns, RAW_EMAILS, "the raw mail")
    typed = raw.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in RAW_EMAILS.items())
    )
    text = col("text")
    defect = when(text.isNull() | text.rlike(_PLACEHOLDER_PATTERN), "bad_text").when(
        isnull("label"), "null_label"
    )
    headers = {name: strip(name) for name in _PADDED_HEADERS}
    stripped = typed.withColumns(
        {"defect": defect, "text": strip_body(text), **headers}
    )
    return stripped.withColumn("fingerprint", expr(_FINGERPRINT_SQL))


def filter_valid_emails(raw: DataFrame) -> DataFrame:
    """Return the stripped rows that have a body and a label, including duplicates, with their ``fingerprint``."""
    return screen_emails(raw).filter("defect IS NULL").drop("defect")


def deduplicate_emails(valid_emails: DataFrame) -> DataFrame:
    """Keep one row per fingerprint.

    Spark applies the one-row group limit in every input partition before the shuffle, so a mass mailing
    cannot cause skew. Only columns used downstream are shuffled: a job that needs just metrics derived
    from the body should add them before this step.
    """
    window = Window.partitionBy("fingerprint").orderBy(dedup_sort_key())
    ranked = valid_emails.withColumn("copy_no", row_number().over(window))
    return ranked.filter("copy_no = 1").drop("copy_no")


def with_sender_parts(emails: DataFrame) -> DataFrame:
    """Add the name, address and domain of the stripped ``sender``."""
    escaped = emails.withColumn("mailbox", escape_nested_comments("sender"))
    mailbox = col("mailbox")
    parsed = escaped.withColumns(
        {
            "sender_name": extract_display_name(mailbox),
            "sender_email": extract_email_address(mailbox),
        }
    )
    return parsed.withColumn("sender_domain", extract_domain("sender_email")).drop(
        "mailbox"
    )


def with_address_parts(emails: DataFrame) -> DataFrame:
    """Add the parts of the stripped ``sender``, and the address and domain of the stripped ``receiver``."""
    escaped = with_sender_parts(emails).withColumn(
        "mailbox", escape_nested_comments("receiver")
    )
    parsed = escaped.withColumn("receiver_email", extract_email_address(col("mailbox")))
    return parsed.withColumn("receiver_domain", extract_domain("receiver_email")).drop(
        "mailbox"
    )


def clean_emails(raw: DataFrame) -> DataFrame:
    """Return the clean corpus: one row per distinct valid e-mail, with parsed addresses."""
    return with_address_parts(deduplicate_emails(filter_valid_emails(raw))).select(
        *CLEAN_EMAILS
    )


def select_rows_to_upsert(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return ``fingerprint`` and ``row_id`` of the deduplicated ``incoming`` rows to upsert into ``existing``.

    These are new e-mails and those that sort before their existing duplicate; ``replaces`` is that
    duplicate's ``row_id``. Both inputs should be stored tables, so that only these keys and the split are read.
    """
    existing_keys = existing.selectExpr(
        "fingerprint", "split AS stored_split", "row_id AS replaces"
    )
    if incoming.count() <= MAX_BROADCAST_ROWS:
        # For a small batch, a broadcast semi-join filters the corpus during the scan and avoids shuffling it.
        existing_keys = existing_keys.join(
            broadcast(incoming.select("fingerprint")), "fingerprint", "left_semi"
        )
    is_upsert = isnull("replaces") | (
        dedup_sort_key() < dedup_sort_key("stored_split", "replaces")
    )
    return (
        incoming.join(existing_keys, "fingerprint", "left")
        .filter(is_upsert)
        .select("fingerprint", "row_id", "replaces")
    )


def audit_cleaning(raw: DataFrame) -> DataFrame:
    """Count the rows kept and the rows dropped for each reason, per source and split.

    Duplicates are pre-aggregated by source and split, so the ranking window sees only a
    few rows per e-mail.
    """
    counts = (
        screen_emails(raw)
        .groupBy("dataset_name", "split", "defect", "fingerprint")
        .agg(count("*").alias("n"), F.min("row_id").alias("row_id"))
    )
    is_first = (
        row_number().over(
            Window.partitionBy("defect", "fingerprint").orderBy(dedup_sort_key())
        )
        == 1
    )
    return (
        counts.withColumn("kept", (isnull("defect") & is_first).cast("int"))
        .groupBy("dataset_name", "split")
        .agg(
            expr("sum(n) AS n_read"),
            expr("sum(if(defect = 'bad_text', n, 0)) AS n_bad_text"),
            expr("sum(if(defect = 'null_label', n, 0)) AS n_null_label"),
            expr("sum(if(defect IS NULL, n - kept, 0)) AS n_duplicate"),
            expr("sum(kept) AS n_kept"),
        )
    )


def find_duplicate_groups(raw: DataFrame) -> DataFrame:
    """Return one row per duplicated e-mail: the row kept, counts per split, and whether labels conflict."""
    return (
        filter_valid_emails(raw)
        .groupBy("fingerprint")
        .agg(
            min_by("row_id", dedup_sort_key()).alias("kept_row_id"),
            min_by("label", dedup_sort_key()).alias("kept_label"),
            expr("count(*) AS n_copies"),
            expr("count_if(split = 'train') AS n_train"),
            expr("count_if(split = 'test') AS n_test"),
            expr("min(label) != max(label) AS labels_conflict"),
        )
        .filter("n_copies > 1")
        .drop("fingerprint")
    )
