"""Parse and normalize unlabelled emails from a queue or landed files into the corpus schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    expr,
    get,
    greatest,
    instr,
    isnotnull,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sha2,
    transform,
    when,
)

from lureline.functions.addresses import strip_comments
from lureline.functions.mime import mime_body, mime_headers
from lureline.functions.text import link_count, null_to_empty, empty_to_null, strip
from lureline.operators.cleaning import with_sender_parts

# Number of leading lines of a text file to scan for headers. Later 'Subject:' and 'From:' lines are body text.
HEADER_LINES = 20

# Captures one line without its terminator. A trailing line break does not produce an extra empty line.
_LINE = r"(?!\z)([^\v\x1c-\x1e]*+)[\v\x1c-\x1e]?"

# Encodes each leading line of a text file as one character: S and F for a Subject or From header
# with a value, s and f for an empty one, _ for a blank line and x for anything else.
_LINE_TYPES_SQL = r"""array_join(transform(top_lines, line -> CASE
    WHEN line = '' THEN '_'
    WHEN line RLIKE r'(?i)\Asubject:' THEN if(length(line) > length('subject:'), 'S', 's')
    WHEN line RLIKE r'(?i)\Afrom:' THEN if(length(line) > length('from:'), 'F', 'f')
    ELSE 'x' END), '')"""
# The header section has at least one non-empty header and extends to the next blank line, if any.
_HEADER_SECTION = "^[^SF]*[SF][^_]*_?"
# The body starts after that blank line or, if there is none, after the last header line consumed.
_HEADER_END_PATTERNS = ("^.*_", "^(?:[^S]*S|.*s)", "^(?:[^F]*F|.*f)")


def is_mime_file(path_col: str = "path") -> Column:
    """Return whether the path ends in '.eml' (case-insensitive)."""
    return col(path_col).rlike(r"(?i)\.eml\z")


def deduplicate_messages(inbox_df: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id``. Redelivered rows are identical, so it is safe to keep any of them."""
    return inbox_df.dropDuplicates(["message_id"])


def to_corpus_schema(messages_df: DataFrame) -> DataFrame:
    """Derive the feature extraction input columns from ``body``, ``subject`` and ``sender``.

    Unlike labelled emails, messages have no upstream link count, so it is computed from the body.
    No rows are dropped, and other columns pass through.
    """
    normalized_df = messages_df.withColumnRenamed("body", "text").withColumns(
        {
            "text": strip(null_to_empty("text")),
            "subject": strip(null_to_empty("subject")),
            "sender": empty_to_null(strip("sender")),
        }
    )
    return with_sender_parts(normalized_df).withColumns(
        {"urls": link_count("text"), "dataset_name": lit("inference")}
    )


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse MIME and plain-text files, adding ``subject``, ``sender``, ``body`` and ``readable``.

    Both formats are parsed in a single pass, and only MIME content is sent to Python workers. Missing
    values are ''; the body of an unreadable message is null.
    """
    is_mime = is_mime_file()
    content = col("content")
    parsed_df = parse_plain_files(files_df, when(~is_mime, content)).withColumns(
        {
            "mime_headers": mime_headers(when(is_mime, content)),
            "mime_body": mime_body(when(is_mime, content)),
        }
    )
    mime_cols = {
        "subject": col("mime_headers.subject"),
        "sender": strip_comments(col("mime_headers.sender")),
        "body": col("mime_body"),
    }
    merged_cols = {
        name: when(is_mime, strip(value)).otherwise(col(name))
        for name, value in mime_cols.items()
    }
    return parsed_df.withColumns(
        {**merged_cols, "readable": ~is_mime | isnotnull("mime_body")}
    ).drop("mime_headers", "mime_body")


def parse_plain_files(files_df: DataFrame, content: Column) -> DataFrame:
    """Add ``subject``, ``sender`` and ``body`` by parsing ``content`` as UTF-8 text with optional headers."""

    def extract_header(line_type: str) -> Column:
        line = get("top_lines", instr("headers", line_type) - 1)
        return null_to_empty(strip(regexp_replace(line, "^[^:]*:", "")))

    lines_df = (
        files_df.withColumn(
            "whole",
            regexp_replace(make_valid_utf8(content.cast("string")), r"\r\n?", "\n"),
        )
        .withColumn("lines", regexp_extract_all("whole", lit(_LINE), 1))
        .withColumn("top_lines", transform(F.slice("lines", 1, HEADER_LINES), strip))
        .withColumn(
            "headers", regexp_extract(expr(_LINE_TYPES_SQL), _HEADER_SECTION, 0)
        )
    )
    n_header_lines = greatest(
        *(length(regexp_extract("headers", regex, 0)) for regex in _HEADER_END_PATTERNS)
    )
    text_after_headers = array_join(
        F.slice("lines", n_header_lines + 1, array_size("lines")), "\n"
    )
    return lines_df.withColumns(
        {
            "subject": extract_header("S"),
            "sender": extract_header("F"),
            "body": strip(
                when(col("headers") != "", text_after_headers).otherwise(col("whole"))
            ),
        }
    ).drop("whole", "lines", "top_lines", "headers")


def describe_files(files_df: DataFrame) -> DataFrame:
    """Return each file's format, size in bytes and SHA-256 digest."""
    return files_df.select(
        "path",
        when(is_mime_file(), "eml").otherwise("text").alias("file_kind"),
        octet_length("content").cast("bigint").alias("n_bytes"),
        sha2("content", 256).alias("content_sha256"),
    )
