"""Ingest unlabelled emails: parse message files and convert inbox messages to the corpus schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lureline.operators.cleaning import with_sender_parts
from lureline.operators.messages import (
    to_corpus_schema,
    is_mime_file,
    parse_files,
    parse_plain_files,
)
from lureline.plans.inputs import read_message_files, inbox

_SENDER_PARTS = ("sender_name", "sender_email", "sender_domain")


def parse_eml_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded subject and parsed sender of each MIME message file."""
    parsed_df = parse_files(read_message_files(spark, data_dir).filter(is_mime_file()))
    return with_sender_parts(parsed_df).select("path", "subject", *_SENDER_PARTS)


def extract_mime_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the body text of each MIME message file, excluding attachments and HTML alternatives."""
    return parse_files(
        read_message_files(spark, data_dir).filter(is_mime_file())
    ).select("path", "readable", "body")


def parse_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-MIME file into subject, sender and body, using optional header lines near the top."""
    files_df = read_message_files(spark, data_dir).filter(~is_mime_file())
    return parse_plain_files(files_df, col("content")).select(
        "path", "subject", "sender", "body"
    )


def inference_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated inbox messages with trimmed text, parsed senders and link counts."""
    messages_df = to_corpus_schema(inbox(spark, data_dir))
    return messages_df.select(
        "message_id",
        "text",
        "subject",
        "sender",
        *_SENDER_PARTS,
        "urls",
        "dataset_name",
    )
