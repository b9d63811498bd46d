"""Schemas of the tables that the jobs read and write."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

RAW_EMAILS = {
    "row_id": "bigint",
    "text": "string",
    "subject": "string",
    "label": "int",
    "sender": "string",
    "receiver": "string",
    "date": "timestamp_ntz",
    "urls": "int",
    "dataset_name": "string",
    "split": "string",
}

CLEAN_EMAILS = {
    "row_id": "bigint",
    "text": "string",
    "subject": "string",
    "label": "int",
    "sender": "string",
    "sender_name": "string",
    "sender_email": "string",
    "sender_domain": "string",
    "receiver": "string",
    "receiver_email": "string",
    "receiver_domain": "string",
    "date": "timestamp_ntz",
    "urls": "int",
    "dataset_name": "string",
    "split": "string",
}

TABLES = {
    "raw_emails": RAW_EMAILS,
    "message_files": {
        "path": "string",
        "modified_at": "timestamp_ntz",
        "size_bytes": "bigint",
        "content": "binary",
    },
    "inbox_messages": {
        "message_id": "bigint",
        "received_at": "timestamp_ntz",
        "sent_at": "timestamp_ntz",
        "body": "string",
        "subject": "string",
        "sender": "string",
    },
    "detector_scores": {
        "row_id": "bigint",
        "detector": "string",
        "kind": "string",
        "score": "double",
        "label": "int",
    },
    "free_providers": {"provider_domain": "string"},
    "model_vocabulary": {
        "idx": "bigint",
        "field": "string",
        "term": "string",
        "idf": "double",
    },
    "model_scales": {"idx": "bigint", "feature": "string", "maxabs": "double"},
    "model_weights": {
        "idx": "bigint",
        "model": "string",
        "fold": "int",
        "coef": "double",
    },
    "model_folds": {
        "model": "string",
        "fold": "int",
        "intercept": "double",
        "calib_a": "double",
        "calib_b": "double",
    },
}

MISSING_COLUMNS_MESSAGE = "%s lacks required columns: %s"


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a name-to-type mapping to a DDL schema string for Spark readers."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {data_type}"
        for name, data_type in columns.items()
    )


def require_columns(
    actual_columns: Iterable[str], required_columns: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns missing from ``source``."""
    missing_columns = sorted(set(required_columns) - set(actual_columns))
    if missing_columns:
        raise MissingColumnsError(
            MISSING_COLUMNS_MESSAGE % (source, ", ".join(missing_columns))
        )
