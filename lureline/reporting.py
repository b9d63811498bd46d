"""Format a job's small result tables and report them through ``logging``."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from lureline.concurrency import run_concurrently

logger = logging.getLogger(__name__)

MAX_REPORT_ROWS = 1_000


def format_table(frame: DataFrame, max_rows: int = MAX_REPORT_ROWS) -> str:
    """Format up to ``max_rows`` rows as aligned text, noting any truncation. A single row is shown vertically."""
    rows = frame.take(max_rows + 1)
    cells = [
        frame.columns,
        *([_format_value(value) for value in row] for row in rows[:max_rows]),
    ]
    if len(rows) == 1:
        cells = list(zip(*cells))
    widths = [max(map(len, column)) for column in zip(*cells)]
    lines = ["  ".join(map(str.ljust, row, widths)).rstrip() for row in cells]
    if len(rows) > max_rows:
        lines.append(f"(showing the first {max_rows:,} rows)")
    return "\n".join(lines)


def log_tables(tables: Mapping[str, DataFrame]) -> None:
    """Compute the tables concurrently and log each under its title."""
    spark = next(iter(tables.values())).sparkSession
    formatted_tables = run_concurrently(
        spark, *(partial(format_table, df) for df in tables.values())
    )
    for title, text in zip(tables, formatted_tables):
        logger.info("%s\n%s\n", title, text)


def _format_value(value: object) -> str:
    if value is None:
        return "-"
    if isinstance(value, float):
        return f"{value:.4f}"
    if isinstance(value, (list, tuple)):
        return "[" + ", ".join(map(_format_value, value)) + "]"
    # Email content is untrusted, so replace control characters to prevent terminal escape and log injection.
    return "".join(
        character if character.isprintable() else " " for character in str(value)
    )
