"""SQL literals for expressions that are too large to build one JVM call at a time."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def sql_string(value: str) -> str:
    """Return ``value`` as a quoted and escaped Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_double(value: float | None) -> str:
    """Return a Spark SQL double expression that round-trips ``value`` exactly."""
    return "double(null)" if value is None else f"double('{float(value)!r}')"


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build a large array literal, sent to the JVM as a single JSON string that the optimiser parses once."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
