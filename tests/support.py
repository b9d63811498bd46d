"""Helpers for building small test tables and comparing results."""

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lureline.schemas import TABLES, to_ddl

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_sample_folder(name):
    """Return the path of the named sample dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def create_arrow_table(table_name, rows):
    """Create an Arrow table from dicts using the named table's schema. Missing values become null."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema(
            {name: ARROW_TYPES[dtype] for name, dtype in TABLES[table_name].items()}
        ),
    )


def create_df(spark, table_name, rows):
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), to_ddl(TABLES[table_name])
    )


def write_table(folder, table_name, rows, part=0):
    """Write the rows as one Parquet part file in the table's folder."""
    path = Path(folder) / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table_name, rows), path / f"part-{part}.parquet")


def read_rows(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def make_email(row_id, text="hello there", **fields):
    """Build a raw email record with benign defaults."""
    return {"row_id": row_id, "text": text, "label": 0, "split": "train", **fields}


def collect_as_dicts(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def run_sql(folder, sql, **table_overrides):
    """Run DuckDB SQL over a folder of tables and return an Arrow table. Keyword arguments override a table's rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in sql:
                connection.register(path.stem, pq.read_table(path))
        for table_name, rows in table_overrides.items():
            connection.register(table_name, create_arrow_table(table_name, rows))
        return pa.table(connection.sql(sql))


def is_close(actual, expected, tolerance=1e-9):
    if isinstance(expected, float) and isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    if isinstance(expected, list) and isinstance(actual, list):
        return len(actual) == len(expected) and all(
            is_close(a, e, tolerance) for a, e in zip(actual, expected)
        )
    if isinstance(expected, dict) and isinstance(actual, dict):
        return actual.keys() == expected.keys() and all(
            is_close(actual[k], expected[k], tolerance) for k in expected
        )
    return actual == expected


def assert_same_rows(result, expected, tolerance=1e-9):
    """Assert a DataFrame or list of rows equals the expected dicts in any order, with a tolerance for floats."""

    def get_sort_key(row):
        values = [value for _, value in sorted(row.items())]
        exact_values = [
            repr(value) for value in values if not isinstance(value, (float, list))
        ]
        return exact_values, [value for value in values if isinstance(value, float)]

    actual = sorted(
        result if isinstance(result, list) else collect_as_dicts(result),
        key=get_sort_key,
    )
    expected = sorted(expected, key=get_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if not is_close(actual_row, expected_row, tolerance):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


def assert_matches_sql(result, folder, sql):
    actual = result.toArrow()
    expected = run_sql(folder, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def select_columns(rows, *columns):
    """Return the rows with only the given columns."""
    return [{column: row[column] for column in columns} for row in rows]
