"""Read the input tables, each a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, format_string, raise_error, when
from pyspark.sql.types import StructType

from lureline.schemas import (
    MISSING_COLUMNS_MESSAGE,
    TABLES,
    MissingColumnsError,
    to_ddl,
    require_columns,
)
from lureline.sources.folders import Location, escape_glob

# Each micro-batch reads about one full input partition per core.
_STREAM_BYTES_PER_CORE = 128 << 20

# Sentinels for missing columns: an extreme value of each type that does not occur in real data.
_NULL_SENTINELS = {
    "string": "'\U0010ffff absent'",
    "binary": "'\U0010ffff absent'",
    "tinyint": "-127Y",
    "smallint": "-32765S",
    "int": "-2147483641",
    "bigint": "-9223372036854775801L",
    "float": "-3.4e38F",
    "double": "-1.79e308D",
    "timestamp": "TIMESTAMP '9999-12-30 23:59:58.765432Z'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9999-12-30 23:59:58.765432'",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table declared in ``TABLES`` from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, table), TABLES[table])


def read_parquet(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> DataFrame:
    """Read ``columns``, cast to their declared types. Raise if the path is missing or any file lacks a column."""
    Location(spark, path).require()
    df = spark.read.parquet(escape_glob(path))
    files = df._jdf.inputFiles()
    if len(files) > 1:
        inferred_types = dict(df.dtypes)
        _validate_file_columns(
            spark,
            path,
            {name: inferred_types.get(name, dtype) for name, dtype in columns.items()},
        )
    require_columns(df.columns, columns, unquote(files[0]))
    return _cast_to_schema(df, columns)


def read_lookup_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a model table or site-specific list with its fixed schema, avoiding a schema inference job."""
    path = table_path(data_dir, table)
    Location(spark, path).require()
    return spark.read.schema(to_ddl(TABLES[table])).parquet(escape_glob(path))


def read_site_providers(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read the site's additional free email providers, or return None if the table does not exist."""
    table_exists = Location(spark, table_path(data_dir, "free_providers")).exists()
    return (
        read_lookup_table(spark, data_dir, "free_providers") if table_exists else None
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream with its declared schema, picking up new files added to its folder.

    Micro-batches are limited by bytes unless ``files_per_batch`` is set. A file with missing columns raises
    an error: immediately if it already exists, otherwise in the micro-batch that reads it.
    """
    path = table_path(data_dir, table)
    columns = TABLES[table]
    Location(spark, path).require()
    if len(
        spark.read.schema(to_ddl(columns)).parquet(escape_glob(path))._jdf.inputFiles()
    ):
        read_table(spark, data_dir, table)
    if files_per_batch:
        rate_limit = {"maxFilesPerTrigger": files_per_batch}
    else:
        rate_limit = {
            "maxBytesPerTrigger": spark.sparkContext.defaultParallelism
            * _STREAM_BYTES_PER_CORE
        }
    # The default maxFileAge would skip files more than a week older than the newest one.
    reader = spark.readStream.options(maxFileAge="36500d", **rate_limit).schema(
        _schema_with_sentinel_defaults(columns)
    )
    # Using a glob pattern allows the table to be either a single file or a folder.
    df = reader.parquet(f"{escape_glob(data_dir)}/{{{table}.parquet}}")
    has_missing_cols, error_message = _build_missing_columns_check(columns)
    return _cast_to_schema(
        df.filter(when(has_missing_cols, raise_error(error_message)).otherwise(True)),
        columns,
    )


def _cast_to_schema(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    return rows.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns.items())
    )


def _validate_file_columns(
    spark: SparkSession, path: str, columns: Mapping[str, str]
) -> None:
    """Raise if any file lacks a column, detected by filtering for sentinel values.

    Sentinels fall outside a valid file's min/max statistics, so predicate pushdown skips that file. Spark
    cannot always push down timestamp filters, so those are checked separately to avoid reading every column.
    """
    df = spark.read.schema(_schema_with_sentinel_defaults(columns)).parquet(
        escape_glob(path)
    )
    timestamp_cols = {
        name: dtype
        for name, dtype in columns.items()
        if dtype in ("timestamp", "timestamp_ntz")
    }
    other_cols = {
        name: dtype
        for name, dtype in columns.items()
        if dtype in _NULL_SENTINELS and name not in timestamp_cols
    }
    if any(
        df.filter(_build_missing_columns_check(cols)[0]).count()
        for cols in (other_cols, timestamp_cols)
        if cols
    ):
        has_missing_cols, error_message = _build_missing_columns_check(columns)
        raise MissingColumnsError(
            df.filter(has_missing_cols).agg(F.min(error_message)).first()[0]
        )


def _schema_with_sentinel_defaults(columns: Mapping[str, str]) -> StructType:
    """Build a read schema in which columns missing from a file default to a sentinel instead of null."""
    # The reader does not support binary defaults, so binary is read as string, which Spark does not decode.
    schema = StructType.fromDDL(
        to_ddl(
            {
                name: "string" if dtype == "binary" else dtype
                for name, dtype in columns.items()
            }
        )
    )
    for field in schema:
        if sentinel := _NULL_SENTINELS.get(columns[field.name]):
            field.metadata = {"EXISTS_DEFAULT": sentinel}
    return schema


def _build_missing_columns_check(columns: Mapping[str, str]) -> tuple[Column, Column]:
    """Return a predicate for rows from files with missing columns, and a message naming the file and columns."""
    checks = {
        name: f"{name} = {_NULL_SENTINELS[dtype]}"
        for name, dtype in columns.items()
        if dtype in _NULL_SENTINELS
    }
    missing_cols = concat_ws(
        ", ", *(when(expr(checks[name]), name) for name in sorted(checks))
    )
    return expr(" OR ".join(checks.values())), format_string(
        MISSING_COLUMNS_MESSAGE, "_metadata.file_path", missing_cols
    )
