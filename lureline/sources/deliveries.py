"""Read and write deliveries of labelled emails: one folder of Parquet, JSON or CSV files per split."""

from __future__ import annotations

import csv
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    col,
    count,
    json_object_keys,
    lit,
    min_by,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from lureline.operators.sizing import broadcast_if_small, collect_bounded
from lureline.schemas import RAW_EMAILS, to_ddl, require_columns
from lureline.sources.folders import Location, ScratchFolder, escape_glob
from lureline.sources.tables import read_parquet

FILE_FORMATS = ("parquet", "json", "csv")

DELIVERED_COLUMNS = {
    name: dtype for name, dtype in RAW_EMAILS.items() if name != "split"
}
COLUMNS_WITHOUT_ROW_ID = {
    name: dtype for name, dtype in DELIVERED_COLUMNS.items() if name != "row_id"
}

# Files in a folder must share a header. This caps the distinct headers collected to report missing columns.
_MAX_HEADERS = 1000

# RFC 4180 CSV. An empty field is null and "" is the empty string; whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_deliveries(
    spark: SparkSession, split_paths: Mapping[str, str], file_format: str = "parquet"
) -> DataFrame:
    """Read and union the raw emails of all splits, leaving values unchanged.

    The schema is explicit rather than inferred. A column missing from any file, or a value that does not
    match its type, raises an error. Extra columns are ignored.
    """
    return _read_splits(spark, split_paths, file_format, DELIVERED_COLUMNS).drop(
        "block"
    )


def read_deliveries_without_ids(
    spark: SparkSession,
    split_paths: Mapping[str, str],
    file_format: str = "parquet",
    first_row_id: int = 0,
) -> DataFrame:
    """Read emails like ``read_deliveries``, generating ``row_id`` for files that have none.

    IDs are consecutive from ``first_row_id``, ordered by split, file name and position in the file, so the
    earliest duplicate gets the lowest ID. Only the row counts per file block are sorted, not the rows.
    """
    df = _read_splits(spark, split_paths, file_format, COLUMNS_WITHOUT_ROW_ID)
    # These IDs are consecutive within a block. Materialize them so the aggregation and join see the same values.
    scratch = ScratchFolder(spark)
    df = scratch.store(df.withColumn("position", monotonically_increasing_id()))
    blocks_df = df.groupBy("block").agg(
        count("*").alias("n"), F.min("position").alias("start")
    )
    offset = (
        first_row_id
        + F.sum("n").over(Window.orderBy("block"))
        - col("n")
        - col("start")
    )
    joined_df = df.join(
        broadcast_if_small(
            scratch.store(blocks_df.select("block", offset.alias("shift")))
        ),
        "block",
    )
    return joined_df.selectExpr(
        "position + shift AS row_id", *COLUMNS_WITHOUT_ROW_ID, "split"
    )


def write_delivery(
    emails_df: DataFrame, path: str, file_format: str = "parquet"
) -> None:
    """Write one split, with or without ``row_id``, to a new folder so that all values round-trip losslessly."""
    options = {
        "parquet": {},
        "json": {"ignoreNullFields": False, "timestampNTZFormat": _TIMESTAMP_FORMAT},
        "csv": {**_CSV_DIALECT, "timestampNTZFormat": _TIMESTAMP_FORMAT},
    }
    columns = (
        DELIVERED_COLUMNS if "row_id" in emails_df.columns else COLUMNS_WITHOUT_ROW_ID
    )
    emails_df.select(*columns).write.format(file_format).options(
        **options[file_format]
    ).save(path)


def _read_splits(
    spark: SparkSession,
    split_paths: Mapping[str, str],
    file_format: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Read ``columns`` from all splits, adding ``split`` and a file ``block`` key that sorts in input order."""
    readers = {"parquet": read_parquet, "json": _read_json, "csv": _read_csv}
    if file_format not in readers:
        raise ValueError(
            f"unknown file format {file_format!r}; use one of {', '.join(FILE_FORMATS)}"
        )
    dfs = []
    for split_index, (split, path) in enumerate(split_paths.items()):
        Location(spark, path).require()
        block = struct(
            lit(split_index), "_metadata.file_path", "_metadata.file_block_start"
        ).alias("block")
        dfs.append(
            readers[file_format](spark, path, columns).select(
                *columns, lit(split).alias("split"), block
            )
        )
    return reduce(DataFrame.unionByName, dfs)


def _read_json(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    # Writers may omit null fields, so a column counts as present if any record in the file has it.
    lines_df = spark.read.text(escape_glob(path)).select(
        "_metadata.file_path", json_object_keys("value").alias("keys")
    )
    present_cols = array(
        *(when(bool_or(array_contains("keys", name)), name) for name in columns)
    )
    files_df = lines_df.groupBy("file_path").agg(
        array_compact(present_cols).alias("present"), count("keys").alias("n")
    )
    for file in (
        files_df.filter((size("present") < len(columns)) & (col("n") > 0))
        .orderBy("file_path")
        .take(1)
    ):
        require_columns(file.present, columns, file.file_path)
    return spark.read.json(escape_glob(path), to_ddl(columns), mode="FAILFAST")


def _read_csv(spark: SparkSession, path: str, columns: Mapping[str, str]) -> DataFrame:
    lines_df = spark.read.text(escape_glob(path), lineSep="\n").filter(
        "_metadata.file_block_start = 0"
    )
    lines_df = lines_df.select(
        "value", "_metadata.file_path", monotonically_increasing_id().alias("position")
    )
    headers_df = lines_df.groupBy("file_path").agg(
        min_by("value", "position").alias("line")
    )
    line, header = "", list(columns)
    for line, file in collect_bounded(
        headers_df.groupBy("line").agg(F.min("file_path")), _MAX_HEADERS, "CSV headers"
    ):
        header = next(csv.reader([line.removeprefix("\ufeff")]))
        require_columns(header, columns, file)
    options = {
        **_CSV_DIALECT,
        "multiLine": True,
        # With line ending auto-detection, the parser would also normalize newlines inside quoted values.
        "lineSep": "\r\n" if line.endswith("\r") else "\n",
        # The parser fills empty fields with this sentinel before Spark converts them to null. The default
        # sentinel is '', which would convert quoted empty strings to null as well.
        "nullValue": uuid.uuid4().hex,
        # Defaults to NUL, which the parser would then strip from quoted values.
        "charToEscapeQuoteEscaping": '"',
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    schema = to_ddl({name: columns.get(name, "string") for name in header})
    return spark.read.options(**options).csv(escape_glob(path), schema)
