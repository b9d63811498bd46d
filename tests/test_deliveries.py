"""Tests for reading and writing deliveries in Parquet, JSON and CSV."""

import json

import pyarrow.parquet as pq
import pytest

from lureline.plans.corpus import build_clean_corpus
from lureline.schemas import MissingColumnsError
from lureline.sources.deliveries import (
    DELIVERED_COLUMNS,
    FILE_FORMATS,
    read_deliveries,
    read_deliveries_without_ids,
    write_delivery,
)
from lureline.sources.tables import read_table
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    make_email,
    create_df,
    read_rows,
    collect_as_dicts,
)


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_round_trip_preserves_all_values(spark, awkward_dir, tmp_path, file_format):
    texts = [
        '"',
        '""',
        '"a"',
        "\\",
        "\\N",
        "null",
        "\r",
        "\n\n",
        "a\r\nb",
        "\x00",
        "#",
        "﻿",
        ",",
        " ",
        "￿",
    ]
    edge_cases_df = create_df(
        spark,
        "raw_emails",
        [make_email(1000 + n, text, dataset_name=text) for n, text in enumerate(texts)],
    )
    raw_df = read_table(spark, awkward_dir, "raw_emails").unionByName(edge_cases_df)
    split_paths = {split: str(tmp_path / split) for split in ("train", "test")}
    for split, path in split_paths.items():
        write_delivery(raw_df.filter(raw_df.split == split), path, file_format)
    result_df = read_deliveries(spark, split_paths, file_format)
    assert result_df.dtypes == raw_df.dtypes
    assert_same_rows(
        result_df,
        read_rows(awkward_dir, "raw_emails") + collect_as_dicts(edge_cases_df),
    )


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_empty_split_returns_no_rows(spark, tmp_path, file_format):
    write_delivery(
        create_df(spark, "raw_emails", []), str(tmp_path / "test"), file_format
    )
    assert read_deliveries(spark, {"test": tmp_path / "test"}, file_format).count() == 0


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_error_lists_missing_columns(spark, tmp_path, file_format):
    incomplete_df = create_df(spark, "raw_emails", [make_email(1)]).drop(
        "label", "urls"
    )
    incomplete_df.write.format(file_format).options(
        header=True, ignoreNullFields=False
    ).save(str(tmp_path / "train"))
    with pytest.raises(MissingColumnsError, match="columns: label, urls$"):
        read_deliveries(spark, {"train": tmp_path / "train"}, file_format)


@pytest.mark.parametrize("file_format", FILE_FORMATS)
@pytest.mark.parametrize("name", ["a", "z"], ids=["first file", "later file"])
def test_error_identifies_file_with_missing_columns(spark, tmp_path, file_format, name):
    emails_df = create_df(spark, "raw_emails", [make_email(1)]).coalesce(1)
    write_delivery(emails_df, str(tmp_path / "train"), file_format)
    writer = emails_df.drop("label", "text", "date").write.format(file_format)
    writer.options(header=True, ignoreNullFields=False).save(str(tmp_path / "other"))
    (tmp_path / "train" / f"{name}.{file_format}").hardlink_to(
        next((tmp_path / "other").glob("part-*"))
    )
    with pytest.raises(
        MissingColumnsError,
        match=f"/{name}.{file_format} lacks required columns: date, label, text$",
    ):
        read_deliveries(spark, {"train": tmp_path / "train"}, file_format)


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "mail.csv").write_bytes(
        b"\xef\xbb\xbfnote,label,text,row_id,subject,sender,receiver,date,urls,dataset_name\r\n"
        b'x,1,"a\r\nb\nc",7,"",,,2020-01-02 03:04:05,,north\r\n'
    )
    (row,) = collect_as_dicts(read_deliveries(spark, {"train": tmp_path}, "csv"))
    assert (
        row["row_id"],
        row["label"],
        row["text"],
        row["subject"],
        row["sender"],
    ) == (7, 1, "a\r\nb\nc", "", None)
    assert (str(row["date"]), row["dataset_name"]) == ("2020-01-02 03:04:05", "north")


def test_json_may_omit_null_fields(spark, tmp_path):
    rows = [{"row_id": 1}, {**dict.fromkeys(DELIVERED_COLUMNS), "row_id": 2}]
    (tmp_path / "mail.json").write_text("\n".join(map(json.dumps, rows)))
    assert read_deliveries(spark, {"train": tmp_path}, "json").count() == 2


def test_missing_row_ids_are_assigned_in_delivery_order(spark, tmp_path):
    files = {
        "train/a.parquet": ["1st", "2nd"],
        "train/b.parquet": ["3rd" * 999, "4th"],
        "test/a.parquet": ["5th"],
    }
    for name, texts in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        table = create_arrow_table(
            "raw_emails", [make_email(0, text) for text in texts]
        ).drop_columns(["row_id", "split"])
        pq.write_table(table, tmp_path / name)
    rows = (
        build_clean_corpus(spark, tmp_path, number_rows=True)
        .orderBy("row_id")
        .collect()
    )
    assert [(row.text[0], row.split) for row in rows] == [
        *((n, "train") for n in "1234"),
        ("5", "test"),
    ]
    assert [row.row_id for row in rows] == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_row_ids_are_independent_of_input_partitioning(spark, tmp_path, file_format):
    emails_df = create_df(
        spark, "raw_emails", [make_email(n, f"{n}") for n in range(500)]
    ).repartitionByRange(3, "row_id")
    write_delivery(
        emails_df.sortWithinPartitions("row_id").drop("row_id"),
        str(tmp_path / "train"),
        file_format,
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    try:
        result_df = read_deliveries_without_ids(
            spark, {"train": tmp_path / "train"}, file_format, first_row_id=40
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert dict(result_df.select("text", "row_id").collect()) == {
        f"{n}": 40 + n for n in range(500)
    }
