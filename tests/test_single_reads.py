"""Email bodies are expensive to read, so schema validation must skip them and training must read each only once."""

import pyarrow.parquet as pq
import pytest

from lureline.operators.signals import SIGNALS
from lureline.operators.training import train_detector
from lureline.schemas import MissingColumnsError
from lureline.sources.tables import read_table
from tests.support import create_arrow_table, make_email, write_table


def test_training_reads_each_email_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    columns = [
        "id AS row_id",
        "int(id % 2) AS label",
        "'some words w' || id % 6 AS text",
        "'re' AS subject",
    ]
    emails_df = spark.range(0, 300, 1, 2).selectExpr(
        *columns, *(f"1 AS {name}" for name in SIGNALS)
    )
    detector = train_detector(emails_df.mapInArrow(count_rows, emails_df.schema))
    assert len(detector.folds) == 3 and rows_read.value == 300


def test_schema_validation_does_not_read_email_bodies(spark, tmp_path):
    for part in range(2):
        write_table(tmp_path, "raw_emails", [make_email(part)], part)
    path = tmp_path / "raw_emails.parquet" / "part-1.parquet"
    text_chunk = (
        pq.read_metadata(path)
        .row_group(0)
        .column(pq.read_schema(path).get_field_index("text"))
    )
    # Deliberately corrupt the data page so that any read of the text column fails.
    with path.open("r+b") as file:
        file.seek(text_chunk.data_page_offset)
        file.write(b"\xff" * 16)
    assert read_table(spark, tmp_path, "raw_emails").count() == 2


@pytest.mark.parametrize("column", ["date", "text"])
def test_missing_column_in_later_file_reports_file_name(spark, tmp_path, column):
    write_table(tmp_path, "raw_emails", [make_email(1)])
    incomplete_table = create_arrow_table("raw_emails", [make_email(2)]).drop_columns(
        column
    )
    pq.write_table(incomplete_table, tmp_path / "raw_emails.parquet" / "part-1.parquet")
    with pytest.raises(
        MissingColumnsError, match=f"/part-1.parquet lacks required columns: {column}$"
    ):
        read_table(spark, tmp_path, "raw_emails")
