"""Test that queries with a SQL equivalent return the same results as DuckDB."""

import pytest
from pyspark.sql.functions import col

from lureline.llm import queries, queries_sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
        (queries.repeated_passage_removal, queries_sql.REPEATED_PASSAGE_REMOVAL),
    ],
    ids=["near duplicates", "repeated passages"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    assert_matches_sql(query(spark, sample_dir), sample_dir, sql)


def test_quality_verdicts_match_reference_sql(spark, sample_dir):
    # Make the array elements nullable, because DuckDB has no list type with non-nullable elements.
    failed_rules = col("failed_rules").cast("array<string>")
    verdicts_df = queries.quality_verdicts(spark, sample_dir).withColumn(
        "failed_rules", failed_rules
    )
    assert_matches_sql(verdicts_df, sample_dir, queries_sql.QUALITY_VERDICTS)
