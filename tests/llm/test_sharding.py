"""Test shard assignment from partition totals against a global cumulative sum."""

import zlib
from itertools import accumulate

import pytest

from lureline.llm import queries
from lureline.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    make_document,
    create_documents_df,
    make_document_rows,
    make_edge_case_documents,
    read_sample_rows,
    uses_python,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, select_columns, collect_as_dicts


def assert_balanced_shards(rows, n_shards):
    rows = sorted(rows, key=lambda row: (row["shard"], row["slot"]))
    sort_keys = [(row["doc_id"] is None, row["doc_id"] or 0) for row in rows]
    assert sort_keys == sorted(sort_keys)
    offsets = list(accumulate((row["size"] for row in rows), initial=0))
    first_index_by_shard = {}
    for index, row in enumerate(rows):
        shard = offsets[index] * n_shards // offsets[-1]
        first_index = first_index_by_shard.setdefault(shard, index)
        assert (row["shard"], row["slot"]) == (shard, index - first_index)
        assert (
            "byte_offset" not in row
            or row["byte_offset"] == offsets[index] - offsets[first_index]
        )


@pytest.mark.parametrize(
    "rows",
    [
        make_edge_case_documents(),
        [],
        [make_document(7, "same")] * 500
        + make_document_rows("é" * (n % 50) for n in range(1000)),
    ],
    ids=["odd", "empty", "a third repeated"],
)
def test_assigns_shard_and_slot_to_every_row(spark, rows):
    docs = with_conflicting_columns(create_documents_df(spark, rows)).selectExpr(
        "*", "map('lang', lang) AS details"
    )
    sharded_rows = collect_as_dicts(assign_shards(docs, 5))
    assert_balanced_shards(sharded_rows, 5)
    assert all(
        row["size"] == len((row["text"] or "").encode()) + 1 for row in sharded_rows
    )
    passthrough_df = docs.drop("size", "shard", "slot")
    assert_same_rows(
        select_columns(sharded_rows, *passthrough_df.columns),
        collect_as_dicts(passthrough_df),
    )


def test_output_is_partitioned_by_shard(spark, tmp_path):
    write_shards(
        create_documents_df(spark, make_document_rows("x" * n for n in range(200))),
        str(tmp_path / "out"),
        3,
    )
    assert_balanced_shards(
        collect_as_dicts(spark.read.parquet(str(tmp_path / "out"))), 3
    )
    assert sorted(path.name for path in (tmp_path / "out").glob("shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]


def test_shard_layout_on_sample_data(spark, sample_dir):
    result = queries.shard_layout(spark, sample_dir)
    assert not uses_python(result)
    assert_balanced_shards(collect_as_dicts(result), 8)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_rows(sample_dir, "documents")
    }
    expected = [
        {
            "doc_id": doc_id,
            "size": len(text) + 1,
            "text_crc32": zlib.crc32(text),
            "law": "bytes",
            "grown_shard": None,
        }
        for doc_id, text in texts.items()
    ]
    assert_same_rows(result.drop("shard", "slot"), expected)
