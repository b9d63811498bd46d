"""Test that each corpus pipeline stage is applied to the output of the previous stage."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lureline.llm.staging import StagingArea
from tests.llm.support import (
    SCHEMA,
    make_document,
    create_documents_df,
    make_edge_case_documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.llm.test_jaccard import brute_force_components
from tests.support import assert_same_rows, collect_as_dicts


def stage_outputs(spark, docs, folder):
    outputs = {}
    with StagingArea(spark) as staging:
        for name, stage in corpus_pipeline.STAGES:
            docs = staging.store(stage(spark, docs, folder))
            outputs[name] = collect_as_dicts(docs)
            assert name == "packing" or docs.toArrow().schema == SCHEMA
    return outputs


def ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_pipeline_end_to_end_on_sample_data(spark, sample_dir):
    outputs = stage_outputs(
        spark,
        create_documents_df(spark, read_sample_rows(sample_dir, "documents")),
        sample_dir,
    )
    retained_ids = ids(outputs["toxicity"])
    retention_counts = Counter(
        (label["toxic"], label["doc_id"] in retained_ids)
        for label in read_sample_rows(sample_dir, "labels")
    )
    assert (
        retention_counts[1, False] > 9 * retention_counts[1, True]
        and retention_counts[0, True] > 30 * retention_counts[0, False]
    )

    representative_ids = {
        row["component_id"] for row in brute_force_components(outputs["toxicity"])
    }
    assert ids(outputs["near_duplicates"]) == Counter(representative_ids)
    original_texts = {row["doc_id"]: row["text"] for row in outputs["near_duplicates"]}
    assert ids(outputs["pii"]).keys() == original_texts.keys()
    assert all(
        row["text"] != original_texts[row["doc_id"]]
        for row in outputs["pii"]
        if "@" in row["text"]
    )

    assert {row["text"] for row in outputs["mixing"]} < {
        row["text"] for row in outputs["pii"]
    }
    assert max(ids(outputs["mixing"]).values()) > 1
    assert ids(
        piece for piece in outputs["packing"] if piece["token_start"] == 0
    ) == ids(outputs["mixing"])
    assert_same_rows(corpus_pipeline.run(spark, sample_dir), outputs["packing"])


def test_interrupted_build_resumes_from_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    def run_build(*failing_stages):
        patched_stages = [
            (name, raise_interrupted if name in failing_stages else stage)
            for name, stage in original_stages
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", patched_stages)
        return collect_as_dicts(
            corpus_pipeline.build(spark, str(tmp_path), str(tmp_path / "out"))
        )

    original_stages = corpus_pipeline.STAGES
    rows = [make_document(n, f"note {n}", f"source {n % 4}") for n in range(40)]
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), tmp_path / "documents.parquet")
    pq.write_table(pa.table({"doc_id": [1], "toxic": [0]}), tmp_path / "labels.parquet")
    with pytest.raises(InterruptedError):
        run_build("mixing")
    sequences = run_build("toxicity", "near_duplicates", "pii")
    mixed_rows = collect_as_dicts(spark.read.parquet(f"{tmp_path}/out/mixing/*"))
    assert (
        Counter(doc_id for sequence in sequences for doc_id in sequence["doc_ids"])
        == ids(mixed_rows)
        != Counter()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, sample_dir, name, stage
):
    result = stage(
        spark,
        with_conflicting_columns(
            create_documents_df(spark, make_edge_case_documents())
        ),
        sample_dir,
    )
    assert name == "packing" or result.columns == SCHEMA.names
    assert (
        set()
        < ids(collect_as_dicts(result)).keys()
        <= ids(make_edge_case_documents()).keys()
    )
    assert stage(spark, create_documents_df(spark, []), sample_dir).count() == 0
