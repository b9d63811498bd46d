"""Tests for the corpus store, model store and underlying folders: caching, overwrites and failure recovery."""

from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from lureline.operators.cleaning import clean_emails
from lureline.operators.models import Detector
from lureline.operators.sizing import TooManyRowsError
from lureline.plans import corpus_sql
from lureline.plans.training import train_and_cache_model
from lureline.schemas import MissingColumnsError
from lureline.sources import model_store
from lureline.sources.corpus_store import CorpusStore
from lureline.sources.folders import Location, ScratchFolder, checkpoint_folder
from lureline.sources.model_store import ModelStore, load_detector
from lureline.sources.tables import read_table
from lureline.sources.versions import VersionedFolder
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_email,
    create_df,
    read_rows,
    collect_as_dicts,
    write_table,
)


def never():
    raise AssertionError("the saved copy should have been used")


def create_raw_emails_df(spark, *rows):
    return create_df(spark, "raw_emails", rows)


def collect_row_ids(corpus_df):
    return sorted(row.row_id for row in corpus_df.collect())


def test_cached_corpus_is_reused_until_refreshed(spark, tmp_path, caplog):
    caplog.set_level("INFO", "lureline")
    initial_df = create_raw_emails_df(
        spark, make_email(1), make_email(2), make_email(3, "NULL")
    ).withColumn("extra", lit(1))
    assert collect_row_ids(CorpusStore(spark, tmp_path).load(lambda: initial_df)) == [1]
    assert "3 rows read, 1 kept, 2 dropped" in caplog.text
    assert collect_row_ids(CorpusStore(spark, tmp_path).load(never)) == [1]
    assert collect_row_ids(
        CorpusStore(spark, tmp_path).load(
            lambda: create_raw_emails_df(spark, make_email(9)), refresh=True
        )
    ) == [9]


def test_missing_columns_raise_before_write(spark, tmp_path):
    store = CorpusStore(spark, tmp_path)
    incomplete_df = create_raw_emails_df(spark, make_email(1)).drop("sender", "date")
    for write in (store.rebuild, store.merge):
        with pytest.raises(MissingColumnsError, match="date, sender"):
            write(incomplete_df)
    assert not list(tmp_path.iterdir())


def test_failed_write_preserves_existing_corpus(spark, tmp_path):
    store = CorpusStore(spark, tmp_path)
    store.rebuild(create_raw_emails_df(spark, make_email(1)))
    failing_df = (
        create_raw_emails_df(spark, make_email(2, "new"))
        .repartition(2)
        .withColumn("urls", col("text").cast("int"))
    )
    for write in (store.rebuild, store.merge):
        with pytest.raises(PySparkException):
            write(failing_df)
        assert collect_row_ids(store.read()) == [1]


def test_version_without_commit_marker_is_ignored(spark, tmp_path):
    store = CorpusStore(spark, tmp_path)
    store.rebuild(create_raw_emails_df(spark, make_email(1)))
    next(tmp_path.glob("*/_COMMITTED")).unlink()
    assert not store.exists()
    assert collect_row_ids(
        store.load(lambda: create_raw_emails_df(spark, make_email(2)))
    ) == [2]


def test_merge_reports_changes_and_is_idempotent(spark, tmp_path):
    store = CorpusStore(spark, tmp_path)
    store.rebuild(
        create_raw_emails_df(
            spark,
            make_email(1, "aa", split="test"),
            make_email(5, "bb"),
            make_email(6, "cc"),
        )
    )
    batch_df = create_raw_emails_df(
        spark,
        make_email(9, " aa "),
        make_email(2, "bb", label=1),
        make_email(3, "cc", split="test"),
        make_email(7, "dd"),
    )
    outcomes = {
        row.row_id: (row.outcome, row.replaced_by)
        for row in store.merge_and_compare(batch_df).collect()
    }
    inserted = dict.fromkeys([2, 7, 9], ("inserted", None))
    assert outcomes == {
        1: ("replaced", 9),
        5: ("replaced", 2),
        6: ("kept", None),
        **inserted,
    }
    assert {row.outcome for row in store.merge_and_compare(batch_df).collect()} == {
        "kept"
    }
    assert collect_row_ids(store.read()) == [2, 6, 7, 9]
    assert len(list(tmp_path.iterdir())) == 2


def test_small_deltas_are_compacted_without_rewriting_base(spark, tmp_path):
    store = CorpusStore(spark, tmp_path, max_deltas=2)
    store.rebuild(
        create_raw_emails_df(
            spark, *(make_email(100 + n, f"mail {n}") for n in range(50))
        )
    )
    for row_id, text in [
        (9, "mail 0"),
        (8, "mail 0"),
        (500, "new"),
        (7, "mail 1"),
        (900, "NULL"),
    ]:
        store.merge(create_raw_emails_df(spark, make_email(row_id, text)))
    assert [(v.number, v.kind) for v in VersionedFolder(spark, tmp_path).current()] == [
        (1, "full"),
        (8, "rollup"),
    ]
    assert collect_row_ids(store.read()) == [7, 8, *range(102, 150), 500]
    assert store.next_row_id() == 901


def test_incremental_merges_with_compaction_match_full_rebuild(
    spark, awkward_dir, tmp_path
):
    rows = read_rows(awkward_dir, "raw_emails")
    store = CorpusStore(spark, tmp_path, max_deltas=2)
    for part in (0, 1, 2, 0, 3):
        store.merge(create_raw_emails_df(spark, *rows[part::4]))
    assert_matches_sql(store.read(), awkward_dir, corpus_sql.CLEAN_CORPUS)


def test_clean_emails_is_idempotent(spark, awkward_dir):
    cleaned_df = clean_emails(read_table(spark, awkward_dir, "raw_emails"))
    assert_same_rows(clean_emails(cleaned_df), collect_as_dicts(cleaned_df))


def test_writer_removes_only_its_own_superseded_versions(spark, tmp_path):
    previous_writer = VersionedFolder(spark, tmp_path)
    current_writer = VersionedFolder(spark, tmp_path)
    for folder in (previous_writer, *[current_writer] * 4):
        with folder.new_version():
            pass
    assert sorted(path.name[:7] for path in tmp_path.iterdir()) == [
        "v000001",
        "v000004",
        "v000005",
    ]


def test_write_fails_when_concurrent_writer_commits_first(spark, tmp_path):
    with pytest.raises(RuntimeError, match="another job"), VersionedFolder(
        spark, tmp_path
    ).new_version():
        VersionedFolder(spark, tmp_path).replace_table(spark.range(3))
    assert VersionedFolder(spark, tmp_path).read_table().count() == 3


def test_scratch_folder_is_under_checkpoint_folder_and_deletes_only_itself(spark):
    with ScratchFolder(spark) as scratch:
        assert scratch.path.startswith(checkpoint_folder(spark) + "/")
        assert scratch.store(spark.range(3)).count() == 3
    assert not scratch.exists() and Location(spark, checkpoint_folder(spark)).exists()


def test_cluster_requires_configured_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_detector_save_and_load_round_trip(spark, awkward_dir, tmp_path):
    original = load_detector(spark, awkward_dir)
    ModelStore(spark, tmp_path).save(original)
    loaded = ModelStore(spark, tmp_path).load_or_train(never)

    def get_state(detector):
        terms = {
            field: (v.terms.to_pylist(), v.idf)
            for field, v in detector.space.vocabularies.items()
        }
        return (
            terms,
            detector.space.scales,
            detector.space.stored_idx,
            list(map(vars, detector.folds)),
        )

    np.testing.assert_equal(get_state(loaded), get_state(original))


def test_model_is_retrained_when_incomplete_or_requested(spark, awkward_dir, tmp_path):
    detector = load_detector(spark, awkward_dir)
    store = ModelStore(spark, tmp_path / "model")
    assert store.load_or_train(lambda: detector.only("svm")).models == ["svm"]
    assert store.load_or_train(
        lambda: detector.only("logistic"), retrain=True
    ).models == ["logistic"]
    (Path(store.tables_dir()) / "model_vocabulary.parquet").rename(tmp_path / "mislaid")
    assert store.load_or_train(lambda: detector).models == ["logistic", "svm"]


def test_training_supports_recounted_links(spark, tmp_path):
    write_table(
        tmp_path,
        "raw_emails",
        [
            make_email(n, "www.a.test " * (n + 1), label=n // 3, urls=99)
            for n in range(6)
        ],
    )
    saved_df = train_and_cache_model(spark, tmp_path, recount_links=True)
    assert saved_df.filter("feature = 'url_count'").first().scale == 6


def test_oversized_or_missing_model_raises(spark, awkward_dir, monkeypatch):
    with pytest.raises(ValueError, match="no model named svm"):
        Detector(load_detector(spark, awkward_dir).space, []).only("svm")
    monkeypatch.setitem(model_store.MODEL_TABLES, "model_weights", 10)
    with pytest.raises(TooManyRowsError, match="model_weights"):
        load_detector(spark, awkward_dir)
