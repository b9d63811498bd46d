"""Tests for the physical plan properties that determine how jobs scale to a large corpus."""

import re

import pytest

from lureline.operators import signals, sizing
from lureline.operators.cleaning import (
    clean_emails,
    deduplicate_emails,
    filter_valid_emails,
    select_rows_to_upsert,
)
from lureline.operators.sizing import (
    TooManyRowsError,
    broadcast_if_small,
    collect_bounded,
)
from lureline.operators.verdicts import judge_files
from lureline.plans import corpus, evaluation, scoring, stored_models
from lureline.plans.inputs import clean_corpus, materialize_extractor_inputs
from lureline.plans.signals import hand_crafted_features
from lureline.sources.folders import ScratchFolder
from lureline.sources.model_store import load_detector
from lureline.sources.tables import read_site_providers, read_table
from tests.support import assert_same_rows, make_email, create_df, collect_as_dicts


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    """Simulate large inputs by disabling small-input repartitioning and automatic broadcast joins."""
    monkeypatch.setattr(sizing, "_SMALLEST_SPLIT_BYTES", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def get_formatted_plan(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffled_columns(df):
    """Return the set of input column names for each shuffle in the plan."""
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]",
        get_formatted_plan(df),
        re.MULTILINE,
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def test_file_scoring_has_no_shuffle_or_repeated_computation(spark, awkward_dir):
    files_df = read_table(spark, awkward_dir, "message_files")
    providers_df = read_site_providers(spark, awkward_dir)
    plan = get_formatted_plan(
        judge_files(files_df, load_detector(spark, awkward_dir), providers_df)
    )
    assert not re.search("Exchange|Join|BatchEvalPython", plan)
    # The UDF name below must match the name that mime._bodies_of has in the plan.
    assert plan.count("_bodies_of(") == 1 and plan.count("lower(") < 10


@pytest.mark.parametrize(
    "job",
    [
        scoring.message_verdicts,
        scoring.model_disagreements,
        scoring.sender_domain_verdicts,
        scoring.top_terms,
    ],
)
def test_tokens_and_signals_are_computed_once_per_message(spark, awkward_dir, job):
    plan = get_formatted_plan(job(spark, awkward_dir))
    assert (plan.count("encode("), plan.count("million dollars")) == (1, 1)


def test_cleaning_stays_in_jvm_and_partially_deduplicates_before_single_shuffle(
    spark, awkward_dir
):
    cleaned_df = clean_emails(read_table(spark, awkward_dir, "raw_emails"))
    assert len(get_shuffled_columns(cleaned_df)) == 1
    assert "row_number(), 1, Partial" in get_formatted_plan(
        cleaned_df
    ) and "Python" not in get_formatted_plan(cleaned_df)


@pytest.mark.parametrize(
    "job",
    [
        corpus.cleaning_audit,
        corpus.duplicate_groups,
        corpus.corpus_stats,
        corpus.url_count_skew,
        corpus.sender_domain_profile,
        corpus.sample_phishing_email,
        evaluation.edge_cases,
        evaluation.metrics_by_source,
    ],
)
def test_lightweight_metric_jobs_do_not_shuffle_bodies(spark, awkward_dir, job):
    shuffles = get_shuffled_columns(job(spark, awkward_dir))
    assert shuffles and not any("text" in columns for columns in shuffles)


def test_signals_are_computed_after_single_deduplication_shuffle(spark, awkward_dir):
    (shuffled_columns,) = get_shuffled_columns(
        hand_crafted_features(spark, awkward_dir)
    )
    assert (
        shuffled_columns.isdisjoint(signals.SIGNALS)
        and "receiver" not in shuffled_columns
    )


@pytest.mark.parametrize(
    "job", [evaluation.roc_auc, evaluation.roc_curve, evaluation.minmax_scores]
)
def test_detector_scores_are_not_shuffled_to_single_partition(spark, awkward_dir, job):
    plan = get_formatted_plan(job(spark, awkward_dir))
    detector_shuffle_inputs = re.findall(
        r"Input .*: \[(.*)\]\nArguments: hashpartitioning\(detector#\d+, \d+\)", plan
    )
    assert "SinglePartition" not in plan and not any(
        re.search(r"\bscore#", columns) for columns in detector_shuffle_inputs
    )


def test_small_delivery_is_merged_without_shuffling_corpus_keys(spark):
    corpus_df = create_df(
        spark, "raw_emails", [make_email(10 + n, f"mail {n}") for n in range(5_000)]
    )
    delivery_df = create_df(
        spark,
        "raw_emails",
        [make_email(1, "mail 7"), make_email(9_999, "mail 8"), make_email(2, "new")],
    )
    upserts_df = select_rows_to_upsert(
        deduplicate_emails(filter_valid_emails(delivery_df)),
        ScratchFolder(spark).store(filter_valid_emails(corpus_df)),
    )
    assert re.search("BroadcastHashJoin LeftSemi", get_formatted_plan(upserts_df))
    assert {row.row_id: row.replaces for row in upserts_df.collect()} == {
        1: 17,
        2: None,
    }


def test_broadcast_and_collect_respect_row_limits(spark):
    numbers_df = spark.range(10)
    assert "BroadcastHashJoin" in get_formatted_plan(
        spark.range(99).join(broadcast_if_small(numbers_df, max_rows=10), "id")
    )
    shuffle_join_df = spark.range(99).join(
        broadcast_if_small(numbers_df, max_rows=9), "id"
    )
    assert (
        "Broadcast" not in get_formatted_plan(shuffle_join_df)
        and shuffle_join_df.count() == 10
    )
    with pytest.raises(TooManyRowsError):
        collect_bounded(numbers_df, 9, "numbers")


def test_large_provider_list_is_looked_up_without_join(spark, awkward_dir):
    emails_df = clean_emails(read_table(spark, awkward_dir, "raw_emails"))
    base_domains = ["x.test", *["post7.test"] * 2]
    signal_dfs = [
        signals.with_signals(
            emails_df,
            create_df(
                spark,
                "free_providers",
                [{"provider_domain": domain} for domain in domains],
            ),
        )
        for domains in (
            base_domains,
            base_domains + [f"host{n}.test" for n in range(20_000)],
        )
    ]
    assert "Join" not in get_formatted_plan(signal_dfs[1])
    assert_same_rows(
        *(
            collect_as_dicts(df.select("row_id", "sender_free_provider"))
            for df in signal_dfs
        )
    )


@pytest.mark.parametrize(
    "job", [scoring.message_verdicts, stored_models.link_recount_flips]
)
def test_scoring_plan_has_single_python_udf_node(spark, awkward_dir, job):
    assert (
        len(
            re.findall(
                r"^\(\d+\) ArrowEvalPython",
                get_formatted_plan(job(spark, awkward_dir)),
                re.MULTILINE,
            )
        )
        == 1
    )


def test_split_filter_prunes_partitions(spark, awkward_dir, tmp_path):
    cached_df = clean_corpus(spark, awkward_dir, tmp_path)
    for df in (
        cached_df,
        materialize_extractor_inputs(ScratchFolder(spark), awkward_dir, cached_df),
    ):
        assert re.search(
            r"PartitionFilters: .*split#\d+ = test",
            get_formatted_plan(df.filter("split = 'test'")),
        )
