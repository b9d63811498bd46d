"""Signals computed on Arrow batches for training match the built-in Spark expressions used for scoring."""

import sys
from itertools import product

import pyarrow as pa

from lureline.functions.body_counts import count_emphasis, count_phrases, count_words
from lureline.functions.lexicon import PHRASES
from lureline.operators.signals import with_signals
from lureline.operators.sizing import create_small_dataframe
from lureline.plans.inputs import clean_corpus, materialize_extractor_inputs
from lureline.sources.folders import ScratchFolder
from tests.support import collect_as_dicts

ALL_PHRASES = [phrase for phrases in PHRASES.values() for phrase in phrases]


def test_splitting_and_lowercasing_match_python_for_all_characters():
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    texts = [f"{c}a{c}{c}b{c}" for c in characters]
    assert count_words(pa.array(texts)).tolist() == [
        len(text.split()) for text in texts
    ]
    letters = set("abcdefghijklmnopqrstuvwxyz")
    match_counts = count_phrases(pa.array(characters), {"letters": sorted(letters)})[
        "letters"
    ]
    assert match_counts.tolist() == [
        len(letters.intersection(c.lower())) for c in characters
    ]
    assert all(map(str.isascii, ALL_PHRASES))


def test_bulk_signals_match_builtin_expressions(spark):
    # Synthetic email bodies.
    texts = [
        None,
        "",
        " \x1c\u3000",
        "BAN\u212a log\u0130n",
        "act  now\xa0act\nnow",
        "loginvoice bank bank é!?",
    ]
    texts += ["".join(ALL_PHRASES), *(f"É {phrase.upper()}" for phrase in ALL_PHRASES)]
    schema = "text string, subject string, sender_name string, sender_domain string, urls int"
    emails_df = create_small_dataframe(
        spark, [(text, "Verify", None, "mail.test", 2) for text in texts], schema
    )
    bulk_df = with_signals(emails_df, in_bulk=True)
    builtin_df = with_signals(emails_df)
    assert bulk_df.dtypes == builtin_df.dtypes and collect_as_dicts(
        bulk_df
    ) == collect_as_dicts(builtin_df)


def test_training_does_not_scan_each_body_once_per_phrase(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(ScratchFolder, "store", lambda self, df, *partition_by: df)
    inputs_df = materialize_extractor_inputs(
        ScratchFolder(spark), awkward_dir, clean_corpus(spark, awkward_dir, None)
    )
    plan = inputs_df._jdf.queryExecution().optimizedPlan().toJSON()
    assert "million dollars" not in plan and plan.count("logical.ArrowEvalPython") == 1


def test_bulk_all_caps_and_punctuation_signals_match_builtin_expressions(spark):
    # Synthetic email bodies.
    boundaries = [
        "",
        " ",
        "a",
        "1",
        "_",
        "!",
        "é",
        "\u2014",
        "\U0001d400",
        "\U0001e4d0",
    ]
    texts = [
        f"{prefix}{word}{suffix}"
        for prefix in boundaries
        for word in ("A", "AB", "NOW? GO")
        for suffix in boundaries
    ]
    schema = "text string, subject string, sender_name string, sender_domain string, urls int"
    emails_df = create_small_dataframe(
        spark, [(text, None, None, None, None) for text in texts], schema
    )
    assert collect_as_dicts(with_signals(emails_df, in_bulk=True)) == collect_as_dicts(
        with_signals(emails_df)
    )
    counts = {
        name: values.tolist()
        for name, values in count_emphasis(
            pa.array(["GO NOW!! é", None, "éGO?"])
        ).items()
    }
    assert counts == {
        "exclamation": [2, 0, 0],
        "question": [0, 0, 1],
        "shouted": [2, 0, None],
    }


def test_bulk_length_and_markup_signals_match_builtin_expressions(spark):
    fragments = ["", "<", ">", "/", "b", "\n", "é", "\U0001f600"]
    texts = [None, *map("".join, product(fragments, repeat=4))]
    schema = "text string, subject string, sender_name string, sender_domain string, urls int"
    emails_df = create_small_dataframe(
        spark, [(text, None, None, None, None) for text in texts], schema
    )
    assert collect_as_dicts(with_signals(emails_df, in_bulk=True)) == collect_as_dicts(
        with_signals(emails_df)
    )
