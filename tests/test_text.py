"""Tests for text metrics and tokenization on characters that Java, Arrow and Python tend to handle differently."""

import sys

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from lureline.functions import text
from lureline.functions.terms import TermList, tokenise_texts, tokenize
from lureline.operators.sizing import create_small_dataframe
from tests import brute_force


def evaluate(spark, column_fn, values):
    return dict(
        create_small_dataframe(spark, zip(values), "value string")
        .select("value", column_fn(col("value")))
        .collect()
    )


@pytest.mark.parametrize(
    ("measure", "expected"),
    [
        (
            text.shouted_word_count,
            {"AB-CD": 2, "A AB1 _AB ÉAB ABé aAB": 0, "AB́ 🎁ABC": 2, "𝐀BC BC𝐀": 0},
        ),
        (
            text.link_count,
            {"https://www.x": 1, "seeWWW.a HTTP://b": 2, "http:// www. ftp://x": 0},
        ),
        (
            text.has_html,
            {
                "<a\n>": True,
                "</>": True,
                "> <a": False,
                "< a> <1>": False,
                "<a " * 50_000: False,
            },
        ),
        (lambda value: text.punctuation_count(value, "!"), {"é!!🎁!": 3, "！": 0}),
        (
            lambda _: text.phrase_count("value", ["bank", "it's", "act now"]),
            {"riverbank bank it's act  now": 2},
        ),
        (
            tokenize,
            {
                None: [],
                "I a": [],
                "Café café ﬁx ＡＢ x™ it's": [
                    "cafe",
                    "cafe",
                    "fix",
                    "ab",
                    "xTM",
                    "it",
                ],
                "ΟΔΟΣ ΟΔΟΣ.Α": ["οδος", "οδοσ"],
                "가": ["가"],
            },
        ),
    ],
)
def test_text_functions(spark, measure, expected):
    assert evaluate(spark, measure, expected) == expected


def test_whitespace_handling_matches_python(spark):
    whitespace = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    values = [f"{c}a{c}{c}b{c}" for c in (*whitespace, "​", "﻿", "᠎", "\x00")]
    assert evaluate(spark, text.strip, values) == {
        value: value.strip() for value in values
    }
    assert evaluate(spark, text.word_count, values) == {
        value: len(value.split()) for value in values
    }


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.text(st.sampled_from("ab Σς.'́\n½İ") | st.characters(codec="utf-8")),
        max_size=6,
    )
)
def test_batch_term_counts_match_per_text_counts(texts):
    expected = {
        (row, term, n)
        for row, document in enumerate(texts)
        for term, n in brute_force.terms(document).items()
    }
    tokens = tokenise_texts(pa.array(["cut off", *texts], pa.string())[1:])
    terms, rows, term_ids, counts = tokens.count_terms()
    assert set(zip(rows, terms.take(term_ids).to_pylist(), counts)) == expected

    vocabulary = ["", "never seen", "ab ab ab", *terms.to_pylist()[::2]]
    rows, term_ids, counts = TermList(pa.array(vocabulary)).find(tokens)
    assert set(zip(rows, map(vocabulary.__getitem__, term_ids), counts)) == {
        entry for entry in expected if entry[1] in vocabulary
    }
