"""Test that pseudonymisation is format-preserving, deterministic and reversible. All PII and keys are synthetic."""

import datetime
import ipaddress
import re
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from lureline.llm import queries
from lureline.llm.feistel import Feistel
from lureline.llm.pseudonyms import pseudonymise, depseudonymise
from tests.llm.support import (
    create_documents_df,
    get_executed_plan,
    make_document_rows,
    make_edge_case_documents,
    read_sample_rows,
    uses_python,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, select_columns, collect_as_dicts

KEY = "a key for tests"


def passes_luhn(value):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", value))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_mod_97(value):
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def make_date_validator(date_format):
    return (
        lambda value: 1900 <= datetime.datetime.strptime(value, date_format).year < 2100
    )


PII_CASES = {
    "4111111111111111": ("card", passes_luhn),
    "5500-0000-0000-0004": ("card", passes_luhn),
    "3782 822463 10005": ("card", passes_luhn),
    "GB82WEST12345698765432": ("iban", passes_mod_97),
    "DE89 3704 0044 0532 0130 00": ("iban", passes_mod_97),
    "667-01-0001": ("ssn", re.compile(r"(?!000|666|9)...-(?!00)..-(?!0000)").match),
    "+1 (212) 555-0187": ("phone", re.compile(r"\+1 \([2-9]..\) [2-9]").match),
    "415.555.0123": ("phone", re.compile(r"[2-9]...[2-9]").match),
    "+44 20 7946 0958": ("phone", re.compile(r"\+44").match),
    "203.0.113.42": ("ip", ipaddress.IPv4Address),
    "2024-02-29": ("date", make_date_validator("%Y-%m-%d")),
    "31.12.2099": ("date", make_date_validator("%d.%m.%Y")),
    "01/01/1900": ("date", make_date_validator("%m/%d/%Y")),
    "Jo.Doe+7@mail2.example.org": ("email", re.compile(r".*\.org").fullmatch),
}


def shape(value):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", value)))


def pseudonymise_texts(spark, texts, key=KEY):
    return (
        pseudonymise(create_documents_df(spark, make_document_rows(texts)), key)
        .orderBy("doc_id")
        .collect()
    )


def test_pseudonyms_are_valid_and_preserve_format(spark):
    for (value, (kind, is_valid)), row in zip(
        PII_CASES.items(),
        pseudonymise_texts(spark, (f"«{value}»." for value in PII_CASES)),
    ):
        pseudonym = row.text[1:-2]
        assert (row.replaced_kinds, row.n_replaced, shape(row.text)) == (
            [kind],
            1,
            shape(f"«{value}»."),
        )
        assert pseudonym != value and is_valid(pseudonym)


def test_non_pii_lookalikes_are_unchanged(spark):
    text = (
        "4111111111111112, GB83WEST12345698765432, 666-12-3456, 123-00-4567, 100 200 3000, 256.1.1.1, 01.2.3.4, "
        "1.2.3.4.5, 2023-02-29, 1899-12-31, 13/13/2000, x4111111111111111, version 4.0, user@localhost, +1 2345"
    )
    assert [
        (row.text, row.n_replaced) for row in pseudonymise_texts(spark, [text])
    ] == [(text, 0)]


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    first = "4111 1111 1111 1111;(212) 555-0187;JO@EXAMPLE.ORG;25/03/1990"
    second = "4111111111111111;212-555-0187;jo@example.org;March 25, 1990"
    a, b = (
        re.sub(r"[^\w;]", "", row.text).lower().split(";")
        for row in pseudonymise_texts(spark, [first, second])
    )
    assert a[:3] == b[:3]
    assert datetime.datetime.strptime(a[3], "%d%m%Y") == datetime.datetime.strptime(
        b[3], "%B%d%Y"
    )
    assert (
        pseudonymise_texts(spark, [first])[0].text
        != pseudonymise_texts(spark, [first], "another key")[0].text
    )


def test_date_maps_to_same_pseudonym_in_every_format(spark):
    date_formats = {
        "1976-07-04T09:30": "%Y-%m-%dT09:30",
        "04-07-1976": "%d-%m-%Y",
        "4.7.1976": "%d.%m.%Y",
        "7/4/1976": "%m/%d/%Y",
        "4 Jul 1976": "%d %b %Y",
        "Jul 4, 1976": "%b %d, %Y",
    }

    def parse_dates(rows):
        return {
            datetime.datetime.strptime(row.text, date_format)
            for row, date_format in zip(rows, date_formats.values())
        }

    pseudonymised_rows = pseudonymise_texts(spark, date_formats)
    original_dates = {datetime.datetime(1976, 7, 4)}
    restored_df = depseudonymise(
        create_documents_df(
            spark, make_document_rows(row.text for row in pseudonymised_rows)
        ),
        KEY,
    )
    assert (
        len(parse_dates(pseudonymised_rows)) == 1
        and parse_dates(pseudonymised_rows) != original_dates
    )
    assert parse_dates(restored_df.orderBy("doc_id").collect()) == original_dates


def test_replaces_iban_with_trailing_word_and_email_with_many_subdomains(spark):
    texts = [
        "BE68 5390 0754 7034 EUR",
        "ES91 2100 0418 4502 0005 1332 2024",
        "jo@" + "sub." * 100 + "example.org",
    ]
    belgian_row, spanish_row, email_row = pseudonymise_texts(spark, texts)
    for row, text in zip((belgian_row, spanish_row), texts):
        iban, _, trailing_word = row.text.rpartition(" ")
        assert passes_mod_97(iban) and iban not in text and text.endswith(trailing_word)
    assert email_row.replaced_kinds == ["email"] and "example" not in email_row.text


def test_feistel_network_permutes_entire_domain(spark):
    domain = [list(symbols) for symbols in product(range(3), range(10), range(7))]
    domain_df = spark.createDataFrame(
        [(symbols,) for symbols in domain], "symbols array<int>"
    )
    radices = lit([3, 10, 7])
    outputs = [
        row[0]
        for row in domain_df.select(
            Feistel(KEY).permute(col("symbols"), radices, "test")
        ).collect()
    ]
    assert sorted(outputs) == domain
    assert sum(output == symbols for output, symbols in zip(outputs, domain)) < 8


def test_adjacent_values_at_end_of_long_text_round_trip(spark):
    text = (
        "word " * 100_000
        + "; ".join(PII_CASES)
        + " +1 (212) 555-0187 4111111111111111 4 July 1976"
    )
    pseudonymised_df = pseudonymise(
        create_documents_df(spark, make_document_rows([text])), KEY
    ).cache()
    assert pseudonymised_df.first().n_replaced == len(PII_CASES) + 3
    assert depseudonymise(pseudonymised_df, KEY).first().text == text
    pseudonymised_df.unpersist()


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_extra_columns(spark, rows):
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    assert_same_rows(
        pseudonymise(docs, KEY),
        [
            row | {"n_replaced": 0, "replaced_kinds": []}
            for row in collect_as_dicts(docs)
        ],
    )


def test_replaces_only_pii_in_sample_data(spark, sample_dir):
    result = queries.pseudonymised_documents(spark, sample_dir)
    pii_pattern = r"\S+@\S+|\d{16}|\(\d+\) \d+-\d+|\d+(?:\.\d+){3}"
    assert not uses_python(result) and "Exchange" not in get_executed_plan(result)
    texts = {row["doc_id"]: row["text"] for row in collect_as_dicts(result)}
    for row in select_columns(
        read_sample_rows(sample_dir, "documents"), "doc_id", "text"
    ):
        for value in re.findall(pii_pattern, row["text"]):
            assert (value in texts[row["doc_id"]]) == (
                value.isdigit() and not passes_luhn(value)
            )
        assert re.split(pii_pattern, texts[row["doc_id"]]) == re.split(
            pii_pattern, row["text"]
        )
