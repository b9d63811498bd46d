"""Stripping a body by inspecting only its ends gives the same result as scanning the full text."""

from pyspark.sql.functions import col

from lureline.functions.text import WHITE_SPACE, strip_body
from lureline.operators.cleaning import screen_emails
from lureline.operators.sizing import create_small_dataframe
from tests.support import make_email, create_df


def test_strips_whitespace_of_any_length_and_byte_width(spark):
    bodies = [
        "",
        "a",
        "é",
        "語",
        "\U0001f600",
        "a b" * 20,
        "語" * 20,
        "\U0001f600" * 20,
    ]
    paddings = [
        space * n + " " * m
        for space in " \xa0\u3000"
        for n in range(27)
        for m in range(3)
    ] + [WHITE_SPACE]
    texts = [
        None,
        *(padding + body + padding for body in bodies for padding in paddings),
    ]
    stripped_df = create_small_dataframe(spark, zip(texts), "text string").select(
        "text", strip_body(col("text"))
    )
    assert dict(stripped_df.collect()) == {
        text: text and text.strip() for text in texts
    }


def test_cleaning_trims_body_suffix_first(spark):
    screened_df = screen_emails(
        create_df(spark, "raw_emails", [make_email(1, " mail\n")])
    )
    assert (
        "rtrim(cast(substring("
        in screened_df._jdf.queryExecution().analyzed().toString()
    )
    assert screened_df.first().text == "mail"
