"""Tests for corpus profile reports: rounding and high source cardinality."""

import pytest

from lureline.operators.profiling import format_summary_lines
from lureline.plans.corpus import profile_corpus
from lureline.sources.workspace import Workspace
from tests.support import make_email, write_table


@pytest.mark.parametrize(
    ("n_phishing", "n_total", "shown"),
    [(901, 2000, "45.1 54.9"), (903, 2000, "45.1 54.9"), (1, 16, "6.2 93.8")],
)
def test_percentages_use_binary_float_rounding(spark, n_phishing, n_total, shown):
    counts = {
        "n_total": n_total,
        "n_phishing": n_phishing,
        "n_characters": 5 * n_total // 2,
        "n_with_sender": 0,
    }
    lines = dict(
        format_summary_lines(
            spark.createDataFrame([{"dataset_name": "a", **counts}])
        ).collect()
    )
    assert (
        " ".join(lines[n].partition("(")[2].removesuffix("%)") for n in (2, 3)) == shown
    )
    assert lines[4] == "  Avg text length: 2 chars"


def test_profile_lists_all_sources_at_high_cardinality(spark, tmp_path):
    write_table(
        tmp_path,
        "raw_emails",
        [
            make_email(n, f"mail {n}", label=n % 2, dataset_name=f"s{n}")
            for n in range(2000)
        ],
    )
    profile_corpus(spark, tmp_path, tmp_path / "work")
    sources_df = (
        Workspace(spark, tmp_path / "work").results("emails_per_source").read_table()
    )
    assert (sources_df.filter("portion = 'full'").count(), sources_df.count()) == (
        2000,
        4000,
    )
