"""End-to-end tests for the CLI. All sample emails are synthetic."""

import io

import pytest

from lureline import cli
from lureline.plans.corpus_sql import CLEAN_CORPUS
from lureline.sources.deliveries import write_delivery
from tests.awkward_tables import PHISHING_TERMS
from tests.support import make_email, create_df, read_rows, run_sql, write_table


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args):
        exit_code = cli.main([str(arg) for arg in args])
        captured = capsys.readouterr()
        return exit_code, captured.out if exit_code == 0 else captured.err

    return run_command


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    assert "train-then-score-files" in parser.format_help()
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "folder of input tables" in capsys.readouterr().out


def test_train_once_then_score_without_training_data(
    run, awkward_dir, tmp_path, monkeypatch
):
    workspace = tmp_path / "workspace"
    missing_dir = tmp_path / "nothing"
    email_path = tmp_path / "letter.txt"
    email_path.write_text("Subject: URGENT\n\n" + " ".join(PHISHING_TERMS * 3))
    options = ("--workspace", workspace, "--mail-folder", email_path)
    first_result = run("train-then-score-files", awkward_dir, *options)
    assert (
        first_result[0] == 0
        and "letter.txt" in first_result[1]
        and "PHISHING" in first_result[1]
    )
    assert run("train-then-score-files", missing_dir, *options) == first_result
    assert len(list((workspace / "model").iterdir())) == 1

    assert (
        run(
            "train-and-cache-model",
            missing_dir,
            "--workspace",
            workspace,
            "--retrain",
            "--body-terms",
            40,
        )[0]
        == 0
    )
    assert len(list((workspace / "model").iterdir())) == 2
    monkeypatch.setattr(
        "sys.stdin", io.StringIO("thanks for the draft agenda, meeting at lunch")
    )
    exit_code, output = run(
        "score-message", missing_dir, "--model-dir", workspace / "model", "--body", "-"
    )
    assert (
        exit_code == 0
        and "LEGITIMATE" in output
        and "Very short email (8 words)" in output
    )


def test_builds_corpus_from_files_and_merges_new_delivery(run, spark, tmp_path):
    for row_id, split in enumerate(("train", "test")):
        write_delivery(
            create_df(spark, "raw_emails", [make_email(row_id, split)]),
            str(tmp_path / "first" / split),
            "csv",
        )
    write_table(tmp_path / "second", "raw_emails", [make_email(7, "test")])
    options = ("--workspace", tmp_path / "workspace")
    assert (
        run("build-clean-corpus", tmp_path / "first", *options, "--file-format", "csv")[
            0
        ]
        == 0
    )
    assert run(
        "merge-delivery",
        tmp_path / "second",
        *options,
        "--output",
        tmp_path / "changes",
    ) == (0, "")
    changes = spark.read.parquet(str(tmp_path / "changes")).collect()
    assert {row.row_id: row.outcome for row in changes} == {
        0: "kept",
        1: "replaced",
        7: "inserted",
    }


def test_pipeline_runs_without_row_ids_or_raw_emails_table(
    run, spark, awkward_dir, tmp_path
):
    raw_rows = read_rows(awkward_dir, "raw_emails")
    missing_dir = tmp_path / "nothing"
    workspace_args = ("--workspace", tmp_path / "work")
    for command, file_format, rows in (
        ("build-clean-corpus", "json", raw_rows[::2]),
        ("merge-delivery", "csv", raw_rows[1::2]),
    ):
        for split in ("train", "test"):
            emails_df = create_df(
                spark, "raw_emails", [row for row in rows if row["split"] == split]
            )
            write_delivery(
                emails_df.drop("row_id"),
                str(tmp_path / file_format / split),
                file_format,
            )
        assert (
            run(
                command,
                tmp_path / file_format,
                *workspace_args,
                "--file-format",
                file_format,
                "--number-rows",
            )[0]
            == 0
        )

    exit_code, output = run(
        "score-message",
        missing_dir,
        *workspace_args,
        "--subject",
        "URGENT",
        "--body",
        " ".join(PHISHING_TERMS * 3),
    )
    assert exit_code == 0 and "PHISHING" in output
    model_args = ("--model-dir", tmp_path / "work" / "model")
    assert (
        f" {len(run_sql(awkward_dir, CLEAN_CORPUS))} "
        in run("corpus-stats", missing_dir, *workspace_args)[1]
    )
    assert "body_" in run("top-features", missing_dir, *model_args)[1]
    assert (
        "svm"
        in run("evaluate-stored-models", missing_dir, *workspace_args, *model_args)[1]
    )


def test_missing_input_error_includes_path(run, awkward_dir, tmp_path):
    exit_code, message = run(
        "score-message-files", awkward_dir, "--mail-folder", tmp_path / "absent"
    )
    assert exit_code == 1 and str(tmp_path / "absent") in message
