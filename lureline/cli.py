"""Command-line interface. Each job is exposed as a subcommand of the same name, with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace

from pyspark.sql import DataFrame

from lureline.plans import (
    corpus,
    evaluation,
    features,
    intake,
    releases,
    scoring,
    signals,
    stored_models,
    training,
)
from lureline.reporting import format_table
from lureline.session import build_session
from lureline.sources.deliveries import FILE_FORMATS
from lureline.streaming import corpus as corpus_streams
from lureline.streaming import evaluation as evaluation_streams
from lureline.streaming import scoring as scoring_streams

JobFunction = Callable[..., DataFrame]

_JOB_MODULES = (
    corpus,
    signals,
    features,
    training,
    evaluation,
    stored_models,
    releases,
    intake,
    scoring,
    corpus_streams,
    scoring_streams,
    evaluation_streams,
)

# argparse settings for each job parameter. Defaults come from the job's signature.
_OPTIONS = {
    "workspace": {
        "help": "folder that keeps the clean corpus, the model, results and stream state between runs"
    },
    "refresh": {
        "action": "store_true",
        "help": "rebuild the clean corpus even if it is cached",
    },
    "retrain": {
        "action": "store_true",
        "help": "train a new model even if one is saved",
    },
    "file_format": {
        "choices": FILE_FORMATS,
        "help": "read the folders train and test in this format instead of the raw_emails table",
    },
    "number_rows": {
        "action": "store_true",
        "help": "the folders train and test have no row_id; use positions",
    },
    "delivery_dir": {"help": "folder of the newly labelled mail"},
    "budget": {"type": float, "help": "highest false-alarm rate to allow"},
    "recount_links": {
        "action": "store_true",
        "help": "train on links counted in the body, as scoring counts them",
    },
    "budgets": {
        "type": float,
        "nargs": "+",
        "help": "highest false-alarm rates to allow",
    },
    "mail_folder": {
        "help": "folder tree of mail files, or one file, to read instead of the message_files table"
    },
    "model_dir": {
        "help": "where the model is, such as WORKSPACE/model, if not among the input tables"
    },
    "share": {"type": float, "help": "share of train mail to set aside for validation"},
    "seed": {"type": int, "help": "seed of the pseudo-random draw"},
    "n": {"type": int, "help": "length of each list"},
    "c_values": {
        "type": float,
        "nargs": "+",
        "help": "inverse regularisation strengths to compare",
    },
    "body_terms": {"type": int, "help": "size of the body vocabulary"},
    "subject_terms": {"type": int, "help": "size of the subject vocabulary"},
    "body_min_df": {"type": int, "help": "fewest bodies that a term must occur in"},
    "subject_min_df": {
        "type": int,
        "help": "fewest subjects that a term must occur in",
    },
    "shortlist": {
        "action": "store_true",
        "help": "spend a pass on not shuffling rare terms, even in a small corpus",
    },
    "every": {
        "help": "keep running and look for new files at this interval, such as '30 seconds'"
    },
    "files_per_batch": {"type": int, "help": "most input files to take in at a time"},
    "body": {
        "type": lambda text: sys.stdin.read() if text == "-" else text,
        "help": "the body; - reads it from standard input",
    },
    "subject": {"help": "the subject line"},
    "sender": {"help": "the From value, such as 'Name <name@example.com>'"},
}


def discover_jobs() -> dict[str, JobFunction]:
    """Return the public functions of the job modules, keyed by command name."""
    return {
        name.replace("_", "-"): job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="lureline", description="Phishing detection for large e-mail tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of input tables")
        for parameter, default in _get_job_parameters(job).items():
            for option, value in (
                asdict(default) if is_dataclass(default) else {parameter: default}
            ).items():
                is_required = value is inspect.Parameter.empty
                flag = "--" + option.replace("_", "-")
                subparser.add_argument(
                    flag, default=value, required=is_required, **_OPTIONS[option]
                )
        subparser.add_argument(
            "--output", help="new folder to write the whole result to, as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=40,
            metavar="ROWS",
            help="result rows to print otherwise",
        )
        subparser.add_argument(
            "--master", help="where Spark runs, if spark-submit does not say"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. On missing or invalid input, print an error and return exit status 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("lureline").setLevel(logging.INFO)
    try:
        result = args.job(
            build_session(args.master), args.data_dir, **_build_job_arguments(args)
        )
    except (FileNotFoundError, ValueError) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    if args.output:
        result.write.parquet(args.output)
    else:
        print(format_table(result, args.show))
    return 0


def _get_job_parameters(job: JobFunction) -> dict[str, object]:
    """Map a job's parameter names to their defaults, skipping the session and the data directory."""
    return {
        parameter.name: parameter.default
        for parameter in list(inspect.signature(job).parameters.values())[2:]
    }


def _build_job_arguments(args: argparse.Namespace) -> dict[str, object]:
    values = vars(args)
    return {
        name: (
            replace(default, **{k: values[k] for k in asdict(default)})
            if is_dataclass(default)
            else values[name]
        )
        for name, default in _get_job_parameters(args.job).items()
    }
