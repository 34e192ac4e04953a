"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from cohortlab.errors import MissingColumnsError, MissingInputError, MissingValuesError
from cohortlab.jobs import (
    audit,
    dashboard,
    explore,
    ingest,
    review,
    score,
    study,
    train,
)
from cohortlab.operators.runs import pivot_metrics
from cohortlab.plans import catalogue
from cohortlab.session import build_session
from cohortlab.streaming import monitoring, people, scoring

_MAX_DISPLAY_ROWS = 30

_PATH_HELP = {
    "people": "the raw list: a Parquet file or folder, or for batch jobs CSV files",
    "records": "a CSV file, glob or folder, or a Parquet table of CSV records",
    "release": "a training run's output folder, or a folder of saved_* tables",
    "requests": "a Parquet table of scoring requests",
    "predictions": "a Parquet table of logged predictions",
    "runs": "the folder that holds the output folders of training runs",
    "data": "a folder of <table>.parquet",
    "output": "the folder to write to",
    "countries": "a Parquet table of country, continent and iso3 (default: the built-in list)",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand's options map to its job's keyword arguments."""
    parser = argparse.ArgumentParser(
        prog="cohortlab", description="Analyse and model lists of people."
    )
    parser.add_argument(
        "--master", help="the Spark master (default: that of spark-submit, or local)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, job: Callable[..., DataFrame], path_args: str, help_text: str
    ):
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for arg in [*path_args.split(), "output"]:
            subparser.add_argument(
                f"--{arg}",
                required=arg != "countries",
                metavar="PATH",
                help=_PATH_HELP[arg],
            )
        return subparser

    add_job("clean", ingest.clean_list, "people", "clean a raw list")
    add_job(
        "ingest", ingest.clean_deliveries, "records", "load and clean CSV deliveries"
    )
    add_job("explore", explore.run, "people countries", "write the exploratory report")
    add_job(
        "dashboard",
        dashboard.run,
        "people countries",
        "refresh the explorer's chart tables",
    )
    train_parser = add_job(
        "train", train.run, "people countries", "train and save a release"
    )
    study_parser = add_job(
        "study", study.run, "people countries", "tune and explain the models"
    )
    add_job(
        "validate",
        score.route,
        "requests",
        "sort a log of requests into valid and rejected",
    )
    score_parser = add_job(
        "score", score.run, "release requests countries", "answer a request log"
    )
    add_job(
        "what-if",
        review.what_if,
        "release requests countries",
        "score grids of scenarios",
    )
    add_job(
        "backtest",
        review.backtest,
        "release people countries",
        "test a release on a list",
    )
    add_job(
        "explain",
        review.explain,
        "release people countries",
        "explain a release's replies",
    )
    add_job("audit", audit.run, "runs", "check and compare past training runs")
    add_job("stream-clean", people.clean, "people", "clean newly arrived records")
    add_job(
        "stream-totals",
        people.country_totals,
        "people countries",
        "update the country totals",
    )
    add_job(
        "stream-score",
        scoring.serve,
        "release requests countries",
        "answer new requests",
    )
    add_job(
        "stream-traffic",
        monitoring.request_counts,
        "requests",
        "update the request counts",
    )
    add_job(
        "stream-metrics",
        monitoring.daily_metrics,
        "predictions",
        "update the daily metrics",
    )
    query_parser = add_job("query", catalogue.run, "data", "run one ready-made query")

    query_parser.add_argument(
        "name", choices=catalogue.QUERIES, metavar="NAME", help="see below"
    )
    query_parser.epilog = catalogue.format_query_list()
    _add_model_options(train_parser)
    _add_model_options(study_parser)
    score_parser.add_argument(
        "--endpoint",
        choices=score.SINGLE_MODEL_ENDPOINTS,
        help="answer only the requests to this endpoint (default: all requests, with all models)",
    )
    return parser


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    for name, help_text in {
        "trials": "settings to try per model",
        "folds": "cross-validation folds",
        "seed": "the seed of splits, searches and fits",
        "val_share": "the share of rows that decides when to stop",
        "test_share": "the share of rows kept for testing",
    }.items():
        default = getattr(train.TrainingOptions, name)
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=type(default),
            default=default,
            help=f"{help_text} (default: {default})",
        )
    parser.add_argument(
        "--skip-tuning", action="store_true", help="fit with the default settings"
    )
    parser.add_argument(
        "--k", type=int, help="the number of segments (default: best of 2 to 10)"
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and preview its result. On invalid input, print an error and return exit code 2."""
    kwargs = vars(build_parser().parse_args(argv))
    job = kwargs.pop("job")
    master = kwargs.pop("master")
    if "trials" in kwargs:
        options = {
            field.name: kwargs.pop(field.name)
            for field in fields(train.TrainingOptions)
        }
        kwargs["options"] = train.TrainingOptions(**options)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortlab").setLevel(logging.INFO)
    try:
        result = job(build_session(master), **kwargs)
    except (MissingInputError, MissingColumnsError, MissingValuesError) as error:
        print(f"cohortlab: {error}", file=sys.stderr)
        return 2
    (pivot_metrics(result) if job is train.run else result).show(
        _MAX_DISPLAY_ROWS, truncate=60
    )
    return 0
