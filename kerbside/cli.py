"""Command-line interface, with a subcommand for the config-driven report job and each other job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import date, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans import report_job
from kerbside.plans.catalog import discover_jobs
from kerbside.rules import TripRules
from kerbside.session import start_session

_OPTION_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}

_OPTION_HELP = {
    "config_path": "JSON file that names the inputs, the output folder and the rules",
    "output_dir": "folder to write to or resume in, instead of a new one in the warehouse",
    "inbox": "folder whose subfolder trips receives new Parquet files",
    "period_start": "earliest pickup time that counts",
    "period_end": "latest pickup time that counts",
    "max_distance": "longest believable trip, in miles",
    "pattern": "glob pattern of the trip files in data_dir",
    "week": "any date of the one week to publish again",
    "batches": "number of batches to load new trip files in",
    "fraction": "chance of each trip to be drawn",
    "seed": "number that decides which trips are drawn",
    "buckets": "parts of a new ledger; an erasure request rewrites one of them",
    "quiet_share": "share of its usual trips up to which an hour counts as out",
    "min_taxis": "fewest different taxis that a released group stands for",
    "republish": "publish the reports afresh before checking them",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the trip jobs."""
    jobs = {"reports": report_job.run, **discover_jobs()}
    return build_jobs_parser(jobs, "kerbside", "Taxi trip analytics on Spark.")


def build_jobs_parser(
    jobs: Mapping[str, Callable[..., DataFrame]], program: str, summary: str
) -> argparse.ArgumentParser:
    """Build a subcommand per job, with help from its docstring and options from its parameters."""
    parser = argparse.ArgumentParser(prog=program, description=summary)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        for parameter in _get_job_parameters(job):
            if parameter.name == "data_dir":
                subparser.add_argument(
                    "data_dir", help="folder that holds the input tables"
                )
            elif parameter.name == "rules":
                for rule in fields(TripRules):
                    _add_option(subparser, rule.name, rule.type, rule.default)
            else:
                _add_option(
                    subparser, parameter.name, parameter.annotation, parameter.default
                )
        subparser.add_argument(
            "--save-as",
            help="store the result in this new Parquet folder instead of previewing it",
        )
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the job selected by the parsed ``options``, and save or preview its result."""
    values = vars(options)

    def get_arg(name: str) -> object:
        if name == "rules":
            return TripRules(
                **{rule.name: values[rule.name] for rule in fields(TripRules)}
            )
        return values[name]

    result = options.job(
        spark, **{p.name: get_arg(p.name) for p in _get_job_parameters(options.job)}
    )
    if options.save_as:
        result.write.parquet(options.save_as)
    else:
        result.show(truncate=40)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Parse the command line and run the job in its own Spark session."""
    options = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    with start_session(f"kerbside {options.job.__name__}") as spark:
        run(spark, options)


def _get_job_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [p for p in inspect.signature(job).parameters.values() if p.name != "spark"]


def _add_option(
    parser: argparse.ArgumentParser, name: str, arg_type: type, default: object
) -> None:
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        arg_type = next(iter(get_args(arg_type)), arg_type)
        kwargs = {"type": _OPTION_PARSERS.get(arg_type, arg_type)}
    flag = f"--{name.replace('_', '-')}"
    help_text = _OPTION_HELP.get(name, "") + (
        "" if default is None else " (default: %(default)s)"
    )
    parser.add_argument(flag, default=default, help=help_text, **kwargs)
