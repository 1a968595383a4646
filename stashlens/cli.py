"""Command-line interface: ``python -m stashlens <job> <data_dir> [options]``.

Each job's options are generated from its function's keyword parameters.
"""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal, InvalidOperation

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from stashlens.jobs import Job, discover_all_jobs
from stashlens.session import build_session
from stashlens.sources.delimited import write_delimited
from stashlens.sources.tables import InvalidSourceError


def decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation as error:
        raise ValueError(text) from error


def day(text: str) -> date:
    return date.fromisoformat(text)


def days(text: str) -> list[date]:
    return [day(part) for part in text.split(",")]


_CONVERTERS = {
    date | None: day,
    Sequence[date]: days,
    Decimal: decimal,
    float: float,
    int: int,
    str | None: str,
}

_OPTION_HELP = {
    "batches": "fewest batches to read the waiting files in, if there are as many files",
    "connections": "most database connections to hold at once",
    "discount": "worth of a profit that comes one month later",
    "factor": "times the usual amount above which a deposit is unusual",
    "files": "path or glob of raw batch files to read instead of the table of lines",
    "flag_score": "score from which a transaction is flagged",
    "frozen_view": "name of the exported snapshot or paused replica that all connections see",
    "high": "monthly rate from which a customer is of high frequency",
    "horizon_months": "months to look ahead",
    "idle_days": "days without an inflow after which a plan is inactive",
    "margin": "profit per unit deposited",
    "medium": "monthly rate from which a customer is of medium frequency",
    "min_inflows": "inflows that an owner needs before any can be unusual",
    "min_investments": "funded investment plans needed",
    "min_savings": "funded savings plans needed",
    "minor_per_major": "minor currency units to the major unit",
    "model_dir": "stored dormancy model to score with instead of fitting a new one",
    "months": "how many months to rebuild",
    "options_file": "JSON file of JDBC options, such as user and password",
    "output_dir": "folder to store results in, and to resume from",
    "period_days": "days to average over",
    "places": "length of the list",
    "run_date": "day of the run, as YYYY-MM-DD; today unless given",
    "run_dates": "days to report on, as YYYY-MM-DD with commas between; today unless given",
    "segments": "number of segments to learn",
    "share": "share of a year's transactions from which an owner is heavy",
    "snapshot_date": "day at whose start the snapshot was taken; else that of the first change",
    "window_days": "length of the sliding window",
    "within_days": "days after a deposit in which a withdrawal counts",
    "within_seconds": "longest gap between a deposit and its repeat",
}


def build_parser() -> argparse.ArgumentParser:
    description = "Analytics for savings and investment accounts."
    return build_job_parser("stashlens", description, discover_all_jobs(), _OPTION_HELP)


def build_job_parser(
    program: str,
    description: str,
    jobs: Mapping[str, Job],
    option_help: Mapping[str, str],
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs.items():
        summary = inspect.getdoc(job)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        _add_arguments(subparser, job, option_help)
    return parser


def _add_arguments(
    parser: argparse.ArgumentParser, job: Job, option_help: Mapping[str, str]
) -> None:
    _, source_param, *option_params = inspect.signature(job).parameters.values()
    parser.set_defaults(job=job, option_names=[param.name for param in option_params])
    parser.add_argument("source", metavar=source_param.name)
    for param in option_params:
        parser.add_argument(
            f"--{param.name.replace('_', '-')}",
            type=_CONVERTERS[param.annotation],
            default=param.default,
            help=option_help[param.name]
            + (" (default: %(default)s)" if param.default else ""),
        )
    group = parser.add_argument_group("result")
    group.add_argument(
        "--save", metavar="FOLDER", help="write all rows in order to a new folder"
    )
    group.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    group.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="print if not saving"
    )


def _output_result(df: DataFrame, args: argparse.Namespace) -> None:
    if not args.save:
        df.show(args.show, truncate=40)
    elif args.format == "csv":
        write_delimited(df, args.save)
    else:
        df.write.parquet(args.save)


def main(argv: Sequence[str] | None = None) -> None:
    run_command(build_parser(), argv)


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Parse ``argv`` with a ``build_job_parser`` parser, run the job and output its result."""
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("stashlens").setLevel(logging.INFO)
    options = {name: getattr(args, name) for name in args.option_names}
    try:
        _output_result(args.job(build_session(), args.source, **options), args)
    except InvalidSourceError as error:
        parser.exit(1, f"stashlens: {error}\n")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        parser.exit(1, f"stashlens: {error.getMessage()}\n")
