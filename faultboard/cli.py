"""Command-line interface with one subcommand per job and job parameters exposed as options."""

import argparse
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from typing import get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from faultboard.jobs import JOBS, STREAMS
from faultboard.session import build_session
from faultboard.sinks.stored import load_table
from faultboard.sources.tables import SchemaError

REQUIRED_OPTIONS = {
    "tables": {"help": "folder of NAME.parquet, or catalog:CATALOG.SCHEMA"},
    "output": {"help": "folder that the job writes to"},
    "path": {"help": "folder of a table that a job has stored"},
    "stream": {"choices": list(STREAMS)},
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> int:
    """Run one command, print or save its result, and return the exit code."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_fn, master, save_path, num_rows = (
        options.pop(name) for name in ("run", "master", "save", "show")
    )
    try:
        result_df = job_fn(build_session(master), **options)
    except (AnalysisException, FileNotFoundError, SchemaError) as error:
        print(f"faultboard: {error}", file=sys.stderr)
        return 1
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=False)
    return 0


def follow(
    spark: SparkSession,
    stream: str,
    tables: str,
    *,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Run a streaming job that processes new files as they are added to the source tables.

    With a trigger interval such as "1 minute", the job runs until stopped. Otherwise it exits after
    processing all available data. Restarting with the same output resumes from the checkpoint.
    """
    job = STREAMS[stream](spark, output)
    job.follow(tables, every).awaitTermination()
    return job.result()


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry in ``jobs``, defaulting to all plant jobs."""
    parser = argparse.ArgumentParser(
        prog="faultboard", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job_fn in (
        jobs or {**JOBS, "follow": follow, "read": load_table}
    ).items():
        description = inspect.getdoc(job_fn)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(run=job_fn)
        _, *parameters = inspect.signature(job_fn).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--master", help="Spark master, if the launcher does not set it"
        )
        subparser.add_argument(
            "--save", help="new folder to write the result to as plain Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=50, help="rows to print without --save"
        )
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.name in REQUIRED_OPTIONS:
        subparser.add_argument(flag, required=True, **REQUIRED_OPTIONS[parameter.name])
        return
    value_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    converters: dict[type, Callable] = {
        datetime: _parse_datetime,
        date: date.fromisoformat,
    }
    subparser.add_argument(
        flag,
        type=converters.get(value_type, value_type),
        nargs="+" if get_origin(parameter.annotation) is Sequence else None,
        default="now" if parameter.name == "as_of" else parameter.default,
        help="default: %(default)s",
    )


def _parse_datetime(text: str) -> datetime:
    return datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
