"""Command-line interface: ``python -m fleetspark <job> <data folder> [options]``.

Each job in :mod:`fleetspark.plans` is a subcommand, with its keyword-only arguments as options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from itertools import chain
from types import ModuleType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetspark.plans import (
    availability,
    fleet,
    ingest,
    learning,
    live,
    maps,
    scoring,
    sensors,
    storage,
    streams,
    transfer,
    views,
)
from fleetspark.session import build_session
from fleetspark.sources.collection import Collection
from fleetspark.sources.progress import read_progress
from fleetspark.sources.store import Store
from fleetspark.streaming.renewal import Renewing
from fleetspark.streaming.runner import Streams

_PLAN_MODULES = (
    *(maps, views, fleet, storage, ingest, transfer),
    *(availability, sensors, scoring, learning, streams),
)


def _get_public_functions(module: ModuleType) -> dict[str, Callable]:
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that run to completion and produce a DataFrame, keyed by name."""
    return {
        name: job
        for module in _PLAN_MODULES
        for name, job in _get_public_functions(module).items()
    }


def dead_folders(spark: SparkSession, data_dir: str) -> None:
    """Print the superseded folders of the target at data_dir. They are safe to delete."""
    store = Store(spark, data_dir)
    for folder in chain(store.dead_folders(), Collection(store).dead_folders()):
        print(folder)


def stream_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show micro-batch progress metrics for the stream that writes to data_dir."""
    return read_progress(Store(spark, data_dir)).orderBy("started_at", ascending=False)


def get_commands() -> (
    dict[str, Callable[..., DataFrame | StreamingQuery | Streams | Renewing | None]]
):
    """Return all jobs, long-running streams and maintenance commands, keyed by name."""
    maintenance_commands = {
        "dead_folders": dead_folders,
        "stream_progress": stream_progress,
    }
    return (
        get_jobs()
        | _get_public_functions(live)
        | {"run_sql": views.named_subquery}
        | maintenance_commands
    )


def moment(text: str) -> datetime:
    """Parse an ISO 8601 timestamp or ``now``, defaulting to UTC if no time zone is given."""
    parsed = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    option_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    if option_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
        return
    if get_origin(option_type) is list:
        parser.add_argument(flag, nargs="+", default=parameter.default)
        return
    converter = {datetime: moment, timedelta: seconds}.get(option_type, option_type)
    if parameter.default is parameter.empty:
        option_kwargs = {"required": True}
    else:
        option_kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    parser.add_argument(
        flag, type=converter, metavar=converter.__name__.upper(), **option_kwargs
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="fleetspark", description="Run a telemetry job."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, function in get_commands().items():
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        signature = inspect.signature(function)
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--save", metavar="FOLDER", help="write the result as Parquet"
            )
            subparser.add_argument(
                "--show", type=int, default=20, help="rows to print otherwise"
            )
        for parameter in signature.parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a streaming service until it is stopped, or run a job and save or print its result."""
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    output_dir = options.pop("save", None)
    num_rows = options.pop("show", None)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("fleetspark").setLevel(logging.INFO)
    result = get_commands()[job_name](spark or build_session(), **options)
    if isinstance(result, StreamingQuery | Streams | Renewing):
        result.awaitTermination()
    elif output_dir:
        result.write.parquet(output_dir)
    elif result is not None:
        result.show(num_rows, truncate=False)
