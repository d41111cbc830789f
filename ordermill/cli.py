"""Command-line interface: run the streaming job from a settings file, or any other job by name."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ordermill.catalog import jobs
from ordermill.session import build_session
from ordermill.settings import SettingsError, load_settings
from ordermill.streaming.job import GoldenJob
from ordermill.streaming.strays import recover_unroutable

_ARGUMENT_HELP = {
    "settings": "the streaming job's settings file",
    "orders": "a Parquet table with the order numbers in column ebeln",
    "statement": "Spark SQL over the mirrors, the lookups, golden, dead_letters, unroutable and offset_commits",
    "job": "a name that 'ordermill jobs' lists",
    "data_dir": "the folder with the input tables",
    "--save": "write the result to this new Parquet folder instead of showing its start",
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    try:
        options.command(options)
    except SettingsError as error:
        parser.error(str(error))
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordermill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for argument in arguments:
            subparser.add_argument(argument, help=_ARGUMENT_HELP[argument])
        if arguments:
            set_help = (
                "a value for ${NAME} in the settings file"
                if "settings" in arguments
                else "a job parameter"
            )
            subparser.add_argument(
                "--set",
                type=_pair,
                action="append",
                default=[],
                metavar="NAME=VALUE",
                help=set_help,
            )
        return subparser

    stream_parser = add_command("stream", _stream, "settings")
    stream_parser.add_argument(
        "--catch-up",
        action="store_true",
        help="stop once the feed has been read to its end",
    )
    add_command("rebuild", _rebuild, "settings")
    add_command("refresh", _refresh, "settings", "orders")
    add_command("recover", _recover, "settings", "--save")
    add_command("sql", _sql, "settings", "statement", "--save")
    add_command("superseded", _list_superseded, "settings")
    add_command("run", _run, "job", "data_dir", "--save")
    add_command("jobs", _list_jobs)
    return parser


def _stream(options: argparse.Namespace) -> None:
    """Keep mirrors, dead letters and the golden table in sync with the change feed."""
    job = _build_golden_job(options)
    if options.catch_up:
        job.catch_up()
    else:
        job.start().awaitTermination()


def _rebuild(options: argparse.Namespace) -> None:
    """Rebuild the golden table from the mirrors. The streaming job must be stopped."""
    _build_golden_job(options).rebuild()


def _refresh(options: argparse.Namespace) -> None:
    """Refresh the given orders in the golden table. The streaming job must be stopped."""
    job = _build_golden_job(options)
    job.refresh(job.spark.read.parquet(options.orders))


def _recover(options: argparse.Namespace) -> None:
    """Recover messages with misspelled table names. The streaming job must be stopped."""
    _write_or_show(recover_unroutable(_build_golden_job(options)), options.save)


def _sql(options: argparse.Namespace) -> None:
    """Query the streaming job's outputs. The job can keep running."""
    job = _build_golden_job(options)
    job.create_views()
    _write_or_show(job.spark.sql(options.statement), options.save)


def _list_superseded(options: argparse.Namespace) -> None:
    """List the streaming job's directories that were superseded by compaction or a rebuild."""
    for table in _build_golden_job(options).tables():
        for path in table.log.superseded():
            print(path)


def _run(options: argparse.Namespace) -> None:
    """Run one job on a folder of input tables."""
    job = jobs().get(options.job)
    if job is None:
        raise SettingsError(
            f"there is no job {options.job}; 'ordermill jobs' lists them"
        )
    parameters = {name: _parse_parameter(job, name, text) for name, text in options.set}
    _write_or_show(
        job(build_session(options.job), options.data_dir, **parameters), options.save
    )


def _list_jobs(options: argparse.Namespace) -> None:
    """List the jobs and their parameters."""
    for name, job in jobs().items():
        parameters = " ".join(
            f"[{name}={default}]"
            for name, default in _get_parameter_defaults(job).items()
        )
        print(f"{name} {parameters}\n    {inspect.getdoc(job).splitlines()[0]}")


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show()


def _build_golden_job(options: argparse.Namespace) -> GoldenJob:
    settings = load_settings(options.settings, **dict(options.set))
    return GoldenJob(build_session(), settings)


def _get_parameter_defaults(job: Callable) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {p.name: p.default for p in parameters if p.default is not p.empty}


def _parse_parameter(job: Callable, name: str, text: str) -> object:
    """Parse a job parameter according to the type of its default: int, tuple of ints, or string."""
    defaults = _get_parameter_defaults(job)
    if name not in defaults:
        raise SettingsError(f"{job.__name__} has no parameter {name}")
    try:
        if isinstance(defaults[name], tuple):
            return tuple(map(int, text.split(",")))
        return int(text) if isinstance(defaults[name], int) else text
    except ValueError as error:
        raise SettingsError(f"{name} takes whole numbers, not {text}") from error


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value
