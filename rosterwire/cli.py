"""The command line: run the feed from a settings file, or any job over a data folder."""

import argparse
import inspect
import logging
import signal
import threading
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from rosterwire.plans.catalog import JOBS
from rosterwire.session import build_session
from rosterwire.settings import load_database, load_settings
from rosterwire.sinks.crew_table import CrewTable
from rosterwire.sinks.mirror import mirror_database
from rosterwire.sinks.parquet import publish
from rosterwire.streaming.ingest import start_ingest
from rosterwire.streaming.supervisor import Supervisor
from rosterwire.workspace import temporary_steps


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_OPTION_TYPES = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: _parse_timestamp,
}
# Job defaults for these options are only suitable for testing.
_REQUIRED_OPTIONS = ("salt",)


def _get_job_options(job: Callable) -> dict[str, Callable[[str], object]]:
    """Map each optional job parameter that can be parsed from a string to its converter."""
    options = {}
    for name, parameter in inspect.signature(job).parameters.items():
        option_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[
            0
        ]
        if parameter.default is not parameter.empty and option_type in _OPTION_TYPES:
            options[name] = _OPTION_TYPES[option_type]
    return options


def _ingest(spark: SparkSession, arguments: argparse.Namespace) -> None:
    start_ingest(
        spark, load_settings(spark, arguments.settings), arguments.drain
    ).awaitTermination()


def _supervise(spark: SparkSession, arguments: argparse.Namespace) -> None:
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_args: stop_event.set())
    with Supervisor(spark, arguments.settings) as supervisor:
        supervisor.watch(until=stop_event)


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    CrewTable(spark, arguments.table).compact()


def _mirror(spark: SparkSession, arguments: argparse.Namespace) -> None:
    mirror_database(
        spark,
        load_database(spark, arguments.settings),
        arguments.table,
        arguments.margin_seconds,
    )


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job = JOBS[arguments.job]
    provided = {"clock": datetime.now(UTC), **vars(arguments)}
    options = {
        name: provided[name] for name in _get_job_options(job) if name in provided
    }
    result = job(spark, arguments.data_dir, **options)
    if arguments.save:
        result = publish(result, arguments.save)
    if arguments.show:
        result.show(arguments.show)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rosterwire", description=__doc__)
    parser.add_argument(
        "--master",
        help="a Spark master such as local[8]; leave it out under spark-submit",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    ingest = commands.add_parser("ingest", help="stream the feed into the crew table")
    ingest.add_argument("settings", help="the TOML settings file")
    ingest.add_argument(
        "--drain", action="store_true", help="end once no message is waiting"
    )
    ingest.set_defaults(command=_ingest)

    supervise = commands.add_parser(
        "supervise", help="stream the feed, following changes to its settings file"
    )
    supervise.add_argument("settings", help="the TOML settings file")
    supervise.set_defaults(command=_supervise)

    compact = commands.add_parser(
        "compact", help="fold a crew table's writes into a new snapshot"
    )
    compact.add_argument("table", help="the table's folder")
    compact.set_defaults(command=_compact)

    mirror = commands.add_parser(
        "mirror",
        help="copy what is new in the database's crew table to a Parquet table",
    )
    mirror.add_argument(
        "settings", help="a TOML settings file with a [database] section"
    )
    mirror.add_argument("table", help="the copy's folder")
    mirror.add_argument(
        "--margin-seconds",
        type=int,
        default=600,
        help="more than any transaction of the feed takes",
    )
    mirror.set_defaults(command=_mirror)

    run = commands.add_parser("run", help="run one job over a data folder")
    run.set_defaults(command=_run_job)
    jobs = run.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = jobs.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument("data_dir", help="the folder with the input tables")
        subparser.add_argument(
            "--save",
            metavar="TABLE",
            help="publish the result as the next version of this table",
        )
        subparser.add_argument(
            "--show",
            metavar="N",
            type=int,
            default=0,
            help="print the first N rows of the result",
        )
        for option, convert in _get_job_options(job).items():
            flag = f"--{option.replace('_', '-')}"
            subparser.add_argument(
                flag,
                type=convert,
                default=argparse.SUPPRESS,
                required=option in _REQUIRED_OPTIONS,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command is _run_job and not (
        arguments.save or arguments.show or hasattr(arguments, "out_dir")
    ):
        parser.error(
            "the result would be lost: give --save, --show or, where the job has it, --out-dir"
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rosterwire").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(arguments.master)
    with temporary_steps():
        arguments.command(spark, arguments)
