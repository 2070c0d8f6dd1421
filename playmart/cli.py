"""Command-line interface: ``python -m playmart <command>``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from playmart.files import SharedPath
from playmart.functions.times import TIME_ENCODINGS
from playmart.plans import commands
from playmart.schemas import WAREHOUSE_TABLES
from playmart.session import build_session
from playmart.settings import Settings
from playmart.warehouse import MissingTableError

JOB_PACKAGES = (
    "plans",
    "sources",
    "operators",
    "functions",
    "maintenance",
    "quality",
    "reports",
    "graphs",
    "streaming",
    "models",
)

Job = Callable[[SparkSession, str], DataFrame]

# Errors caused by invalid options or missing input. Reported as a message instead of a traceback.
_USER_ERRORS = (ValueError, MissingTableError, OSError, AnalysisException)


def discover_jobs() -> dict[str, Job]:
    """Return the built-in jobs by name: the public functions of each package's ``jobs`` module."""
    modules = (
        importlib.import_module(f"playmart.{package}.jobs") for package in JOB_PACKAGES
    )
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, in the given session or a new one."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:<28}{summary(job)}")
        return

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    if args.command == "job":
        run_job(discover_jobs()[args.name], parser, args, spark)
        return
    try:
        settings = _load_settings(args)
        _run_command(spark or build_session(dict(args.conf)), settings, args)
    except _USER_ERRORS as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def build_job_parser() -> argparse.ArgumentParser:
    """Build a parent parser with the options that ``run_job`` reads."""
    parser = argparse.ArgumentParser(add_help=False, parents=[_build_session_parser()])
    parser.add_argument(
        "--data", required=True, help="the folder of the tables to read"
    )
    parser.add_argument(
        "--output", help="a new folder for the result; without it, rows are shown"
    )
    return parser


def run_job(
    job: Job,
    parser: argparse.ArgumentParser,
    args: argparse.Namespace,
    spark: SparkSession | None,
) -> None:
    """Run a job and write or show its result. Fail fast if the output path already exists."""
    try:
        spark = spark or build_session(dict(args.conf))
        if not args.output:
            job(spark, args.data).show(truncate=40)
        elif SharedPath(spark, args.output).exists():
            raise FileExistsError(f"{args.output} exists already")
        else:
            job(spark, args.data).write.parquet(args.output)
    except _USER_ERRORS as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def _run_command(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    _, _, *option_names = inspect.signature(args.function).parameters
    options = {
        name: value
        for name in option_names
        if (value := getattr(args, name)) is not None
    }
    result = args.function(spark, settings, **options)
    if args.function is commands.audit:
        for name, total in result.collect():
            print(f"{name:<16}{total:>16}")
    elif args.function is commands.leftovers:
        for folder in result:
            print(folder)
    elif args.function is commands.publish and not result.published:
        raise ValueError(
            f"refused: {result.repeated_facts} of {result.draft_facts} facts repeat"
        )


def _load_settings(args: argparse.Namespace) -> Settings:
    overrides = {
        field.name: getattr(args, field.name, None) for field in fields(Settings)
    }
    return Settings.from_file(args.settings, **overrides)


def _spark_setting(pair: str) -> tuple[str, str]:
    key, separator, value = pair.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{pair!r} is not of the form KEY=VALUE")
    return key, value


def _build_session_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_spark_setting,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parser = argparse.ArgumentParser(
        add_help=False, parents=[_build_session_parser()]
    )
    warehouse_parser.add_argument(
        "--settings", help="a TOML file of settings, which options override"
    )
    warehouse_parser.add_argument(
        "--warehouse", help="the folder that holds the tables"
    )
    warehouse_parser.add_argument(
        "--database", help="the warehouse's name in Spark's catalog"
    )
    warehouse_parser.add_argument(
        "--buckets", type=int, help="buckets of a new song dimension"
    )
    warehouse_parser.add_argument(
        "--decimal-scale", type=int, help="digits kept after the point"
    )

    log_parser = argparse.ArgumentParser(add_help=False, parents=[warehouse_parser])
    log_parser.add_argument("--log-data", help="the root of the JSON logs")
    log_parser.add_argument(
        "--log-mapping", help="a file with the JSON path of each event column"
    )
    log_parser.add_argument(
        "--strict",
        action=argparse.BooleanOptionalAction,
        help="fail on a bad row instead of putting it in quarantine",
    )

    watch_parser = argparse.ArgumentParser(add_help=False, parents=[log_parser])
    watch_parser.add_argument(
        "--once", action="store_true", help="stop when no file is left"
    )

    resume_parser = argparse.ArgumentParser(add_help=False)
    resume_parser.add_argument(
        "--load-id", help="names the run; give the same id to resume it"
    )

    load_parser = argparse.ArgumentParser(add_help=False, parents=[log_parser])
    load_parser.add_argument("--song-data", help="the root of the JSON songs")
    load_parser.add_argument(
        "--time-encoding", choices=TIME_ENCODINGS, help="how to read ts"
    )
    for flag, help_text in (
        ("--song-per-file", "each song file is one record"),
        ("--replace-events", "replace the staged events instead of adding to them"),
        ("--replace-songs", "replace the staged songs instead of adding to them"),
        ("--unique", "give dimensions one row per new key"),
        ("--gapless-ids", "give facts consecutive, reproducible ids"),
    ):
        load_parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, help=help_text
        )

    load_id_parser = argparse.ArgumentParser(add_help=False)
    load_id_parser.add_argument("--load-id", required=True, help="names the load")

    parser = argparse.ArgumentParser(
        "playmart", description="A warehouse for listening logs."
    )
    add_subparser = parser.add_subparsers(
        dest="command", required=True, metavar="command"
    ).add_parser
    add_argument_to = {}
    for function, parents in (
        (commands.reset, [warehouse_parser]),
        (commands.stage, [load_parser, resume_parser]),
        (commands.load, [load_parser, resume_parser]),
        (commands.etl, [load_parser, resume_parser]),
        (commands.publish, [load_parser, load_id_parser]),
        (commands.undo, [warehouse_parser, load_id_parser]),
        (commands.restage, [log_parser]),
        (commands.watch, [watch_parser]),
        (commands.audit, [warehouse_parser]),
        (commands.erase, [warehouse_parser, resume_parser]),
        (commands.export, [warehouse_parser]),
        (commands.compact, [warehouse_parser]),
        (commands.expire, [warehouse_parser]),
        (commands.migrate, [warehouse_parser]),
        (commands.diff, [warehouse_parser]),
        (commands.leftovers, [warehouse_parser]),
    ):
        subparser = add_subparser(
            function.__name__, parents=parents, help=summary(function)
        )
        subparser.set_defaults(function=function)
        add_argument_to[function.__name__] = subparser.add_argument

    tables = [spec.name for spec in WAREHOUSE_TABLES]
    add_argument_to["publish"](
        "--max-repeated-share", type=float, help="facts that may be repeats"
    )
    add_argument_to["compact"]("--table", choices=tables, help="by default, the facts")
    add_argument_to["compact"]("--file-bytes", type=int, help="the size to aim for")
    add_argument_to["expire"](
        "--keep-days", type=int, required=True, help="the days to keep, with today"
    )
    add_argument_to["expire"](
        "--today", type=date.fromisoformat, help="by default, the date in UTC"
    )
    add_argument_to["migrate"]("--table", choices=tables, required=True)
    add_argument_to["migrate"](
        "--columns", required=True, help="all columns, as in 'id bigint, ...'"
    )
    add_argument_to["diff"](
        "--old", required=True, help="the folder of the other warehouse"
    )
    add_argument_to["diff"](
        "--output", required=True, help="a new folder for the differing rows"
    )

    add_subparser("jobs", help="List the ready-made jobs.")
    job_parser = add_subparser(
        "job", parents=[build_job_parser()], help="Run a ready-made job."
    )
    job_parser.add_argument("name", choices=discover_jobs(), metavar="name")
    return parser
