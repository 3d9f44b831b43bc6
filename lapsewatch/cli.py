"""Run expiry jobs on billing data. Each job is a subcommand, configured through its options."""

from __future__ import annotations

import inspect
import json
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.catalog import JOBS
from lapsewatch.digest.sections import SECTIONS_BY_NAME, Section
from lapsewatch.session import build_session
from lapsewatch.settings import (
    DEFAULT_SETTINGS,
    BillingCodes,
    Corrections,
    Mail,
    Settings,
)
from lapsewatch.sinks.folders import Folder
from lapsewatch.sinks.versions import stale_folders
from lapsewatch.sources.database import Database
from lapsewatch.sources.snapshot import snapshot_folder
from lapsewatch.sources.tables import TableSource
from lapsewatch.streaming.feed import Pace

STALE_FOLDERS = "stale_folders"
_DESK_COMMAND = "desk"
_REPORT_NAMES = ", ".join(SECTIONS_BY_NAME)


def _get_section(name: str) -> Section:
    if name not in SECTIONS_BY_NAME:
        raise ArgumentTypeError(f"{name!r} is none of {_REPORT_NAMES}")
    return SECTIONS_BY_NAME[name]


# add_argument() kwargs for job-specific parameters, keyed by type annotation.
_ARGPARSE_KWARGS_BY_TYPE = {
    "int": {"type": int},
    "int | None": {"type": int},
    "float": {"type": float},
    "date": {"type": date.fromisoformat, "required": True},
    "datetime": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "local time",
    },
    "Sequence[int]": {"type": int, "nargs": "+"},
    "str | PathLike[str]": {"required": True},
    "Source | None": {
        "help": "folder of tables (default: the *_later tables of the source)"
    },
    "Report": {
        "type": lambda name: _get_section(name).report,
        "help": f"one of {_REPORT_NAMES}",
    },
    "Sequence[Section]": {
        "type": _get_section,
        "nargs": "+",
        "help": f"some of {_REPORT_NAMES}",
    },
    "Section | None": {
        "type": lambda name: None if name == _DESK_COMMAND else _get_section(name),
        "help": f"the section whose list gets the message, or '{_DESK_COMMAND}' for --recipient",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"lapsewatch {args.command}"
    )
    if args.command == STALE_FOLDERS:
        for path in stale_folders(Folder(spark, args.folder)):
            print(path)
        return
    result_df = run_job(spark, JOBS[args.command], args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=60)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="lapsewatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        _add_options(
            subparsers.add_parser(
                name, help=description.split("\n")[0], description=description
            ),
            job,
        )
    stale_parser = subparsers.add_parser(
        STALE_FOLDERS, help="List replaced output that may be deleted."
    )
    stale_parser.add_argument("folder", help="the target of any job")
    return parser


def _get_cli_parameters(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    params = inspect.signature(job).parameters.values()
    return [param for param in params if param.annotation in _ARGPARSE_KWARGS_BY_TYPE]


def _add_options(parser: ArgumentParser, job: Callable[..., DataFrame]) -> None:
    job_params = inspect.signature(job).parameters
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", help="folder of <table>.parquet files or folders"
    )
    parser.add_argument(
        "--output", help="new folder for the result (default: show some rows)"
    )
    parser.add_argument(
        "--now", type=datetime.fromisoformat, help="local time (default: clock)"
    )
    if "pace" in job_params:
        parser.add_argument(
            "--interval", help="keep running at this interval, such as '1 minute'"
        )
        parser.add_argument("--files-per-batch", type=int, default=Pace.files_per_batch)
        parser.add_argument("--state-partitions", type=int)
    else:
        source_group.add_argument(
            "--snapshots", help="folder of snapshots, of which today's is read"
        )
        source_group.add_argument(
            "--database", type=Path, help="JSON file with the fields of a Database"
        )
    if "settings" in job_params:
        parser.add_argument(
            "--day-shift",
            type=int,
            default=DEFAULT_SETTINGS.day_shift,
            help="look-ahead",
        )
        parser.add_argument(
            "--codes", type=Path, help="JSON file with fields of BillingCodes"
        )
        correction_names = [field.name for field in fields(Corrections)]
        parser.add_argument(
            "--correct", action="append", choices=correction_names, default=[]
        )
    if "target" in job_params:
        parser.add_argument(
            "--target", required=True, help="folder that the job writes to"
        )
    if "mail" in job_params:
        parser.add_argument("--subject", default=Mail.subject)
        parser.add_argument("--sender", default=Mail.sender)
        parser.add_argument("--recipient", default=Mail.desk, help="the desk's address")
    for param in _get_cli_parameters(job):
        flag = "--" + param.name.replace("_", "-")
        parser.add_argument(
            flag, default=param.default, **_ARGPARSE_KWARGS_BY_TYPE[param.annotation]
        )


def run_job(
    spark: SparkSession, job: Callable[..., DataFrame], args: Namespace
) -> DataFrame:
    job_params = inspect.signature(job).parameters
    now = args.now or datetime.now().replace(microsecond=0)
    job_kwargs = {
        param.name: getattr(args, param.name) for param in _get_cli_parameters(job)
    }
    if "settings" in job_params:
        codes = BillingCodes(**_read_json(args.codes)) if args.codes else BillingCodes()
        corrections = Corrections(**dict.fromkeys(args.correct, True))
        job_kwargs["settings"] = Settings(now, args.day_shift, codes, corrections)
    if "target" in job_params:
        job_kwargs["target"] = args.target
    if "mail" in job_params:
        job_kwargs["mail"] = Mail(args.subject, args.sender, args.recipient)
    if "pace" in job_params:
        job_kwargs["pace"] = Pace(
            *(getattr(args, field.name) for field in fields(Pace))
        )
    return job(spark, _load_source(spark, args, now.date()), **job_kwargs)


def _load_source(spark: SparkSession, args: Namespace, today: date) -> TableSource:
    if args.source:
        return args.source
    if args.snapshots:
        return snapshot_folder(spark, args.snapshots, today)
    return Database(**_read_json(args.database)).tables(spark)


def _read_json(path: Path) -> dict:
    return json.loads(path.read_text(encoding="utf-8"))
