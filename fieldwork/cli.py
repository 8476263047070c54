"""Run any report, job or stream from the command line."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from fieldwork import jobs, plans, streaming
from fieldwork.session import build_session, create_local_session
from fieldwork.sources.published import publish_and_read

_PATH_ARGUMENTS = {
    "data_dir": "the folder of input tables",
    "csv_dir": "the folder of CSV files",
    "outbox_dir": "the output folder of the jobs that queued the messages",
    "schedule_file": "a CSV file of the campaign's calling schedule",
    "services_file": "a JSON file that names the CRM and the mail server",
}

# Options added to a command when its function has a parameter of the same name.
_CLI_OPTIONS = {
    "subject": (str, "the subject line of the messages"),
    "missed_days": (int, "how many earlier days to catch up on"),
    "arrivals_dir": (
        str,
        "the folder into which new rows land, if not the data folder",
    ),
    "accepted_dir": (
        str,
        "the folder in which the stand-in service keeps what it accepts",
    ),
    "schedule_file": (str, _PATH_ARGUMENTS["schedule_file"]),
}


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions whose only required arguments are a Spark session and paths."""
    commands = {}
    for package in (plans, jobs, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), _is_command
            ):
                if function.__module__ == module_info.name and not name.startswith("_"):
                    commands[name] = function
    return commands


def _get_required_params(function: Callable) -> list[str]:
    return [
        p.name
        for p in inspect.signature(function).parameters.values()
        if p.default is p.empty
    ]


def _is_command(member: object) -> bool:
    required = _get_required_params(member) if inspect.isfunction(member) else []
    return required[:1] == ["spark"] and set(required[1:]) <= set(_PATH_ARGUMENTS)


def _build_parser() -> argparse.ArgumentParser:
    # Default to midnight instead of the current time, so a restart on the same day resumes the same run.
    today = datetime.now(timezone.utc).replace(
        hour=0, minute=0, second=0, microsecond=0
    )
    parser = argparse.ArgumentParser(prog="fieldwork", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in discover_commands().items():
        docstring = inspect.getdoc(function)
        parameters = inspect.signature(function).parameters
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.set_defaults(function=function)
        for path_arg in _get_required_params(function)[1:]:
            command.add_argument(path_arg, help=_PATH_ARGUMENTS[path_arg])
        command.add_argument(
            "--output-dir", help="where to publish; without it, nothing is kept"
        )
        command.add_argument(
            "--cores", type=int, help="run on this machine with so many cores"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
        if "as_of" in parameters:
            command.add_argument(
                "--as-of",
                type=datetime.fromisoformat,
                default=today,
                help="the time of the run, in UTC unless it has an offset (default: today 00:00)",
            )
        for option in sorted(
            (_CLI_OPTIONS.keys() & parameters).difference(
                _get_required_params(function)
            )
        ):
            arg_type, help_text = _CLI_OPTIONS[option]
            flag = "--" + option.replace("_", "-")
            command.add_argument(
                flag, type=arg_type, default=parameters[option].default, help=help_text
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Jobs publish their own tables; reports are published under their function name."""
    options = vars(_build_parser().parse_args(argv))
    function = options.pop("function")
    cores = options.pop("cores")
    num_rows = options.pop("show")
    spark = create_local_session(cores) if cores else build_session()

    is_report = "output_dir" not in inspect.signature(function).parameters
    report_dir = options.pop("output_dir") if is_report else None
    result_df = function(spark, **options)
    if report_dir:
        result_df = publish_and_read(result_df, f"{report_dir}/{function.__name__}")
    if num_rows:
        result_df.show(num_rows, truncate=60)
