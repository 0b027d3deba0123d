"""CLI that exposes each function in :mod:`meterworks.commands` as a subcommand, with its parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from meterworks import commands
from meterworks.plans.gated_load import GateFailure
from meterworks.session import build_session

log = logging.getLogger("meterworks")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="meterworks",
        description="Quality-gated jobs for trips and sensor readings.",
    )
    parser.add_argument(
        "--save-to",
        metavar="PATH",
        help="store the whole result as Parquet instead of showing it",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands.COMMANDS:
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type = int if parameter.annotation is int else str
    if parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=arg_type, required=True)
    else:
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help="default: %(default)s"
        )


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if a quality gate fails, so a scheduler stops downstream tasks."""
    options = vars(build_parser().parse_args(arguments))
    command = options.pop("command")
    save_to = options.pop("save_to")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        result_df = command(build_session(f"meterworks {command.__name__}"), **options)
    except GateFailure as exc:
        log.error("%s", exc)
        return 1
    if result_df is not None and save_to:
        result_df.write.parquet(save_to)
    elif result_df is not None:
        result_df.show(50, truncate=60)
    return 0
