"""Parse the command line and run the selected job. Exits with a non-zero status on failure."""

import argparse
import logging
import os
import sys
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import SparkSession

from plantdesk import files
from plantdesk.cli import models, queries, sales, sensors, tickets
from plantdesk.cli.options import ENVIRONMENT_PREFIX, Arguments, Command, UsageError
from plantdesk.session import build_session
from plantdesk.sources.topics import MissingConnectorError

COMMANDS = {
    member.name: member
    for module in (tickets, sensors, sales, models, queries)
    for member in vars(module).values()
    if isinstance(member, Command)
}

# Options for paths that a job may overwrite, and for source data paths that must be protected.
_OUTPUT_PATH_OPTIONS = {"output", "rejects", "quarantine", "changes", "model"}
_PROTECTED_PATH_OPTIONS = {
    "archive",
    "data",
    "messages",
    "tickets",
    "readings",
    "orders",
    "deltas",
}
_PROTECTED_PATH_OPTIONS |= {
    "accounts",
    "registry",
    "commits",
    "baselines",
    "old",
    "new",
    "sales",
    "sensors",
}


def parse(
    argv: Sequence[str] | None, environment: Mapping[str, str]
) -> tuple[Command, Arguments]:
    """Return the selected command and its arguments, or exit with a usage message if invalid."""
    epilog = f"Any --some-flag can also be set as {ENVIRONMENT_PREFIX}SOME_FLAG in the environment."
    parser = argparse.ArgumentParser(prog="plantdesk", epilog=epilog)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=command.action.__doc__,
            description=command.action.__doc__,
            epilog=f"{epilog}\n\n{command.details}",
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for option in command.options:
            option.add_to(subparser)

    flags = vars(parser.parse_args(argv))
    command = COMMANDS[flags.pop("command")]
    try:
        return command, command.resolve(flags, environment)
    except UsageError as error:
        subparsers.choices[command.name].error(str(error))


def execute(spark: SparkSession, command: Command, args: Arguments) -> None:
    """Run the command after checking that no output path contains a protected path."""
    provided = {name: value for name, value in vars(args).items() if value}
    for output, protected in product(
        _OUTPUT_PATH_OPTIONS & provided.keys(),
        _PROTECTED_PATH_OPTIONS & provided.keys(),
    ):
        if files.contains(spark, provided[output], provided[protected]):
            raise UsageError(f"--{output} must not hold the folder of --{protected}")
    command.action(spark, args)


def main(argv: Sequence[str] | None = None) -> None:
    command, args = parse(argv, os.environ)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("plantdesk").setLevel(args.log_level)
    with build_session(f"plantdesk {command.name}", web_ui=args.spark_ui) as spark:
        try:
            execute(spark, command, args)
        except (UsageError, MissingConnectorError) as error:
            sys.exit(f"plantdesk {command.name}: error: {error}")
