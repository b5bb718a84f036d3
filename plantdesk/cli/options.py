"""CLI options, resolved in order of precedence: flag, environment variable, default."""

import argparse
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import SparkSession

ENVIRONMENT_PREFIX = "PLANTDESK_"

Arguments = argparse.Namespace
Action = Callable[[SparkSession, Arguments], None]


class UsageError(ValueError):
    """Raised when options are missing, invalid or conflicting."""


def switch(text: str) -> bool:
    """Parse a boolean environment value such as ``true``. On the CLI, the option is a bare flag."""
    return text.lower() in ("1", "true", "yes")


@dataclass(frozen=True)
class Option:
    """An option set by the ``--some-name`` flag or ``PLANTDESK_SOME_NAME`` environment variable."""

    name: str
    help: str
    parse: Callable[[str], Any] = str
    default: Any = None
    required: bool = False

    @property
    def flag(self) -> str:
        return "--" + self.name.replace("_", "-")

    @property
    def variable(self) -> str:
        return ENVIRONMENT_PREFIX + self.name.upper()

    def with_default(self, default: Any) -> Self:
        return replace(self, default=default, required=False)

    def add_to(self, parser: argparse.ArgumentParser) -> None:
        help_suffix = " (required)" if self.required else ""
        if self.default:
            help_suffix = f" (default: {self.default})"
        kwargs = (
            {"action": "store_true"} if self.parse is switch else {"type": self.parse}
        )
        parser.add_argument(
            self.flag, help=self.help + help_suffix, default=argparse.SUPPRESS, **kwargs
        )

    def resolve(
        self, flags: Mapping[str, Any], environment: Mapping[str, str]
    ) -> dict[str, Any]:
        if self.name in flags:
            return {self.name: flags[self.name]}
        if environment.get(self.variable):
            try:
                return {self.name: self.parse(environment[self.variable])}
            except ValueError as error:
                raise UsageError(f"{self.variable}: {error}") from error
        if self.required:
            raise UsageError(f"give {self.flag} or set {self.variable}")
        return {self.name: self.default}


class OneOf:
    """Mutually exclusive options. Precedence across the group: flags, environment, defaults."""

    def __init__(self, *options: Option, required: bool = True):
        self._options = options
        self._required = required

    def add_to(self, parser: argparse.ArgumentParser) -> None:
        group = parser.add_mutually_exclusive_group()
        for option in self._options:
            option.add_to(group)

    def resolve(
        self, flags: Mapping[str, Any], environment: Mapping[str, str]
    ) -> dict[str, Any]:
        selected = (
            [option for option in self._options if option.name in flags]
            or [option for option in self._options if environment.get(option.variable)]
            or [option for option in self._options if option.default]
        )
        if len(selected) > 1 or (self._required and not selected):
            raise UsageError(
                f"give one of {', '.join(option.flag for option in self._options)}"
            )
        values = {option.name: None for option in self._options}
        return values | (selected[0].resolve(flags, environment) if selected else {})


@dataclass(frozen=True)
class Command:
    """A job and its options. ``details`` is appended to the help epilog."""

    action: Action
    options: tuple[Option | OneOf, ...]
    details: str

    @property
    def name(self) -> str:
        return self.action.__name__.replace("_", "-")

    def resolve(
        self, flags: Mapping[str, Any], environment: Mapping[str, str]
    ) -> Arguments:
        values = {}
        for option in self.options:
            values |= option.resolve(flags, environment)
        return Arguments(**values)


def one_of(choices: Mapping[str, Any]) -> Callable[[str], Any]:
    """Return an option parser that maps a key of ``choices`` to its value."""

    def choice(name: str) -> Any:
        if name not in choices:
            raise ValueError(f"{name} is not one of {', '.join(choices)}")
        return choices[name]

    return choice


_LOG_LEVELS = logging.getLevelNamesMapping()
_COMMON_OPTIONS = (
    Option(
        "log_level",
        "how much the job logs, such as WARNING",
        one_of(_LOG_LEVELS),
        "INFO",
    ),
    Option("spark_ui", "serve Spark's web page while the job runs", switch, False),
)


def command(*options: Option | OneOf, details: str = "") -> Callable[[Action], Command]:
    """Turn a function into a subcommand named after it, with its docstring as the help text."""
    return lambda action: Command(action, (*options, *_COMMON_OPTIONS), details)
