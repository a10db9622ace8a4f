"""Declaring commands and their options."""

from __future__ import annotations

import argparse
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

CommandHandler = Callable[[SparkSession, argparse.Namespace], None]


class Option(NamedTuple):
    """A flag or positional argument with its ``argparse`` settings."""

    flag: str
    settings: dict[str, Any]


class Command(NamedTuple):
    """A function as a command that is named and described after it."""

    run: CommandHandler
    options: tuple[Option, ...]
    epilog: str | None

    def add_to(self, commands: Any) -> None:
        """Register the command as a sub-parser."""
        summary = self.run.__doc__
        parser = commands.add_parser(
            self.run.__name__.replace("_", "-"),
            help=summary,
            description=summary,
            epilog=self.epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for flag, settings in self.options:
            parser.add_argument(flag, **settings)
        parser.set_defaults(run=self.run)


def command(
    *options: Option, epilog: str | None = None
) -> Callable[[CommandHandler], Command]:
    """Decorator that turns a function of a session and arguments into a command."""
    return lambda run: Command(run, options, epilog)


def option(flag: str, meaning: str, **settings: Any) -> Option:
    """An argument that may be left out, or a positional one."""
    return Option(flag, {"help": meaning, **settings})


def required_option(flag: str, meaning: str, **settings: Any) -> Option:
    """A flag that has to be given."""
    return option(flag, meaning, required=True, **settings)


def boolean_flag(flag: str, meaning: str) -> Option:
    """A flag without a value."""
    return option(flag, meaning, action="store_true")


def instant(text: str) -> datetime:
    """An ISO-8601 time; one without a zone is in UTC. ``now`` is the present."""
    moment = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def start(text: str) -> str | datetime:
    """Either end of a topic, or a time."""
    return text if text in ("earliest", "latest") else instant(text)
