"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

import playtally
from playtally.cli import batch_commands, read_commands, stream_commands
from playtally.scratch import scratch_scope
from playtally.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(prog="playtally", description=playtally.__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that the launcher names"
    )
    parser.add_argument(
        "--quiet", action="store_true", help="leave out the jobs' reports"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (
        *read_commands.COMMANDS,
        *batch_commands.COMMANDS,
        *stream_commands.COMMANDS,
    ):
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command and clean up its scratch directories."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(playtally.__name__).setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    spark = build_session(master=args.master)
    with scratch_scope(spark):
        args.run(spark, args)
        if getattr(args, "continuous", False):
            spark.streams.awaitAnyTermination()
